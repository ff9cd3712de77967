"""From raw documents to training batches: filter, deduplicate, decontaminate, pack.

Each stage takes the documents that the stage before it kept. All stages but the last
return documents with unchanged columns; the last returns the parts of the texts with the
batch that holds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from landfall.llm.text import documents
from landfall.session import run_folder


def _keep_where(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for which the column that ``judge`` adds meets the condition.

    Columns are numbered meanwhile, so none can clash with what ``judge`` adds.
    """
    numbered = docs.toDF(*[f"column {i}" for i in range(len(docs.columns))])
    judged = judge(numbered, f"column {docs.columns.index('text')}").where(condition)
    return judged.select(*[F.col(f"`{c}`") for c in numbered.columns]).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5; the lexicon comes from the labelled documents."""
    lexicon = toxicity.corpus_lexicon(spark, sf_dir)
    return _keep_where(docs, lambda d, text: toxicity.score_toxicity(d, lexicon, text), "score < 0.5")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id."""
    dropped = exact_dedup.exact_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id."""
    dropped = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id").checkpoint()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _keep_where(docs, lambda d, text: decontamination.find_passages(d, benchmark, text_col=text),
                       "size(passages) = 0")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts in parts, with the training batch of each part."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``, writing each result as Parquet."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
