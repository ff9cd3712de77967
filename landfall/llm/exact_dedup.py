"""Exact deduplication against a persistent index of text digests.

The index is a catalogue table bucketed and sorted by digest, with one partition per
batch. A batch is reduced to one row per digest, anti-joined with the older partitions
(the index side needs no shuffle) and the rest is appended as the batch's own partition.
The catalogue lists a partition once it is complete, so a batch that is repeated after a
failure is written once and does not find itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.text import documents, folded
from landfall.session import checkpoint_root


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the text in UTF-8 after lower-casing A-Z, as 32 bytes."""
    return F.unhex(F.sha2(folded(text), 256))


def create_digest_index(spark: SparkSession, table: str, buckets: int) -> None:
    """Create the empty index ``table``; choose about one bucket per 100 million digests."""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, batch STRING)
                  USING parquet PARTITIONED BY (batch)
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS""")


def register_batch(docs: DataFrame, table: str, batch: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Add the new texts of ``docs`` to the index and say for each document whether it stays.

    Returns ``doc_id, digest, keep_id, group_size, kept``: the id that represents the text
    (from the index if an earlier batch had it, else the largest of this batch), and how
    many rows of this batch share it. NULL texts count as empty. A text whose rows all lack
    an id keeps them all; rows that repeat both id and text get the same answer. Other
    columns of ``docs`` are not read. An empty batch adds nothing and returns no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    digests = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                          text_digest(text_col).alias("digest")).checkpoint()
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("new_id"),
                                           F.count(F.lit(1)).alias("group_size"))
    older = spark.table(table).where(F.col("batch") != batch).select("digest", F.col("keep_id").alias("old_id"))
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"])
    if f"batch={batch}" not in [r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]:
        view = f"fresh_{uuid.uuid4().hex}"
        (groups.join(older, "digest", "left_anti").repartition(buckets, "digest")
         .createOrReplaceTempView(view))
        spark.sql(f"INSERT INTO {table} PARTITION (batch = '{batch}') SELECT digest, new_id FROM {view}")
        spark.catalog.dropTempView(view)
    # Written out, so that the join with the documents can be split where one text has many copies.
    known = groups.join(older.withColumn("known", F.lit(True)), "digest", "left").checkpoint()
    return (digests.join(known, "digest")
            .select("doc_id", "digest",
                    F.when(F.col("known"), F.col("old_id")).otherwise(F.col("new_id")).alias("keep_id"),
                    "group_size",
                    (F.col("known").isNull() & F.col("doc_id").eqNullSafe(F.col("new_id"))).alias("kept")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate one corpus on its own, through an index that lives for this call."""
    spark = docs.sparkSession
    table = f"digest_index_{uuid.uuid4().hex}"
    create_digest_index(spark, table, int(spark.conf.get("spark.sql.shuffle.partitions")))
    try:
        return register_batch(docs, table, "corpus").checkpoint()
    finally:
        spark.sql(f"DROP TABLE {table}")


def corpus_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays, and the digest of their text."""
    return exact_copies(documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
