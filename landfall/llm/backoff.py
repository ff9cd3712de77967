"""Language-model scores of texts from a Katz backoff model trained on the same corpus.

Tokens are words and one end token per text. The model holds Good-Turing discounted counts
of words and word pairs; what the discounts free is given to unseen pairs in proportion to
the word probabilities, with a weight per history that makes each distribution sum to one.

There are about as many distinct pairs as tokens, so rows per pair would dwarf the corpus.
Texts are therefore encoded in batches, and each batch asks for the counts of its distinct
words and pairs. The count tables are partitioned by hash range; each partition adds up
what the batches bring and answers each of them. Hot words are summed within a batch
first, so no partition depends on how frequent a word is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.hashing import CHAIN, mix, word_hashes
from landfall.llm.mapping import pieces
from landfall.llm.text import documents
from landfall.session import checkpoint_root

END = np.uint64(0x5851F42D4C957F2D)
# Counts up to this are discounted by Good-Turing; greater ones lose FIXED, so that every
# history leaves something for unseen words.
GOOD_TURING = 5
FIXED = 0.1
# Text in one batch: larger batches ask for fewer pairs in all and take about 25 times this in memory.
BATCH_BYTES = 10 << 20

ENCODED = "batch bigint, ids array<bigint>, train binary, sizes binary, words binary, codes binary"
ASKED = "batch bigint, part int, words binary, word_counts binary, pairs binary, pair_counts binary"
ANSWERED = "batch bigint, part int, words binary, pairs binary, totals array<bigint>"
SCORED = pa.schema([
    ("batch", pa.int64()),
    ("texts", pa.list_(pa.struct([("id", pa.int64()), ("held_out", pa.bool_()), ("n", pa.int64()),
                                  ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())]))),
    ("histories", pa.list_(pa.struct([("part", pa.int32()), ("seen", pa.binary()), ("left", pa.binary()),
                                      ("taken", pa.binary()), ("open", pa.binary()), ("text", pa.binary())]))),
])


def squeeze(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress an array of numbers, byte plane by byte plane; ascending ones by their differences."""
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def expand(data: bytes, dtype: type, ascending: bool = False) -> np.ndarray:
    """The array that ``squeeze`` was given."""
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    if not n:
        return np.zeros(0, dtype=dtype)
    planes = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd", asbytes=True), dtype=np.uint8)
    values = np.ascontiguousarray(planes.reshape(width, n).T).view(dtype).ravel()
    return np.cumsum(values, dtype=dtype) if ascending else values


def cuts(ascending: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of 64-bit hashes begins in an ascending array."""
    edges = np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(ascending, edges), len(ascending))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    for i, batch in enumerate(p for b in batches for p in pieces(b, "text", BATCH_BYTES)):
        words, first = word_hashes(batch["text"])
        tokens = np.insert(words, first[1:], END)
        distinct, codes = np.unique(tokens, return_inverse=True)
        train = batch["train"].to_numpy(zero_copy_only=False).astype(np.uint8)
        # The content is part of the name: should a repeated scan cut batches differently, no answer fits.
        name = mix(np.array([tokens.sum(dtype=np.uint64) + np.uint64(TaskContext.get().partitionId() * 4096 + i)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(name.view(np.int64)), pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())),
             *[pa.array([x]) for x in (squeeze(train), squeeze(np.diff(first).astype(np.uint32) + 1),
                                       squeeze(distinct, True), squeeze(codes.astype(np.uint32)))]],
            names=["batch", "ids", "train", "sizes", "words", "codes"])


class _Batch:
    """One encoded batch with its distinct pairs. The end of a text is also the start of the next."""

    def __init__(self, row: dict):
        self.ids, self.name = row["ids"], row["batch"]
        self.train = expand(row["train"], np.uint8).astype(bool)
        self.sizes = expand(row["sizes"], np.uint32).astype(np.int64)
        self.words = expand(row["words"], np.uint64, True)
        self.codes = expand(row["codes"], np.uint32).astype(np.int64)
        end = np.searchsorted(self.words, END)
        self.before = np.concatenate([[end], self.codes[:-1]])
        self.pairs, self.pair = np.unique(mix(self.words[self.before] * CHAIN + self.words[self.codes]),
                                          return_inverse=True)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)


def _ask(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            b = _Batch(row)
            learn = b.train[b.text]
            tables = []
            for keys, index in ((b.words, b.codes), (b.pairs, b.pair)):
                counts = np.bincount(index[learn], minlength=len(keys)).astype(np.uint32)
                at = cuts(keys, parts)
                tables += [[squeeze(keys[i:j], True) for i, j in zip(at, at[1:])],
                           [squeeze(counts[i:j]) for i, j in zip(at, at[1:])]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.name] * parts), pa.array(range(parts), pa.int32()), *map(pa.array, tables)],
                names=["batch", "part", "words", "word_counts", "pairs", "pair_counts"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Add up one hash range. An answer is twice the count, plus one for the first batch to ask."""
    out = {"batch": asked["batch"].to_pylist() + [None], "part": asked["part"].to_pylist() + [None]}
    totals: list[int] = []
    for name, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
        keys = [expand(x, np.uint64, True) for x in asked[name].to_pylist()]
        every, first, index = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(index, weights=np.concatenate([expand(x, np.uint32) for x in asked[counts].to_pylist()]),
                            minlength=len(every)).astype(np.uint64)
        reply = 2 * total[index]
        reply[first] += np.uint64(1)
        ends = np.cumsum([0] + [len(k) for k in keys])
        out[name] = [squeeze(reply[i:j]) for i, j in zip(ends, ends[1:])] + [None]
        seen = np.bincount(np.minimum(total, GOOD_TURING + 2).astype(np.int64), minlength=GOOD_TURING + 3)
        totals += [int(total.sum()), int((total > 0).sum()), *seen[1:GOOD_TURING + 2].tolist()]
    out["totals"] = [None] * len(asked) + [totals]
    return pa.table(out, schema=pa.schema([("batch", pa.int64()), ("part", pa.int32()), ("words", pa.binary()),
                                           ("pairs", pa.binary()), ("totals", pa.list_(pa.int64()))]))


@dataclass
class Discounts:
    """What is left of each count, from how many types occur once, twice and so on."""

    tokens: int
    types: int
    kept: np.ndarray
    unknown: float

    @classmethod
    def estimate(cls, tokens: int, types: int, seen: list[int]) -> Discounts:
        """Katz's discounts; a ratio that sparse data put outside (0, 1) gives way to ``FIXED``."""
        kept = np.arange(GOOD_TURING + 1, dtype=np.float64)
        common = (GOOD_TURING + 1) * seen[GOOD_TURING] / seen[0] if seen[0] else 1.0
        for r in range(1, GOOD_TURING + 1):
            ratio = 0.0
            if seen[r - 1] and common < 1:
                ratio = ((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common)
            kept[r] = r * ratio if 0 < ratio < 1 else r - FIXED
        freed = sum((r - kept[r]) * seen[r - 1] for r in range(1, GOOD_TURING + 1))
        freed += FIXED * (types - sum(seen[:GOOD_TURING]))
        return cls(tokens, types, kept, freed / tokens if tokens else 1.0)

    def of(self, counts: np.ndarray) -> np.ndarray:
        """The discounted counts."""
        return np.where(counts <= GOOD_TURING, self.kept[np.minimum(counts, GOOD_TURING)], counts - FIXED)


def _score(words: Discounts, pairs: Discounts, parts: int):
    def run(encoded: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Batch(encoded.to_pylist()[0])
        replies = sorted(answers.to_pylist(), key=lambda r: r["part"])
        of_word, of_pair = (np.concatenate([expand(r[k], np.uint64) for r in replies]).astype(np.int64)
                            for k in ("words", "pairs"))
        if (len(of_word), len(of_pair)) != (len(b.words), len(b.pairs)):
            raise RuntimeError("the documents changed while they were scored")
        of_word >>= 1
        first, of_pair = of_pair & 1, of_pair >> 1
        chance = np.where(of_word > 0, words.of(of_word) / max(words.tokens, 1), words.unknown)
        count, held, history = of_pair[b.pair], of_word[b.codes], of_word[b.before]
        back = (count == 0) & (history > 0)
        log = np.log10(np.where(count > 0, pairs.of(count), chance[b.codes]))
        log -= np.log10(np.where((count > 0) | back, history, 1))

        def per_text(x: np.ndarray) -> list:
            return np.bincount(b.text, weights=x, minlength=len(b.sizes)).tolist()

        texts = [{"id": i, "held_out": h, "n": n, "known": int(k), "base": s, "score": p} for i, h, n, k, s, p in zip(
            b.ids, (~b.train).tolist(), b.sizes.tolist(), per_text(held > 0), per_text(np.log10(held + 1)),
            per_text(log))]
        # What a history has left, over the pairs that this batch was the first to ask for.
        at = np.zeros(len(b.pairs), dtype=np.int64)
        at[b.pair] = np.arange(len(b.pair))
        own = np.flatnonzero((first == 1) & (of_pair > 0))
        left, taken = (np.bincount(b.before[at[own]], weights=x, minlength=len(b.words)) for x in
                       (of_pair[own] - pairs.of(of_pair[own]), chance[b.codes[at[own]]]))
        seen = np.flatnonzero(left > 0)
        keys, edge = b.words[seen], cuts(b.words[seen], parts)
        ask = np.flatnonzero(back)
        ask = ask[np.argsort(b.before[ask], kind="stable")]
        open_keys = b.words[b.before[ask]]
        open_edge = cuts(open_keys, parts)
        histories = [{"part": p, "seen": squeeze(keys[i:j], True), "left": squeeze(left[seen[i:j]].astype(np.float32)),
                      "taken": squeeze(taken[seen[i:j]].astype(np.float32)),
                      "open": squeeze(open_keys[k:m], True), "text": squeeze(b.text[ask[k:m]].astype(np.uint32))}
                     for p, (i, j, k, m) in enumerate(zip(edge, edge[1:], open_edge, open_edge[1:]))]
        return pa.Table.from_pylist([{"batch": b.name, "texts": texts, "histories": histories}], schema=SCORED)

    return run


def _backoff(table: pa.Table) -> pa.Table:
    """The logarithms of the backoff weights that texts ask for, from one hash range of histories."""
    rows = table.to_pylist()
    keys, index = np.unique(np.concatenate([expand(r["seen"], np.uint64, True) for r in rows]), return_inverse=True)
    left, taken = (np.bincount(index, weights=np.concatenate([expand(r[k], np.float32) for r in rows]),
                               minlength=len(keys)) for k in ("left", "taken"))
    weight = np.log10(left) - np.log10(np.maximum(1 - taken, 1e-12))
    texts, logs = [], []
    for r in rows:
        asking, at = np.unique(expand(r["text"], np.uint32), return_inverse=True)
        asked = weight[np.searchsorted(keys, expand(r["open"], np.uint64, True))]
        texts.append(squeeze(asking, True))
        logs.append(squeeze(np.bincount(at, weights=asked, minlength=len(asking)).astype(np.float64)))
    return pa.table({"batch": [r["batch"] for r in rows], "texts": pa.array(texts, pa.binary()),
                     "logs": pa.array(logs, pa.binary())})


def _gather(table: pa.Table) -> pa.Table:
    """The summed backoff weights of each text of one batch, over all hash ranges."""
    texts, at = np.unique(np.concatenate([expand(x, np.uint32, True) for x in table["texts"].to_pylist()]),
                          return_inverse=True)
    logs = np.concatenate([expand(x, np.float64) for x in table["logs"].to_pylist()])
    return pa.table({"batch": pa.array([table["batch"][0].as_py()] * len(texts), pa.int64()),
                     "text": texts.astype(np.int64), "log": np.bincount(at, weights=logs, minlength=len(texts)).astype(np.float64)})


def score_texts(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents where the SQL condition ``train`` holds, and score all of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Both
    scores are log10 probabilities of the whole text: ``base_score`` from add-one word
    counts, ``score`` from the backoff model, in which all unknown words share one class.
    NULL and empty texts are a lone end token; a condition that is NULL counts as false.
    Repeated rows are counted and scored each on its own; other columns are not read. No
    documents give no rows. ``spark.sql.shuffle.partitions`` sets the number of hash ranges.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    encoded = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                          F.coalesce(F.expr(train), F.lit(False)).alias("train")).mapInArrow(_encode, ENCODED)
    answers = encoded.mapInArrow(_ask(parts), ASKED).groupBy("part").applyInArrow(_answer, ANSWERED).checkpoint()
    sums = [r[0] for r in answers.where("batch IS NULL").select("totals").toLocalIterator()]
    half = GOOD_TURING + 3
    totals = np.array(sums, dtype=np.int64).reshape(-1, 2 * half).sum(axis=0).tolist()
    words, pairs = (Discounts.estimate(t[0], t[1], t[2:]) for t in (totals[:half], totals[half:]))
    scored = (encoded.groupBy("batch").cogroup(answers.where("batch IS NOT NULL").groupBy("batch"))
              .applyInArrow(_score(words, pairs, parts), from_arrow_schema(SCORED))
              .checkpoint())
    texts = scored.select("batch", F.posexplode("texts").alias("text", "t")).select(
        "batch", F.col("text").cast("bigint").alias("text"), "t.*")
    weights = (scored.select("batch", F.explode("histories").alias("h")).select("batch", "h.*")
               .groupBy("part").applyInArrow(_backoff, "batch bigint, texts binary, logs binary")
               .groupBy("batch").applyInArrow(_gather, "batch bigint, text bigint, log double"))
    return texts.join(weights, ["batch", "text"], "left").select(
        F.col("id").alias("doc_id"), "held_out", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(words.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n") * float(np.log10(words.tokens + words.types + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("log", F.lit(0.0))).alias("score"))


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that does not see one in seven of them."""
    return score_texts(documents(spark, root), "crc32(encode(CAST(doc_id AS STRING), 'UTF-8')) % 7 != 2")
