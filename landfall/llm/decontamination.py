"""Find benchmark passages in a corpus, allowing a few edits.

Texts and passages are reduced to their letters and digits. By the q-gram lemma, a passage
of n characters that appears with at most e edits shares at least n + 1 - q(e + 1) of its
q-grams with the text, on at most e + 1 neighbouring diagonals. Shared q-grams are counted
in overlapping bands of diagonals; regions that reach the bound are verified by an
alignment limited to the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.hashing import LOWER, NOT_ALPHANUMERIC, mix, text_bytes
from landfall.llm.mapping import map_texts
from landfall.llm.text import documents

Q = 12
EDIT_RATE = 0.05
BLOCK_BYTES = 8 << 20
FIELDS = "passages array<struct<item_id: bigint, edits: int>>"


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits of all texts, and where each text starts (one more at the end)."""
    data, bounds = text_bytes(texts)
    kept = ~NOT_ALPHANUMERIC[data]
    return LOWER[data[kept]], np.concatenate([[0], np.cumsum(kept)])[bounds]


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``Q`` = 12 bytes."""
    if len(data) < Q:
        return np.zeros(0, dtype=np.uint64)
    one = data.astype(np.uint64)
    two = one[:-1] | one[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return mix((four[:-8] | four[4:-4] << np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + four[8:])


def edits_in(passage: np.ndarray, region: np.ndarray, band: int) -> int:
    """The fewest edits that turn ``passage`` into some part of ``region``, over ``band`` diagonals.

    Diagonal d pairs passage[i] with region[i + d]; 0 <= d < ``band``.
    """
    n = len(passage)
    padded = np.full(n + band, 256, dtype=np.int16)
    padded[:min(len(region), n + band)] = region[:n + band]
    steps = np.arange(band)
    row = np.zeros(band, dtype=np.int64)
    for i in range(n):
        here = row + (padded[i:i + band] != passage[i])
        here[:-1] = np.minimum(here[:-1], row[1:] + 1)
        row = np.minimum.accumulate(here - steps) + steps
    return int(row.min())


class PassageIndex:
    """The q-grams of a block of passages."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.ids = [i for i, _ in items]
        data, bounds = letters(pa.array([t for _, t in items], type=pa.large_string()))
        self.texts = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.diff(bounds)
        self.budget = np.clip(np.minimum((rate * sizes).astype(np.int64), sizes // Q - 1), 0, None)
        self.needed = sizes + 1 - Q * (self.budget + 1)
        parts = [grams(t) for t in self.texts]
        codes = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
        order = np.argsort(codes, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(p) for p in parts])[order]
        self.place = np.concatenate([np.arange(len(p)) for p in parts] or [np.zeros(0, dtype=np.int64)])[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.codes >> np.uint64(42)] = True

    def shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the data has a q-gram of a passage: place, passage, place in the passage."""
        codes = grams(data)
        at = np.flatnonzero(self.seen[codes >> np.uint64(42)])
        near = np.minimum(np.searchsorted(self.codes, codes[at]), max(len(self.codes) - 1, 0))
        same = self.codes[near] == codes[at] if len(self.codes) else np.zeros(0, dtype=bool)
        at, near = at[same], near[same]
        n = self.count[near]
        entry = np.repeat(self.first[near] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(at, n), self.item[entry], self.place[entry]

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The passages in each text, with the fewest edits that any region needs."""
        data, bounds = letters(texts)
        at, item, place = self.shared(data)
        text = np.searchsorted(bounds, at, side="right") - 1
        whole = at + Q <= bounds[text + 1]
        at, item, place, text = at[whole], item[whole], place[whole], text[whole]
        width = self.budget[item] + 1
        band = (at - place - bounds[text] + len(data)) // width
        keys = np.concatenate([np.stack([text, item, band]), np.stack([text, item, band - 1])], axis=1)
        regions, counts = np.unique(keys, axis=1, return_counts=True)
        found: list[dict] = [{} for _ in range(len(texts))]
        for t, i, b in regions[:, counts >= self.needed[regions[1]]].T.tolist():
            w = int(self.budget[i]) + 1
            start = b * w - len(data)
            words = data[bounds[t]:bounds[t + 1]]
            low = max(0, start)
            region = words[low:start + 2 * w + len(self.texts[i])]
            if region.tobytes().find(self.texts[i].tobytes()) >= 0:
                edits = 0
            else:
                lead = np.full(low - start, 256, dtype=np.int16)
                edits = edits_in(self.texts[i], np.concatenate([lead, region]), 2 * w)
            if edits <= self.budget[i]:
                found[t][i] = min(edits, found[t].get(i, edits))
        return [[{"item_id": self.ids[i], "edits": e} for i, e in sorted(x.items())] for x in found]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def _finder(spark: SparkSession, items: list[tuple[int, str]], rate: float) -> Callable:
    index = spark.sparkContext.broadcast(PassageIndex(items, rate))
    return lambda texts: [index.value.find(texts)]


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document with ``passages``: the benchmark items it holds whole, and their edits.

    An item matches when at most ``edit_rate`` of its letters and digits are edited (fewer
    where the bound would not exclude anything). Items of fewer than 12 letters and digits
    identify no passage and are not searched for. NULL and empty texts hold no passages;
    repeated rows are searched each on its own; an input column ``passages`` is replaced.

    The benchmark is sent to the executors in blocks of about 8 MB of text. Each block
    scans the corpus once and adds its finds to those before it.
    """
    keep = docs.columns if keep is None else keep
    out = None
    for items in _blocks(benchmark, item_id, item_text):
        if out is None:
            columns = list(dict.fromkeys([*keep, text_col]))
            out = map_texts(docs, _finder(docs.sparkSession, items, edit_rate), FIELDS, text_col, columns)
        else:
            more = FIELDS.replace("passages", "more_passages", 1)
            out = map_texts(out, _finder(docs.sparkSession, items, edit_rate), more, text_col)
            out = out.withColumn("passages", F.concat("passages", "more_passages")).drop("more_passages")
    return out.select(*[F.col(f"`{c}`") for c in keep if c.lower() != "passages"], "passages")


def corpus_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the benchmark items that it holds."""
    found = find_passages(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", (F.size("passages") > 0).alias("contaminated"),
                        F.transform("passages", lambda p: p["item_id"]).alias("item_ids"), "passages")
