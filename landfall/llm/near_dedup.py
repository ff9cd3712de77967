"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of five-word shingles. Documents with equal sets form one class.
The signature of each class, a sequence of minimum hashes, is sorted in several orders, each
starting at another place of the sequence. Classes that share a prefix lie side by side in
an order: in sparse regions all of them are compared, in dense regions a class is compared
with its neighbours of longest common prefix and with the region's most typical member,
so the depth of comparison follows the density. What this leaves apart in dense regions, such
as documents of one template, is signed again on its rarest shingles alone and compared in
orders led by each of them, until a further round of orders links nothing more. Links are
confirmed on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.components import checkpointed, connected_components
from landfall.llm.hashing import shingles, word_hashes
from landfall.llm.mapping import map_texts
from landfall.llm.text import documents
from landfall.operators.lookup import bounded_broadcast
from landfall.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.75
HASHES = 128
# 32 orders, each starting 4 hashes further on. Sets at similarity 0.75 share a first prefix
# of 4 hashes in at least one order with a probability of 0.999995.
ORDERS, DEPTH, KEY_HASHES = 32, 4, 6
SPARSE, NEIGHBOURS = 8, 3
# Rare shingles lead orders that go on with 3 of 8 minimum hashes of the set's rare part.
RARE_HASHES, RARE_DEPTH = 8, 3
# Bytes that classes of one region share: the order's number and its first hashes, or a rare shingle.
REGION, RARE_REGION = 1 + 4 * DEPTH, 8
# An estimate from 128 hashes lies this far below the true similarity once in 10,000 pairs.
MARGIN = 0.15
# From two bits of each hash, equal by chance once in four times, it is as sure as that above this share.
LEAST_EQUAL_BITS = SIMILARITY + (1 - SIMILARITY) / 4 - 0.135
# Shingles are ranked by how often their bucket occurs. Any fixed order finds all pairs; a
# better one makes fewer candidates.
BUCKETS = 1 << 21
MOST_COUNTED = (1 << 31) - 1
MOST_BROADCAST = 2_000_000
# Tasks that read signatures or shingles of written classes take at least so many.
CLASSES_A_TASK, SETS_A_TASK = 5_000, 1_000

_multipliers = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64)[:, None] | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(texts)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(shingles(words[a:b], SHINGLE_WORDS))


def signature(items: np.ndarray) -> np.ndarray:
    """The minimum of ``HASHES`` hash functions over a set, as unsigned 32-bit numbers."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(items), 1024):
        np.minimum(least, (items[i:i + 1024] * _multipliers).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(">u4")


def _describe(texts: pa.Array) -> list:
    sizes, sums, xors, signatures, sketches = [], [], [], [], []
    for s in shingle_sets(texts):
        sizes.append(len(s))
        sums.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else None)
        xors.append(int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else None)
        least = signature(s)
        signatures.append(least.tobytes() if len(s) else None)
        sketches.append(least.astype(np.uint8).tobytes() if len(s) else None)
    return [sizes, sums, xors, signatures, sketches]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The beginning of every order of every signature, led by the order's number.

    ``bits`` holds the last two bits of all hashes, by which neighbours can be compared.
    """
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
            values = np.frombuffer(b"".join(part["signature"].to_pylist()), dtype=np.uint8).reshape(-1, HASHES * 4)
            step = HASHES // ORDERS * 4
            keys = np.empty((ORDERS, len(part), 1 + 4 * KEY_HASHES), dtype=np.uint8)
            for k in range(ORDERS):
                keys[k, :, 0] = k
                keys[k, :, 1:] = np.roll(values, -k * step, axis=1)[:, :4 * KEY_HASHES]
            width = keys.shape[2]
            data = pa.py_buffer(keys.tobytes())
            key = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), ORDERS * len(part), [None, data])
            low = values[:, 3::4].reshape(len(part), -1, 4) & 3
            packed = pa.py_buffer(np.tile((low << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=2, dtype=np.uint8),
                                          (ORDERS, 1)).tobytes())
            bits = pa.FixedSizeBinaryArray.from_buffers(pa.binary(HASHES // 4), ORDERS * len(part), [None, packed])
            yield pa.RecordBatch.from_arrays(
                [key.cast(pa.binary()), *(pa.array(np.tile(part[c].to_numpy(), ORDERS)) for c in ("id", "root")),
                 bits.cast(pa.binary())], names=["key", "id", "root", "bits"])


class _Stretch:
    """One sorted stretch of the orders. A ``region`` is what shares the first ``width`` bytes of the key."""

    def __init__(self, parts: list[pa.RecordBatch], width: int):
        def binary(column: str) -> np.ndarray:
            return np.concatenate([np.frombuffer(b"".join(b[column].to_pylist()), dtype=np.uint8).reshape(len(b), -1)
                                   for b in parts])

        self.keys = binary("key")
        self.bits = binary("bits") if "bits" in parts[0].schema.names else None
        self.ids, self.roots = (np.concatenate([b[c].to_numpy() for b in parts]) for c in ("id", "root"))
        self._differs = self.keys[1:] != self.keys[:-1]
        self.region, self.size = self.groups(width)
        self.cut = (self.region == self.region[0]) | (self.region == self.region[-1])

    def groups(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place the number of its group of keys with equal first bytes, and the group's size."""
        group = np.concatenate([[0], np.cumsum(self._differs[:, :width].any(axis=1))])
        return group, np.bincount(group)[group]

    def pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids at the places ``a`` and ``b``, without pairs whose ``bits`` rule out the similarity."""
        if self.bits is not None:
            differing = self.bits[a] ^ self.bits[b]
            differing = np.bitwise_count((differing | differing >> 1) & 0x55).sum(axis=1, dtype=np.int64)
            near = differing <= (1 - LEAST_EQUAL_BITS) * HASHES
            a, b = a[near], b[near]
        return self.ids[a], self.ids[b]


def _neighbours(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of classes of different components near each other in one sorted stretch of the orders.

    In dense regions all are paired with the typical member. A class paired with itself is one
    whose region may go on beyond the stretch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        at = _Stretch(parts, width)
        ids, roots, region, size = at.ids, at.roots, at.region, at.size
        pairs = []
        for step in range(1, min(SPARSE, len(ids))):
            near = np.flatnonzero((region[step:] == region[:-step]) & (roots[step:] != roots[:-step])
                                  & ((step <= NEIGHBOURS) | (size[step:] <= SPARSE)))
            pairs.append(at.pairs(near, near + step))
        dense = np.flatnonzero(size > SPARSE)
        if len(dense):
            typical = sum(at.groups(w)[1] for w in range(width + 4, at.keys.shape[1] + 1, 4))
            order = dense[np.lexsort((ids[dense], -typical[dense], region[dense]))]
            first = np.concatenate([[True], region[order[1:]] != region[order[:-1]]])
            lead = order[first][np.cumsum(first) - 1]
            apart = roots[lead] != roots[order]
            pairs.append(at.pairs(lead[apart], order[apart]))
        edge = np.unique(ids[at.cut])
        a, b = (np.concatenate(x) for x in zip(*pairs, (edge, edge)))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
    return run


def _mixed(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The classes of one sorted stretch in dense regions of several components, or in cut regions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        at = _Stretch(parts, width)
        first = at.roots[np.searchsorted(at.region, at.region)]
        several = np.bincount(at.region, at.roots != first)[at.region] > 0
        found = np.unique(at.ids[(several & (at.size > SPARSE)) | at.cut])
        yield pa.RecordBatch.from_arrays([pa.array(found)], names=["id"])
    return run


def in_order(keys: DataFrame) -> DataFrame:
    """The ``keys`` sorted by ``key`` and ``id``, cut into stretches over the executors."""
    return keys.repartitionByRange("key", "id").sortWithinPartitions("key", "id")


def forest(classes: DataFrame, compare: bool = False) -> DataFrame:
    """All orders of the signatures of the classes (``id``, ``root``, ``signature``).

    With ``compare`` neighbours become a pair only if all their hashes together allow the similarity.
    """
    keys = classes.select("id", "root", "signature").mapInArrow(
        _keys, "key binary, id bigint, root bigint, bits binary")
    return in_order(keys if compare else keys.drop("bits"))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``pairs`` whose whole shingle sets are similar enough.

    ``texts`` has ``id`` and ``text``. The set of ``b`` is sent to where that of ``a`` is.
    """
    def sets(table: DataFrame) -> DataFrame:
        return map_texts(table, lambda t: [list(x.view(np.int64) for x in shingle_sets(t))], "items array<bigint>",
                         keep=[c for c in table.columns if c != "text"])

    moving = texts.withColumnRenamed("id", "b").join(bounded_broadcast(pairs.select("a", "b"), MOST_BROADCAST), "b")
    fixed = texts.withColumnRenamed("id", "a").join(
        bounded_broadcast(pairs.select("a").distinct(), MOST_BROADCAST), "a", "left_semi")
    both = sets(moving).withColumnRenamed("items", "of_b").join(sets(fixed).withColumnRenamed("items", "of_a"), "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    total = F.size("of_a") + F.size("of_b")
    counted = both.select("a", "b", shared.alias("shared"), total.alias("total"))
    return counted.where(F.col("shared") >= SIMILARITY * (F.col("total") - F.col("shared"))).select("a", "b")


def alike(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``pairs`` whose signatures do not rule out the similarity."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
                    for c in ("of_a", "of_b"))
            near = (a == b).mean(axis=1) >= SIMILARITY - MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(near))

    sketches = classes.select("id", "sketch")
    led = sketches.toDF("a", "of_a").join(bounded_broadcast(pairs, MOST_BROADCAST), "a")
    return (led.join(sketches.toDF("b", "of_b"), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(keep, "a bigint, b bigint"))


def _buckets(items: np.ndarray) -> np.ndarray:
    return (items & np.uint64(BUCKETS - 1)).astype(np.int64)


def rare_shingles(texts: DataFrame) -> DataFrame:
    """Of the rarest quarter of the shingles of each text those that others may have: ``id, items``.

    Of two sets with a similarity of 0.75 or more, each shares over 3/4 of its shingles with
    the other, so the first shingle in a common order that both have is in the first quarter
    of either.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for items in shingle_sets(batch["text"]):
                np.add.at(total, _buckets(items), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "times"])

    counted = (texts.select("text").mapInArrow(count, "bucket bigint, times bigint")
               .groupBy("bucket").agg(F.sum("times").alias("times")).where("times > 1")
               .select(F.col("bucket").cast("int"), F.least("times", F.lit(MOST_COUNTED)).cast("int").alias("times"))
               .toArrow())
    times = np.zeros(BUCKETS, dtype=np.int32)
    times[counted["bucket"].to_numpy()] = counted["times"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(times)

    def rarest(part: pa.Array) -> list:
        found = []
        for items in shingle_sets(part):
            held = shared.value[_buckets(items)]
            first = np.lexsort((items, held))[:len(items) // 4 + 1]
            found.append(items[first[held[first] > 1]].view(np.int64))
        return [found]

    return map_texts(texts, rarest, "items array<bigint>", keep=["id"])


def _rare_keys(turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A key for each rare shingle of a class: the shingle, then minimum hashes of the rare part.

    Which hashes follow differs between shingles, and between turns.
    """
    multipliers = np.random.default_rng(100 + turn).integers(1, 1 << 63, (RARE_HASHES, 1), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, root, items in zip(batch["id"].to_pylist(), batch["root"].to_pylist(), batch["items"]):
                items = items.values.to_numpy().view(np.uint64)
                if not len(items):
                    continue
                least = np.full(RARE_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
                for at in range(0, len(items), 4096):
                    np.minimum(least, (items[at:at + 4096] * multipliers).min(axis=1), out=least)
                least = (least >> np.uint64(32)).astype(">u4")
                orders = np.stack([np.roll(least, -k)[:RARE_DEPTH] for k in range(RARE_HASHES)])
                keys = np.concatenate([items.astype(">u8")[:, None].view(np.uint8),
                                       orders[(items % np.uint64(RARE_HASHES)).astype(np.int64)].view(np.uint8)], axis=1)
                width, data = keys.shape[1], pa.py_buffer(keys.tobytes())
                key = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(keys), [None, data])
                yield pa.RecordBatch.from_arrays(
                    [key.cast(pa.binary()), *(pa.array(np.full(len(keys), x)) for x in (i, root))],
                    names=["key", "id", "root"])
    return run


def placed(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``classes`` with their component, ``root``: their own ``id`` where they are not linked."""
    known = bounded_broadcast(roots.toDF("id", "linked"), MOST_BROADCAST)
    return classes.join(known, "id", "left").withColumn("root", F.coalesce("linked", "id")).drop("linked")


def rare_components(texts: DataFrame, classes: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """The components ``roots`` of the ``links`` after comparing the ``texts`` by their rare shingles.

    Every turn sorts in other orders and compares classes of different components only. The
    last turn is the first that links nothing.
    """
    rare = checkpointed(rare_shingles(texts), SETS_A_TASK)
    seen, turn = None, 0
    while True:
        keys = placed(rare, roots).mapInArrow(_rare_keys(turn), "key binary, id bigint, root bigint")
        apart = in_order(keys).mapInArrow(_neighbours(RARE_REGION), "a bigint, b bigint").where("a < b").distinct()
        if seen is not None:
            apart = apart.join(bounded_broadcast(seen, MOST_BROADCAST), ["a", "b"], "left_anti")
        pairs = checkpointed(alike(checkpointed(apart), classes))
        found = checkpointed(confirmed(pairs, texts))
        if found.isEmpty():
            return roots
        links = links.unionByName(found)
        roots = checkpointed(connected_components(links))
        seen, turn = pairs if seen is None else seen.unionByName(pairs), turn + 1


def partners(classes: DataFrame) -> DataFrame:
    """For each class with a neighbour in any order the one it met most often: ``id, partner``.

    A class in a cut region without neighbours is its own partner.
    """
    met = (forest(classes.withColumn("root", F.col("id"))).mapInArrow(_neighbours(REGION), "a bigint, b bigint")
           .groupBy("a", "b").agg(F.sum((F.col("a") < F.col("b")).cast("int")).alias("votes")))
    ends = met.unionByName(met.select(F.col("b").alias("a"), F.col("a").alias("b"), "votes"))
    best = ends.groupBy(F.col("a").alias("id")).agg(F.max(F.struct("votes", (-F.col("b")).alias("b"))).alias("m"))
    return best.select("id", (-F.col("m.b")).alias("partner"))


def class_components(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all classes that are linked with another one.

    First each class is confirmed with the partner it met most often, mostly the typical
    member of its region. The orders are then sorted again with the components found so far,
    so that only neighbours of different components make pairs: a group of many near copies
    makes few. Last come those that rare shingles find in dense regions of several components.
    """
    met = checkpointed(partners(classes))
    first = checkpointed(met.where("id != partner").select(
        F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct())
    links = checkpointed(confirmed(first, texts))
    near = classes.join(bounded_broadcast(met.select("id"), MOST_BROADCAST), "id", "left_semi")
    apart = (forest(placed(near, connected_components(links)), compare=True)
             .mapInArrow(_neighbours(REGION), "a bigint, b bigint").where("a < b").distinct()
             .join(bounded_broadcast(first, MOST_BROADCAST), ["a", "b"], "left_anti"))
    links = checkpointed(links.unionByName(confirmed(checkpointed(apart), texts)))
    roots = checkpointed(connected_components(links))
    partly = checkpointed(forest(placed(near, roots)).mapInArrow(_mixed(REGION), "id bigint").distinct())
    return rare_components(texts.join(bounded_broadcast(partly, MOST_BROADCAST), "id", "left_semi"), classes, links, roots)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest id reachable over links, and that document is kept.
    A text of fewer than five words is one shingle; texts without words are linked with
    nothing, each its own component. Ids must be unique and not NULL: rows that repeat an id
    count as copies of one document. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    described = map_texts(texts, _describe, "n int, sums bigint, xors bigint, signature binary, sketch binary",
                          keep=["id"])
    described = checkpointed(described, CLASSES_A_TASK)
    same = ["n", "sums", "xors"]
    grouped = described.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"))
    classes = checkpointed(described.join(grouped, [*same, "id"], "left_semi").select("id", "signature", "sketch"),
                           CLASSES_A_TASK)
    roots = class_components(classes, texts)
    named = grouped.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        *same, F.coalesce("root", "id").alias("component")).checkpoint()
    component = F.coalesce("component", "id")
    return described.select("id", *same).join(named, same, "left").select(
        F.col("id").alias("doc_id"), F.col("n").cast("bigint").alias("n_shingles"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, root))
