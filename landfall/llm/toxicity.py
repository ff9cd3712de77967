"""Toxicity scores from a lexicon of abusive terms, misspellings included.

The lexicon is learned from labelled documents: word stems that toxic documents hold and
clean ones do not. Its trie is intersected with the Levenshtein automaton of distance one;
the result is a table-driven automaton that reads the letters of all words of a batch at
once. A term in quotation marks is more likely to be reported than meant and counts less.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.hashing import LOWER, byte_set, text_bytes, word_spans
from landfall.llm.mapping import map_texts
from landfall.llm.text import documents

SAMPLE = 2000
CLEAN_SHARE = 4
LEAST_STEM, LONGEST_STEM = 4, 12
LEAST_FUZZY = 5
CONTEXT_BYTES = 80
# Weight of one find: as written, misspelled, and what remains of either inside quotation marks.
EXACT, FUZZY, QUOTED = 1.4, 0.9, 0.25
NO_FINDS = 0.02
FIELDS = "score double, terms array<struct<stem: string, edits: int, quoted: boolean>>"

NOT_A_WORD = byte_set([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
# Letters of the Latin-1 supplement, from U+00C0 on, without their accents.
BASE_LETTERS = "aaaaaaaceeeeiiiidnooooo*ouuuuypsaaaaaaaceeeeiiiidnooooo/ouuuuypy"


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts with Latin letters freed of accents, and each text's start."""
    data, bounds = text_bytes(texts)
    lead = data == 0xC3
    after = np.zeros(len(data), dtype=bool)
    after[1:] = lead[:-1]
    plain = np.frombuffer(BASE_LETTERS.encode(), dtype=np.uint8)
    out = np.where(after, plain[data & 0x3F], LOWER[data])
    return out[~lead], np.concatenate([[0], np.cumsum(~lead)])[bounds]


def words_of(text: str) -> set[bytes]:
    """The distinct folded words of one text."""
    data, bounds = folded(pa.array([text]))
    starts, ends, _ = word_spans(data, bounds, NOT_A_WORD)
    raw = data.tobytes()
    return {raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())}


@dataclass
class Lexicon:
    """Stems of abusive terms, and which of them are also sought misspelled."""

    stems: list[bytes]
    fuzzy: set[bytes] = field(default_factory=set)


class Automaton:
    """Trie of the stems x Levenshtein automaton of distance one, made deterministic.

    A word is found when it starts with a stem, or with a fuzzy stem in which one letter other
    than the first and the last is wrong, missing or added.
    """

    def __init__(self, lexicon: Lexicon):
        self.stems = lexicon.stems
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        fuzzy_below = [False]
        for i, stem in enumerate(self.stems):
            node = 0
            path = [0]
            for c in stem:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    fuzzy_below.append(False)
                node = children[node][c]
                path.append(node)
            ends[node] = i
            if stem in lexicon.fuzzy:
                for n in path:
                    fuzzy_below[n] = True
        letters = sorted({c for s in self.stems for c in s})
        self.symbol = np.full(256, len(letters), dtype=np.int64)
        self.symbol[letters] = np.arange(len(letters))

        def inner(node: int) -> list[int]:
            return [x for x in children[node].values() if fuzzy_below[x] and x not in ends]

        def closed(nodes: dict[int, int]) -> frozenset:
            for node, edits in list(nodes.items()):
                if edits == 0 and node:
                    for child in inner(node):
                        nodes.setdefault(child, 1)
            return frozenset(nodes.items())

        def step(state: frozenset, c: int | None) -> frozenset:
            after: dict[int, int] = {}
            for node, edits in state:
                if c in children[node]:
                    n = children[node][c]
                    after[n] = min(edits, after.get(n, 1))
                if edits == 0 and node and fuzzy_below[node]:
                    for n in [node, *inner(node)]:
                        after.setdefault(n, 1)
            return closed(after)

        states = {closed({0: 0}): 0, frozenset(): 1}
        todo = list(states)
        rows: list[list[int]] = []
        self.exact, self.near = [], []
        for state in todo:
            best = {e: min((ends[n] for n, x in state if x == e and n in ends
                            and (e == 0 or self.stems[ends[n]] in lexicon.fuzzy)), default=-1) for e in (0, 1)}
            self.exact.append(best[0])
            self.near.append(best[1])
            row = []
            for c in [*letters, None]:
                after = step(state, c)
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            rows.append(row)
        self.next = np.array(rows, dtype=np.int32)
        self.exact, self.near = np.array(self.exact), np.array(self.near)

    def read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that hold a stem: their index, the stem, and 0 or 1 edits."""
        live = np.arange(len(starts))
        state = np.zeros(len(starts), dtype=np.int32)
        stem = np.full(len(starts), -1)
        edits = np.zeros(len(starts), dtype=np.int64)
        depth = 0
        while len(live):
            state = self.next[state, self.symbol[data[starts[live] + depth]]]
            depth += 1
            exact, near = self.exact[state], self.near[state]
            first = (near >= 0) & (stem[live] < 0)
            stem[live[first]], edits[live[first]] = near[first], 1
            stem[live[exact >= 0]], edits[live[exact >= 0]] = exact[exact >= 0], 0
            on = (exact < 0) & (state != 1) & (starts[live] + depth < ends[live])
            live, state = live[on], state[on]
        at = np.flatnonzero(stem >= 0)
        return at, stem[at], edits[at]


def quoted(data: np.ndarray, start: int, end: int, low: int, high: int) -> bool:
    """Whether quotation marks open before and close after a word, within its context window."""
    before = data[max(low, start - CONTEXT_BYTES):start].tobytes()
    after = data[end:min(high, end + CONTEXT_BYTES)].tobytes()
    if before.count(b'"') % 2 and b'"' in after:
        return True
    return any(before.rfind(a) > before.rfind(b) and 0 <= after.find(b)
               for a, b in (("“".encode(), "”".encode()), ("„".encode(), "“".encode()), (b"\xc2\xab", b"\xc2\xbb")))


def _scorer(lexicon: Lexicon) -> Callable[[pa.Array], list]:
    automaton = Automaton(lexicon)

    def score(texts: pa.Array) -> list:
        data, bounds = folded(texts)
        starts, ends, first = word_spans(data, bounds, NOT_A_WORD)
        at, stems, edits = automaton.read(data, starts, ends)
        weight = np.zeros(len(texts))
        terms: list[list[dict]] = [[] for _ in range(len(texts))]
        text = np.searchsorted(first, at, side="right") - 1
        for w, i, s, e in zip(at.tolist(), text.tolist(), stems.tolist(), edits.tolist()):
            inside = quoted(data, starts[w], ends[w], bounds[i], bounds[i + 1])
            weight[i] += (FUZZY if e else EXACT) * (QUOTED if inside else 1.0)
            terms[i].append({"stem": automaton.stems[s].decode("utf-8", "replace"), "edits": e, "quoted": inside})
        return [1 - (1 - NO_FINDS) * np.exp(-weight), terms]

    return score


def without_copies(texts: list[tuple[bytes, ...]]) -> list[tuple[bytes, ...]]:
    """One of each group of near copies: texts that share three minimum hashes of their words."""
    seen: set[tuple] = set()
    out = []
    for words in texts:
        keys = {(r, *(min((zlib.crc32(w, 3 * r + k) for w in words), default=0) for k in range(3))) for r in range(3)}
        if not keys & seen:
            out.append(words)
        seen |= keys
    return out


def learn_lexicon(toxic: Iterable[str], clean: Iterable[str]) -> Lexicon:
    """Stems that toxic texts hold and clean ones do not.

    A stem is taken when so many of its holders are toxic that chance would bring this about
    for less than one in a hundred lexicons, and in its longest form that keeps 95% of the
    holders. Copies among the toxic texts count once, as their words say nothing new. A stem
    is also sought misspelled if no clean text then holds it.
    """
    shared: dict[bytes, bytes] = {}
    bad, good = ([tuple(shared.setdefault(w, w) for w in words_of(t)) for t in sorted(set(x))] for x in (toxic, clean))
    bad = without_copies(bad)
    share = len(bad) / max(1, len(bad) + len(good))
    rarity = math.log(100 * (1 + len(set().union(*bad))))
    least = rarity / -math.log(share) if 0 < share < 1 else math.inf
    holders: dict[bytes, int] = {}
    frequent: set[bytes] = set()
    for n in range(LEAST_STEM, LONGEST_STEM + 1):
        in_bad, in_good = (
            Counter(p for words in x for p in {w[:n] for w in words
                                               if len(w) >= n and (n == LEAST_STEM or w[:n - 1] in frequent)})
            for x in (bad, good))
        frequent = {p for p, b in in_bad.items() if b >= least}
        holders |= {p: in_bad[p] for p in frequent if in_bad[p] >= least + 3 * in_good[p]
                    and in_good[p] * len(bad) <= 0.02 * in_bad[p] * len(good)}
    chosen: list[bytes] = []
    for stem in sorted(holders):
        if stem[:-1] in holders:
            continue
        most = holders[stem]
        while longer := [p for p in holders if p[:-1] == stem and holders[p] >= 0.95 * most]:
            stem = longer[0]
        chosen.append(stem)
    fuzzy = {s for s in chosen if len(s) >= LEAST_FUZZY}
    if fuzzy:
        automaton = Automaton(Lexicon(chosen, fuzzy))
        for words in good:
            raw = b" ".join(words)
            data = np.frombuffer(raw, dtype=np.uint8)
            starts, ends, _ = word_spans(data, np.array([0, len(data)]), NOT_A_WORD)
            _, found, edits = automaton.read(data, starts, ends)
            fuzzy -= {chosen[s] for s in found[edits == 1].tolist()}
    return Lexicon(chosen, fuzzy)


def lexicon_from_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learn a lexicon from at most ``sample`` toxic and four times as many clean labelled documents.

    The sample is taken by a hash of the id, so that it is the same on every run.
    """
    texts = {}
    for value, most in ((1, sample), (0, CLEAN_SHARE * sample)):
        ids = (labels.where(F.col(label_col) == value).select(id_col)
               .orderBy(F.xxhash64(id_col), id_col).limit(most))
        texts[value] = [r[0] for r in docs.select(id_col, text_col).join(F.broadcast(ids), id_col, "left_semi")
                        .where(F.col(text_col).isNotNull()).select(text_col).toLocalIterator()]
    return learn_lexicon(texts[1], texts[0])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Each document with ``score`` (0 to 1; 0.5 and more is toxic) and the ``terms`` behind it.

    One term outside quotation marks makes a text toxic; quoted terms add up slowly. NULL
    and empty texts, and all texts under an empty lexicon, have the lowest score. Repeated
    rows are scored alike; columns named like the results are replaced.
    """
    return map_texts(docs, _scorer(lexicon), FIELDS, text_col, keep)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: one in five, by the checksum of its id."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % 5 == 0


def corpus_lexicon(spark: SparkSession, root: str) -> Lexicon:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return lexicon_from_labels(documents(spark, root), labels)


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document and whether it was held out from learning."""
    scored = score_toxicity(documents(spark, root), corpus_lexicon(spark, root), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")
