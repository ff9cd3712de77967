"""License notices in free text, by an exact set-similarity join with notice templates.

A block is a run of consecutive words, a quarter longer than the template. It matches when
it holds at least ``containment`` of the template's distinct words. Template words are
ordered by how rare they are in the whole corpus; a matching block must hold one of the
first few of them (prefix filter), so only blocks around those words are compared. A block
ends with its text, and must have room for the words it needs (length and position filters).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.hashing import NOT_ALPHANUMERIC, word_hashes
from landfall.llm.mapping import map_texts
from landfall.llm.text import documents

# Names that declare a license by themselves: label and phrase.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Opening sentences of common license notices: label and text.
NOTICES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); "
               "you may not use this file except in compliance with the License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]
CONTAINMENT = 0.8
FIELDS = "n_words bigint, blocks array<struct<label: string, start: bigint, words: int, containment: double, exact: boolean>>"


def _hashed(text: str) -> np.ndarray:
    return word_hashes(pa.array([text]), NOT_ALPHANUMERIC)[0]


def word_counts(docs: DataFrame, words: np.ndarray, text_col: str = "text") -> dict[int, int]:
    """How often each of a few hashed ``words`` (sorted) stands in all texts."""
    def count(texts: pa.Array) -> list:
        found = word_hashes(texts, NOT_ALPHANUMERIC)[0]
        at = np.minimum(np.searchsorted(words, found), len(words) - 1)
        n = np.bincount(at[words[at] == found], minlength=len(words))
        return [[n.tolist()] + [None] * (len(texts) - 1)]

    rows = (map_texts(docs, count, "counts array<bigint>", text_col, keep=[])
            .where("counts IS NOT NULL").select(F.posexplode("counts").alias("word", "n"))
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {int(words[r["word"]]): r["n"] for r in rows}


class _Template:
    """One template against the coded words of a batch of texts."""

    def __init__(self, label: str, text: str, containment: float, codes: dict[int, int], rank: dict[int, int]):
        words = _hashed(text).tolist()
        self.label, self.exact = label, containment == 1.0
        self.order = np.array([codes[w] for w in words])
        self.distinct = np.unique(self.order)
        self.needed = int(np.ceil(containment * len(self.distinct) - 1e-9))
        rarest = sorted(set(words), key=lambda w: rank[w])[:len(self.distinct) - self.needed + 1]
        self.prefix = np.zeros(len(codes) + 1, dtype=bool)
        self.prefix[[codes[w] for w in rarest]] = True
        self.length = len(words) if self.exact else len(words) * 5 // 4

    def phrases(self, coded: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where the words of the template stand one after the other, and their texts."""
        at = np.flatnonzero(self.prefix[coded]) - int(np.flatnonzero(self.prefix[self.order])[0])
        text = np.searchsorted(first, at, side="right") - 1
        fits = (at >= 0) & (at + len(self.order) <= first[np.minimum(text + 1, len(first) - 1)])
        at, text = at[fits], text[fits]
        same = np.all(coded[at[:, None] + np.arange(len(self.order))] == self.order, axis=1)
        return at[same], text[same]

    def windows(self, coded: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best window over each rare word with enough of the template: place, text, containment."""
        hits = np.flatnonzero(self.prefix[coded])
        found = [(hits[:0], hits[:0], np.zeros(0))]
        n = self.length
        for hit in np.array_split(hits, len(hits) // 4096 + 1):
            text = np.searchsorted(first, hit, side="right") - 1
            at = hit[:, None] + np.arange(1 - n, n)
            inside = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
            around = np.where(inside, coded[np.clip(at, 0, len(coded) - 1)], 0)
            held = np.zeros((len(hit), n), dtype=np.int16)
            for word in self.distinct:
                seen = np.zeros((len(hit), 2 * n), dtype=np.int16)
                np.cumsum(around == word, axis=1, out=seen[:, 1:])
                held += seen[:, n:] > seen[:, :n]
            best = held.argmax(axis=1)
            most = held[np.arange(len(hit)), best]
            good = most >= self.needed
            start = np.maximum(hit + 1 - n + best, first[text])
            found.append((start[good], text[good], most[good] / len(self.distinct)))
        return tuple(np.concatenate(x) for x in zip(*found))


def _matcher(phrases: list, notices: list, containment: float, counts: dict[int, int]) -> Callable:
    words = np.sort(np.array(list(counts), dtype=np.uint64))
    codes = {int(w): i + 1 for i, w in enumerate(words)}
    rank = {w: (n, w) for w, n in counts.items()}
    templates = ([_Template(*p, 1.0, codes, rank) for p in phrases]
                 + [_Template(*p, containment, codes, rank) for p in notices])

    def match(texts: pa.Array) -> list:
        found, first = word_hashes(texts, NOT_ALPHANUMERIC)
        at = np.minimum(np.searchsorted(words, found), len(words) - 1)
        coded = np.where(words[at] == found, at + 1, 0)
        blocks: list[dict] = [{} for _ in range(len(texts))]
        for t in templates if len(coded) else []:
            if t.exact:
                places = [(a, i, 1.0) for a, i in zip(*(x.tolist() for x in t.phrases(coded, first)))]
            else:
                places = zip(*(x.tolist() for x in t.windows(coded, first)))
            for start, text, part in places:
                key = (start - int(first[text]), t.label, t.exact)
                blocks[text][key] = {"label": t.label, "start": key[0], "words": t.length,
                                     "containment": part, "exact": t.exact}
        return [np.diff(first).tolist(), [[b[k] for k in sorted(b)] for b in blocks]]

    return match


def find_licenses(docs: DataFrame, phrases: list = PHRASES, notices: list = NOTICES,
                  containment: float = CONTAINMENT, text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Each document with ``n_words`` and ``blocks``: the license phrases and notices it holds.

    ``blocks`` has a label, the first word's index, the length in words, the share of the
    template found, and whether the words stand exactly in order; of overlapping windows
    over one rare word the best is given. NULL and empty texts have no words and no blocks.
    Repeated rows are scanned each on its own. ``keep`` names the input columns to return;
    columns named like the results are replaced.
    """
    words = np.unique(np.concatenate([_hashed(t) for _, t in [*phrases, *notices]]))
    counts = dict.fromkeys(words.tolist(), 0) | word_counts(docs, words, text_col)
    return map_texts(docs, _matcher(phrases, notices, containment, counts), FIELDS, text_col, keep)


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, from phrases alone and with notices."""
    exact = F.filter("blocks", lambda b: b["exact"])

    def labels(blocks):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")

    starts = F.transform(exact, lambda b: b["start"])
    return find_licenses(documents(spark, root), keep=["doc_id"]).select(
        "doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0)).alias("score"))
