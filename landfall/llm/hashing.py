"""Vectorised hashing of words and shingles over Arrow string arrays.

A word is a maximal run of bytes other than separators: white space unless told otherwise.
A-Z count as a-z. Whole texts are hashed, in slices of about a megabyte, so memory stays close to the
size of the Arrow batch whatever the length of a single text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
CHAIN = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(values) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``values``."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


WHITE_SPACE = byte_set(b" \t\n\v\f\r")
NOT_ALPHANUMERIC = byte_set([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_byte_values = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            tables = np.ones((2, size), dtype=np.uint64)
            tables[:, 1:] = np.array([[BASE], [BASE_INVERSE]], dtype=np.uint64)
            self.up, self.down = np.cumprod(tables, axis=1, dtype=np.uint64)
        return self.up, self.down


_powers = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray,
               separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word, and the index of each text's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word (one more at the end)."""
    data, bounds = text_bytes(texts)
    starts, ends, first = word_spans(data, bounds, separators)
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + SLICE_BYTES, side="right")))
        up, down = _powers.get(int(ends[j - 1] - at) + 1)
        part = _byte_values[data[at:ends[j - 1]]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out), first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of fewer words, the whole sequence as one."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    n = len(words) - size + 1
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = out * CHAIN + words[k:k + n]
    return mix(out)
