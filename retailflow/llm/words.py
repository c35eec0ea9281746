"""Vectorised word scanning of text columns inside Arrow batches.

Texts are looked at as one flat array of UTF-8 bytes.  Words are maximal runs of bytes
outside white space (space and the control characters 9 to 13); a word never spans two
texts.  Spans of bytes are hashed together with prefix sums, so no Python code runs per
word, and temporary arrays cover a quarter of a megabyte of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a batch of texts: byte spans, and the first word of each text (one more at the end)."""

    data: np.ndarray
    texts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """Number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins, with the end as last entry; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def bounded(batches: Iterable[pa.RecordBatch], text: str, limit: int = 1 << 20,
            rows: int = 5000) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` and ``limit`` bytes of text at a time; a longer text comes alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(lengths), 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + limit, "right"))))
            yield batch.slice(at, to - at)
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int, cache: dict = {}) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; the first quarter million are kept."""
    if base not in cache:
        cache[base] = np.cumprod(np.r_[1, np.full(PIECE, base, np.uint64)].astype(np.uint64))
    kept = cache[base]
    return kept[:n] if n <= len(kept) else np.cumprod(np.r_[1, np.full(n - 1, base, np.uint64)].astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ordered, disjoint spans of ``data``; equal bytes give equal hashes."""
    out = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + PIECE, "right")))
        low, high = start[at], end[to - 1]
        part = data[low:high].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(part * powers(BASE, high - low), out=sums[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * powers(INVERSE, high - low + 1)[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def scan_words(column: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Find the words of each text; ``lower`` turns A-Z into a-z in the returned bytes.

    between: for each byte value, whether it separates words.
    """
    data, texts = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    if len(data):
        edges = texts[:-1][np.diff(texts) > 0]
        before, after = inside[:-1].copy(), inside[1:].copy()
        before[edges[edges > 0] - 1] = False
        after[edges[edges > 0] - 1] = False
        opens[1:] &= ~before
        closes[:-1] &= ~after
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, texts, start, end, np.searchsorted(start, texts))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and the number of the word each begins with.

    A text with fewer words, but at least one, counts as a single run of all its words.
    """
    n = len(hashes)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)
    run = np.zeros(n, np.uint64)
    for k in range(size):
        shifted = np.zeros(n, np.uint64)
        shifted[:max(n - k, 0)] = hashes[k:]
        run += np.where(left > k, shifted, np.uint64(0)) * powers(INVERSE, size)[k]
    whole = np.repeat(counts < size, counts)
    begins = np.zeros(n, bool)
    begins[first[:-1][counts > 0]] = True
    at = np.flatnonzero((left >= size) | (whole & begins))
    return mix(run[at]), at
