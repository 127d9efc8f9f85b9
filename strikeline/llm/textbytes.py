"""Vectorised hashing of the words in a batch of texts.

Texts are handled as one flat array of UTF-8 bytes with document offsets, as
Arrow stores them. Words are runs of bytes other than ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return), which
never splits a multi-byte character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the polynomial hashes, which work modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time; arrays of this length stay in the processor's cache.
CHUNK = 1 << 18
SHINGLE_WORDS = 5
#: Arrays that a worker computes once: powers by (base, size), byte values by fold_case.
KNOWN: dict = {}


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets at which texts begin; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def spread(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with `fold_case`, A-Z share those of a-z."""
    if fold_case not in KNOWN:
        values = np.random.default_rng(20260301).integers(0, 2**64, 256, dtype=np.uint64)
        if fold_case:
            values[65:91] = values[97:123]
        KNOWN[fold_case] = values
    return KNOWN[fold_case]


def powers(base: int, size: int) -> np.ndarray:
    if (base, size) not in KNOWN:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        KNOWN[base, size] = np.multiply.accumulate(out)
    return KNOWN[base, size]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each word; a word never crosses a text's end."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~is_space(data)
    step = np.diff(inside)
    begins, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    inner = np.unique(offsets[1:-1])
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]  # words of neighbouring texts that touch
    if len(cut):
        begins, ends = np.sort(np.concatenate([begins, cut])), np.sort(np.concatenate([ends, cut]))
    return begins, ends


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = np.empty(len(begins), dtype=np.uint64)
    values, inverse = byte_values(fold_case), pow(BASE, -1, 2**64)
    first = 0
    while first < len(begins):
        start = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, start + CHUNK, side="right")))
        size = 1 << max(CHUNK.bit_length() - 1, int(ends[last - 1] - start).bit_length())
        piece = values[data[start : ends[last - 1]]]
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * powers(BASE, size)[: len(piece)], out=total[1:])
        b, e = begins[first:last] - start, ends[first:last] - start
        out[first:last] = (total[e] - total[b]) * powers(inverse, size)[b]
        first = last
    return spread(out)


def shingles(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's runs begin.

    `firsts` holds where each text's words begin, and the end of the last. A
    text with one to four words has one shingle, its whole sequence.
    """
    n = len(words)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    run = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        run += padded[k : k + n] * np.uint64(pow(BASE, k + 1, 2**64))
    counts = np.diff(firsts)
    runs = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words[firsts[i] : firsts[i + 1]]
        run[firsts[i]] = (own * powers(BASE, 8)[1 : len(own) + 1]).sum(dtype=np.uint64) + np.uint64(len(own))
    ends = np.concatenate([[0], np.cumsum(runs)])
    pick = np.arange(ends[-1]) + np.repeat(firsts[:-1] - ends[:-1], runs)
    return spread(run[pick]), ends
