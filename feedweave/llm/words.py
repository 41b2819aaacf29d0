"""Words and word shingles of text columns as 64-bit hashes, a whole Arrow batch at a time.

A word is a run of bytes other than space and the controls 9 to 13, with A-Z lower-cased.
Everything works on the UTF-8 bytes that Arrow already holds, so no string object is made
per word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Bytes hashed at once; bounds the temporary arrays, not the texts.
_SLICE = 1 << 18


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes, A-Z lower-cased, and the n + 1 offsets where each text begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    if not len(flat) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
    data = np.frombuffer(flat.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    upper = (data >= 65) & (data <= 90)
    return data + upper.astype(np.uint8) * np.uint8(32), offsets - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Neighbouring texts of about ``_SLICE`` bytes together, each time with the first one's place."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _SLICE, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def by_slices(kind: str) -> Callable[[Callable[[pa.Array], pa.Array]], Callable[[Column | str], Column]]:
    """Make a column function of one on texts, given a few at a time, so that it never holds a whole batch's results."""

    def decorate(function: Callable[[pa.Array], pa.Array]) -> Callable[[Column | str], Column]:
        @F.arrow_udf(kind)
        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for _, some in slices(texts):
                    yield function(some)

        return apply

    return decorate


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets where each text's words begin."""
    data, offsets = utf8(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:-1][offsets[1:-1] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    out = np.empty(len(starts), np.uint64)
    powers = inverses = np.empty(0, np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _SLICE, "right")))
        n = int(ends[j - 1] - first)
        if n > len(powers):
            longest = max(n, min(len(data), _SLICE))
            powers, inverses = _powers(_BASE, longest), _powers(_BASE_INVERSE, longest)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data[first : first + n].astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[e] - sums[s]) * inverses[s])
        i = j
    return out, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, never across texts, and each text's offsets.

    In texts of one to ``size - 1`` words, the whole sequence is one shingle.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    if not len(words):
        return np.empty(0, np.uint64), out_offsets
    windows = max(len(words) - size + 1, 0)
    rolled = np.zeros(windows, np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + words[k : k + windows]
    at = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], n)
    out = mix(rolled[np.minimum(at, windows - 1)]) if windows else np.empty(len(at), np.uint64)
    mask = (1 << 64) - 1
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        whole = int(counts[i])
        for w in words[offsets[i] : offsets[i + 1]].tolist():
            whole = (whole * int(_BASE) + w) & mask
        out[out_offsets[i]] = mix(np.array([whole], np.uint64))[0]
    return out, out_offsets
