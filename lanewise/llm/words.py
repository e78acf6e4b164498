"""Words of many texts at once: numpy over the byte buffers of Arrow string columns.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Nothing here loops over
words in Python, and a batch is handled in slices of about ``SLICE_BYTES`` so that the temporary
arrays stay small whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[_LOWER]
_BASE = np.uint64(0xD6E8FEB86659FD93)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``most`` bytes of text; a longer text is a piece of its own."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(size) // most
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words in text order. ``first[d]:first[d + 1]`` are those of text ``d``."""

    start: np.ndarray  # byte where the word begins, counted over all texts
    end: np.ndarray  # byte after its last
    doc: np.ndarray  # number of its text
    hash: np.ndarray  # 64 bits of its lower-cased bytes
    first: np.ndarray
    offsets: np.ndarray  # of the texts


def words_of(column: pa.Array) -> Words:
    data, offsets = utf8(column)
    n = len(offsets) - 1
    inside = ~_SPACE[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), np.zeros(n + 1, np.int64), offsets)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    length = end - start
    at = np.zeros(len(start), np.int64)
    np.cumsum(length[:-1], out=at[1:])
    place = np.arange(at[-1] + length[-1]) - np.repeat(at, length)
    hashed = np.add.reduceat(_BYTE[data[inside]] * powers(_BASE, int(length.max()))[place], at)
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(n), np.diff(first)), mix(hashed), first, offsets)


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct runs of ``size`` words.

    A text with fewer words has its whole sequence as the one run; a text without words has none.
    """
    step = powers(_BASE, size + 1)
    runs = words.hash * step[0]
    for k in range(1, size):
        runs[:-k] += words.hash[k:] * step[k]
    runs = mix(runs)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(mix((words.hash[a:b] * step[:b - a]).sum(keepdims=True)) if b > a else runs[:0])
    return out
