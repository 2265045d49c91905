"""Words, shingles and lines of a whole Arrow text column at once, as 64-bit hashes.

A word is a run of bytes other than ASCII white space. Working on the column's byte buffer
instead of one Python string per word keeps a task's cost near that of reading the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_SALTS = np.random.default_rng(20240521).integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any part of them can serve as a bucket or an order."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, kept for the longest text so far."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= size:
            size = (size + (size >> 3)) | 0xFFFF
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)
                                  for base in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up, self.down


_POWERS = _Powers()


def _span_sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[begin:end]`` for many spans."""
    up, down = _POWERS.upto(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def hash_runs(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the run of hashes ``values[begin:end]``, for many runs at once; equal runs have equal hashes."""
    return _span_sums(values, begin, end)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


class Text:
    """The words of one text column. ``first[i]:first[i + 1]`` are the words of row ``i``."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "")
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        _, offsets, data = column.buffers()
        cuts = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        self.data = np.frombuffer(data, np.uint8)[cuts[0]:cuts[-1]] if cuts[-1] > cuts[0] else np.zeros(0, np.uint8)
        self.offsets = cuts - cuts[0]
        self._values = _LOWER_VALUES if lower else _BYTE_VALUES
        inside = ~SPACES[self.data]
        edges = self.offsets[self.offsets < len(self.data)]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        before[edges] = False
        self.begin = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        after[edges[edges > 0] - 1] = False
        if len(after):
            after[-1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.begin, self.offsets)
        self.n_words = np.diff(self.first)

    def hash_spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span; equal spans have equal hashes."""
        return _span_sums(self._values[self.data], begin, end)

    def words(self) -> np.ndarray:
        return self.hash_spans(self.begin, self.end)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, first byte and end of every ``\\n``-separated line (a row has one at least)."""
        breaks = np.flatnonzero(self.data == 10)
        begin = np.concatenate([self.offsets[:-1], breaks + 1])
        rows = np.concatenate([np.arange(len(self.offsets) - 1),
                               np.searchsorted(self.offsets, breaks, side="right") - 1])
        order = np.lexsort((begin, rows))
        begin, rows = begin[order], rows[order]
        end = np.append(begin[1:] - 1, len(self.data))
        last = np.append(rows[1:] != rows[:-1], True)
        end[last] = self.offsets[rows[last] + 1]
        return rows, begin, end


def shingles(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words within a group, and each group's cuts in them.

    ``first`` has the cuts of the groups in ``words``. A group of fewer than ``k`` words gives
    one hash of all its words; a group without words gives none.
    """
    counts = np.diff(first)
    total = len(words)
    runs = np.zeros(total, np.uint64)
    for j in range(min(k, total)):
        runs[:total - j] += words[j:] * _SALTS[j]
    short = np.flatnonzero((counts > 0) & (counts < k))
    for i in short:
        part = words[first[i]:first[i + 1]]
        runs[first[i]] = (part * _SALTS[:len(part)]).sum(dtype=np.uint64) + np.uint64(len(part))
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(cuts[-1]) + np.repeat(first[:-1] - cuts[:-1], sizes)
    return mix(runs[at]), cuts


def windows(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; the last ``k - 1`` positions are left out."""
    if len(words) < k:
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[k:] - sums[:-k]) * down[:len(words) - k + 1] + np.uint64(k))
