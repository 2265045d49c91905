"""Count-min sketches that partitions fill on their own and Spark adds up.

A sketch has a fixed number of counters, whatever the size of the corpus, so the merged one
may be broadcast. It never underestimates a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16
SKETCH = "block int, counts binary"


class Sketch:
    """``2 ** bits`` saturating counters in each of ``depth`` rows."""

    def __init__(self, bits: int = 20, depth: int = 1, dtype: type = np.uint32):
        self.bits, self.dtype = bits, np.dtype(dtype)
        self.counts = np.zeros((depth, 1 << bits), self.dtype)

    @classmethod
    def of(cls, counts: np.ndarray) -> Sketch:
        """A sketch around merged counters, as they come out of a broadcast."""
        out = cls.__new__(cls)
        out.bits, out.dtype, out.counts = counts.shape[1].bit_length() - 1, counts.dtype, counts
        return out

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return ((hashes >> np.uint64(row * 17)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def add(self, hashes: np.ndarray) -> None:
        """Count every hash once for each time it is given."""
        most = np.iinfo(self.dtype).max
        for row, counts in enumerate(self.counts):
            cells, n = np.unique(self._cells(hashes, row), return_counts=True)
            counts[cells] = np.minimum(counts[cells].astype(np.int64) + n, most)

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        """At least as often as each hash was counted."""
        return np.minimum.reduce([c[self._cells(hashes, row)] for row, c in enumerate(self.counts)])

    def blocks(self) -> Iterator[tuple[int, bytes]]:
        flat = self.counts.reshape(-1)
        for i in range(0, len(flat), BLOCK):
            if flat[i:i + BLOCK].any():
                yield i // BLOCK, flat[i:i + BLOCK].tobytes()


def merged(rows: DataFrame, bits: int = 20, depth: int = 1, dtype: type = np.uint32) -> Sketch:
    """Add up partition sketches, given as ``(block, counts)`` rows.

    Each block is summed in its own task; only the merged counters, whose number is fixed, reach
    the caller. They travel compressed, as most are zero or small.
    """
    kind = np.dtype(dtype)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(counts.as_buffer(), kind)
                if block in sums:
                    sums[block] = np.minimum(sums[block].astype(np.int64) + part, np.iinfo(kind).max).astype(kind)
                else:
                    sums[block] = part
        for block, total in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "counts": pa.array([pa.compress(total.tobytes(), codec="zstd", asbytes=True)], pa.binary())})

    out = Sketch(bits, depth, dtype)
    flat = out.counts.reshape(-1)
    parts = max(1, min(len(flat) // BLOCK, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    for row in rows.select("block", "counts").repartition(parts, "block").mapInArrow(add_up, SKETCH).collect():
        block = flat[row.block * BLOCK:row.block * BLOCK + BLOCK]
        block[:] = np.frombuffer(pa.decompress(row.counts, block.nbytes, codec="zstd"), kind)
    return out
