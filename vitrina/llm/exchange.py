"""Shuffle of packed records: one Spark row carries many fixed-size records of one partition.

Grouping hundreds of millions of hashes as single rows costs far more than moving their bytes.
Tasks therefore pack numpy records by target partition, Spark moves the packs, and the
receiving task sorts whole arrays. Spark still partitions, retries and spills the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACK_BYTES = 12 << 20
PACKED = "part int, data binary"
_SCHEMA = pa.schema([("part", pa.int32()), ("data", pa.binary())])


class Packer:
    """Collects records and hands them out as ``(part, data)`` rows."""

    def __init__(self, parts: int, most: int = PACK_BYTES):
        """``most``: bytes that are held before they are handed out."""
        self.parts, self.most, self.held, self.size = parts, most, [], 0

    def add(self, records: np.ndarray, key: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``key``: scrambled 64-bit values; records of one key meet in one task."""
        if len(records):
            self.held.append((records, ((key >> np.uint64(33)) % np.uint64(self.parts)).astype(np.int32)))
            self.size += records.nbytes
        if self.size >= self.most:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            records = np.concatenate([r for r, _ in self.held])
            part = np.concatenate([p for _, p in self.held])
            self.held, self.size = [], 0
            order = np.argsort(part, kind="stable")
            records, part = records[order], part[order]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]]),
                 pa.array([records[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())],
                schema=_SCHEMA)


def received(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """All records that were sent to this task."""
    packs = [np.frombuffer(x.as_buffer(), dtype) for b in batches for x in b.column("data")]
    return np.concatenate(packs) if packs else np.zeros(0, dtype)


def exchange(df: DataFrame, send: Callable, take: Callable, schema: str, parts: int) -> DataFrame:
    """Run ``send`` on every partition, deal its packs out and run ``take`` on what arrives."""
    return (df.mapInArrow(send, PACKED).repartitionById(parts, "part").mapInArrow(take, schema))


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def same_as_before(*columns: np.ndarray) -> np.ndarray:
    """For sorted columns: whether a row equals the one above it."""
    out = np.ones(len(columns[0]), bool)
    for c in columns:
        out[1:] &= c[1:] == c[:-1]
    out[:1] = False
    return out
