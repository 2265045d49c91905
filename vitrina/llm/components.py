"""Connected components of a graph that no single task has to hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES = "a long, b long"


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member reachable from each of ``n`` nodes over the edges ``a[i] - b[i]``."""
    labels = np.arange(n)
    while len(a):
        least = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, labels[a], least)
        np.minimum.at(labels, labels[b], least)
        while not np.array_equal(labels, up := labels[labels]):
            labels = up
        if np.array_equal(labels, before):
            break
        rest = labels[a] != labels[b]
        a, b = a[rest], b[rest]
    return labels


def forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Edges ``(node, smallest node of its component)``: as many as nodes at most."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    labels = local_labels(len(nodes), codes[:len(a)], codes[len(a):])
    child = labels != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[child], pa.int64()), pa.array(nodes[labels[child]], pa.int64())],
                                      names=["a", "b"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if parts:
        yield forest(np.concatenate([a for a, _ in parts]), np.concatenate([b for _, b in parts]))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a long, b long)``.

    ``component`` is the smallest node reachable. Each round links the larger neighbours of a
    node, then its smaller ones, to the smallest of them, until every component is a star around
    its smallest node. Rounds are written to the checkpoint folder, so lost executors cost one
    round at most. A hub's edges are joined, never gathered.
    """
    # Forests of several partitions repeat much of each other; joined, they are one forest.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("a", "b").repartition(max(1, parts // 8)).mapInArrow(_contract, EDGES).checkpoint()
    mark = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
