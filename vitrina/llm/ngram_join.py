"""Near-duplicate documents: exact Jaccard join of word shingles over an R-tree of count vectors.

The shingles of a document are hashed into groups; the counts per group are its point. Two sets
overlap at most by the sum of the smaller coordinates of their points, so a node of an R-tree whose
largest coordinates cannot reach the overlap that the similarity asks for is skipped whole. Pairs
that survive the bound are verified on the full sets.

To spread the search over a cluster, documents first meet by shingle: similar sets must share one of
the first ``n - ceil(0.8 n) + 1`` shingles in any common order. Shingles of many documents come last
in that order, so common passages bring few documents together. Within a shingle's documents the
points are searched, which leaves small clusters; these are verified as wholes, large ones block by
block. Pairs are never listed: each task returns a spanning forest of what it has linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.components import EDGES, connected_components, forest, local_labels
from vitrina.llm.exchange import Packer, exchange, partitions, received, same_as_before
from vitrina.llm.sketch import Sketch, merged
from vitrina.llm.words import Text, mix, shingles, text_slices

GROUPS = 256
LEAF = 32
BLOCK_SHINGLES = 4_000_000
_KEY = np.dtype([("key", "u8"), ("sid", "i8")])


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Smallest intersection with which sets of ``a`` and ``b`` members link."""
    return -((a + b) * percent // -(100 + percent))


def count_vector(members: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """Members per group, up to 254; what lies beyond is added up in a last coordinate."""
    counts = np.bincount((members >> np.uint64(40)).astype(np.int64) % groups, minlength=groups)
    clipped = np.minimum(counts, 254)
    return np.append(clipped, counts.sum() - clipped.sum())


def _packed(point: np.ndarray) -> bytes:
    """A byte for each count, four for the last coordinate."""
    return point[:-1].astype(np.uint8).tobytes() + point[-1:].astype("<u4").tobytes()


def _unpacked(points: list[bytes]) -> np.ndarray:
    found = np.frombuffer(b"".join(points), np.dtype([("counts", "u1", GROUPS), ("rest", "<u4")]))
    return np.column_stack([found["counts"], found["rest"]])


class CountTree:
    """R-tree over count vectors, packed bottom-up in order of set size.

    ``search`` yields the positions whose bound on the overlap reaches what the similarity asks.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.order = np.lexsort((*points[:, :2].T, sizes))
        self.points, self.sizes, self.percent = points[self.order], sizes[self.order], percent
        self.levels = []
        top, low = self.points, self.sizes
        while len(top) > LEAF:
            cuts = np.arange(0, len(top), LEAF)
            top, low = np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts)
            self.levels.append((top, low))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        at = np.arange(len(self.levels[-1][0]) if self.levels else len(self.points))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low = self.levels[depth]
            at = at[np.minimum(top[at], point).sum(1) >= least_overlap(size, low[at], self.percent)]
            at = (at[:, None] * LEAF + np.arange(LEAF)).reshape(-1)
            at = at[at < len(self.levels[depth - 1][0] if depth else self.points)]
        reach = np.minimum(self.points[at], point).sum(1)
        return self.order[at[reach >= least_overlap(size, self.sizes[at], self.percent)]]


def sharing(members: list[np.ndarray], sizes: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    """For a set's position, the positions of all sets that share one of its rarest members.

    Members are ordered by how many of these sets have them. In any such order, similar sets share
    one of their first ``n - ceil(percent n) + 1`` members, so no link is lost.
    """
    keys, often = np.unique(np.concatenate(members), return_counts=True)
    length = sizes - -(-sizes * percent // 100) + 1
    rare = []
    for own, n in zip(members, length, strict=True):
        at = np.searchsorted(keys, own)
        rare.append(at[np.lexsort((at, often[at]))[:n]])
    code, cuts = np.concatenate(rare), np.concatenate([[0], np.cumsum(length)])
    by_code = np.argsort(code, kind="stable")
    having = np.repeat(np.arange(len(sizes)), length)[by_code]
    begin, end = (np.searchsorted(code[by_code], code, side=side) for side in ("left", "right"))

    def near(i: int) -> np.ndarray:
        own = slice(cuts[i], cuts[i + 1])
        several = np.flatnonzero(end[own] - begin[own] > 1)
        return np.unique(np.concatenate([having[:0], *(having[begin[own][k]:end[own][k]] for k in several)]))
    return near


def link(points: np.ndarray, sizes: np.ndarray, percent: int, verify: Callable[[int, int], bool] | None = None,
         near: Callable[[int], np.ndarray] | None = None) -> tuple[list[int], list[int]]:
    """Edges that connect whatever the bound (and ``verify``) links; pairs already connected are skipped.

    ``near`` gives the only sets that can link with one; the tree is searched where some are left.
    """
    labels, left = np.arange(len(sizes)), len(sizes)
    tree, a, b = CountTree(points, sizes, percent), [], []
    for i in np.argsort(-sizes, kind="stable"):
        only = near(i) if near else None
        if near and (labels[only] == labels[i]).all():
            continue
        found = tree.search(points[i], sizes[i])
        found = found[labels[found] != labels[i]]
        found = np.intersect1d(found, only) if near else found
        while len(found):
            j, found = found[0], found[1:]
            if verify is None or verify(i, j):
                a.append(i)
                b.append(j)
                labels[labels == labels[j]] = labels[i]
                found = found[labels[found] != labels[i]]
                left -= 1
        if left == 1:
            break
    return a, b


class _Order:
    """Rarest shingles first, as far as the sketch can tell; ties by hash."""

    def __init__(self, sketch: Sketch):
        self.sketch, self.usual = sketch, 4.0 * sketch.counts.mean() + 4

    def prefix(self, members: np.ndarray, percent: int) -> np.ndarray:
        often = np.log2(np.maximum(self.sketch.estimate(members) / self.usual, 1)).astype(np.int64)
        order = np.lexsort((members, often))
        return members[order[:len(members) - -(-len(members) * percent // 100) + 1]]


def _sets(text: Text, k: int) -> Iterator[np.ndarray]:
    runs, cuts = shingles(text.words(), text.first, k)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        yield np.unique(runs[a:b])


def _set_id(members: np.ndarray) -> int:
    return int(mix(mix(members).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(members)))[0].astype(np.int64))


def _describe(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, seen = Sketch(), set()
        for batch in text_slices(batches):
            ids, sizes, points, fresh = [], [], [], []
            for members in _sets(Text(batch.column("text"), lower=True), k):
                ids.append(_set_id(members) if len(members) else None)
                sizes.append(len(members))
                points.append(_packed(count_vector(members)) if len(members) else None)
                if ids[-1] not in seen:
                    seen.add(ids[-1])
                    fresh.append(members)
            sketch.add(np.concatenate(fresh or [np.zeros(0, np.uint64)]))
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(points, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "content", "sid", "n_shingles", "point", "block", "counts"])
        for block, counts in sketch.blocks():
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.nulls(1, pa.int64()), "content": pa.nulls(1, pa.int64()), "sid": pa.nulls(1, pa.int64()),
                 "n_shingles": pa.nulls(1, pa.int64()), "point": pa.nulls(1, pa.binary()),
                 "block": pa.array([block], pa.int32()), "counts": pa.array([counts], pa.binary())})
    return run


def _shared_shingles(docs: DataFrame, sketch, k: int, percent: int) -> DataFrame:
    """``(key, sid)``: prefix shingles that two different sets have at least."""
    parts = partitions(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, seen, packer = _Order(Sketch.of(sketch.value)), set(), Packer(parts)
        for batch in text_slices(batches):
            keys, ids = [np.zeros(0, np.uint64)], []
            for members in _sets(Text(batch.column("text"), lower=True), k):
                if len(members) and (sid := _set_id(members)) not in seen:
                    seen.add(sid)
                    keys.append(order.prefix(members, percent))
                    ids.append(sid)
            records = np.zeros(sum(map(len, keys)), _KEY)
            records["key"] = np.concatenate(keys)
            records["sid"] = np.repeat(np.array(ids, np.int64), [len(x) for x in keys[1:]])
            yield from packer.add(records, records["key"])
        yield from packer.flush()

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = received(batches, _KEY)
        key, sid = found["key"], found["sid"]
        order = np.argsort(key, kind="stable")
        key, sid = key[order], sid[order]
        again = same_as_before(key)
        several = again | np.append(again[1:], False)
        key, sid = key[several], sid[several]
        order = np.lexsort((sid, key))
        key, sid = key[order], sid[order]
        new = ~same_as_before(key, sid)
        key, sid = key[new], sid[new]
        again = same_as_before(key)
        several = again | np.append(again[1:], False)
        for a in range(0, int(several.sum()), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(key[several][a:a + (1 << 17)].view(np.int64)),
                                              pa.array(sid[several][a:a + (1 << 17)])], names=["key", "sid"])

    return exchange(docs.select("text"), send, take, "key long, sid long", parts)


def _reachable(percent: int) -> Callable:
    """Per shingle, connect the sets whose points allow the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        key, sid = table["key"].to_numpy(), table["sid"].to_numpy()
        sids, first, node = np.unique(sid, return_index=True, return_inverse=True)
        points = _unpacked(table["point"].take(pa.array(first)).to_pylist())
        sizes = table["n_shingles"].to_numpy()[first]
        order = np.lexsort((sizes[node], key))
        key, node = key[order], node[order]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])
        length = np.diff(cuts)
        small = np.repeat(length <= LEAF, length)
        pairs = [np.zeros(0, np.int64)]
        for step in range(1, LEAF):
            near = np.flatnonzero((key[step:] == key[:-step]) & small[step:])
            if not len(near):
                break
            x, y = node[near], node[near + step]
            pairs.append(np.unique(np.minimum(x, y) * len(sids) + np.maximum(x, y)))
        pairs = np.unique(np.concatenate(pairs))
        a, b = pairs // len(sids), pairs % len(sids)
        fits = np.zeros(len(a), bool)
        for i in range(0, len(a), 1 << 12):
            x, y = a[i:i + (1 << 12)], b[i:i + (1 << 12)]
            fits[i:i + (1 << 12)] = np.minimum(points[x], points[y]).sum(1) >= least_overlap(sizes[x], sizes[y], percent)
        a, b = [a[fits]], [b[fits]]
        labels = local_labels(len(sids), a[0], b[0])
        for i in np.flatnonzero(length > LEAF):
            members = node[cuts[i]:cuts[i + 1]]
            if (labels[members] == labels[members[0]]).all():
                continue
            x, y = link(points[members], sizes[members], percent)
            a.append(members[x])
            b.append(members[y])
            if len(x):
                labels = local_labels(len(sids), np.concatenate([np.arange(len(sids)), a[-1]]), np.concatenate([labels, b[-1]]))
        yield forest(sids[np.concatenate(a).astype(np.int64)], sids[np.concatenate(b).astype(np.int64)])
    return run


def _verified(k: int, percent: int) -> Callable:
    """Connect the sets of one cluster, or of two of its blocks, that are as similar as asked."""
    def run(_: tuple, table: pa.Table) -> pa.Table:
        sets = {}
        for batch in text_slices(table.select(["sid", "text"]).to_batches()):
            text = Text(batch.column("text"), lower=True)
            sets.update(zip(batch.column("sid").to_pylist(), _sets(text, k), strict=True))
        ids, members = np.array(list(sets), np.int64), list(sets.values())
        sizes = np.array([len(x) for x in members])
        points = np.array([count_vector(x).astype(np.int32) for x in members])

        def similar(i: int, j: int) -> bool:
            both = len(np.intersect1d(members[i], members[j], assume_unique=True))
            return 100 * both >= percent * (sizes[i] + sizes[j] - both)

        a, b = link(points, sizes, percent, similar, sharing(members, sizes, percent))
        return pa.Table.from_batches([forest(ids[np.array(a, np.int64)], ids[np.array(b, np.int64)])])
    return run


def near_duplicates(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles link, directly or through others.

    Words are lower-cased in A-Z and split at ASCII white space. Sets link when their Jaccard
    similarity is ``percent`` or more. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable, itself included) and ``content`` (a hash of the
    text). A document of fewer than ``k`` words has one shingle of them all. One without words, or with a NULL
    text, has none and is its own component. Rows with a NULL doc_id take part and never name a
    component that has other members. Other columns are ignored.
    """
    content: Column = F.xxhash64("text")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", content.alias("content"))
    spark = documents.sparkSession
    known = docs.mapInArrow(_describe(k), "doc_id long, content long, sid long, n_shingles long, point binary, "
                                          "block int, counts binary").checkpoint()
    sketch = spark.sparkContext.broadcast(merged(known.where("block is not null")).counts)
    known = known.where("block is null").drop("block", "counts")
    sets = known.where("sid is not null").groupBy("sid").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("point").alias("point"),
        F.min(F.struct("content", "doc_id")).alias("one"))
    keys = _shared_shingles(docs, sketch, k, percent)
    edges = (keys.join(sets.select("sid", "n_shingles", "point"), "sid")
             .repartition(partitions(docs), "key").mapInArrow(_reachable(percent), EDGES))
    clusters = connected_components(edges).withColumnRenamed("node", "sid")
    sized = clusters.join(sets.select("sid", "n_shingles", "one"), "sid")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (sized.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("sid"), "blocks").cast("int"))
             .select("sid", "component", "blocks", "block", "one.content", F.col("one.doc_id").alias("of")))
    texts = (docs.join(dealt, (docs["content"] == dealt["content"]) & docs["doc_id"].eqNullSafe(dealt["of"]))
             .select("sid", "component", "text", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    tasks = texts.select("sid", "text", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    links = tasks.groupBy("component", "x", "y").applyInArrow(_verified(k, percent), EDGES)
    roots = connected_components(links).withColumnsRenamed({"node": "sid", "component": "root"})
    named = known.join(roots, "sid", "left").withColumn("root", F.coalesce("root", "sid"))
    names = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("name"))
    return (named.join(names, "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("sid").isNull(), F.col("doc_id")).otherwise(F.col("name")).alias("component_id"), "content"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
