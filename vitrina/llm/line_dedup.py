"""Near-duplicate lines: exact set-similarity join with rarity order and prefix filters.

A line's tokens are its runs of five words; a shorter line is one token as a whole. Put in order from rare to frequent, two similar lines
share one of their first ``n - ceil(0.8 n) + 1`` tokens, so only lines that meet there, and whose
lengths allow the similarity, are compared. Most lines that meet share little else; bitmaps of their tokens
tell these apart, so that no chain of chance meetings grows with the corpus. The others form small clusters; within
these the join is run in order of first occurrence and ends for a line at its first earlier match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrina.llm.components import EDGES, connected_components, forest
from vitrina.llm.exchange import Packer, exchange, partitions, received, same_as_before
from vitrina.llm.sketch import SKETCH, Sketch, merged
from vitrina.llm.words import Text, hash_runs, mix, text_slices
from vitrina.session import bound_batches, job_dir, release_finished

BLOCK_TOKENS = 1 << 21
MOST_COMPARED = 1 << 10
_CLASS_BITS, _TOKEN_BITS = 4, 42
_LINES_AT_ONCE = 1 << (64 - _CLASS_BITS - _TOKEN_BITS)
_KEY = np.dtype([("key", "u8"), ("sid", "i8"), ("size", "i4")])
_LINE_BITS = 24
_TOKEN_CELLS = 20


class Lines(NamedTuple):
    """Lines with a word of some texts. ``tokens[cuts[i]:cuts[i + 1]]`` are those of line ``i``, in text order."""

    row: np.ndarray
    number: np.ndarray
    tokens: np.ndarray
    cuts: np.ndarray
    sid: np.ndarray

    def some(self, chosen: np.ndarray) -> Lines:
        """The lines at the places ``chosen``."""
        size = np.diff(self.cuts)[chosen]
        cuts = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(cuts[-1]) + np.repeat(self.cuts[chosen] - cuts[:-1], size)
        return Lines(self.row[chosen], self.number[chosen], self.tokens[at], cuts, self.sid[chosen])


def text_lines(column: pa.Array, k: int) -> Lines:
    """Lines with their runs of ``k`` words as tokens; fewer words are one token. ``sid`` is equal for equal tokens."""
    text = Text(column)
    row, begin, _ = text.lines()
    first = np.append(np.searchsorted(text.begin, begin), len(text.begin))
    filled = np.flatnonzero(np.diff(first) > 0)
    start, n_words = first[filled], np.diff(first)[filled]
    size = np.maximum(n_words - k + 1, 1)
    cuts = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(cuts[-1]) + np.repeat(start - cuts[:-1], size)
    tokens = hash_runs(text.words(), at, np.minimum(at + k, np.repeat(start + n_words, size))) >> np.uint64(64 - _TOKEN_BITS)
    sid = mix(np.add.reduceat(mix(tokens), cuts[:-1])).view(np.int64) if len(filled) else np.zeros(0, np.int64)
    return Lines(row[filled], filled - np.searchsorted(row, row[filled]), tokens, cuts, sid)


class Seen:
    """Tells which lines a partition meets for the first time."""

    def __init__(self):
        self.sids = np.zeros(0, np.int64)

    def new(self, sids: np.ndarray) -> np.ndarray:
        """Places of the first line of each unseen ``sid``."""
        found, first = np.unique(sids, return_index=True)
        first = np.sort(first[~np.isin(found, self.sids, assume_unique=True)])
        self.sids = np.union1d(self.sids, found)
        return first


def rarest_first(lines: Lines, sketch: Sketch) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct tokens, from rare to frequent, and their cuts. The rarity class stands on top of a token."""
    parts, sizes = [], []
    scale = 4.0 * sketch.counts.mean() + 4
    for a in range(0, len(lines.sid), _LINES_AT_ONCE):
        cuts = lines.cuts[a:a + _LINES_AT_ONCE + 1]
        tokens = lines.tokens[cuts[0]:cuts[-1]]
        often = np.log2(np.maximum(sketch.estimate(tokens) / scale, 1))
        line = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts))
        packed = tokens | np.minimum(often, 15).astype(np.uint64) << np.uint64(_TOKEN_BITS) | line << np.uint64(_TOKEN_BITS + _CLASS_BITS)
        packed.sort()
        packed = packed[~same_as_before(packed)]
        parts.append(packed & np.uint64((1 << (_TOKEN_BITS + _CLASS_BITS)) - 1))
        sizes.append(np.bincount((packed >> np.uint64(_TOKEN_BITS + _CLASS_BITS)).astype(np.int64), minlength=len(cuts) - 1))
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _blocks(sketches: dict[str, Sketch]) -> Iterator[pa.RecordBatch]:
    for kind, sketch in sketches.items():
        for block, counts in sketch.blocks():
            yield pa.RecordBatch.from_pydict({"kind": [kind], "block": pa.array([block], pa.int32()), "counts": pa.array([counts], pa.binary())})


def bitmaps(lines: Lines) -> pa.Array:
    """A bitmap of each line's tokens, of two to four bits a token (64 at least).

    Two bitmaps differ in no more bits than the lines do in tokens. The upper half of a bitmap, put over the lower one, gives that of half the size.
    """
    size = np.diff(lines.cuts)
    width = 64 << np.ceil(np.log2(np.maximum(size / 32, 1))).astype(np.int64)
    ends = np.cumsum(width)
    bits = np.zeros(width.sum(), bool)
    bits[np.repeat(ends - width, size) + (lines.tokens & np.repeat(width - 1, size).astype(np.uint64)).astype(np.int64)] = True
    offsets = np.append(0, ends // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(bits))])


def _frequencies(k: int) -> Callable:
    """How often tokens occur in different lines, and lines in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, places, seen = Sketch(_TOKEN_CELLS), Sketch(_LINE_BITS, 1, np.uint8), Seen()
        cells = np.zeros(1 << _TOKEN_CELLS, np.int64)
        for batch in text_slices(batches):
            lines = text_lines(batch.column("text"), k)
            places.add(mix(lines.sid.view(np.uint64)))
            new = lines.some(seen.new(lines.sid)).tokens
            cells += np.bincount((new & np.uint64(len(cells) - 1)).astype(np.int64), minlength=len(cells))
        tokens.counts[0] = np.minimum(cells, np.iinfo(np.uint32).max)
        yield from _blocks({"tokens": tokens, "lines": places})
    return run


def _meeting(docs: DataFrame, counts, k: int, percent: int) -> DataFrame:
    """Lines that share a prefix token, their ``key``, with another one whose size allows the similarity."""
    parts = partitions(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, packer, seen = Sketch.of(counts.value), Packer(parts, 4 << 20), Seen()
        for batch in text_slices(batches):
            lines = text_lines(batch.column("text"), k)
            lines = lines.some(seen.new(lines.sid))
            if not len(lines.sid):
                continue
            tokens, cuts = rarest_first(lines, sketch)
            size = np.diff(cuts)
            prefix = size - -(-size * percent // 100) + 1
            used = np.arange(prefix.sum()) + np.repeat(cuts[:-1] - np.cumsum(prefix) + prefix, prefix)
            records = np.zeros(len(used), _KEY)
            records["key"] = mix(tokens[used])
            records["sid"] = np.repeat(lines.sid, prefix)
            records["size"] = np.repeat(size, prefix)
            yield from packer.add(records, records["key"])
        yield from packer.flush()

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = received(batches, _KEY)
        order = np.argsort(found["key"], kind="stable")
        key = found["key"][order]
        again = same_as_before(key)
        found = found[order[again | np.append(again[1:], False)]]
        found = found[np.lexsort((found["sid"], found["size"], found["key"]))]
        found = found[~same_as_before(*(found[c] for c in _KEY.names))]
        if not len(found):
            return
        fits = np.append(False, (found["key"][1:] == found["key"][:-1]) & (100 * found["size"][:-1].astype(np.int64) >= percent * found["size"][1:]))
        found = found[fits | np.append(fits[1:], False)]
        yield pa.RecordBatch.from_arrays([pa.array(found["key"].view(np.int64)), pa.array(found["sid"]), pa.array(found["size"])], names=["key", "sid", "size"])

    return exchange(docs.select("text"), send, take, "key long, sid long, size int", parts)


def _bitmaps(k: int, met) -> Callable:
    """Bitmaps of the lines that may have met others, once per partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, seen = Sketch.of(met.value), Seen()
        for batch in text_slices(batches):
            lines = text_lines(batch.column("text"), k)
            lines = lines.some(np.flatnonzero(cells.estimate(mix(lines.sid.view(np.uint64)))))
            lines = lines.some(seen.new(lines.sid))
            yield pa.RecordBatch.from_arrays([pa.array(lines.sid), bitmaps(lines)], names=["sid", "bits"])
    return run


def differing_bits(bits: np.ndarray, start: np.ndarray, width: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits the bitmaps of lines ``a[i]`` and ``b[i]`` differ; these are ``bits[start:start + width]``."""
    out = np.zeros(len(a), np.int64)
    kind = width[a] << 32 | width[b]
    for both in np.unique(kind).tolist():
        at = np.flatnonzero(kind == both)
        sides = []
        for side, size in ((a[at], both >> 32), (b[at], both & 0xFFFFFFFF)):
            found = bits[start[side][:, None] + np.arange(size)]
            while size > min(both >> 32, both & 0xFFFFFFFF):
                size //= 2
                found = found[:, :size] | found[:, size:]
            sides.append(found)
        out[at] = np.bitwise_count(sides[0] ^ sides[1]).sum(1, dtype=np.int64)
    return out


def _links(percent: int) -> Callable:
    """Edges between lines of one key whose sizes and bitmaps allow the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches := list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        key, sid, size = (table[c].to_numpy() for c in ("key", "sid", "size"))
        length = pc.binary_length(table["bits"]).to_numpy().astype(np.int64) // 8
        bits = np.frombuffer(b"".join(x.as_py() for x in table["bits"]), np.uint64)
        order = np.lexsort((sid, size, key))
        order = order[~same_as_before(key[order], sid[order])]
        key, sid, size, start, width = (x[order] for x in (key, sid, size.astype(np.int64), np.cumsum(length) - length, length))
        first, second = [], []
        left = np.arange(len(key))
        for step in range(1, MOST_COMPARED + 1):
            left = left[left + step < len(key)]
            left = left[(key[left] == key[left + step]) & (100 * size[left] >= percent * size[left + step])]
            if not len(left):
                break
            differ = differing_bits(bits, start, width, left, left + step)
            near = left[(100 + percent) * differ <= (100 - percent) * (size[left] + size[left + step])]
            first.append(near)
            second.append(near + step)
        else:
            # A chain over sizes connects every pair of a key that fits, however many lines have it.
            many = np.flatnonzero(np.isin(key[:-1], key[left]) & (key[1:] == key[:-1]) & (100 * size[:-1] >= percent * size[1:]))
            first.append(many)
            second.append(many + 1)
        if first:
            yield forest(sid[np.concatenate(first)], sid[np.concatenate(second)])
    return run


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sketch = Sketch(_LINE_BITS, 1, np.uint8)
    for batch in batches:
        sketch.add(mix(batch.column(0).to_numpy().view(np.uint64)))
    yield from (b.drop_columns("kind") for b in _blocks({"": sketch}))


def line_clusters(docs: DataFrame, counts, k: int, percent: int) -> DataFrame:
    """``(sid, component)``: lines that may be similar, directly or through others, have one component.

    ``counts``: the broadcast counters of a sketch of all tokens.
    """
    spark = docs.sparkSession
    met = _meeting(docs, counts, k, percent).checkpoint()
    release_finished(spark)
    cells = spark.sparkContext.broadcast(merged(met.select("sid").mapInArrow(_members, SKETCH), _LINE_BITS, 1, np.uint8).counts)
    # Every row has the bitmap of its line, so that a key's lines can be compared in one task.
    drawn = met.join(docs.select("text").mapInArrow(_bitmaps(k, cells), "sid long, bits binary"), "sid")
    links = drawn.repartition(partitions(docs), "key").mapInArrow(_links(percent), EDGES)
    return connected_components(links).withColumnRenamed("node", "sid")


def _places(k: int, wanted) -> Callable:
    """Places of lines that may repeat or have similar ones; those of the latter come with their tokens, once per partition.

    ``wanted``: 1 for cells of lines that repeat, 2 for those of lines in clusters. Others go nowhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, seen = Sketch.of(wanted.value), Seen()
        for batch in text_slices(batches):
            lines = text_lines(batch.column("text"), k)
            kind = cells.estimate(mix(lines.sid.view(np.uint64)))
            lines, kind = lines.some(np.flatnonzero(kind)), kind[kind > 0]
            tokens: list[bytes | None] = [None] * len(kind)
            for i in seen.new(lines.sid).tolist():
                if kind[i] > 1:
                    tokens[i] = np.unique(lines.tokens[lines.cuts[i]:lines.cuts[i + 1]]).tobytes()
            rows = pa.array(lines.row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("content").take(rows), pa.array(lines.number, pa.int32()), pa.array(lines.sid), pa.array(tokens, pa.binary())],
                names=["doc_order", "content", "line", "sid", "tokens"])
    return run


def later_matches(sets: list[np.ndarray], other: np.ndarray, percent: int) -> list[int]:
    """Positions in ``sets`` (distinct tokens, in order of occurrence) that match an earlier one.

    ``other``: which of two blocks a set is from; only pairs across blocks count if there are two.
    """
    sizes = np.array([len(x) for x in sets])
    cuts = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    # Sorted in place by set, then from rare to frequent: a block's tokens fill much of a task's memory.
    codes = np.repeat(np.arange(len(sets)) << 32, sizes)
    codes |= rank[code]
    del code
    codes.sort()
    codes = (codes & 0xFFFFFFFF).astype(np.int32)
    here = np.zeros(len(often), bool)
    crossing = other.any() and not other.all()
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    out = []
    for i, size in enumerate(sizes.tolist()):
        members, tried, found = codes[cuts[i]:cuts[i + 1]], set(), False
        here[members] = True
        prefix = members[:size - -(-size * percent // 100) + 1].tolist()
        for place, token in enumerate(prefix):
            for j, there in () if found else index[token]:
                if j in tried or crossing and other[j] == other[i]:
                    continue
                n = cuts[j + 1] - cuts[j]
                need = -((size + n) * percent // -(100 + percent))
                if 100 * min(n, size) < percent * max(n, size) or min(size - place, n - there) < need:
                    continue
                tried.add(j)
                if np.count_nonzero(here[codes[cuts[j]:cuts[j + 1]]]) >= need:
                    found = True
                    break
        here[members] = False
        for place, token in enumerate(prefix):
            index[token].append((i, place))
        if found:
            out.append(i)
    return out


def _match(percent: int) -> Callable:
    def run(_: tuple, table: pa.Table) -> pa.Table:
        order = np.lexsort([table[c].to_numpy() for c in ("line", "content", "doc_order")])
        order = order[np.sort(np.unique(table["sid"].to_numpy()[order], return_index=True)[1])]  # a repeated row is one line
        tokens, block, sid = table["tokens"].combine_chunks(), table["block"].to_numpy()[order], table["sid"].to_numpy()[order]
        sets = [np.frombuffer(tokens[i].as_buffer(), np.uint64) for i in order.tolist()]
        found = later_matches(sets, block != block.min(), percent)
        return pa.table({"sid": sid[found] if found else sid[:0]})
    return run


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    def cut(body: str | None, drop: np.ndarray | None) -> str | None:
        if drop is None or body is None:
            return body
        gone = set(drop.tolist())
        return "\n".join(x for i, x in enumerate(body.split("\n")) if i not in gone)
    return pd.Series([cut(a, b) for a, b in zip(text, lines, strict=True)], dtype=object)


def dedup_lines(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Remove every line that is as similar as ``percent`` to an earlier one, in any document.

    Lines are ``\\n``-separated and are compared by their sets of ``k``-word runs; a line of fewer words
    goes only if an earlier one has the same words, and one without words always stays. "Earlier" is by doc_id (NULL last), text and line number, and is judged on the
    input: a line also goes if the earlier match goes itself. Returns the input's columns with the
    shortened ``text`` and, last, ``lines_removed``. NULL texts stay NULL; a document may become
    empty; rows that repeat as wholes count as one.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), "text", F.xxhash64("text").alias("content"))
    known = docs.select("text").mapInArrow(_frequencies(k), f"kind string, {SKETCH}").checkpoint()
    counts = spark.sparkContext.broadcast(merged(known.where("kind = 'tokens'"), _TOKEN_CELLS).counts)
    clusters = line_clusters(docs, counts, k, percent).checkpoint()
    release_finished(spark)
    # Most lines occur once and resemble no other; only the rest is looked at again.
    wanted = np.minimum(merged(known.where("kind = 'lines'"), _LINE_BITS, 1, np.uint8).counts // 2, 1)
    wanted[merged(clusters.select("sid").mapInArrow(_members, SKETCH), _LINE_BITS, 1, np.uint8).counts > 0] = 2
    places = docs.mapInArrow(_places(k, spark.sparkContext.broadcast(wanted)), "doc_order long, content long, line int, sid long, tokens binary").checkpoint()
    place, folder = F.struct("doc_order", "content", "line"), job_dir(spark, "line_dedup")
    first = places.groupBy("sid").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.min(F.when(F.col("tokens").isNotNull(), place)).alias("at"),
                                      F.max(F.length("tokens") / 8).alias("size"))
    members = clusters.join(first.select("sid", "first", "at", "size"), "sid")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).cast("int").alias("blocks"))
    (members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("sid"), "blocks").cast("int"))
     .select(F.col("sid").alias("member"), "component", "first", "at", "blocks", "block").write.parquet(f"{folder}/members"))
    # Tokens are the bulk: they are sent once, to the task that compares them.
    dealt = (places.where("tokens is not null").join(spark.read.parquet(f"{folder}/members"), (F.col("sid") == F.col("member")) & (place == F.col("at")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(2 * partitions(docs)))).otherwise(F.col("component")))
             .select("sid", "tokens", "first.*", "group", "blocks", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    # Lines of different clusters never match, so many small clusters are compared as one group.
    matched = dealt.groupBy("group", "blocks", "x", "y").applyInArrow(_match(percent), "sid long").distinct()
    suspects = (first.select("sid", "first", "last").join(matched.withColumn("matched", F.lit(True)), "sid", "left").where("matched or first != last"))
    (places.drop("tokens").join(suspects, "sid").where("matched or struct(doc_order, content, line) != first")
     .groupBy("doc_order", "content").agg(F.collect_set("line").alias("_lines")).write.parquet(f"{folder}/drops"))
    drops = spark.read.parquet(f"{folder}/drops")  # its size is known now: below the broadcast limit, the texts need no shuffle
    mine = documents.select(*(F.col(f"`{c}`") for c in documents.columns), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_order"),
                            F.xxhash64("text").alias("_content"))
    joined = mine.join(drops, (F.col("_order") == drops["doc_order"]) & (F.col("_content") == drops["content"]), "left")
    return joined.select(*(_without_lines("text", "_lines").alias("text") if c == "text" else mine[f"`{c}`"] for c in documents.columns),
                         F.coalesce(F.size("_lines"), F.lit(0)).alias("lines_removed"))


def run_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without lines that repeat or nearly repeat an earlier line."""
    return dedup_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
