"""Repeated passages: remove runs of words that another document has had before.

Every window of 50 words is named by the smallest 8-word hash in it, its anchor; equal windows have
equal anchors. Neighbouring windows with one anchor form a stretch. Partitions note their stretches in
sparse sketches by anchor, which Spark merges; what remains are two bits per cell: whether it has two
stretches or more, and whether these differ. A second pass sends nothing for an anchor that occurs
once, one record for a stretch whose anchor has the same words around it everywhere, and every window of
the others, and groups them exactly. So copied text costs one record for some twenty words.
Crowded sketches send more windows and never lose one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.exchange import PACKED, Packer, partitions, received, same_as_before
from vitrina.llm.words import Text, hash_runs, mix, text_slices, windows

GRAM = 8
DEPTH = 2
_CELL = np.dtype([("cell", "u4"), ("again", "u1"), ("differ", "u1"), ("hash", "u8")])
_START = np.dtype([("doc_id", "i8"), ("content", "i8"), ("at", "u4"), ("windows", "u4")])
_STRETCH = np.dtype([("hash", "u8"), *_START.descr])


def anchors(text: Text, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first words of all windows that lie within one text, and their anchors."""
    words = text.words()
    if len(words) < size:
        return words, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, width, span = windows(words, GRAM), 1, size - GRAM + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(words) - size + 1], least[span - width:][:len(words) - size + 1])
    left = np.repeat(text.first[1:], text.n_words) - np.arange(len(words))
    at = np.flatnonzero(left[:len(least)] >= size)
    return words, at, least[at]


def stretches(text: Text, size: int) -> tuple[np.ndarray, ...]:
    """Word hashes; then first word, number of windows, anchor and hash of all words of every stretch."""
    words, at, least = anchors(text, size)
    first = np.flatnonzero(~(same_as_before(least) & (np.diff(at, prepend=-9) == 1)))
    begin, count = at[first], np.diff(np.append(first, len(at)))
    return words, begin, count, least[first], hash_runs(words, begin, begin + count + size - 1)


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes >> np.uint64(row * 29)) & np.uint64((1 << bits) - 1)) | np.uint64(row << bits)


def _merged(cells: np.ndarray) -> np.ndarray:
    """One record for each cell: whether it has several stretches, and whether their words differ."""
    cells = cells[np.lexsort((cells["hash"], cells["cell"]))]
    starts = np.flatnonzero(~same_as_before(cells["cell"]))
    out = cells[starts]
    if len(starts):
        ends = np.append(starts[1:], len(cells))
        out["again"] = np.maximum.reduceat(cells["again"], starts) | (ends - starts > 1)
        out["differ"] = np.maximum.reduceat(cells["differ"], starts) | (cells["hash"][ends - 1] != out["hash"])
    return out


def repeated_cells(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """Two bitmaps of the sketch's cells: those with two stretches or more, and those where these differ."""
    total = DEPTH << bits
    parts = min(partitions(docs), total >> 16)
    width = -(-total // parts // 8) * 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.uint64),) * 2]
        for batch in text_slices(batches):
            found.append(stretches(Text(batch.column("text")), size)[3:])
        least, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        for row in range(DEPTH):
            cells = np.zeros(len(least), _CELL)
            cells["cell"], cells["hash"] = _cells(least, row, bits), hashes
            cells = _merged(cells)
            cuts = np.searchsorted(cells["cell"], np.arange(parts + 1) * width)
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(used, pa.int32()),
                "data": pa.array([cells[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _merged(received(batches, _CELL))
        part = cells["cell"] // width
        for i in np.unique(part):
            own, bitmaps = cells[part == i], np.zeros((2, width), bool)
            bitmaps[:, own["cell"] - i * width] = own["again"], own["differ"]
            yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()),
                                              "data": pa.array([np.packbits(bitmaps, axis=1).tobytes()], pa.binary())})

    merged = docs.select("text").mapInArrow(count, PACKED).repartitionById(parts, "part").mapInArrow(add_up, PACKED)
    bitmaps = np.zeros((2, parts * width // 8), np.uint8)
    for row in merged.collect():
        bitmaps[:, row.part * width // 8:(row.part + 1) * width // 8] = np.frombuffer(row.data, np.uint8).reshape(2, -1)
    return bitmaps


def _repeats(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """``(doc_id, content, starts)``: first window and number of windows of what a document with a smaller doc_id has, too."""
    parts = partitions(docs)
    bitmaps = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size, bits))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(parts)
        for batch in text_slices(batches):
            text = Text(batch.column("text"))
            words, at, count, least, hashes = stretches(text, size)
            again, differ = np.ones((2, len(at)), bool)
            for row in range(DEPTH):
                cell = _cells(least, row, bits)
                bit = np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8)
                again &= (bitmaps.value[0][cell >> np.uint64(3)] >> bit & 1).astype(bool)
                differ &= (bitmaps.value[1][cell >> np.uint64(3)] >> bit & 1).astype(bool)
            whole, single = again & ~differ, again & differ
            each = np.repeat(at[single] - np.cumsum(count[single]) + count[single], count[single]) + np.arange(count[single].sum())
            at = np.concatenate([at[whole], each])
            if not len(at):
                continue
            row = np.searchsorted(text.first, at, side="right") - 1
            records = np.zeros(len(at), _STRETCH)
            records["hash"] = np.concatenate([hashes[whole], hash_runs(words, each, each + size)])
            records["doc_id"] = batch.column("doc_id").to_numpy()[row]
            records["content"] = batch.column("content").to_numpy()[row]
            records["at"] = at - text.first[row]
            records["windows"] = np.concatenate([count[whole], np.ones(len(each), np.int64)])
            yield from packer.add(records, records["hash"])
        yield from packer.flush()

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = received(batches, _STRETCH)
        order = np.argsort(found["hash"], kind="stable")
        hashes, doc = found["hash"][order], found["doc_id"][order]
        starts = np.flatnonzero(~same_as_before(hashes))
        if not len(starts):
            return
        least = np.repeat(np.minimum.reduceat(doc, starts), np.diff(np.append(starts, len(doc))))
        later = found[order[doc > least]]
        packer, records = Packer(parts), np.zeros(len(later), _START)
        for field in _START.names:
            records[field] = later[field]
        yield from packer.add(records, mix(later["content"].view(np.uint64) + mix(later["doc_id"].view(np.uint64))))
        yield from packer.flush()

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = received(batches, _START)
        found = found[np.lexsort((found["content"], found["doc_id"]))]
        new = np.flatnonzero(~same_as_before(found["doc_id"], found["content"]))
        ends = np.append(new[1:], len(found))
        spans = np.column_stack([found["at"], found["windows"]])
        for a in range(0, len(new), 1_000):
            rows = slice(a, a + 1_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["doc_id"][new[rows]]), pa.array(found["content"][new[rows]]),
                 pa.array([spans[x:y].tobytes() for x, y in zip(new[rows], ends[rows], strict=False)], pa.binary())],
                names=["doc_id", "content", "starts"])

    return (docs.where("doc_id is not null").mapInArrow(send, PACKED).repartitionById(parts, "part")
            .mapInArrow(take, PACKED).repartitionById(parts, "part").mapInArrow(by_document, "doc_id long, content long, starts binary"))


def _cut(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            kept, total, removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts").to_pylist(), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                total.append(len(words))
                if starts:
                    edges = np.zeros(len(words) + 1, np.int32)
                    at, count = np.frombuffer(starts, np.uint32).reshape(-1, 2).T
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + count + (size - 1), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"])
    return run


def dedup_substrings(documents: DataFrame, size: int = 50, bits: int = 27) -> DataFrame:
    """Remove words that lie in a run of ``size`` words which a document with a smaller doc_id has, too.

    Words are separated by ASCII white space and compared as they are; runs are judged on the input.
    Returns ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` and ``n_removed``, one
    row per input row. A NULL text has no words. Rows with a NULL doc_id stay whole and do not count
    as earlier. Other columns are ignored. The sketch's bitmaps take ``2 ** bits / 2`` bytes in every
    task; give about 20 cells for each 25 words of the corpus to keep the second pass small.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("content"))
    return (docs.join(_repeats(docs, size, bits), ["doc_id", "content"], "left").select("doc_id", "text", "starts")
            .mapInArrow(_cut(size), "doc_id long, text string, n_words long, n_removed long"))


def run_dedup_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: words, words removed as repeats, and a digest of the rest."""
    kept = dedup_substrings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
