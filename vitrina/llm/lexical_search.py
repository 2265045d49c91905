"""Ranked lexical search of many short queries by scanning the documents.

All terms of the queries form one Aho-Corasick automaton, in which each term stands between guards,
so that it matches whole words only. Tasks run it over the texts and count the terms; no index of
the documents is built. A first scan counts the documents of every term, a second one scores: the automaton's
outputs lead to the queries that hold the term. Each task keeps the best documents of every query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.plain_words import plain_words
from vitrina.llm.words import text_slices

_GAP = 0x20
# Letters, digits and all bytes of characters beyond ASCII stay, A-Z in lower case; the others are gaps.
_PLAIN = bytes(c if c > 0x7F or chr(c).isalnum() else _GAP for c in range(256)).lower()
_NO_ID = 2**63 - 1
_CELLS = 1 << 21


class Found(NamedTuple):
    """Terms of some documents: ``term[i]`` stands ``tf[i]`` times in document ``row[i]``, which has ``size[row[i]]`` terms."""

    row: np.ndarray
    term: np.ndarray
    tf: np.ndarray
    size: np.ndarray


class TermScan:
    """Counts a fixed list of terms in texts."""

    def __init__(self, words: list[str]):
        self.automaton, self.kinds = ahocorasick.Automaton(ahocorasick.STORE_INTS), len(words)
        for number, word in enumerate(words):
            self.automaton.add_word(f" {word.encode().decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def count(self, column: pa.Array) -> Found:
        places, sizes = [], np.zeros(len(column), np.int64)
        for row, text in enumerate(column.cast(pa.binary()).to_pylist()):
            if not text:
                continue
            plain = b" " + text.translate(_PLAIN) + b" "
            gap = np.frombuffer(plain, np.uint8) == _GAP
            sizes[row] = np.count_nonzero(gap[:-1] & ~gap[1:])
            # One character a byte: offsets do not matter, and no text has to be decoded.
            hits = np.fromiter((number for _, number in self.automaton.iter(plain.decode("latin-1"))), np.int64)
            places.append(hits + row * self.kinds)
        cells, tf = np.unique(np.concatenate(places) if places else np.zeros(0, np.int64), return_counts=True)
        return Found(cells // max(self.kinds, 1), cells % max(self.kinds, 1), tf, sizes)


class Queries(NamedTuple):
    """A block of queries: their terms, and for each term (``cuts``) the queries that hold it."""

    words: list[str]
    ids: list
    cuts: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, pairs: pa.Table) -> Queries:
        words, ids = pairs["term"].combine_chunks().dictionary_encode(), pairs["item_id"].combine_chunks().dictionary_encode("encode")
        term, item = (x.indices.to_numpy() for x in (words, ids))
        order = np.argsort(term, kind="stable")
        return cls(words.dictionary.to_pylist(), ids.dictionary.to_pylist(), np.searchsorted(term[order], np.arange(len(words.dictionary) + 1)), item[order])


class Best:
    """The ``k`` highest-scoring documents of each query so far; equal scores by ascending id."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.ones(queries, np.int64)
        self.item = self.score = self.doc = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores``: one row for each of ``docs``, one column for each query."""
        row, item = np.nonzero(scores >= self.floor)
        if not len(row):
            return
        item, score, doc = (np.concatenate(x) for x in ((self.item, item), (self.score, scores[row, item]), (self.doc, docs[row])))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order, item, last = order[place < self.k], item[place < self.k], place[place < self.k] == self.k - 1
        self.item, self.score, self.doc = item, score[order], doc[order]
        self.floor[item[last]] = self.score[last]


def _document_counts(docs: DataFrame, queries) -> tuple[np.ndarray, int, int]:
    """In how many documents each term stands; documents with a term of any kind, and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = TermScan(queries.value.words)
        sums = np.zeros(scan.kinds + 2, np.int64)
        for batch in text_slices(batches):
            found = scan.count(batch.column("text"))
            sums[:-2] += np.bincount(found.term, minlength=scan.kinds)
            sums[-2:] += np.count_nonzero(found.size), found.size.sum()
        kept = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(sums[kept])], names=["term", "n"])

    sums = np.zeros(len(queries.value.words) + 2, np.int64)
    for row in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[row.term] = row.n
    return sums[:-2], int(sums[-2]), int(sums[-1])


def _best_documents(docs: DataFrame, queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``(item, doc, score)``: the best documents of each query in every partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids, cuts, holders = queries.value
        scan, best = TermScan(words), Best(len(ids), k)
        at_once = max(1, _CELLS // max(len(ids), 1))
        for batch in text_slices(batches):
            docs = batch.column("doc").to_numpy()
            for start in range(0, len(docs), at_once):
                found = scan.count(batch.column("text").slice(start, at_once))
                length = 10 + 90 * found.size * n_docs // max(n_terms, 1)
                gain = weights[found.term] * (1_000_000_000 * found.tf // (1000 * found.tf + 8 * length[found.row]))
                # Every (document, term) goes to all queries that hold the term.
                often = cuts[found.term + 1] - cuts[found.term]
                place = np.arange(often.sum()) + np.repeat(cuts[found.term] - np.cumsum(often) + often, often)
                scores = np.zeros((len(found.size), len(ids)), np.int64)
                np.add.at(scores, (np.repeat(found.row, often), holders[place]), np.repeat(gain, often))
                best.add(scores, docs[start:start + at_once])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (best.item, best.doc, best.score)], names=["item", "doc", "score"])

    return docs.mapInArrow(run, "item long, doc long, score long")


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 10, most_pairs: int = 1 << 20) -> DataFrame:
    """The ``k`` documents that match each item's text best, of all ``documents``.

    A document's score adds up, over the item's distinct terms, the term's rarity times its frequency
    in the document, which saturates and counts less in long documents; all in whole numbers. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0), equal scores by ascending ``doc_id`` (NULL last). Items that match nothing, or have no terms (NULL texts, too),
    have no rows; rows of one ``item_id``, also NULL, are one item with the terms of all. Every row of
    ``documents`` is a document, also a repeated one. Other columns are ignored.

    Items are dealt into blocks of about ``most_pairs`` terms, which bounds what is sent to the tasks;
    each block scans the documents twice.
    """
    spark = documents.sparkSession
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), "text")
    pairs = items.select("item_id", F.explode(plain_words("text")).alias("term")).distinct().checkpoint()
    blocks = -(-pairs.count() // most_pairs)
    ranked = spark.createDataFrame([], items.select("item_id").schema.add("doc", "long").add("score", "long"))
    for block in range(blocks):
        table = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").toArrow()
        if not table.num_rows:
            continue
        queries = Queries.of(table)
        sent = spark.sparkContext.broadcast(queries)
        holding, n_docs, n_terms = _document_counts(docs, sent)
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
        names = spark.createDataFrame(list(enumerate(queries.ids)), items.select(F.lit(0).cast("long").alias("item"), "item_id").schema)
        ranked = ranked.union(_best_documents(docs, sent, weights, n_docs, n_terms, k).join(names, "item").select("item_id", "doc", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "score"))


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of ``benchmark``."""
    return ranked_search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
