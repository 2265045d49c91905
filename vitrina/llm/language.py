"""Language identification: known words first, ever shorter character n-grams for the others.

A word that the model knows scores by its relative frequency in each language. Any other word is scored
by its character n-grams of the longest size of which the model knows one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.words import Text, mix, text_slices

SIZES = (5, 4, 3, 2, 1)
_PRIOR = 100
_LEAST = 0.01


def _sums(hashes: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and their log frequencies per language; each hash counts as often as its owner.

    A language's frequencies lean on those over all languages, the more the fewer words it has shown.
    Half of what they lend is kept back, so that a word speaks for the languages it was seen in.
    """
    keys, codes = np.unique(hashes, return_inverse=True)
    table = np.empty((len(keys), counts.shape[1]), np.float32)
    overall = np.bincount(codes, counts.sum(1)[owner], len(keys))
    overall /= max(overall.sum(), 1)
    for j in range(counts.shape[1]):
        sums = np.bincount(codes, counts[owner, j], len(keys))
        total = sums.sum()
        lent = max(_PRIOR / (_PRIOR + total), _LEAST)
        table[:, j] = np.log((1 - lent) * sums / max(total, 1) + lent / 2 * overall)
    return keys, table


def _grams(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character n-grams of words marked at both ends, and each one's word."""
    marked = [f" {w} " if size > 1 else w for w in words]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    length = np.array([len(w) for w in marked], np.int64)
    owner = np.repeat(np.arange(len(words)), length)
    n = max(0, len(points) - size + 1)
    found = np.full(n, size, np.uint64)
    for j in range(size):
        found = mix(found * np.uint64(0x100000001B3) + points[j:j + n])
    inside = owner[:n] == owner[size - 1:size - 1 + n]
    return found[inside], owner[:n][inside]


class LanguageModel:
    """Log frequencies of words and character n-grams per language, in sorted hash arrays."""

    def __init__(self, words: pa.Array, counts: np.ndarray, langs: list[str]):
        """``counts``: how often each word occurs in each language."""
        self.langs = langs
        self.words = _sums(Text(words).words(), np.arange(len(words)), counts)
        self.grams = {}
        spelt = words.to_pylist()
        for size in SIZES:
            self.grams[size] = _sums(*_grams(spelt, size), counts)

    @staticmethod
    def _find(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return at, keys[at] == hashes

    def score_words(self, hashes: np.ndarray, spell: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Log score of each word per language; ``spell`` gives the words at some positions."""
        at, known = self._find(self.words[0], hashes)
        out = self.words[1][at]
        left = np.flatnonzero(~known)
        words = spell(left)
        out[left] = 0
        for size in SIZES:
            if not len(left):
                break
            grams, owner = _grams(words, size)
            at, known = self._find(self.grams[size][0], grams)
            hits = np.bincount(owner[known], minlength=len(words))
            for j in range(len(self.langs)):
                total = np.bincount(owner[known], self.grams[size][1][at[known], j], len(words))
                out[left, j] = np.where(hits > 0, total / np.maximum(hits, 1), 0)
            rest = np.flatnonzero(hits == 0)
            left, words = left[rest], [words[i] for i in rest]
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """Mean score per language of each text; 0 without words. Equal words are scored once."""
        text = Text(column, lower=True)
        kinds, first, codes = np.unique(text.words(), return_index=True, return_inverse=True)
        body = text.data.tobytes()
        spell = lambda at: [body[text.begin[i]:text.end[i]].decode(errors="replace").lower() for i in first[at]]
        scores = self.score_words(kinds, spell)
        out = np.zeros((len(column), len(self.langs)))
        rows = np.repeat(np.arange(len(column)), text.n_words)
        for j in range(len(self.langs)):
            out[:, j] = np.bincount(rows, scores[codes, j], len(column)) / np.maximum(text.n_words, 1)
        return out


def _frequent(words: DataFrame, langs: list[str], most_words: int) -> Column:
    """Whether a word is among the ``most_words`` most frequent of its language.

    Words are cut by level of frequency; those of the level at the cut are chosen by hash.
    """
    levels = words.groupBy("lang", "level").count().collect()
    draw = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / float(1 << 20)
    frequent = F.lit(False)
    for lang in langs:
        room, cut, share = most_words, -1, 0.0
        for level, n in sorted(((r["level"], r["count"]) for r in levels if r["lang"] == lang), reverse=True):
            if n > room:
                cut, share = level, room / n
                break
            room -= n
        frequent |= (F.col("lang") == lang) & ((F.col("level") > cut) | (F.col("level") == cut) & (draw < share))
    return frequent


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each language, slice by slice: a task never holds the words of all its texts."""
    for batch in text_slices(batches):
        text, langs = Text(batch.column("text"), lower=True), np.array(batch.column("lang").to_pylist(), object)
        names, row_lang = np.unique(langs.astype(str), return_inverse=True)
        lang = np.repeat(row_lang, text.n_words)
        _, first, n = np.unique(text.words() * np.uint64(31) + lang.astype(np.uint64), return_index=True, return_counts=True)
        body = text.data.tobytes().lower()
        words = [body[a:b].decode(errors="replace") for a, b in zip(text.begin[first].tolist(), text.end[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(names.astype(object)[lang[first]], pa.string()), pa.array(words, pa.string()), pa.array(n, pa.int64())],
                                         names=["lang", "word", "n"])


def fit_language_model(documents: DataFrame, most_words: int = 60_000) -> LanguageModel:
    """Count the words of every text with a language and keep each language's ``most_words`` most frequent ones.

    All rows count; the limit bounds the model, which goes to every task. A language with fewer words
    keeps all, whatever the others hold. Words are lower-cased in A-Z.
    """
    words = (documents.where("lang is not null and text is not null").select("text", "lang").mapInArrow(count_words, "lang string, word string, n long")
             .groupBy("word", "lang").agg(F.sum("n").alias("n"))
             .withColumn("level", F.floor(F.log2("n") * 8).cast("int")).checkpoint())
    langs = sorted(r.lang for r in documents.where("lang is not null").select("lang").distinct().collect())
    counts = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(langs)]
    top = (words.groupBy("word").agg(F.bool_or(_frequent(words, langs, most_words)).alias("frequent"), *counts)
           .where("frequent").drop("frequent").orderBy("word").toArrow())
    return LanguageModel(top["word"].combine_chunks(), np.stack([top[f"n{i}"].to_numpy() for i in range(len(langs))], 1).astype(np.float32), langs)


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: share of the language among all) to the texts.

    Returns the input's columns and the two. A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if there is no model. ``text`` alone decides.
    """
    def label(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            found = []
            for batch in text_slices([pa.RecordBatch.from_arrays([pa.array(series, pa.string())], names=["text"])]):
                scores = model.score(batch.column("text"))
                odds = np.exp(np.clip((scores - scores.max(1, keepdims=True)) * 10, -50, 0))
                found.append(pd.DataFrame({"lang_pred": np.array(model.langs, object)[scores.argmax(1)], "score": odds.max(1) / odds.sum(1)}))
            yield pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang_pred": [], "score": []})

    none = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found: Column = F.pandas_udf(label, "lang_pred string, score double")("text") if model else none
    mine = [F.col(f"`{c}`") for c in documents.columns]
    return (documents.select(*mine, found.alias("_found"))
            .withColumn("_found", F.when(F.col("text").rlike(r"\p{L}"), F.col("_found")).otherwise(none))
            .select(*mine, "_found.*"))


def fit_if_labelled(documents: DataFrame) -> LanguageModel | None:
    """A model of the labelled texts, or none if no text has a language."""
    has = documents.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).limit(1).count()
    return fit_language_model(documents) if has else None


def run_identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of ``documents`` and told for all."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_language(documents.select("doc_id", "text", held_out.alias("held_out")), fit_if_labelled(documents.where(~held_out)))
    return found.select("doc_id", "held_out", "lang_pred", "score")
