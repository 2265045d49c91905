"""Quality classifier: attention over the passages of a document, learnt from document labels.

Every passage of 64 words is encoded by the mean of learnt word vectors and by its make-up: kinds of
characters, word lengths and repeated words. A gated attention layer weighs the passages, and the
weighted mean of their representations gives the score. Only documents carry labels; which
passages matter is learnt.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.exchange import same_as_before
from vitrina.llm.words import Text, text_slices

PASSAGE = 64
_KINDS = [range(65, 91), range(97, 123), range(48, 58), b"#*$%&|<>", b"!?", b".,;:", b"\n", range(128, 256)]
_KIND = np.stack([np.isin(np.arange(256), list(k)) for k in _KINDS]).astype(np.uint8)
FEATURES = len(_KINDS) + 4
_REPEATS = (len(_KINDS) + 1, len(_KINDS) + 2)
BUCKETS, VECTOR = 8192, 8


class Passages(NamedTuple):
    """Passages of some texts: ``x`` their make-up, ``cuts`` where texts begin, ``words`` hashed words, ``owner`` each word's passage."""

    x: np.ndarray
    cuts: np.ndarray
    words: np.ndarray
    owner: np.ndarray


def encode(column: pa.Array) -> Passages:
    """Passages of all texts. A text without words is one blank passage."""
    text = Text(column)
    counts = np.maximum(-(-text.n_words // PASSAGE), 1)
    cuts = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros((cuts[-1], FEATURES), np.float32)
    if not len(text.begin):
        return Passages(out, cuts, np.zeros(0, np.uint16), np.zeros(0, np.int64))
    row = np.repeat(np.arange(len(counts)), text.n_words)
    passage = cuts[row] + (np.arange(len(row)) - text.first[row]) // PASSAGE
    starts = np.flatnonzero(~same_as_before(passage))
    used, n = passage[starts], np.diff(np.append(starts, len(passage)))
    begin = text.begin[starts]
    end = text.end[np.append(starts[1:], len(passage)) - 1]
    size = np.maximum(end - begin, 1)
    for i, kind in enumerate(_KIND):
        sums = np.concatenate([[0], np.cumsum(kind[text.data], dtype=np.int32)])
        out[used, i] = (sums[end] - sums[begin]) / size
    words = text.words()
    at = len(_KINDS)
    out[used, at] = np.log1p(size / n)
    out[used, at + 1] = np.add.reduceat(same_as_before(passage, words).astype(np.float32), starts) / n
    kinds = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    repeats = np.add.reduceat(same_as_before(kinds).astype(np.float32), starts)
    out[used, at + 2] = repeats / n
    out[used, at + 3] = np.log(n / PASSAGE)
    return Passages(out, cuts, (words % np.uint64(BUCKETS)).astype(np.uint16), passage)


def put_together(texts: Sequence[tuple[np.ndarray, np.ndarray]]) -> Passages:
    """Passages of texts given as pairs of make-up and hashed words."""
    cuts = np.concatenate([[0], np.cumsum([len(x) for x, _ in texts])])
    owner = [at + np.arange(len(words)) // PASSAGE for at, (_, words) in zip(cuts, texts, strict=False)]
    return Passages(np.concatenate([x for x, _ in texts]), cuts, np.concatenate([w for _, w in texts]), np.concatenate(owner))


class AttentionModel:
    """Gated attention over passages (one hidden layer), trained by Adam on the log loss."""

    def __init__(self, hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + VECTOR + 1, hidden), "tanh": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden, 1), "score": (hidden + 1, 1)}
        self.weights = {k: draw.normal(0, shape[0] ** -0.5, shape) for k, shape in shapes.items()}
        self.weights["words"] = draw.normal(0, 0.1, (BUCKETS, VECTOR))
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, texts: Passages) -> dict[str, np.ndarray]:
        w, starts, n = self.weights, texts.cuts[:-1], np.diff(texts.cuts)
        per_word = 1 / np.maximum(np.bincount(texts.owner, minlength=len(texts.x)), 1)
        vectors = np.column_stack([np.bincount(texts.owner, w["words"][texts.words, j], len(texts.x)) * per_word for j in range(VECTOR)])
        x = np.column_stack([np.clip((texts.x - self.mean) / self.scale, -8, 8), vectors * 8, np.ones(len(texts.x))])
        h = np.tanh(x @ w["encode"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        raw = ((t * g) @ w["attend"])[:, 0]
        odds = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), n))
        a = odds / np.repeat(np.add.reduceat(odds, starts), n)
        z = np.column_stack([np.add.reduceat(a[:, None] * h, starts), np.ones(len(n))])
        p = 1 / (1 + np.exp(-np.clip(z @ w["score"], -30, 30)[:, 0]))
        return {"x": x, "per_word": per_word, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def predict(self, texts: Passages) -> np.ndarray:
        return self._forward(texts)["p"] if len(texts.cuts) > 1 else np.zeros(0)

    def _slopes(self, texts: Passages, labels: np.ndarray) -> dict[str, np.ndarray]:
        f, w, first, n = self._forward(texts), self.weights, texts.cuts[:-1], np.diff(texts.cuts)
        error = (f["p"] - labels)[:, None] / len(labels)
        dz = np.repeat(error @ w["score"][:-1].T, n, 0)
        da = (dz * f["h"]).sum(1)
        draw = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first), n))
        dtg = draw[:, None] @ w["attend"].T
        dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        dv = (dh @ w["encode"][FEATURES:-1].T) * 8 * f["per_word"][:, None]
        words = np.column_stack([np.bincount(texts.words, dv[texts.owner, j], BUCKETS) for j in range(VECTOR)])
        return {"score": f["z"].T @ error, "attend": (f["t"] * f["g"]).T @ draw[:, None], "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "encode": f["x"].T @ dh, "words": words}

    def fit(self, texts: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 300, rate: float = 0.02, at_once: int = 400) -> AttentionModel:
        """Learn from texts as ``put_together`` takes them, some at a time, in a fixed random order."""
        order = np.random.default_rng(2).permutation(len(texts))
        parts = [order[i:i + at_once] for i in range(0, len(order), at_once)]
        blocks = [(put_together([texts[i] for i in part]), labels[part]) for part in parts]
        x = np.concatenate([b.x for b, _ in blocks])
        self.mean, self.scale = x.mean(0, dtype=np.float64), x.std(0, dtype=np.float64) + 1e-3
        moments = {k: (0.0, 0.0) for k in self.weights}
        for step in range(1, steps + 1):
            w = self.weights
            for k, slope in self._slopes(*blocks[step % len(blocks)]).items():
                slope = slope + 1e-5 * w[k]
                m, v = moments[k] = 0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope ** 2
                w[k] = w[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def fit_quality_model(documents: DataFrame, labels: DataFrame, most_documents: int = 4_000, most_passages: int = 64) -> AttentionModel:
    """Learn from the texts of ``documents`` and the ``quality`` of ``labels``, joined by doc_id.

    The sample is bounded: at most ``most_documents`` labels, chosen by hash, and of each text at most
    ``most_passages`` passages, evenly spread, reach the caller. NULL qualities are left out. Each good text
    also serves as a bad one with its words replaced at random, so that gibberish which looks like
    text is known to be bad. Without labels every text scores near one half.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, found = encode(batch.column("text")), []
            first = np.searchsorted(texts.owner, texts.cuts)
            for i, (a, b) in enumerate(zip(texts.cuts, texts.cuts[1:], strict=False)):
                every = -(-(b - a) // most_passages)
                words = texts.words[first[i]:first[i + 1]]
                found.append((texts.x[a:b:every].tobytes(), words[np.arange(len(words)) // PASSAGE % every == 0].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *(pa.array(column, pa.binary()) for column in zip(*found, strict=True))],
                                             names=["quality", "x", "words"])

    chosen = (labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_documents))
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text")
    rows = sample.mapInArrow(features, "quality double, x binary, words binary").collect()
    model = AttentionModel()
    if not rows:
        return model
    texts = [(np.frombuffer(r.x, np.float32).reshape(-1, FEATURES), np.frombuffer(r.words, np.uint16)) for r in rows]
    draw = np.random.default_rng(3)
    good = [text for text, r in zip(texts, rows, strict=True) if r.quality >= 0.5 and len(text[1])]
    unrepeated = np.isin(np.arange(FEATURES), _REPEATS)
    # Every other one has no repeated words, as texts of random letters have none.
    gibberish = [(np.where(unrepeated & (i % 2 == 1), np.float32(0), x), draw.integers(0, BUCKETS, len(words), np.uint16)) for i, (x, words) in enumerate(good)]
    return model.fit(texts + gibberish, np.array([r.quality for r in rows] + [0.0] * len(gibberish)))


def score_quality(documents: DataFrame, model: AttentionModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out`` (as given), ``score`` (0 to 1) and ``predicted`` for each row; ``text`` alone decides.

    NULL and empty texts are scored as one blank passage.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            p = model.predict(encode(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int")


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the ``labels`` of four fifths of ``documents``."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_quality_model(documents, labels.where(~held_out))
    return score_quality(documents.withColumn("held_out", held_out), model)
