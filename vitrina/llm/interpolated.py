"""Language-model scores: maximum-likelihood n-gram estimates, mixed by deleted interpolation.

The model mixes bigram, unigram and uniform estimates over all words. How much each counts depends
on how often the context was seen: contexts fall into buckets by frequency, and the weights of a bucket are
learnt by expectation-maximisation on counts from texts that the estimates have not seen. Only these
weights are fixed in number. The texts are dealt out in parts; each part sends its distinct pairs of words to be counted over all
texts and gets the counts back, so what travels grows as the texts do. Beside the model stands a smoothed unigram score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.exchange import partitions, same_as_before
from vitrina.llm.perplexity import segment_sums
from vitrina.llm.words import Text, mix, text_slices
from vitrina.session import bound_batches, job_dir, release_finished

_EDGE = np.uint64(0x5BF03635)  # stands before and after every text
_BUCKETS = 24
_CELLS = 4  # per doubling of a ratio
_COUNTS = "hash long, n long, kept long"
_SEEN = np.dtype([("pair", "u8"), ("kept", "u4"), ("held", "u4"), ("before", "u1"), ("after", "u1"), ("asked", "u1")])
_COUNT = np.dtype([("pair", "u8"), ("n", "u4")])
_PAIR_BITS = np.uint64(2**64 - 2**12)  # 52 bits tell pairs apart; the others need not travel


def _tokens(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and word of every token, an edge after each text's words, and the texts' cuts in them."""
    words = np.insert(text.words(), text.first[1:], _EDGE)
    return np.concatenate([[_EDGE], words[:-1]]), words, text.first + np.arange(len(text.first))


def _pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + after) & _PAIR_BITS


def _contexts(counts: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Counts of the tokens' contexts, given those of the tokens; the first text's edge is its last token."""
    return np.concatenate([counts[cuts[1] - 1:cuts[1]], counts[:-1]])


def _repeated(batch: pa.RecordBatch, column: str, cuts: np.ndarray) -> np.ndarray:
    """A column's value for every token."""
    return np.repeat(batch.column(column).to_numpy(zero_copy_only=False), np.diff(cuts))


class HashTable:
    """Sorted distinct hashes, looked up by their first bits: few memory accesses, however many there are."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.shift = np.uint64(64 - max(1, len(hashes).bit_length() - 1))
        counts = np.bincount((hashes >> self.shift).astype(np.int64), minlength=1 << 64 - int(self.shift))
        self.begin = (np.cumsum(counts) - counts).astype(np.uint32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands, and whether it is there at all."""
        if not len(self.hashes):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        last = len(self.hashes) - 1
        at = np.minimum(self.begin[wanted >> self.shift], last).astype(np.int64)
        found = self.hashes[at]
        left = np.flatnonzero((found < wanted) & (at < last))
        while len(left):
            at[left] += 1
            found[left] = self.hashes[at[left]]
            left = left[(found[left] < wanted[left]) & (at[left] < last)]
        return at, found == wanted


class WordCounts:
    """How often words occur in all training texts (``n``) and in those for estimates (``kept``)."""

    def __init__(self, hashes: np.ndarray, n: np.ndarray, kept: np.ndarray):
        hashes, first = np.unique(hashes.view(np.uint64), return_index=True)
        self.table = HashTable(hashes)
        self.n, self.kept = (x[first].astype(np.min_scalar_type(x.max(initial=0))) for x in (n, kept))

    def find(self, words: np.ndarray, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Counts of ``words``, 0 for unknown ones, and which are known."""
        at, known = self.table.find(words)
        counts = np.zeros(len(words))
        counts[known] = getattr(self, column)[at[known]]
        return counts, known


class KnownWords:
    """The frequent words, which every task knows, and those whose counts were sent to this one."""

    def __init__(self, frequent: WordCounts, sent: list[pa.RecordBatch]):
        self.frequent, self.rare = frequent, WordCounts(*(_column(sent, c).to_numpy() for c in ("hash", "n", "kept")))

    def find(self, words: np.ndarray, column: str) -> np.ndarray:
        """Counts of ``words``, 0 for unknown ones."""
        counts, known = self.frequent.find(words, column)
        counts[~known] = self.rare.find(words[~known], column)[0]
        return counts


class Mixture:
    """Weights of the bigram, unigram and uniform estimates by how often the context was seen."""

    def __init__(self, bucket: np.ndarray, ratios: np.ndarray, held: np.ndarray, rounds: int = 40):
        """``ratios``: both other estimates over the uniform one, for ``held`` tokens not in the estimates."""
        self.weights = np.tile([0.6, 0.39, 0.01], (_BUCKETS, 1))
        parts = np.column_stack([ratios, np.ones(len(ratios))])
        for _ in range(rounds):
            share = self.weights[bucket] * parts
            share *= (held / share.sum(1))[:, None]
            sums = np.stack([np.bincount(bucket, share[:, j], _BUCKETS) for j in range(3)], 1) + [0.1, 0.1, 0.01]
            self.weights = sums / sums.sum(1, keepdims=True)

    @staticmethod
    def bucket(often: np.ndarray) -> np.ndarray:
        return np.minimum(np.log2(often + 1).astype(np.int64), _BUCKETS - 1)

    def without_pair(self, before: np.ndarray, after: np.ndarray, total: int, kinds: int) -> tuple[np.ndarray, np.ndarray]:
        """Probability of a word whose pair is unseen, and by what share of it each occurrence of the pair adds."""
        weights, single = self.weights[self.bucket(before)], after / max(total, 1)
        # An unseen context has no bigram estimate; the unigram one stands in for it.
        base = (weights[:, 1] + np.where(before > 0, 0, weights[:, 0])) * single + weights[:, 2] / kinds
        return base, np.where(before > 0, weights[:, 0] / np.maximum(before, 1), 0) / base


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(hash, n, kept)`` of every training word and of the texts' edge."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, words, cuts = _tokens(Text(batch.column("text"), lower=True))
            found, at = np.unique(words, return_inverse=True)
            kept = np.bincount(at, ~_repeated(batch, "held", cuts).astype(bool), len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(at, minlength=len(found))), pa.array(kept)], names=["hash", "n", "kept"])
    return docs.select("text", "held").mapInArrow(run, _COUNTS).groupBy("hash").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"))


def _rare_counts(docs: DataFrame, words: DataFrame, least: int, frequent) -> DataFrame:
    """Counts of words that occur fewer than ``least`` times, once for each part of the texts that has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, tokens, cuts = _tokens(Text(batch.column("text"), lower=True))
            other = ~frequent.value.find(tokens, "n")[1]
            yield pa.RecordBatch.from_arrays([pa.array(_repeated(batch, "part", cuts)[other], pa.int32()), pa.array(tokens[other].view(np.int64))], names=["part", "hash"])

    return docs.select("text", "part").mapInArrow(run, "part int, hash long").distinct().join(words.where(F.col("n") < least), "hash")


def _with_counts(docs: DataFrame, counts: list[DataFrame], parts: int) -> DataFrame:
    """Bring each part of the texts into one task, the rows of ``counts`` for that part first."""
    rows = docs.withColumn("is_text", F.lit(True))
    for some in counts:
        rows = rows.unionByName(some.withColumn("is_text", F.lit(False)), allowMissingColumns=True)
    return rows.repartitionById(parts, "part").sortWithinPartitions("is_text")


def _counts_first(batches: Iterator[pa.RecordBatch]) -> tuple[list[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Tell the counts that a task has been sent from the texts after them."""
    counts = []
    for batch in batches:
        n = batch.num_rows - (pc.sum(batch.column("is_text")).as_py() or 0)
        counts.append(batch.slice(0, n))
        if n < batch.num_rows:
            return counts, chain([batch.slice(n)], batches)
    return counts, iter(())


def _column(batches: list[pa.RecordBatch], name: str) -> pa.ChunkedArray:
    """The values of one kind of counts; the others have none."""
    return pa.chunked_array([b.column(name).drop_null() for b in batches if name in b.schema.names], pa.binary() if name == "data" else pa.int64())


def _pack(records: np.ndarray) -> bytes:
    """Compress records in order of ``pair``: differences instead of hashes, the first bytes of all records first, then the second ones."""
    records = records.copy()
    records["pair"][1:] = np.diff(records["pair"])
    planes = records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    packed = data.as_buffer()
    planes = pa.decompress(packed.slice(8), int.from_bytes(packed.slice(0, 8).to_pybytes(), "little"), codec="zstd")
    records = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T).reshape(-1).view(dtype)
    records["pair"] = np.cumsum(records["pair"], dtype=np.uint64)
    return records


def _distinct(packs: list[np.ndarray]) -> np.ndarray:
    """All counts in order of ``pair``, each pair once."""
    counts = np.concatenate([np.zeros(0, _COUNT), *packs])
    counts = counts[np.argsort(counts["pair"], kind="stable")]
    return counts[~same_as_before(counts["pair"])]


def _step(often: np.ndarray) -> np.ndarray:
    """Counts in steps of an eighth of a doubling, in one byte; 0 stays 0."""
    return np.minimum(np.round(8 * np.log2(often + 1)), 255).astype(np.uint8)


def _summed(records: np.ndarray) -> np.ndarray:
    """One record for each pair, in order."""
    records = records[np.argsort(records["pair"], kind="stable")]
    starts = np.flatnonzero(~same_as_before(records["pair"]))
    out = records[starts]
    for c in _SEEN.names[1:] if len(starts) else ():
        out[c] = (np.add if c in ("kept", "held") else np.maximum).reduceat(records[c], starts)
    return out


def _count_pairs(texts: DataFrame, frequent, total: int, kinds: int, parts: int, most_pairs: int) -> DataFrame:
    """Count each part's pairs of words in all training texts.

    Rows are of two kinds. Those with ``data`` tell a part how often its pairs occur; left out are pairs that occur once, in
    a training text of the part itself. Those with a ``bucket`` sum up the tokens of held-out texts, for the weights.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            to = ((records["pair"] >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(to, kind="stable")
            cuts = np.searchsorted(to[order], np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(np.full(len(used), part), pa.int32()),
                                              pa.array([_pack(records[order[cuts[i]:cuts[i + 1]]]) for i in used], pa.binary())], names=["part", "asker", "data"])

        sent, rest = _counts_first(batches)
        words, records, new, waiting, part = KnownWords(frequent.value, sent), np.zeros(0, _SEEN), [], 0, 0
        for batch in text_slices(rest):
            part = batch.column("part")[0].as_py()
            before, after, cuts = _tokens(Text(batch.column("text"), lower=True))
            train, held = (_repeated(batch, c, cuts).astype(bool) for c in ("train", "held"))
            held &= train
            # Only held-out texts need the counts of their words, and those of the edge before each.
            some = held.copy()
            some[cuts[1:] - 1] = True
            counts = np.zeros(len(after))
            counts[some] = words.find(after[some], "kept")
            found = np.zeros(len(after), _SEEN)
            found["pair"], found["kept"], found["held"], found["asked"] = _pairs(before, after), train & ~held, held, ~train
            found["before"][held], found["after"][held] = _step(_contexts(counts, cuts)[held]), _step(counts[held])
            new.append(found)
            waiting += len(found)
            if waiting > most_pairs:
                records, new, waiting = _summed(np.concatenate([records, *new])), [], 0
                if len(records) > most_pairs:
                    yield from flush()
                    records = records[:0]
        records = _summed(np.concatenate([records, *new]))
        yield from flush()

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        askers, packs = [], []
        for batch in batches:
            askers += batch.column("asker").to_pylist()
            packs += [_unpack(x, _SEEN) for x in batch.column("data")]
        if not packs:
            return
        ends = np.cumsum([len(x) for x in packs])
        found = np.concatenate(packs)
        del packs
        order = np.argsort(found["pair"], kind="stable")
        starts = np.flatnonzero(~same_as_before(found["pair"][order]))
        kept, held = (np.add.reduceat(found[c][order].astype(np.int64), starts) for c in ("kept", "held"))
        often = np.empty(len(found), np.uint32)
        often[order] = np.repeat(kept + held, np.diff(np.append(starts, len(found))))
        told = (often > 1) | (often == 1) & (found["asked"] > 0)
        names = ["part", "data", "bucket", "x", "y", "held", "double", "single"]
        for asker, a, b in zip(askers, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            records = np.zeros(int(told[a:b].sum()), _COUNT)
            records["pair"], records["n"] = found["pair"][a:b][told[a:b]], often[a:b][told[a:b]]
            yield pa.RecordBatch.from_arrays([pa.array([asker], pa.int32()), pa.array([_pack(records)], pa.binary()),
                                              *(pa.nulls(1, pa.int64()) for _ in range(3)), *(pa.nulls(1, pa.float64()) for _ in range(3))], names=names)
        some = np.flatnonzero(held)
        if not len(some):
            return
        before, after = (np.exp2(np.maximum.reduceat(found[c][order], starts)[some] / 8.0) - 1 for c in ("before", "after"))
        single = after * kinds / max(total, 1)
        double = np.where(before > 0, kept[some] * kinds / np.maximum(before, 1), single)
        logs = [np.log2(np.maximum(x, 2.0**-60)) for x in (double, single)]
        cells = np.stack([Mixture.bucket(before), *(np.floor(x * _CELLS).astype(np.int64) for x in logs)])
        kind, at = np.unique(cells, axis=1, return_inverse=True)
        sums = [np.bincount(at.reshape(-1), held[some] * x, kind.shape[1]) for x in (np.ones(len(some)), *logs)]
        yield pa.RecordBatch.from_arrays([pa.nulls(kind.shape[1], pa.int32()), pa.nulls(kind.shape[1], pa.binary()), *map(pa.array, kind), *map(pa.array, sums)], names=names)

    return (texts.mapInArrow(send, "part int, asker int, data binary").repartitionById(parts, "part")
            .mapInArrow(take, "part int, data binary, bucket long, x long, y long, held double, double double, single double"))


def _fit(cells: DataFrame) -> Mixture:
    """Learn the weights from the tokens of held-out texts and their counts in the other training texts."""
    # Tokens of nearly equal ratios count as one with their mean, so what is collected does not grow.
    found: pd.DataFrame = cells.groupBy("bucket", "x", "y").agg(*(F.sum(c).alias(c) for c in ("held", "double", "single"))).orderBy("bucket", "x", "y").toPandas()
    held = found["held"].to_numpy(np.float64)
    means = np.exp2(found[["double", "single"]].to_numpy(np.float64) / np.maximum(held, 1)[:, None])
    return Mixture(found["bucket"].to_numpy(np.int64), means, held)


def score_texts(documents: DataFrame, training: str = "train", most_sent: int = 1 << 22, most_pairs: int = 1 << 20) -> DataFrame:
    """Score every whole text by a model of the rows whose column ``training`` is true.

    Words are lower-cased in A-Z; every text ends with an end token, so a NULL or empty text has one
    token. Returns, per row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``
    (all of them), ``base_score`` (log10 probability of unigrams smoothed by 0.1) and ``score`` (that of the
    interpolated model, where all unknown words are one). Rows that repeat get equal scores. A tenth of the
    training rows, by hash of the text, is held out for the weights. The counts of up to ``most_sent``
    frequent words go to every task and those of all others to the tasks whose texts have them. A task gathers about ``most_pairs``
    pairs of words before it sends them. The scores depend on neither.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    parts = partitions(documents)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col(training), F.lit(False)).alias("train"),
                            (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(10)) == 0).alias("held"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part"))
    words = _word_counts(docs.where("train")).checkpoint()
    sizes = words.groupBy("n").agg(F.count(F.lit(1)).alias("words"), F.sum("kept").alias("kept")).toPandas().sort_values("n", ascending=False)
    n, kinds = sizes["n"].to_numpy(np.int64), int(sizes["words"].sum())
    total, total_kept = int((n * sizes["words"].to_numpy(np.int64)).sum()), int(sizes["kept"].sum())
    fits = n[np.cumsum(sizes["words"].to_numpy(np.int64)) <= most_sent]
    least = int(fits.min()) if len(fits) else total + 1
    table = words.where(F.col("n") >= least).toArrow()
    frequent = spark.sparkContext.broadcast(WordCounts(*(table[c].to_numpy() for c in ("hash", "n", "kept"))))
    rare = [_rare_counts(docs, words, least, frequent)] if table.num_rows < kinds else []
    del table
    release_finished(spark)
    folder = job_dir(spark, "pair_counts")
    _count_pairs(_with_counts(docs, rare, parts), frequent, total_kept, kinds + 1, parts, most_pairs).write.parquet(folder)
    release_finished(spark)
    found = spark.read.parquet(folder)
    mixture = _fit(found.where("bucket is not null"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, rest = _counts_first(batches)
        words, pairs = KnownWords(frequent.value, sent), _distinct([_unpack(x, _COUNT) for x in _column(sent, "data")])
        table = HashTable(pairs["pair"])
        del sent
        for batch in text_slices(rest):
            before, after, cuts = _tokens(Text(batch.column("text"), lower=True))
            often = words.find(after, "n")
            base, gain = mixture.without_pair(_contexts(often, cuts), often, total, kinds + 1)
            at, known = table.find(_pairs(before, after))
            counts = _repeated(batch, "train", cuts).astype(np.int64)  # a pair without a count occurs here only
            counts[known] = pairs["n"][at[known]]
            sums = [segment_sums(x, cuts) for x in (often > 0, np.log10(often + 0.1), np.log10(base * (1 + gain * counts)))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(cuts)), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                                             names=["doc_id", "n_tokens", "n_known", "logs", "score"])

    scored = (_with_counts(docs.drop("held"), [*rare, found.where("data is not null").select("part", "data")], parts)
              .mapInArrow(score, "doc_id long, n_tokens long, n_known long, logs double, score double"))
    below = float(np.log10(total + 0.1 * (kinds + 1)))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), (F.col("logs") - F.col("n_tokens") * below).alias("base_score"), "score")


def run_score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document under a model of nine tenths of ``documents``."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("train"))
    return score_texts(documents).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
