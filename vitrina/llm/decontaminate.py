"""Benchmark decontamination by winnowing, in DataFrame operations only.

Of every run of 13 words, the smallest hash of its 7-word grams is a fingerprint. Two texts that share
13 words share the fingerprint of that run, at the same place in it, so a join on fingerprints
misses none. Each hit is then extended to both sides, word by word, and counts if 13 words agree.
Benchmark items of fewer than 13 words are looked up as wholes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import job_dir

RUN = 13
GRAM = 7
_REACH = RUN - GRAM
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r"[\x00-/:-@\[-`{-\x7F]+"


def word_hashes(text: str) -> Column:
    """Hashes of the words (letters, digits and characters beyond ASCII), with A-Z in lower case."""
    body = F.coalesce(F.col(text), F.lit(""))
    # lower() is the faster of the two and does the same where all characters are ASCII.
    lower = F.when(F.octet_length(body) == F.char_length(body), F.lower(body)).otherwise(F.translate(body, _UPPER, _LOWER))
    return F.transform(F.array_remove(F.split(lower, _GAPS), ""), lambda w: F.xxhash64(w))


def with_runs(df: DataFrame, name: str, values: str, size: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: ``join`` over every run of ``size`` values; empty if there are fewer values.

    Runs of two are joined from values, runs of four from runs of two, and so on; the last step
    overlaps.
    """
    df, width = df.withColumn(name, F.col(values)), 1
    while width < size:
        step = min(width, size - width)
        later = F.slice(name, step + 1, F.greatest(F.size(name) - step, F.lit(0)))
        df, width = df.withColumn(name, F.zip_with(name, later, lambda a, b: join(a, b))), width + step
    return df.withColumn(name, F.slice(name, 1, F.greatest(F.size(values) - size + 1, F.lit(0))))


def with_fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """Add ``prints``, the winnowed grams and all runs of the ``short`` sizes, from ``words``; also ``grams`` and ``run<n>``."""
    texts = with_runs(texts, "grams", "words", GRAM, F.xxhash64)
    texts = with_runs(texts, "least", "grams", _REACH + 1, F.least)
    for n in short:
        texts = with_runs(texts, f"run{n}", "words", n, F.xxhash64)
    return texts.withColumn("prints", F.array_distinct(F.concat("least", *(f"run{n}" for n in short))))


def _places(runs: str) -> Column:
    """Where in ``runs`` the hash ``print`` stands."""
    return F.filter(F.sequence(F.lit(0), F.size(runs) - 1), lambda i: F.get(runs, i) == F.col("print"))


def _agreeing(places: Column) -> Column:
    """How many of the first flags in an array are true."""
    return F.coalesce(F.nullif(F.array_position(places, F.lit(False)), F.lit(0)) - 1, F.size(places)).cast("int")


def contamination(documents: DataFrame, benchmark: DataFrame, work_dir: str, least_percent: int = 5) -> DataFrame:
    """Find the words of each document that lie in a 13-word run of a benchmark item.

    Returns, per input row, ``doc_id``, ``content`` (a hash of the text), ``n_words``, ``n_hit`` (words inside
    such runs), ``items`` (sorted ids, as text, of the items that have them) and ``contaminated`` (some
    word is hit, and ``least_percent`` of all words at least). Case is ignored in A-Z; an item of
    fewer than 13 words must occur as a whole; items and documents without words (NULL texts, too)
    match nothing. Items with a NULL id count for the hits and are not listed. Other columns are
    ignored. The benchmark's fingerprints are written to ``work_dir``, so that Spark knows their
    size: it sends them to all tasks below its broadcast limit and joins by shuffle otherwise.
    """
    spark = documents.sparkSession
    # Items with the same words are one entry.
    (benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_hashes("text").alias("words")).where(F.size("words") > 0)
     .groupBy(F.xxhash64("words").alias("entry")).agg(F.first("words").alias("words"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
     .write.parquet(f"{work_dir}/entries"))
    entries = spark.read.parquet(f"{work_dir}/entries")
    short = sorted(r.n for r in entries.select(F.size("words").alias("n")).where(F.col("n") < RUN).distinct().collect())  # 12 at most
    around = F.transform(F.sequence(F.lit(-_REACH), F.lit(RUN - 1)), lambda i: F.get("words", F.col("at") + i))
    long = (with_fingerprints(entries.where(F.size("words") >= RUN), []).select("entry", "words", "prints", F.posexplode("grams").alias("at", "print"))
            .where(F.array_contains("prints", F.col("print"))).select("entry", F.lit(RUN).alias("size"), "print", around.alias("theirs")))
    for n in short:
        small = with_fingerprints(entries.where(F.size("words") == n), [n])
        long = long.union(small.select("entry", F.lit(n).alias("size"), F.get(f"run{n}", F.lit(0)).alias("print"), F.lit(None).cast("array<bigint>").alias("theirs")))
    long.distinct().write.parquet(f"{work_dir}/prints")
    prints = spark.read.parquet(f"{work_dir}/prints")

    known = (with_fingerprints(documents.select("doc_id", F.xxhash64("text").alias("content"), word_hashes("text").alias("words")), short)
             .select("doc_id", "content", F.size("words").cast("long").alias("n_words"), "prints").checkpoint())
    hits = (known.select("content", F.explode("prints").alias("print")).join(prints, "print")
            .groupBy("content").agg(F.collect_set(F.struct("print", "size", "entry", "theirs")).alias("hits")))
    texts = (documents.select(F.xxhash64("text").alias("content"), "text").join(hits, "content").dropDuplicates(["content"])
             .select("content", "hits", word_hashes("text").alias("words")))
    near = with_fingerprints(texts, short).drop("least", "prints").select("*", F.inline("hits"))
    at = F.when(F.col("size") == RUN, _places("grams"))
    for n in short:
        at = at.when(F.col("size") == n, _places(f"run{n}"))
    near = near.withColumn("at", F.explode(at)).select(
        "content", "entry", "size", "at", F.zip_with(around, "theirs", lambda a, b: F.coalesce(a == b, F.lit(False))).alias("same"))
    # Words that agree before the fingerprint, and from its first word on.
    spans = (near.withColumn("left", F.when(F.col("size") < RUN, 0).otherwise(_agreeing(F.reverse(F.slice("same", 1, _REACH)))))
             .withColumn("right", F.when(F.col("size") < RUN, F.col("size")).otherwise(_agreeing(F.slice("same", _REACH + 1, RUN))))
             .where((F.col("size") < RUN) | ((F.col("left") + F.col("right") >= RUN) & (F.col("right") >= GRAM))).checkpoint())
    covered = (spans.select("content", F.explode(F.sequence(F.col("at") - F.col("left"), F.col("at") + F.col("right") - 1)).alias("word"))
               .distinct().groupBy("content").agg(F.count(F.lit(1)).alias("n_hit")))
    items = (spans.select("content", "entry").distinct().join(entries.select("entry", "item_ids"), "entry")
             .groupBy("content").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (known.drop("prints").join(covered.join(items, "content"), "content", "left")
            .select("doc_id", "content", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated")))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, work_dir: str, least_percent: int = 5) -> DataFrame:
    """The rows of ``documents``, all columns, whose texts are not contaminated."""
    found = contamination(documents, benchmark, work_dir, least_percent).where("contaminated").select("content").distinct()
    return documents.join(found, F.xxhash64(documents["text"]) == found["content"], "left_anti")


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every document of ``documents`` that stems from items of ``benchmark``."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
                          job_dir(spark, "contamination"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")
