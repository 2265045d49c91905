"""Mix sources to target weights: whole copies first, then Pareto order sampling for the rest.

A document of a source that is to give 1.7 times its words is taken once for certain and once more with
a probability of about 0.7: longer documents have better odds than short ones, and the expected words
still add up to the target. Documents are ranked by random odds over inclusion odds, and the first of each
source are taken until the words add up to its target, so the sample has a fixed size. The
cut in the ranking is found from sums per bin of ranks; no source is gathered or sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BINS = 1024
_FEW_SOURCES = 10_000


def word_count(text: str) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: weighted shares of all words, capped, the excess reshared.

    ``weights`` repeat over the sources by code point, NULL last. With shares capped at
    ``most_repeats`` times the source, source ``i`` is capped exactly if its size per weight is below
    that of the first source that is not; one pass over the sorted ratios finds where.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sized = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    sized = sized.withColumn("cap", F.col("source_size") * float(most_repeats)).withColumn("ratio", F.col("cap") / F.col("weight"))
    ranked = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    sized = (sized.withColumn("left", F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             .withColumn("weights", F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("level", F.col("left") / F.col("weights")))
    # Sources are capped while their ratio is below the level that the rest would share.
    level = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "source", "level"))).over(whole)["level"]
    return sized.withColumn("level", level).select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def inclusion(part: Column, preference: Column, mean: Column) -> Column:
    """Probability of one more copy, strictly between 0 and 1 where ``part`` is.

    ``preference`` is between 0 and 1 and ``mean`` its mean over the source's words, so the expected words
    stay ``part`` of the source.
    """
    return part + part * (1 - part) * (preference - mean)


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often each document goes into a mix of sources with the given weights.

    The mix has as many words as the input. Returns the input's columns and, last, ``size`` (words),
    ``source_size``, ``target`` (words the mix is to take from the source) and ``copies`` (0 to
    ``most_repeats``). Draws depend on ``seed``, doc_id and text alone, so reruns agree and rows that
    repeat are drawn together. NULL texts have size 0 and, as other empty texts, only whole copies. NULL is
    a source of its own, last in order.
    """
    mine = {f"_{i}": c for i, c in enumerate(documents.columns)}  # any names may occur in the input
    # Texts of a few hundred words and more are preferred to fragments.
    preference = F.col("size") / (F.col("size") + 300.0)
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    rows = documents.select(F.col("source").cast("string").alias("source"),
                            word_count("text").alias("size"), draw.alias("draw")).checkpoint()
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.try_divide(F.sum(F.col("size") * preference), F.sum("size")).alias("mean")).checkpoint()
    # Few sources go to every task, so that a large one is not read by a single task.
    to_all = F.broadcast if sources.count() <= _FEW_SOURCES else lambda few: few
    targets = (source_targets(sources.drop("mean"), weights, most_repeats)
               .join(sources.select(F.col("source").alias("of"), F.coalesce("mean", F.lit(0.0)).alias("mean")), F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (targets.withColumn("whole", F.least(F.floor(rate + 1e-9), F.lit(most_repeats)).cast("int"))
               .withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
               .withColumn("rest", F.col("part") * F.col("source_size")).checkpoint())
    # Random odds over inclusion odds, mapped to 0..1, which keeps their order.
    odds = inclusion(F.col("part"), preference, F.col("mean"))
    over, under = F.col("draw") * (1 - odds), (1 - F.col("draw")) * odds
    rank = F.try_divide(over, over + under)
    ranked = (rows.join(to_all(targets.select(F.col("source").alias("of"), "part", "mean")), F.col("source").eqNullSafe(F.col("of")))
              .where("part > 0 and size > 0")
              .select("source", "size", rank.alias("rank")))
    # Narrow the bin that holds the cut until it is as fine as the ranks are.
    cuts = targets.select(F.col("source").alias("of"), F.lit(0.0).alias("low"), F.lit(1.0).alias("width"), F.col("rest").alias("missing"))
    for _ in range(4):
        inside = ranked.join(to_all(cuts), F.col("source").eqNullSafe(F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + F.col("width")))
        bins = (inside.withColumn("bin", F.least(F.floor((F.col("rank") - F.col("low")) / F.col("width") * _BINS), F.lit(_BINS - 1)))
                .groupBy("of", "low", "width", "missing", "bin").agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bin"))
        # The bin whose words cross the target; a source with too few words is taken whole.
        crossing = (bins.withColumn("upto", upto).where("upto >= missing").groupBy("of", "low", "width", "missing")
                    .agg(F.min(F.struct("bin", "upto", "words")).alias("b"))
                    .select("of", (F.col("low") + F.col("b.bin") * F.col("width") / _BINS).alias("low"), (F.col("width") / _BINS).alias("width"),
                            (F.col("missing") - F.col("b.upto") + F.col("b.words")).alias("missing"), (F.col("b.words")).alias("words")))
        cuts = crossing.checkpoint()
    # The document at the cut goes in if that comes nearer to the target.
    limit = F.when(F.col("missing") * 2 >= F.col("words"), F.col("low") + F.col("width")).otherwise(F.col("low"))
    plan = (targets.join(cuts.select(F.col("of"), limit.alias("limit")), F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of"), "source_size", "target", "whole", "part", "mean", F.coalesce("limit", F.lit(2.0)).alias("limit")))
    wide = documents.select(*(F.col(f"`{c}`").alias(i) for i, c in mine.items()), F.col("source").cast("string").alias("source"),
                            word_count("text").alias("size"), draw.alias("draw"))
    joined = wide.join(to_all(plan), F.col("source").eqNullSafe(F.col("of")))
    more = F.when((F.col("part") > 0) & (F.col("size") > 0) & (rank < F.col("limit")), 1).otherwise(0)
    return joined.select(*(F.col(i).alias(c) for i, c in mine.items()), "size", "source_size", "target", (F.col("whole") + more).alias("copies"))


def mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with ``copy`` counting from 1."""
    plan = mix_sources(documents, weights, most_repeats, seed).where("copies > 0")
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of all sources takes from each document of ``documents``."""
    plan = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
