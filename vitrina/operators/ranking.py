"""Row numbering that no single task has to hold.

``Window.partitionBy(g).orderBy(o)`` sends each group to one task, and a window without a
partition sends the whole table to one task. When one group may hold a large share of all
rows (a best-selling product, the whole catalogue) that task becomes the job. Here the rows
are range-partitioned on ``(group, order)`` instead, so a large group is spread over many
consecutive partitions; each partition numbers its rows locally and a small per-partition
count table supplies the offset of every (partition, group) slice.

The numbered rows are checkpointed to the shared checkpoint folder before they are used
twice (for the slice counts and for the final positions): the range boundaries come from
a sample, and a recomputation on lost executors must not see different boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_numbers(df: DataFrame, order: Sequence[Column | str],
                partition_by: Sequence[str] = (), name: str = "rn",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` within its ``partition_by`` group.

    Equal to ``row_number() over (partition by ... order by ...)``; ties get distinct
    consecutive numbers in an arbitrary order, as with ``row_number``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + [_name(o) for o in order]
    tagged = (df.repartitionByRange(n, *sort_keys)
                .sortWithinPartitions(*sort_keys)
                .withColumn("_rk_part", F.spark_partition_id())
                .withColumn("_rk_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS))
                .checkpoint(eager=True))
    slices = (tagged.groupBy("_rk_part", *groups)
                    .agg(F.min("_rk_local").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n")))
    before = Window.partitionBy(*groups).orderBy("_rk_part") if groups else Window.orderBy("_rk_part")
    slices = slices.withColumn(
        "_rk_offset",
        F.coalesce(F.sum("_rk_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = (slices.select("_rk_part", *groups, "_rk_first", "_rk_offset")
                     .withColumnsRenamed({g: f"_rk_g_{g}" for g in groups})
                     .withColumnRenamed("_rk_part", "_rk_part2"))
    joined = tagged.join(offsets,
                         on=[tagged["_rk_part"] == F.col("_rk_part2")]
                         + [tagged[g].eqNullSafe(F.col(f"_rk_g_{g}")) for g in groups],
                         how="inner")
    out = joined.withColumn(name, (F.col("_rk_offset") + F.col("_rk_local") - F.col("_rk_first") + 1)
                            .cast("long"))
    return out.drop("_rk_part", "_rk_part2", "_rk_local", "_rk_first", "_rk_offset",
                    *[f"_rk_g_{g}" for g in groups])


def with_new_ids(rows: DataFrame, target: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``rows`` with the ids after the largest one of ``target`` (from 1 when it is empty), in ``order``, without gaps."""
    top = target.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = row_numbers(rows.drop("id"), order, name="_rk_new")
    return numbered.withColumn("id", (F.lit(top) + F.col("_rk_new")).cast(target.schema["id"].dataType)).drop("_rk_new")
