"""Looking up many keys at once, marking the ones that do not exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_keys(keys: DataFrame, table: DataFrame, key: str, found_col: str = "found") -> DataFrame:
    """Each distinct requested ``key`` once, with the matching row of ``table`` (unique on
    ``key``) and ``found``; columns are NULL for keys that do not exist."""
    k = keys.select(key).distinct()
    marked = table.withColumn("_lk_hit", F.lit(True))
    out = k.join(marked, key, "left")
    cols = [c for c in table.columns if c != key]
    return out.select(key, F.coalesce("_lk_hit", F.lit(False)).alias(found_col), *cols)


def lookup_id_or_slug(keys: DataFrame, productos: DataFrame, key_col: str = "clave") -> DataFrame:
    """Resolve text keys that are either a numeric id or a slug.

    A key that reads entirely as a whole number (after trimming white space) is matched to
    ``id``, any other key to ``slug`` by exact text. Two equi-joins instead of one join with
    an OR condition, which Spark could only run as a nested loop.
    """
    k = keys.select(key_col).distinct()
    as_id = F.regexp_replace(F.col(key_col), r"^\s+|\s+$", "")
    k = k.withColumn("_num", F.when(as_id.rlike(r"^[+-]?[0-9]+$"), as_id.try_cast("long")))
    by_id = (k.filter(F.col("_num").isNotNull())
               .join(productos.select(F.col("id").alias("_num"), F.col("id").alias("_hit_id")), "_num", "left"))
    by_slug = (k.filter(F.col("_num").isNull())
                 .join(productos.filter(F.col("slug").isNotNull())
                       .select(F.col("slug").alias(key_col), F.col("id").alias("_hit_id")), key_col, "left"))
    both = (by_id.select(key_col, "_hit_id").unionByName(by_slug.select(key_col, "_hit_id"))
                 .groupBy(key_col).agg(F.min("_hit_id").alias("_hit_id")))
    return both.select(key_col, F.col("_hit_id").isNotNull().alias("found"), F.col("_hit_id").alias("id"))
