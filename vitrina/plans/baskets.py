"""Products that customers buy in the same fair sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources import requests as rq
from vitrina.sources.tables import read_table


def sale_baskets(solicitudes: DataFrame) -> DataFrame:
    """The distinct products of each valid sale request, in ascending order: (solicitud_id, productos).

    Quantities do not matter; requests without a product are left out.
    """
    reqs = rq.distinct_requests(solicitudes.filter((F.col("metodo") == "POST") & (F.col("ruta") == rq.SALES_ROUTE)))
    coded = rq.with_body(reqs).withColumn("_motivo", rq.validation_code(F.col("metodo"), F.col("ruta"), F.col("_body")))
    lines = F.when(F.col("_motivo").isNull(), F.from_json(F.col("_body")["ventas"], "array<string>"))
    products = F.transform(lines, lambda e: F.from_json(e, "map<string,string>")["producto_id"].try_cast("long"))
    return (coded.select("solicitud_id", F.array_sort(F.array_distinct(F.array_compact(products))).alias("productos"))
                 .filter(F.size("productos") > 0))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products that shares a basket, with its baskets and how often chance would explain it.

    ``lift`` is above 1 where a pair is bought together more often than its products' own frequencies suggest.
    Pairs are made within a basket, one product at a time, and each task adds up its own before the
    shuffle, so a product that is in most baskets costs no more than others.
    """
    baskets = baskets.select("productos").checkpoint()
    single = baskets.select(F.explode("productos").alias("producto")).groupBy("producto").agg(F.count(F.lit(1)).alias("canastas"))
    pairs = (baskets.select("productos", F.posexplode("productos").alias("_at", "producto_a"))
             .select("producto_a", F.explode(F.slice("productos", F.col("_at") + 2, F.size("productos"))).alias("producto_b"))
             .groupBy("producto_a", "producto_b").agg(F.count(F.lit(1)).alias("juntos")))
    a, b = (single.withColumnsRenamed({"producto": f"producto_{x}", "canastas": f"canastas_{x}"}) for x in "ab")
    return (pairs.join(a, "producto_a").join(b, "producto_b").crossJoin(F.broadcast(baskets.agg(F.count(F.lit(1)).alias("_all"))))
                 .select("producto_a", "producto_b", "juntos", "canastas_a", "canastas_b",
                         (F.col("juntos") * F.col("_all").cast("double") / (F.col("canastas_a") * F.col("canastas_b").cast("double"))).alias("lift")))


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same sale requests, with their lift."""
    return bought_together(sale_baskets(read_table(spark, tables_dir, "solicitudes")))
