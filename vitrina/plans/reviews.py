"""Review ratings, review pages and review roll-ups.

Reviews are skewed towards a few products, so every figure here is first aggregated per
product (partial aggregation collapses a hot product inside each map task) and only the
per-product result is joined to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.joins import left_join_nullable
from vitrina.operators.ranking import row_numbers
from vitrina.sources.tables import ShopTables

PRODUCT_RATINGS_SQL = """
SELECT p.id AS producto_id, COALESCE(AVG(r.calificacion), 0) AS calificacion_promedio,
       CAST(COUNT(r.id) AS BIGINT) AS total_resenas
FROM productos p LEFT JOIN producto_resenas r ON r.producto_id = p.id AND r.aprobado = TRUE
GROUP BY p.id
"""

PRODUCT_RATING_TEXT_SQL = """
WITH s AS (
  SELECT p.id AS producto_id, SUM(r.calificacion) AS s, COUNT(r.id) AS n
  FROM productos p LEFT JOIN producto_resenas r ON r.producto_id = p.id AND r.aprobado = TRUE
  GROUP BY p.id)
SELECT producto_id,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * floor((20 * abs(s) + n) / (2 * n)) / 10 AS DECIMAL(20,1)) AS VARCHAR) END
         AS calificacion,
       CAST(n AS BIGINT) AS total_resenas
FROM s
"""

REVIEW_PAGES_SQL = """
SELECT r.producto_id, r.id, r.nombre_cliente, r.calificacion, r.comentario, r.created_at,
       u.nombre AS usuario_nombre,
       CAST(row_number() OVER (PARTITION BY r.producto_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) AS BIGINT) AS posicion,
       CAST(ceil(row_number() OVER (PARTITION BY r.producto_id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) / 10.0) AS BIGINT) AS pagina
FROM producto_resenas r LEFT JOIN usuarios u ON u.id = r.usuario_id
WHERE r.aprobado = TRUE
"""

REVIEW_SCORE_BY_CATEGORY_SQL = """
SELECT p.categoria_id, c.nombre AS categoria, CAST(COUNT(*) AS BIGINT) AS resenas,
       AVG(r.calificacion) AS promedio, CAST(COUNT(DISTINCT r.producto_id) AS BIGINT) AS productos
FROM producto_resenas r
JOIN productos p ON p.id = r.producto_id
LEFT JOIN categorias c ON c.id = p.categoria_id
WHERE r.aprobado = TRUE
GROUP BY p.categoria_id, c.nombre
"""


PENDING_REVIEWS_SQL = """
SELECT producto_id, CAST(COUNT(*) AS BIGINT) AS pendientes,
       CAST(COUNT(*) FILTER (WHERE aprobado IS NULL) AS BIGINT) AS sin_revisar,
       MIN(created_at) AS mas_antigua
FROM producto_resenas WHERE aprobado IS NULL OR aprobado = FALSE
GROUP BY producto_id
"""


def approved(resenas: DataFrame) -> DataFrame:
    """Reviews that count: ``aprobado`` true (false and NULL do not)."""
    return resenas.filter(F.col("aprobado") == F.lit(True))


def score_sums(resenas: DataFrame) -> DataFrame:
    """Per product: number and sum of approved scores."""
    return (approved(resenas).groupBy("producto_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("calificacion").alias("_s")))


def product_ratings(productos: DataFrame, resenas: DataFrame) -> DataFrame:
    """Mean approved score and number of approved reviews of every product; 0 when none."""
    sums = score_sums(resenas)
    return (productos.select(F.col("id").alias("producto_id"))
                     .join(sums, "producto_id", "left")
                     .select("producto_id",
                             F.coalesce(F.col("_s") / F.col("_n"), F.lit(0.0)).cast("double")
                              .alias("calificacion_promedio"),
                             F.coalesce("_n", F.lit(0)).cast("long").alias("total_resenas")))


def run_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved mean score and count per product."""
    t = ShopTables(spark, tables_dir)
    return product_ratings(t.productos, t.producto_resenas)


def one_decimal_mean(total, count) -> F.Column:
    """Exact mean ``total / count`` rounded to one decimal, halves away from zero, as text
    with exactly one decimal (``'4.0'``). Integer arithmetic, so no binary rounding."""
    num = F.lit(20) * F.abs(total).cast("long") + count
    den = F.lit(2) * count
    tenths = F.signum(total).cast("long") * ((num - F.pmod(num, den)) / den).cast("long")
    return (tenths.cast("decimal(20,0)") / F.lit(10)).cast("decimal(20,1)").cast("string")


def product_rating_text(productos: DataFrame, resenas: DataFrame) -> DataFrame:
    """Approved mean per product as one-decimal text, NULL for products without reviews."""
    sums = score_sums(resenas)
    return (productos.select(F.col("id").alias("producto_id"))
                     .join(sums, "producto_id", "left")
                     .select("producto_id",
                             F.when(F.col("_n") > 0, one_decimal_mean(F.col("_s"), F.col("_n")))
                              .alias("calificacion"),
                             F.coalesce("_n", F.lit(0)).cast("long").alias("total_resenas")))


def run_product_rating_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved mean per product as one-decimal text."""
    t = ShopTables(spark, tables_dir)
    return product_rating_text(t.productos, t.producto_resenas)


def review_pages(resenas: DataFrame, usuarios: DataFrame, limite: int = 10) -> DataFrame:
    """Approved reviews per product, newest first, numbered and cut into pages.

    Positions come from :func:`row_numbers`, so a product with a large share of all
    reviews is numbered by many tasks, not one; reviews without a user skip the user join.
    """
    u = usuarios.select(F.col("id").alias("_u_id"), F.col("nombre").alias("usuario_nombre"))
    named = left_join_nullable(approved(resenas), u, "usuario_id", "_u_id")
    ranked = row_numbers(named, [F.col("created_at").desc_nulls_last(), F.col("id").desc()],
                         partition_by=["producto_id"], name="posicion")
    return ranked.select("producto_id", "id", "nombre_cliente", "calificacion", "comentario", "created_at",
                         "usuario_nombre", "posicion",
                         F.ceil(F.col("posicion") / F.lit(int(limite))).cast("long").alias("pagina"))


def run_review_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved reviews per product, newest first, numbered in pages of ten."""
    t = ShopTables(spark, tables_dir)
    return review_pages(t.producto_resenas, t.usuarios)


def review_score_by_category(resenas: DataFrame, productos: DataFrame, categorias: DataFrame) -> DataFrame:
    """Approved review count, mean score and reviewed products per product category."""
    per_product = score_sums(resenas)
    p = productos.select(F.col("id").alias("producto_id"), "categoria_id")
    per_cat = (per_product.join(p, "producto_id", "inner")
               .groupBy("categoria_id")
               .agg(F.sum("_n").cast("long").alias("resenas"), F.sum("_s").alias("_s"),
                    F.count(F.lit(1)).cast("long").alias("productos")))
    c = categorias.select(F.col("id").alias("_c_id"), F.col("nombre").alias("categoria"))
    return (per_cat.join(c, per_cat["categoria_id"] == c["_c_id"], "left")
                   .select("categoria_id", "categoria", "resenas",
                           (F.col("_s") / F.col("resenas")).cast("double").alias("promedio"), "productos"))


def run_review_score_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved review count and mean per product category."""
    t = ShopTables(spark, tables_dir)
    return review_score_by_category(t.producto_resenas, t.productos, t.categorias)


def pending_reviews(resenas: DataFrame) -> DataFrame:
    """Moderation queue: per product, reviews not shown in the shop (``aprobado`` false or
    NULL), how many were never looked at (NULL), and the oldest one waiting."""
    waiting = resenas.filter(F.col("aprobado").isNull() | (F.col("aprobado") == F.lit(False)))
    return waiting.groupBy("producto_id").agg(
        F.count(F.lit(1)).cast("long").alias("pendientes"),
        F.count_if(F.col("aprobado").isNull()).cast("long").alias("sin_revisar"),
        F.min("created_at").alias("mas_antigua"))


def run_pending_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews waiting for approval per product."""
    return pending_reviews(ShopTables(spark, tables_dir).producto_resenas)
