"""Related products and nested product documents.

Related products are scored by shared category (2) and shared brand (1). Pairing every
product with every other product of its category would be quadratic in the largest
category, so candidates are found per (category, brand) group instead: a product's best
``k`` are always among the first ``k + 1`` ids of its own group, of each other brand in its
category, and of each other category in its brand. Only those short lists are joined back
to the products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.plans.catalog import wide_catalog
from vitrina.plans.reviews import approved, product_rating_text
from vitrina.sources.tables import ShopTables


# Reference SQL of related products: every pair of active products, scored and ranked.
RELATED_PRODUCTS_SQL = """
WITH a AS (SELECT id, categoria_id AS c, marca_id AS m FROM productos WHERE activo = TRUE),
pairs AS (
  SELECT x.id AS producto_id, y.id AS relacionado_id,
         (CASE WHEN x.c IS NOT NULL AND x.c = y.c THEN 2 ELSE 0 END)
         + (CASE WHEN x.m IS NOT NULL AND x.m = y.m THEN 1 ELSE 0 END) AS puntaje
  FROM a x JOIN a y ON x.id <> y.id AND (x.c = y.c OR x.m = y.m)),
r AS (SELECT *, row_number() OVER (PARTITION BY producto_id ORDER BY puntaje DESC, relacionado_id) AS rango
      FROM pairs WHERE puntaje > 0)
SELECT producto_id, relacionado_id, CAST(puntaje AS INTEGER) AS puntaje, CAST(rango AS INTEGER) AS rango
FROM r WHERE rango <= 6
"""


def smallest_per_group(df: DataFrame, groups: list[str], order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` of each group.

    ``row_number() <= n`` is planned with a partial per-group limit before the shuffle,
    so a large group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*groups).orderBy(order)
    return df.withColumn("_spg", F.row_number().over(w)).filter(F.col("_spg") <= n).drop("_spg")


def related_products(productos: DataFrame, k: int = 6) -> DataFrame:
    """Up to ``k`` other active products per active product, best score first, then id."""
    act = (productos.filter(F.col("activo") == F.lit(True))
                    .select("id", F.col("categoria_id").alias("c"), F.col("marca_id").alias("m")))
    short = smallest_per_group(act, ["c", "m"], "id", k + 1)

    # Score 3: same category and same brand.
    both = (short.filter(F.col("c").isNotNull() & F.col("m").isNotNull())
                 .select("c", "m", F.col("id").alias("b"), F.lit(3).alias("puntaje")))

    # Score 2: same category, brand different from the product's (or the product has none).
    pairs_c = act.filter(F.col("c").isNotNull()).select("c", F.col("m").alias("ma")).distinct()
    in_cat = short.filter(F.col("c").isNotNull()).select("c", F.col("m").alias("mb"), F.col("id").alias("b"))
    cat_only = (pairs_c.join(in_cat, "c")
                       .filter(F.col("ma").isNull() | ~F.col("mb").eqNullSafe(F.col("ma")))
                       .transform(lambda d: smallest_per_group(d, ["c", "ma"], "b", k + 1))
                       .select("c", F.col("ma").alias("m"), "b", F.lit(2).alias("puntaje")))

    # Score 1: same brand, category different from the product's (or the product has none).
    pairs_m = act.filter(F.col("m").isNotNull()).select("m", F.col("c").alias("ca")).distinct()
    in_brand = short.filter(F.col("m").isNotNull()).select("m", F.col("c").alias("cb"), F.col("id").alias("b"))
    brand_only = (pairs_m.join(in_brand, "m")
                         .filter(F.col("ca").isNull() | ~F.col("cb").eqNullSafe(F.col("ca")))
                         .transform(lambda d: smallest_per_group(d, ["m", "ca"], "b", k + 1))
                         .select(F.col("ca").alias("c"), "m", "b", F.lit(1).alias("puntaje")))

    candidates = both.unionByName(cat_only).unionByName(brand_only)
    joined = (act.join(candidates, act["c"].eqNullSafe(candidates["c"]) & act["m"].eqNullSafe(candidates["m"]))
                 .select(act["id"].alias("producto_id"), "b", "puntaje")
                 .filter(F.col("b") != F.col("producto_id")))
    w = Window.partitionBy("producto_id").orderBy(F.col("puntaje").desc(), F.col("b").asc())
    return (joined.withColumn("rango", F.row_number().over(w))
                  .filter(F.col("rango") <= k)
                  .select("producto_id", F.col("b").cast("long").alias("relacionado_id"),
                          F.col("puntaje").cast("int"), F.col("rango").cast("int")))


def run_related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to six related active products per active product."""
    return related_products(ShopTables(spark, tables_dir).productos)


def product_documents(productos: DataFrame, categorias: DataFrame, marcas: DataFrame, impresoras: DataFrame,
                      valores: DataFrame, atributos: DataFrame, resenas: DataFrame) -> DataFrame:
    """One nested document per product: catalogue names, ordered attributes, approved
    reviews newest first, and the one-decimal rating. Missing children give empty arrays."""
    wide = wide_catalog(productos, categorias, marcas, impresoras).select("id", "nombre", "categoria", "marca",
                                                                          "impresora")
    a = atributos.select(F.col("id").alias("atributo_id"), "nombre", "tipo", "unidad", "orden")
    attr_type = "array<struct<atributo_id:int,nombre:string,tipo:string,valor:string,unidad:string>>"
    attrs = (valores.select("producto_id", "atributo_id", "valor").join(a, "atributo_id", "inner")
                    .groupBy("producto_id")
                    .agg(F.sort_array(F.collect_list(F.struct("orden", "atributo_id", "nombre", "tipo", "valor",
                                                              "unidad"))).alias("_a"))
                    .select(F.col("producto_id").alias("id"),
                            F.transform("_a", lambda s: F.struct(s["atributo_id"].alias("atributo_id"),
                                                                 s["nombre"].alias("nombre"),
                                                                 s["tipo"].alias("tipo"),
                                                                 s["valor"].alias("valor"),
                                                                 s["unidad"].alias("unidad"))).alias("atributos")))
    rev_type = ("array<struct<id:bigint,nombre_cliente:string,calificacion:int,comentario:string,"
                "created_at:timestamp>>")
    revs = (approved(resenas)
            .groupBy("producto_id")
            .agg(F.sort_array(F.collect_list(F.struct("created_at", "id", "nombre_cliente", "calificacion",
                                                      "comentario")), asc=False).alias("_r"))
            .select(F.col("producto_id").alias("id"),
                    F.transform("_r", lambda s: F.struct(s["id"].alias("id"),
                                                         s["nombre_cliente"].alias("nombre_cliente"),
                                                         s["calificacion"].alias("calificacion"),
                                                         s["comentario"].alias("comentario"),
                                                         s["created_at"].alias("created_at"))).alias("resenas")))
    rating = product_rating_text(productos, resenas).select(F.col("producto_id").alias("id"), "calificacion")
    return (wide.join(attrs, "id", "left").join(revs, "id", "left").join(rating, "id", "left")
                .select("id", "nombre", "categoria", "marca", "impresora",
                        F.coalesce("atributos", F.array().cast(attr_type)).alias("atributos"),
                        F.coalesce("resenas", F.array().cast(rev_type)).alias("resenas"),
                        "calificacion"))


def run_product_detail_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per product: names, attributes, reviews, rating."""
    t = ShopTables(spark, tables_dir)
    return product_documents(t.productos, t.categorias, t.marcas, t.impresoras, t.producto_atributos,
                             t.atributos, t.producto_resenas)
