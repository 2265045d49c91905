"""Categories and brands: parent names, product counts, guarded deletes, renames, trees."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import name_slug
from vitrina.operators.hierarchy import BROKEN, CYCLE, walk_up
from vitrina.sources.tables import ShopTables, read_table

CATEGORY_PARENT_NAMES_SQL = """
SELECT c.id, c.nombre, c.padre_id, p.nombre AS categoria_padre
FROM categorias c LEFT JOIN categorias p ON p.id = c.padre_id
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.id, c.nombre, c.slug, c.padre_id, p.nombre AS categoria_padre, c.orden,
       CAST((SELECT COUNT(*) FROM productos x WHERE x.activo = TRUE AND x.categoria_id = c.id) AS BIGINT)
         AS total_productos
FROM categorias c LEFT JOIN categorias p ON p.id = c.padre_id
WHERE c.activo = TRUE
"""

BRAND_PRODUCT_COUNTS_SQL = """
SELECT m.id, m.nombre,
       CAST((SELECT COUNT(*) FROM productos x WHERE x.activo = TRUE AND x.marca_id = m.id) AS BIGINT)
         AS total_productos
FROM marcas m WHERE m.activo = TRUE
"""

ACTIVE_PRODUCT_GUARD_COUNTS_SQL = """
SELECT 'categoria' AS dimension, categoria_id AS ref_id, CAST(COUNT(*) AS BIGINT) AS productos_activos
FROM productos WHERE activo = TRUE AND categoria_id IS NOT NULL GROUP BY categoria_id
UNION ALL
SELECT 'marca', marca_id, CAST(COUNT(*) AS BIGINT)
FROM productos WHERE activo = TRUE AND marca_id IS NOT NULL GROUP BY marca_id
"""


CATEGORY_ANCESTRY_SQL = """
WITH RECURSIVE w(id, cur, path, stop) AS (
  SELECT id, id, [id], CAST(NULL AS VARCHAR) FROM categorias
  UNION ALL
  SELECT w.id, c.padre_id, list_append(w.path, c.padre_id),
         CASE WHEN px.id IS NULL THEN 'roto' WHEN list_contains(w.path, c.padre_id) THEN 'ciclo' END
  FROM w JOIN categorias c ON c.id = w.cur LEFT JOIN categorias px ON px.id = c.padre_id
  WHERE w.stop IS NULL AND c.padre_id IS NOT NULL),
last AS (SELECT id, path, stop FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY len(path) DESC) AS rn FROM w) WHERE rn = 1),
fixed AS (SELECT id, CASE WHEN stop IS NOT NULL THEN path[1:len(path) - 1] ELSE path END AS path,
                 stop IS NOT NULL AS roto FROM last),
steps AS (SELECT f.id, g.i, f.path[g.i] AS node FROM fixed f, LATERAL (SELECT unnest(range(1, len(f.path) + 1)) AS i) g),
names AS (SELECT s.id, string_agg(c.nombre, ' > ' ORDER BY s.i DESC) AS ruta
          FROM steps s JOIN categorias c ON c.id = s.node GROUP BY s.id)
SELECT f.id, CAST(f.path[len(f.path)] AS INTEGER) AS raiz_id, CAST(len(f.path) - 1 AS INTEGER) AS profundidad,
       n.ruta, f.roto
FROM fixed f JOIN names n ON n.id = f.id
"""

CATEGORY_SUBTREE_PRODUCT_COUNTS_SQL = """
WITH RECURSIVE w(id, cur, path, stop) AS (
  SELECT id, id, [id], CAST(NULL AS VARCHAR) FROM categorias
  UNION ALL
  SELECT w.id, c.padre_id, list_append(w.path, c.padre_id),
         CASE WHEN px.id IS NULL THEN 'roto' WHEN list_contains(w.path, c.padre_id) THEN 'ciclo' END
  FROM w JOIN categorias c ON c.id = w.cur LEFT JOIN categorias px ON px.id = c.padre_id
  WHERE w.stop IS NULL AND c.padre_id IS NOT NULL),
anc AS (SELECT DISTINCT id AS leaf, cur AS anc FROM w WHERE stop IS NULL),
d AS (SELECT categoria_id AS id, COUNT(*) AS n FROM productos WHERE activo = TRUE AND categoria_id IS NOT NULL
      GROUP BY categoria_id),
t AS (SELECT a.anc AS id, SUM(d.n) AS n FROM anc a JOIN d ON d.id = a.leaf GROUP BY a.anc)
SELECT c.id, CAST(COALESCE(d.n, 0) AS BIGINT) AS total_directo, CAST(COALESCE(t.n, 0) AS BIGINT) AS total_arbol
FROM categorias c LEFT JOIN d ON d.id = c.id LEFT JOIN t ON t.id = c.id
"""


def _parent_names(categorias: DataFrame) -> DataFrame:
    return categorias.select(F.col("id").alias("_pa_id"), F.col("nombre").alias("categoria_padre"))


def category_parent_names(categorias: DataFrame) -> DataFrame:
    """Every category with the name of its direct parent (NULL when none or unknown)."""
    p = _parent_names(categorias)
    return (categorias.join(p, categorias["padre_id"] == p["_pa_id"], "left")
                      .select("id", "nombre", "padre_id", "categoria_padre"))


def run_category_parent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category with its direct parent's name."""
    return category_parent_names(read_table(spark, tables_dir, "categorias"))


def active_counts(productos: DataFrame, fk: str) -> DataFrame:
    """Active products per non-null value of ``fk``."""
    return (productos.filter((F.col("activo") == F.lit(True)) & F.col(fk).isNotNull())
                     .groupBy(F.col(fk).alias("ref_id"))
                     .agg(F.count(F.lit(1)).cast("long").alias("productos_activos")))


def active_product_guard_counts(productos: DataFrame) -> DataFrame:
    """Active products per category and per brand, the guard of deletions."""
    cat = active_counts(productos, "categoria_id").select(F.lit("categoria").alias("dimension"), "*")
    brand = active_counts(productos, "marca_id").select(F.lit("marca").alias("dimension"), "*")
    return cat.unionByName(brand)


def run_active_product_guard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active products per category and per brand (the delete guard)."""
    return active_product_guard_counts(read_table(spark, tables_dir, "productos"))


def category_product_counts(categorias: DataFrame, productos: DataFrame) -> DataFrame:
    """Active categories with parent name and active products held directly (zero included)."""
    counts = active_counts(productos, "categoria_id")
    active = categorias.filter(F.col("activo") == F.lit(True))
    p = _parent_names(categorias)
    return (active.join(p, active["padre_id"] == p["_pa_id"], "left")
                  .join(counts, active["id"] == counts["ref_id"], "left")
                  .select("id", "nombre", "slug", "padre_id", "categoria_padre", "orden",
                          F.coalesce("productos_activos", F.lit(0)).cast("long").alias("total_productos")))


def run_category_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active categories with parent name and active product counts."""
    t = ShopTables(spark, tables_dir)
    return category_product_counts(t.categorias, t.productos)


def brand_product_counts(marcas: DataFrame, productos: DataFrame) -> DataFrame:
    """Active brands with their number of active products (zero included)."""
    counts = active_counts(productos, "marca_id")
    active = marcas.filter(F.col("activo") == F.lit(True))
    return (active.join(counts, active["id"] == counts["ref_id"], "left")
                  .select("id", "nombre",
                          F.coalesce("productos_activos", F.lit(0)).cast("long").alias("total_productos")))


def run_brand_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active brands with their active product counts."""
    t = ShopTables(spark, tables_dir)
    return brand_product_counts(t.marcas, t.productos)


def guarded_soft_delete(dimension: DataFrame, requested: DataFrame, productos: DataFrame,
                        fk: str) -> tuple[DataFrame, DataFrame]:
    """Deactivate the requested rows of a dimension unless active products still use them.

    Returns the new dimension table and one outcome row per requested id:
    ``rechazado`` (active products refer to it, with their number), ``desactivado`` or
    ``no_encontrado``.
    """
    ids = requested.select(F.col("id")).distinct()
    counts = active_counts(productos, fk)
    known = dimension.select(F.col("id").alias("_known")).distinct()
    outcome = (ids.join(counts, ids["id"] == counts["ref_id"], "left")
                  .join(known, ids["id"] == known["_known"], "left")
                  .select("id", F.coalesce("productos_activos", F.lit(0)).cast("long").alias("productos_activos"),
                          F.col("_known").isNotNull().alias("_exists")))
    outcome = outcome.select(
        "id",
        F.when(F.col("productos_activos") > 0, F.lit("rechazado"))
         .when(F.col("_exists"), F.lit("desactivado"))
         .otherwise(F.lit("no_encontrado")).alias("resultado"),
        "productos_activos")
    done = outcome.filter(F.col("resultado") == "desactivado").select(F.col("id").alias("_off"))
    new_table = (dimension.join(done, dimension["id"] == done["_off"], "left")
                          .withColumn("activo", F.when(F.col("_off").isNotNull(), F.lit(False))
                                      .otherwise(F.col("activo")))
                          .drop("_off"))
    return new_table, outcome


def rename_categories(categorias: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``(id, nombre_nuevo)`` renames; a non-empty new name also regenerates the slug.
    An empty new name changes nothing."""
    ch = (changes.filter(F.col("nombre_nuevo").isNotNull() & (F.col("nombre_nuevo") != ""))
                 .groupBy(F.col("id").alias("_ch_id")).agg(F.max("nombre_nuevo").alias("_nuevo")))
    out = categorias.join(ch, categorias["id"] == ch["_ch_id"], "left")
    hit = F.col("_ch_id").isNotNull()
    return (out.withColumn("slug", F.when(hit, name_slug(F.col("_nuevo"))).otherwise(F.col("slug")))
               .withColumn("nombre", F.when(hit, F.col("_nuevo")).otherwise(F.col("nombre")))
               .drop("_ch_id", "_nuevo"))


def category_ancestry(categorias: DataFrame) -> DataFrame:
    """Path from the root to every category, following parents to any depth."""
    walked = walk_up(categorias.select("id", "padre_id"))
    names = categorias.select(F.col("id").alias("_n_id"), F.col("nombre").alias("_n"))
    steps = (walked.select("id", F.posexplode("path").alias("pos", "node"))
                   .join(names, F.col("node") == F.col("_n_id"), "left")
                   .groupBy("id").agg(F.sort_array(F.collect_list(F.struct(F.col("pos"), F.col("_n"))), False)
                                      .alias("_steps")))
    return (walked.join(steps, "id", "left")
                  .select("id",
                          F.element_at("path", -1).cast("int").alias("raiz_id"),
                          (F.size("path") - 1).cast("int").alias("profundidad"),
                          F.array_join(F.transform("_steps", lambda s: s["_n"]), " > ").alias("ruta"),
                          F.col("fin").isin(BROKEN, CYCLE).alias("roto")))


def run_category_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-to-category path of every category, to any depth, flagging broken chains."""
    return category_ancestry(read_table(spark, tables_dir, "categorias"))


def category_subtree_product_counts(categorias: DataFrame, productos: DataFrame) -> DataFrame:
    """Active products held by each category directly and through all its descendants."""
    walked = walk_up(categorias.select("id", "padre_id"))
    direct = active_counts(productos, "categoria_id")
    ancestors = walked.select(F.col("id").alias("_leaf"), F.explode(F.array_distinct("path")).alias("_anc"))
    tree = (ancestors.join(direct, ancestors["_leaf"] == direct["ref_id"], "inner")
                     .groupBy("_anc").agg(F.sum("productos_activos").alias("_tree")))
    base = categorias.select("id")
    return (base.join(direct, base["id"] == direct["ref_id"], "left")
                .join(tree, base["id"] == tree["_anc"], "left")
                .select("id", F.coalesce("productos_activos", F.lit(0)).cast("long").alias("total_directo"),
                        F.coalesce("_tree", F.lit(0)).cast("long").alias("total_arbol")))


def run_category_subtree_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active products per category, directly and through all sub-categories."""
    t = ShopTables(spark, tables_dir)
    return category_subtree_product_counts(t.categorias, t.productos)


def create_rows(target: DataFrame, batch: DataFrame, with_slug: bool = False,
                name_col: str = "nombre") -> DataFrame:
    """New rows for a dimension (categories, brands, fairs) from a batch of names.

    Names already in ``target`` (or repeated in the batch) are skipped; the rest get ids
    after the current maximum in name order, numbered without gathering the batch in one
    task, and a slug made from the name when ``with_slug``. A name whose slug is taken, in
    ``target`` or by an earlier name, is skipped too.
    """
    from vitrina.operators.changes import insert_if_absent
    from vitrina.operators.ranking import row_numbers

    fresh = insert_if_absent(target, batch.filter(F.col(name_col).isNotNull()), [[name_col]])
    if with_slug:
        slugged = fresh.withColumn("slug", name_slug(F.col(name_col)))
        taken = target if "slug" in target.columns else target.select(name_slug(F.col(name_col)).alias("slug"))
        fresh = insert_if_absent(taken, slugged, [["slug"]], order_col=name_col)
    top = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = row_numbers(fresh, [F.col(name_col).asc()], name="_n")
    out = numbered.withColumn("id", (top + F.col("_n")).cast(target.schema["id"].dataType)).drop("_n")
    return out.select("id", *[c for c in out.columns if c != "id"])


def create_dimensions_job(spark: SparkSession, tables_dir: str, batches: Mapping[str, DataFrame],
                          out_root: str | None = None) -> DataFrame:
    """Create categories, brands and fairs; ``batches`` holds the new rows by table name.

    Returns the created rows as (tabla, id, nombre, slug); tables without slugs have NULL there. New rows are
    active unless the batch says otherwise. With ``out_root`` each table is written with its new rows.
    """
    from vitrina.sources.sinks import write_version

    t, created = ShopTables(spark, tables_dir), None
    for name, batch in batches.items():
        target = t[name]
        new = create_rows(target, batch, with_slug="slug" in target.columns)
        if out_root:
            defaults = {"activo": F.lit(True), "created_at": F.current_timestamp()}
            filled = new.withColumns({c: v for c, v in defaults.items() if c in target.columns and c not in new.columns})
            write_version(target.unionByName(filled, allowMissingColumns=True), out_root, name)
        slug = F.col("slug") if "slug" in new.columns else F.lit(None).cast("string").alias("slug")
        part = new.select(F.lit(name).alias("tabla"), F.col("id").cast("long").alias("id"), "nombre", slug)
        created = part if created is None else created.unionByName(part)
    return created


def guarded_delete_job(spark: SparkSession, tables_dir: str, requested: DataFrame, table: str = "categorias",
                       out_root: str | None = None) -> DataFrame:
    """Deactivate the requested categories (``table="categorias"``) or brands (``"marcas"``),
    refusing those with active products; with ``out_root`` the updated table is written as a
    new version. Returns one outcome row per requested id."""
    from vitrina.sources.sinks import write_version

    t = ShopTables(spark, tables_dir)
    fk = {"categorias": "categoria_id", "marcas": "marca_id"}[table]
    new_table, outcome = guarded_soft_delete(t[table], requested, t.productos, fk)
    if out_root:
        write_version(new_table, out_root, table)
    return outcome


def rename_job(spark: SparkSession, tables_dir: str, changes: DataFrame, out_root: str | None = None) -> DataFrame:
    """Apply (id, nombre_nuevo) renames to the categories; with ``out_root`` the updated
    table is written as a new version. Returns the renamed table."""
    from vitrina.sources.sinks import write_version

    out = rename_categories(ShopTables(spark, tables_dir).categorias, changes)
    if out_root:
        write_version(out, out_root, "categorias")
    return out


def seed_job(spark: SparkSession, tables_dir: str, batch: DataFrame, order_col: str,
             out_root: str | None = None) -> DataFrame:
    """Insert seed categories whose name and slug are both new (first of the batch wins);
    with ``out_root`` the categories are written with them, under new ids. Returns the inserted rows."""
    from vitrina.operators.changes import insert_if_absent
    from vitrina.operators.ranking import with_new_ids
    from vitrina.sources.sinks import write_version

    categorias = ShopTables(spark, tables_dir).categorias
    inserted = insert_if_absent(categorias, batch, [["nombre"], ["slug"]],
                                order_col=order_col)
    if out_root:
        new = with_new_ids(inserted, categorias, [order_col]).withColumn("created_at", F.current_timestamp())
        write_version(categorias.unionByName(new.drop(order_col), allowMissingColumns=True), out_root, "categorias")
    return inserted
