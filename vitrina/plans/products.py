"""Product changes from logged requests: creation, patches, soft and hard deletes; and
batch changes (upsert, full-row updates, change log) given as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina import schemas
from vitrina.functions.text import sku_code, slug_v2
from vitrina.operators.changes import (apply_patches, change_log, last_changes, replace_children, replace_rows, soft_delete, upsert)
from vitrina.operators.ranking import row_numbers, with_new_ids
from vitrina.sources import requests as rq
from vitrina.sources.sinks import append_rows, batch_of, quarantine, write_version
from vitrina.sources.tables import ShopTables

# Product fields a partial update may change, with their types.
PATCH_FIELDS = {
    "nombre": T.StringType(),
    "descripcion_corta": T.StringType(),
    "precio_publico": T.DecimalType(10, 2),
    "stock_actual": T.IntegerType(),
    "activo": T.BooleanType(),
}

PATCH_ORDER = ["recibido_en", "solicitud_id"]

PRODUCT_PATCH_APPLY_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM solicitudes
           WHERE metodo = 'PUT' AND regexp_matches(ruta, '^/api/v2/productos/[0-9]+$')),
b AS (SELECT CAST(regexp_extract(ruta, '([0-9]+)$', 1) AS BIGINT) AS id, solicitud_id, recibido_en,
             CAST(cuerpo AS JSON) AS j
      FROM r WHERE json_valid(cuerpo) AND json_type(CAST(cuerpo AS JSON)) = 'OBJECT'),
f AS (SELECT id, solicitud_id, recibido_en, k AS campo, j->>('$.' || k) AS valor
      FROM b, unnest(json_keys(j)) AS t(k)
      WHERE k IN ('nombre', 'descripcion_corta', 'precio_publico', 'stock_actual', 'activo')),
last AS (SELECT id, campo, valor FROM (
           SELECT *, row_number() OVER (PARTITION BY id, campo ORDER BY recibido_en DESC, solicitud_id DESC) AS rn
           FROM f) WHERE rn = 1),
steps AS (SELECT id, campo, recibido_en, solicitud_id,
                CASE campo WHEN 'precio_publico' THEN CAST(TRY_CAST(valor AS DECIMAL(10,2)) AS VARCHAR)
                           WHEN 'stock_actual' THEN CAST(TRY_CAST(valor AS INTEGER) AS VARCHAR)
                           WHEN 'activo' THEN CAST(TRY_CAST(valor AS BOOLEAN) AS VARCHAR) ELSE valor END AS valor
          FROM f
          UNION ALL SELECT id, 'nombre', NULL, NULL, nombre FROM productos
          UNION ALL SELECT id, 'descripcion_corta', NULL, NULL, descripcion_corta FROM productos
          UNION ALL SELECT id, 'precio_publico', NULL, NULL, CAST(precio_publico AS VARCHAR) FROM productos
          UNION ALL SELECT id, 'stock_actual', NULL, NULL, CAST(stock_actual AS VARCHAR) FROM productos
          UNION ALL SELECT id, 'activo', NULL, NULL, CAST(activo AS VARCHAR) FROM productos),
changes AS (SELECT *, lag(valor) OVER (PARTITION BY id, campo
                                       ORDER BY recibido_en NULLS FIRST, solicitud_id NULLS FIRST) AS antes FROM steps),
touched AS (SELECT id, max(recibido_en) AS t FROM changes
            WHERE solicitud_id IS NOT NULL AND valor IS DISTINCT FROM antes GROUP BY id),
w AS (SELECT id,
        bool_or(campo = 'nombre') AS has_n, max(valor) FILTER (WHERE campo = 'nombre') AS v_n,
        bool_or(campo = 'descripcion_corta') AS has_d, max(valor) FILTER (WHERE campo = 'descripcion_corta') AS v_d,
        bool_or(campo = 'precio_publico') AS has_p, max(valor) FILTER (WHERE campo = 'precio_publico') AS v_p,
        bool_or(campo = 'stock_actual') AS has_s, max(valor) FILTER (WHERE campo = 'stock_actual') AS v_s,
        bool_or(campo = 'activo') AS has_a, max(valor) FILTER (WHERE campo = 'activo') AS v_a
      FROM last GROUP BY id)
SELECT p.id,
       CASE WHEN w.has_n THEN w.v_n ELSE p.nombre END AS nombre,
       CASE WHEN w.has_d THEN w.v_d ELSE p.descripcion_corta END AS descripcion_corta,
       CASE WHEN w.has_p THEN TRY_CAST(w.v_p AS DECIMAL(10,2)) ELSE p.precio_publico END AS precio_publico,
       CASE WHEN w.has_s THEN TRY_CAST(w.v_s AS INTEGER) ELSE p.stock_actual END AS stock_actual,
       CASE WHEN w.has_a THEN TRY_CAST(w.v_a AS BOOLEAN) ELSE p.activo END AS activo,
       COALESCE(t.t, p.updated_at) AS updated_at
FROM productos p LEFT JOIN w ON w.id = p.id LEFT JOIN touched t ON t.id = p.id
"""

PRODUCT_SOFT_DELETE_SQL = r"""
WITH ids AS (
  SELECT DISTINCT CAST(regexp_extract(ruta, '^/api/v2/productos/([0-9]+)$', 1) AS BIGINT) AS id
  FROM solicitudes WHERE metodo = 'DELETE' AND regexp_matches(ruta, '^/api/v2/productos/[0-9]+$'))
SELECT p.id, CASE WHEN ids.id IS NOT NULL THEN FALSE ELSE p.activo END AS activo
FROM productos p LEFT JOIN ids ON ids.id = p.id
"""

PRODUCT_DELETE_CASCADE_SQL = r"""
WITH ids AS (
  SELECT DISTINCT CAST(regexp_extract(ruta, '^/api/v2/productos/([0-9]+)$', 1) AS BIGINT) AS id
  FROM solicitudes WHERE metodo = 'DELETE' AND regexp_matches(ruta, '^/api/v2/productos/[0-9]+$'))
SELECT 'productos' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas_borradas FROM productos WHERE id IN (SELECT id FROM ids)
UNION ALL SELECT 'producto_atributos', CAST(COUNT(*) AS BIGINT) FROM producto_atributos WHERE producto_id IN (SELECT id FROM ids)
UNION ALL SELECT 'producto_resenas', CAST(COUNT(*) AS BIGINT) FROM producto_resenas WHERE producto_id IN (SELECT id FROM ids)
UNION ALL SELECT 'feria_productos', CAST(COUNT(*) AS BIGINT) FROM feria_productos WHERE producto_id IN (SELECT id FROM ids)
UNION ALL SELECT 'ventas_feria', CAST(COUNT(*) AS BIGINT) FROM ventas_feria WHERE producto_id IN (SELECT id FROM ids)
"""


# ---------------------------------------------------------------- deletes

def delete_requests(solicitudes: DataFrame) -> DataFrame:
    """Ids named by logged ``DELETE /api/v2/productos/{id}`` requests."""
    return (solicitudes.filter((F.col("metodo") == "DELETE") & F.col("ruta").rlike(rq.PRODUCT_ROUTE_PATTERN))
                       .select(rq.product_id_in_route().alias("id")).distinct())


def run_product_soft_delete(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Products deactivated by the logged delete requests."""
    t = ShopTables(spark, tables_dir)
    out = soft_delete(t.productos, delete_requests(t.solicitudes))
    if out_root:
        write_version(out, out_root, "productos")
    return out.select("id", "activo")


def delete_cascade(tables: dict[str, DataFrame], ids: DataFrame,
                   children=schemas.PRODUCT_CASCADE) -> tuple[dict[str, DataFrame], DataFrame]:
    """Hard-delete products and, by cascade, every child row that names them.

    Returns the changed tables and one row per table with the number of rows removed.
    Unknown ids remove nothing; no child row is left pointing at a deleted product.
    """
    ids = ids.select(F.col("id").alias("_del")).distinct()
    changed = {"productos": tables["productos"].join(ids, F.col("id") == F.col("_del"), "left_anti")}
    counts = [tables["productos"].join(ids, F.col("id") == F.col("_del"), "left_semi")
              .agg(F.count(F.lit(1)).alias("filas_borradas")).select(F.lit("productos").alias("tabla"), "*")]
    for child in children:
        df = tables[child]
        changed[child] = df.join(ids, F.col("producto_id") == F.col("_del"), "left_anti")
        counts.append(df.join(ids, F.col("producto_id") == F.col("_del"), "left_semi")
                      .agg(F.count(F.lit(1)).alias("filas_borradas")).select(F.lit(child).alias("tabla"), "*"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return changed, report.select("tabla", F.col("filas_borradas").cast("long"))


def run_product_delete_cascade(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Rows removed per table when the logged product deletes cascade."""
    t = ShopTables(spark, tables_dir)
    tables = {name: t[name] for name in ("productos",) + schemas.PRODUCT_CASCADE}
    changed, report = delete_cascade(tables, delete_requests(t.solicitudes))
    if out_root:
        for name, df in changed.items():
            write_version(df, out_root, name)
    return report


# ---------------------------------------------------------------- patches

def product_patches(solicitudes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Logged ``PUT /api/v2/productos/{id}`` bodies as ``campos`` maps, and the rejected
    ones (not a JSON object, or neither an allowed field nor a list of attributes). ``atributos`` is that list's JSON text."""
    reqs = rq.distinct_requests(solicitudes.filter((F.col("metodo") == "PUT")
                                                   & F.col("ruta").rlike(rq.PRODUCT_ROUTE_PATTERN)))
    reqs = rq.with_body(reqs)
    m = F.col("_body")
    usable = rq.sent_as_array(m, "atributos")
    for name in PATCH_FIELDS:
        usable = usable | rq.has(m, name)
    checked = reqs.select(rq.product_id_in_route().alias("id"), "solicitud_id", "recibido_en",
                          m.alias("campos"), F.when(rq.sent_as_array(m, "atributos"), m["atributos"]).alias("atributos"),
                          m.isNotNull().alias("_obj"), usable.alias("_usable"))
    rejected = checked.filter(~F.col("_obj") | ~F.col("_usable")).select("id", "solicitud_id", "recibido_en")
    patches = checked.filter(F.col("_obj") & F.col("_usable")).drop("_obj", "_usable")
    return patches, rejected


def apply_product_patches(productos: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply patches in (``recibido_en``, ``solicitud_id``) order.

    Returns the patched products and the patches naming unknown products. ``updated_at`` is the
    time of the last patch that changed a value.
    """
    not_found = patches.join(productos.select("id"), "id", "left_anti")
    changed = last_changes(productos, patches, "id", PATCH_FIELDS, PATCH_ORDER).select("id", F.col("recibido_en").alias("_changed"))
    patched = apply_patches(productos, patches, "id", PATCH_FIELDS, PATCH_ORDER).join(changed, "id", "left")
    return patched.withColumn("updated_at", F.coalesce("_changed", "updated_at")).select(*productos.columns), not_found


def replace_attributes(productos: DataFrame, valores: DataFrame, patches: DataFrame) -> DataFrame:
    """The attribute table after the last list of attributes sent for each product replaced its
    rows; an empty list clears them. New rows get ids after the largest one."""
    last = (patches.filter(F.col("atributos").isNotNull()).groupBy(F.col("id").alias("producto_id"))
                   .agg(F.max_by(F.struct("atributos", "recibido_en"), F.struct(*PATCH_ORDER)).alias("_l"))
                   .join(productos.select(F.col("id").alias("producto_id")), "producto_id", "left_semi"))
    items = (last.select("producto_id", "_l.recibido_en", F.posexplode(F.from_json("_l.atributos", "array<string>")).alias("_pos", "e"))
                 .withColumn("em", F.from_json("e", "map<string,string>"))
                 .select("producto_id", "_pos", F.col("em")["atributo_id"].try_cast("int").alias("atributo_id"),
                         F.col("em")["valor"].alias("valor"), F.col("recibido_en").alias("created_at")))
    return replace_children(valores, last, with_new_ids(items, valores, ["producto_id", "_pos"]), ["producto_id"])


def run_product_patch_apply(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Products after applying the logged partial updates."""
    t = ShopTables(spark, tables_dir)
    patches, rejected = product_patches(t.solicitudes)
    patched, not_found = apply_product_patches(t.productos, patches)
    if out_root:
        write_version(patched, out_root, "productos")
        write_version(replace_attributes(t.productos, t.producto_atributos, patches), out_root, "producto_atributos")
        append_rows(not_found.select("id", "solicitud_id", "recibido_en"), out_root, "productos_no_encontrados",
                    batch_of(tables_dir, "product_patch_apply"))
        quarantine(rejected, out_root, "product_patch_apply", batch_of(tables_dir))
    return patched.select("id", "nombre", "descripcion_corta", "precio_publico", "stock_actual", "activo",
                          "updated_at")


# ---------------------------------------------------------------- creation

def creation_requests(solicitudes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Logged ``POST /api/v2/productos`` requests that can be created whole, and the rest.

    A request is created only whole: the body is a JSON object with a non-empty
    ``nombre``, and ``atributos`` (when present) is an array whose every element names a
    numeric ``atributo_id``.
    """
    reqs = rq.distinct_requests(solicitudes.filter((F.col("metodo") == "POST")
                                                   & (F.col("ruta") == rq.PRODUCTS_ROUTE)))
    reqs = rq.with_body(reqs)
    m = F.col("_body")
    attrs = F.from_json(m["atributos"], "array<string>")
    attr_ok = F.when(~rq.has(m, "atributos") | m["atributos"].isNull(), F.lit(True)).otherwise(
        attrs.isNotNull() & F.forall(attrs, lambda e: F.from_json(e, "map<string,string>")["atributo_id"]
                                     .try_cast("int").isNotNull()))
    ok = m.isNotNull() & m["nombre"].isNotNull() & (F.trim(m["nombre"]) != "") & F.coalesce(attr_ok, F.lit(False))
    checked = reqs.withColumn("_ok", ok)
    return (checked.filter("_ok").drop("_ok").withColumnRenamed("_body", "campos"),
            checked.filter(~F.col("_ok")).drop("_ok", "_body"))


def create_products(productos: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New product rows and their attribute rows.

    Ids continue after the current maximum in request order (``recibido_en``, then
    ``solicitud_id``), numbered without gathering the batch in one task; SKU and slug come
    from the id. Every output row of a request is produced together, or none.
    """
    top = productos.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    ranked = row_numbers(requests, [F.col("recibido_en").asc_nulls_first(), F.col("solicitud_id").asc()],
                         name="_n")
    m = F.col("campos")
    created = ranked.select(
        (top + F.col("_n")).cast("long").alias("id"),
        "solicitud_id",
        m["nombre"].alias("nombre"),
        m["categoria_id"].try_cast("int").alias("categoria_id"),
        m["precio_publico"].try_cast("decimal(10,2)").alias("precio_publico"),
        m["atributos"].alias("_attrs"),
        F.col("recibido_en").alias("created_at"))
    created = (created.withColumn("sku", sku_code("id"))
                      .withColumn("slug", slug_v2("nombre", "id"))
                      .withColumn("activo", F.lit(True)))
    attrs = (created.select(F.col("id").alias("producto_id"),
                            F.explode(F.from_json("_attrs", "array<string>")).alias("e"), "created_at")
                    .withColumn("em", F.from_json("e", "map<string,string>"))
                    .select("producto_id", F.col("em")["atributo_id"].try_cast("int").alias("atributo_id"),
                            F.col("em")["valor"].alias("valor"), "created_at"))
    return created.drop("_attrs"), attrs


def run_product_creation_batch(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Products created from logged creation requests, with ids, SKU and slug."""
    t = ShopTables(spark, tables_dir)
    good, rejected = creation_requests(t.solicitudes)
    created, attrs = create_products(t.productos, good)
    if out_root:
        append_rows(created, out_root, "productos_nuevos", batch_of(tables_dir, "product_creation_batch"))
        append_rows(attrs, out_root, "producto_atributos_nuevos", batch_of(tables_dir, "product_creation_batch"))
        quarantine(rejected, out_root, "product_creation_batch", batch_of(tables_dir))
    return created.select("id", "solicitud_id", "nombre", "sku", "slug", "categoria_id", "precio_publico",
                          "activo", "created_at")


# ---------------------------------------------------------------- batch changes

def product_upsert(productos: DataFrame, changes: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Full product rows replace existing ones (last ``seq`` per id wins); new ids insert."""
    return upsert(productos, changes, ["id"], seq_col)


def full_update(productos: DataFrame, forms: DataFrame, dimensiones: DataFrame,
                new_dimensions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace whole product rows from edit forms; a form without ``imagen`` (NULL) keeps
    the stored image. Dimensions sent with the forms are upserted by ``producto_id``.

    ``forms`` carries ``id`` and the product columns the form edits; columns a form does
    not carry keep their stored values.
    """
    updated, _ = replace_rows(productos, forms, "id", keep_when_null=("imagen",))
    dims = upsert(dimensiones, new_dimensions.withColumn("_seq", F.lit(1)), ["producto_id"], "_seq")
    return updated, dims


def full_update_job(spark: SparkSession, tables_dir: str, forms: DataFrame, new_dimensions: DataFrame,
                    out_root: str | None = None) -> DataFrame:
    """Replace whole product rows from edit forms and upsert the dimensions sent with them; with
    ``out_root`` both tables are written as new versions. Returns the products."""
    t = ShopTables(spark, tables_dir)
    updated, dimensions = full_update(t.productos, forms, t.dimensiones, new_dimensions)
    if out_root:
        write_version(updated, out_root, "productos")
        write_version(dimensions, out_root, "dimensiones")
    return updated


def update_fairs(ferias: DataFrame, forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace fair rows from edit forms; forms naming no fair are reported (no row changed)."""
    return replace_rows(ferias, forms, "id")


def audit_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change log of the products table between two snapshots."""
    return change_log(before, after, "id", "productos")


def upsert_job(spark: SparkSession, tables_dir: str, changes: DataFrame, seq_col: str = "seq",
               out_root: str | None = None) -> DataFrame:
    """Apply a batch of full product rows (last ``seq`` per id wins); with ``out_root`` the
    result is written as a new version of the products table."""
    out = product_upsert(ShopTables(spark, tables_dir).productos, changes, seq_col)
    if out_root:
        write_version(out, out_root, "productos")
    return out
