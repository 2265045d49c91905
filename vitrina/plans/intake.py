"""Turning logged API requests into table changes: sale lines, fair allotments and the
validation report of every request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.changes import latest_per_key, replace_children
from vitrina.sources import requests as rq
from vitrina.sources.sinks import append_rows, batch_of, quarantine, read_by_key, replace_keys, write_version
from vitrina.sources.tables import ShopTables, read_table


SALES_INTAKE_BATCH_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM solicitudes WHERE metodo = 'POST' AND ruta = '/api/post/ventas_feria'),
v AS (
  SELECT solicitud_id, recibido_en, CAST(cuerpo AS JSON) AS j FROM r
  WHERE json_valid(cuerpo) AND json_type(CAST(cuerpo AS JSON)) = 'OBJECT'),
ok AS (
  SELECT * FROM v
  WHERE json_type(j, '$.feria_id') IS NOT NULL AND json_type(j, '$.feria_id') <> 'NULL'
    AND j->>'$.feria_id' NOT IN ('0', '') AND json_type(j, '$.ventas') = 'ARRAY'),
e AS (SELECT solicitud_id, recibido_en, j, unnest(range(CAST(json_array_length(j, '$.ventas') AS BIGINT))) AS i
      FROM ok)
SELECT solicitud_id, CAST(i AS INTEGER) AS linea, TRY_CAST(j->>'$.feria_id' AS BIGINT) AS feria_id,
       TRY_CAST(json_extract_string(j, '$.ventas[' || i || '].producto_id') AS BIGINT) AS producto_id,
       TRY_CAST(json_extract_string(j, '$.ventas[' || i || '].cantidad') AS INTEGER) AS cantidad,
       json_extract_string(j, '$.ventas[' || i || '].medio_pago') AS medio_pago,
       recibido_en
FROM e
"""

PAYLOAD_VALIDATION_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM solicitudes),
b AS (
  SELECT solicitud_id, metodo, ruta, regexp_replace(ruta, '\?.*$', '') AS path,
         CASE WHEN json_valid(cuerpo) AND json_type(CAST(cuerpo AS JSON)) = 'OBJECT' THEN CAST(cuerpo AS JSON) END AS j
  FROM r),
g AS (
  SELECT *,
    (json_type(j, '$.feria_id') IS NOT NULL AND json_type(j, '$.feria_id') <> 'NULL'
     AND j->>'$.feria_id' NOT IN ('0', '')) AS feria_ok,
    (json_type(j, '$.userId') IS NOT NULL AND json_type(j, '$.userId') <> 'NULL'
     AND j->>'$.userId' NOT IN ('0', '')) AS uid_ok,
    (json_type(j, '$.email') IS NOT NULL AND json_type(j, '$.email') <> 'NULL'
     AND j->>'$.email' NOT IN ('0', '')) AS mail_ok
  FROM b)
SELECT solicitud_id, ruta, codigo IS NULL AS valido, codigo FROM (
  SELECT solicitud_id, ruta,
    CASE
      WHEN metodo IN ('POST', 'PUT') AND j IS NULL THEN 'json'
      WHEN path = '/api/post/ventas_feria' AND NOT feria_ok THEN 'feria_id'
      WHEN path = '/api/post/ventas_feria' AND COALESCE(json_type(j, '$.ventas'), '') <> 'ARRAY' THEN 'ventas'
      WHEN path = '/api/post/inventario_feria' AND NOT feria_ok THEN 'feria_id'
      WHEN path = '/api/post/inventario_feria' AND COALESCE(json_type(j, '$.productos'), '') <> 'ARRAY' THEN 'productos'
      WHEN path = '/api/usuario/update-role' AND NOT uid_ok AND NOT mail_ok THEN 'clave'
      WHEN path = '/api/usuario/update-role' AND COALESCE(j->>'$.role', '') = '' THEN 'rol'
      WHEN path = '/api/usuario/update-role' AND j->>'$.role' NOT IN ('user', 'admin', 'webmaster') THEN 'rol_invalido'
      WHEN path = '/api/usuario/last-login' AND COALESCE(j->>'$.email', '') = '' THEN 'email'
      WHEN path IN ('/api/usuario/profile', '/api/usuario/validar') AND NOT regexp_matches(ruta, '[?&]email=') THEN 'email'
      WHEN metodo = 'PUT' AND regexp_matches(ruta, '^/api/v2/productos/[0-9]+$') AND json_keys(j) = [] THEN 'vacio'
    END AS codigo
  FROM g)
"""


FAIR_ALLOTMENT_REPLACE_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM solicitudes WHERE ruta = '/api/post/inventario_feria'),
b AS (SELECT solicitud_id, recibido_en, CAST(cuerpo AS JSON) AS j FROM r
      WHERE json_valid(cuerpo) AND json_type(CAST(cuerpo AS JSON)) = 'OBJECT'),
v AS (SELECT * FROM b WHERE json_type(j, '$.feria_id') IS NOT NULL AND json_type(j, '$.feria_id') <> 'NULL'
                        AND j->>'$.feria_id' NOT IN ('0', '') AND json_type(j, '$.productos') = 'ARRAY'),
l AS (SELECT TRY_CAST(j->>'$.feria_id' AS BIGINT) AS feria_id, j,
             row_number() OVER (PARTITION BY TRY_CAST(j->>'$.feria_id' AS BIGINT)
                                ORDER BY recibido_en DESC, solicitud_id DESC) AS rn FROM v),
latest AS (SELECT feria_id, j FROM l WHERE rn = 1),
items AS (SELECT feria_id, j, unnest(range(CAST(json_array_length(j, '$.productos') AS BIGINT))) AS i FROM latest)
SELECT fp.id, fp.feria_id, fp.producto_id, fp.cantidad, fp.precio_feria, fp.vendido, fp.created_at
FROM feria_productos fp WHERE NOT EXISTS (SELECT 1 FROM latest WHERE latest.feria_id = fp.feria_id)
UNION ALL
SELECT CAST(NULL AS BIGINT), feria_id,
       TRY_CAST(json_extract_string(j, '$.productos[' || i || '].producto_id') AS BIGINT),
       TRY_CAST(json_extract_string(j, '$.productos[' || i || '].cantidad') AS INTEGER),
       CAST(NULL AS DECIMAL(10,2)), CAST(NULL AS BOOLEAN), CAST(NULL AS TIMESTAMPTZ)
FROM items
"""


def sales_intake(solicitudes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sale lines of valid sale requests and the rejected requests with their reason."""
    return rq.sale_lines(solicitudes)


def run_sales_intake_batch(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Read the request log with its declared schema and split sale requests into lines;
    with ``out_root`` the lines are appended to the sales sink and rejects quarantined."""
    lines, rejected = sales_intake(read_table(spark, tables_dir, "solicitudes"))
    if out_root:
        quarantine(rejected, out_root, "sales_intake_batch", batch_of(tables_dir))
        append_rows(lines, out_root, "lineas_venta", batch_of(tables_dir, "sales_intake_batch"))
    return lines


def payload_report(solicitudes: DataFrame) -> DataFrame:
    return rq.payload_validation(solicitudes)[0]


def run_payload_validation(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every distinct logged request with the first rule it fails."""
    report, valid, rejected = rq.payload_validation(read_table(spark, tables_dir, "solicitudes"))
    if out_root:
        write_version(valid, out_root, "solicitudes_validas")
        write_version(rejected, out_root, "solicitudes_cuarentena")
    return report


def allotment_requests(solicitudes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest valid allotment request per fair, and the rejected allotment requests.

    Valid: the body parses as a JSON object with ``feria_id`` given (not null, 0 or empty) and a ``productos``
    array. Per fair only the last request counts (latest ``recibido_en``, then larger id).
    """
    reqs = rq.with_body(rq.distinct_requests(solicitudes.filter(F.col("ruta") == rq.ALLOTMENT_ROUTE)))
    m = F.col("_body")
    ok = m.isNotNull() & rq.given(m, "feria_id") & rq.sent_as_array(m, "productos")
    checked = reqs.withColumn("_ok", ok)
    rejected = checked.filter(~F.col("_ok")).drop("_ok", "_body")
    valid = (checked.filter("_ok")
                    .select(m["feria_id"].try_cast("long").alias("feria_id"), "recibido_en", "solicitud_id",
                            m["productos"].alias("productos")))
    latest = latest_per_key(valid, ["feria_id"], ["recibido_en", "solicitud_id"])
    return latest, rejected


def requested_allotments(latest: DataFrame) -> DataFrame:
    """One allotment row per element of each request's list, in the table's columns."""
    return (latest.select("feria_id", F.explode(F.from_json("productos", "array<string>")).alias("e"))
                  .withColumn("em", F.from_json("e", "map<string,string>"))
                  .select(F.lit(None).cast("long").alias("id"), "feria_id",
                          F.col("em")["producto_id"].try_cast("long").alias("producto_id"),
                          F.col("em")["cantidad"].try_cast("int").alias("cantidad"),
                          F.lit(None).cast("decimal(10,2)").alias("precio_feria"),
                          F.lit(None).cast("boolean").alias("vendido"),
                          F.lit(None).cast("timestamp").alias("created_at")))


def run_fair_allotment_replace(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The allotment table after applying the latest allotment request of each fair.

    With ``out_root`` the table is kept there in one folder per fair: the first run writes all of them,
    later ones only those of fairs with a request.
    """
    t = ShopTables(spark, tables_dir)
    latest, rejected = allotment_requests(t.solicitudes)
    rows = requested_allotments(latest)
    out = replace_children(t.feria_productos, latest.select("feria_id"), rows, ["feria_id"])
    if out_root:
        quarantine(rejected, out_root, "fair_allotment_replace", batch_of(tables_dir))
        if read_by_key(spark, out_root, "feria_productos", "feria_id") is None:
            replace_keys(out, latest.select("feria_id"), out_root, "feria_productos", "feria_id")
        else:
            replace_keys(rows, latest.select("feria_id"), out_root, "feria_productos", "feria_id")
    return out


REQUEST_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM solicitudes"


def run_request_log_dedup(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Each distinct request-log row once; rerunning on the output changes nothing."""
    out = rq.distinct_requests(read_table(spark, tables_dir, "solicitudes"))
    if out_root:
        write_version(out, out_root, "solicitudes")
    return out
