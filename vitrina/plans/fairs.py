"""Fair sales: stock position per fair, sales roll-ups, checks on sale rows and sketches.

Sales (``ventas_feria``) are by far the largest table and one product sells a large share
of all units, so every job here aggregates sales by its grouping key *before* joining
(Spark's partial aggregation then collapses a hot key inside each map task) and never
joins raw sales to a table that would multiply them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators.lookup import lookup_keys
from vitrina.sources.tables import ShopTables, read_table, type_misfits

FAIR_ALLOTMENT_LINES_SQL = """
SELECT fp.id AS fp_id, fp.feria_id, fp.producto_id, fp.cantidad, v.id AS venta_id,
       v.cantidad_vendida, v.total_venta
FROM feria_productos fp
LEFT JOIN ventas_feria v ON v.feria_id = fp.feria_id AND v.producto_id = fp.producto_id
"""

SALES_BY_PAYMENT_METHOD_SQL = r"""
SELECT feria_id, metodo, CAST(COUNT(*) AS BIGINT) AS ventas,
       CAST(SUM(cantidad_vendida) AS BIGINT) AS unidades,
       CAST(SUM(total_venta) AS DECIMAL(20,2)) AS ingresos
FROM (SELECT *, NULLIF(lower(regexp_replace(metodo_pago, '^\s+|\s+$', '', 'g')), '') AS metodo
      FROM ventas_feria) s
GROUP BY feria_id, metodo
"""

SALES_OUT_OF_FAIR_DATES_SQL = """
SELECT v.id, v.feria_id, v.fecha_venta,
       CAST(CASE WHEN CAST(v.fecha_venta AS DATE) < f.fecha_inicio
                 THEN CAST(v.fecha_venta AS DATE) - f.fecha_inicio
                 ELSE CAST(v.fecha_venta AS DATE) - f.fecha_fin END AS INTEGER) AS dias_fuera
FROM ventas_feria v JOIN ferias f ON f.id = v.feria_id
WHERE f.fecha_inicio IS NOT NULL AND f.fecha_fin IS NOT NULL AND v.fecha_venta IS NOT NULL
  AND (CAST(v.fecha_venta AS DATE) < f.fecha_inicio OR CAST(v.fecha_venta AS DATE) > f.fecha_fin)
"""

SALE_AMOUNT_CHECK_SQL = """
SELECT id, cantidad_vendida, precio_unitario, total_venta,
       CAST(total_venta - cantidad_vendida * precio_unitario AS DECIMAL(22,2)) AS diferencia
FROM ventas_feria
WHERE cantidad_vendida IS NOT NULL AND precio_unitario IS NOT NULL AND total_venta IS NOT NULL
  AND (cantidad_vendida <= 0 OR total_venta <> cantidad_vendida * precio_unitario)
"""

SALES_DEDUP_SQL = "SELECT DISTINCT * FROM ventas_feria"

FAIR_LIST_SQL = "SELECT * FROM ferias"

APPROX_TOP_PRODUCTS_SQL = """
SELECT producto_id, CAST(SUM(cantidad_vendida) AS BIGINT) AS unidades
FROM ventas_feria WHERE producto_id IS NOT NULL
GROUP BY producto_id ORDER BY unidades DESC NULLS LAST, producto_id LIMIT 20
"""

FAIR_DAILY_SALES_SQL = """
SELECT feria_id, CAST(fecha_venta AS DATE) AS dia, CAST(COUNT(*) AS BIGINT) AS ventas,
       CAST(SUM(cantidad_vendida) AS BIGINT) AS unidades, CAST(SUM(total_venta) AS DECIMAL(20,2)) AS ingresos
FROM ventas_feria WHERE fecha_venta IS NOT NULL
GROUP BY feria_id, CAST(fecha_venta AS DATE)
"""


# ---------------------------------------------------------------- stock position

def sold_per_pair(ventas: DataFrame) -> DataFrame:
    """Units sold per (fair, product); NULL quantities are skipped, repeated rows all count."""
    return (ventas.groupBy("feria_id", "producto_id")
                  .agg(F.sum("cantidad_vendida").alias("_sold")))


def stock_position(allotments: DataFrame, productos: DataFrame, sold: DataFrame,
                   feria_ids: Iterable[int] | None = None) -> DataFrame:
    """Stock position per allotted (fair, product, allotted quantity) group of known products.

    ``sold`` holds units sold per (feria_id, producto_id) in ``_sold`` (see
    :func:`sold_per_pair`). A pair allotted ``k`` times with the same quantity counts its
    sales ``k`` times, as the shop's own report does.
    """
    fp = allotments.select("feria_id", "producto_id", F.col("cantidad").alias("stock_inicial"))
    if feria_ids is not None:
        ids = list(feria_ids)
        fp = fp.filter(F.col("feria_id").isin(ids))
        sold = sold.filter(F.col("feria_id").isin(ids))
    groups = fp.groupBy("feria_id", "producto_id", "stock_inicial").agg(F.count(F.lit(1)).alias("_copies"))
    prods = productos.select(F.col("id").alias("producto_id"), "nombre", "total")
    joined = (groups.join(prods, "producto_id", "inner")
                    .join(sold, ["feria_id", "producto_id"], "left"))
    vendidos = F.coalesce(F.col("_sold") * F.col("_copies"), F.lit(0)).cast("long")
    stock = (F.col("stock_inicial") - vendidos).cast("long")
    return joined.select(
        "feria_id", "producto_id", "nombre", "stock_inicial",
        vendidos.alias("vendidos"),
        stock.alias("stock_actual"),
        "total",
        (stock * F.col("total")).cast("decimal(31,2)").alias("total_linea"),
    )


def fair_inventory(allotments: DataFrame, productos: DataFrame, ventas: DataFrame,
                   feria_ids: Iterable[int] | None = None) -> DataFrame:
    """Allotted, sold and remaining units and remaining value at cost, per fair and product."""
    return stock_position(allotments, productos, sold_per_pair(ventas), feria_ids)


def run_fair_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock position of every allotted product at every fair."""
    t = ShopTables(spark, tables_dir)
    return fair_inventory(t.feria_productos, t.productos, t.ventas_feria)


# ---------------------------------------------------------------- roll-ups

def sales_per_fair(ventas: DataFrame) -> DataFrame:
    """Per-fair sale count, units, revenue and sums for the mean unit price."""
    return ventas.groupBy("feria_id").agg(
        F.count("id").alias("total_ventas"),
        F.sum("cantidad_vendida").cast("long").alias("productos_vendidos"),
        F.sum("total_venta").cast("decimal(20,2)").alias("ingresos_totales"),
        F.avg("precio_unitario").cast("decimal(14,6)").alias("precio_promedio"),
    )


def attach_fairs(ferias: DataFrame, per_fair: DataFrame) -> DataFrame:
    """Every fair with its sales figures; fairs without sales get count 0 and NULL sums."""
    base = ferias.select(F.col("id").alias("feria_id"), F.col("nombre").alias("feria_nombre"),
                         "fecha_inicio", "fecha_fin")
    return (base.join(per_fair, "feria_id", "left")
                .withColumn("total_ventas", F.coalesce("total_ventas", F.lit(0)).cast("long"))
                .select("feria_id", "feria_nombre", "fecha_inicio", "fecha_fin", "total_ventas",
                        "productos_vendidos", "ingresos_totales", "precio_promedio"))


def fair_sales_rollup(ferias: DataFrame, ventas: DataFrame) -> DataFrame:
    """Sales summary per fair (newest fair first when sorted with :func:`newest_first`)."""
    return attach_fairs(ferias, sales_per_fair(ventas))


def newest_first(rollup: DataFrame) -> DataFrame:
    return rollup.orderBy(F.col("fecha_inicio").desc_nulls_last(), "feria_id")


def run_fair_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count, units, revenue and mean price per fair."""
    t = ShopTables(spark, tables_dir)
    return fair_sales_rollup(t.ferias, t.ventas_feria)


def fair_dashboard(ferias: DataFrame, ventas: DataFrame, allotments: DataFrame,
                   productos: DataFrame) -> DataFrame:
    """Sales summary and remaining stock of every fair in one row.

    Sales are read once: they are aggregated per (fair, product), and both the per-fair
    sales figures and the stock position are rolled up from that aggregate.
    """
    pairs = ventas.groupBy("feria_id", "producto_id").agg(
        F.count("id").alias("_rows"), F.sum("cantidad_vendida").alias("_sold"),
        F.sum("total_venta").alias("_revenue"))
    per_fair = pairs.groupBy("feria_id").agg(
        F.sum("_rows").cast("long").alias("total_ventas"),
        F.sum("_sold").cast("long").alias("productos_vendidos"),
        F.sum("_revenue").cast("decimal(20,2)").alias("ingresos_totales"))
    base = ferias.select(F.col("id").alias("feria_id"), F.col("nombre").alias("feria_nombre"))
    roll = (base.join(per_fair, "feria_id", "left")
                .withColumn("total_ventas", F.coalesce("total_ventas", F.lit(0)).cast("long")))
    inv = (stock_position(allotments, productos, pairs.select("feria_id", "producto_id", "_sold"))
           .groupBy("feria_id")
           .agg(F.count(F.lit(1)).alias("productos_asignados"),
                F.sum("stock_actual").cast("long").alias("stock_restante"),
                F.sum("total_linea").cast("decimal(38,2)").alias("valor_restante")))
    return (roll.join(inv, "feria_id", "left")
                .select("feria_id", "feria_nombre", "total_ventas", "productos_vendidos",
                        "ingresos_totales",
                        F.coalesce("productos_asignados", F.lit(0)).cast("long").alias("productos_asignados"),
                        "stock_restante", "valor_restante"))


def run_fair_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fair: sales figures and remaining stock and its value."""
    t = ShopTables(spark, tables_dir)
    return fair_dashboard(t.ferias, t.ventas_feria, t.feria_productos, t.productos)


def allotment_lines(allotments: DataFrame, ventas: DataFrame) -> DataFrame:
    """Allotment rows left-joined to the sales of the same fair and product.

    Written as an inner join plus the unmatched allotment rows, so that a hot (fair,
    product) pair can be split by adaptive skew handling on the sales side.
    """
    fp = allotments.select(F.col("id").alias("fp_id"), "feria_id", "producto_id", "cantidad")
    v = ventas.select(F.col("id").alias("venta_id"), "feria_id", "producto_id",
                      "cantidad_vendida", "total_venta")
    matched = fp.join(v, ["feria_id", "producto_id"], "inner")
    sold_pairs = ventas.select("feria_id", "producto_id").distinct()
    unmatched = (fp.join(sold_pairs, ["feria_id", "producto_id"], "left_anti")
                   .select("*", F.lit(None).cast("long").alias("venta_id"),
                           F.lit(None).cast("int").alias("cantidad_vendida"),
                           F.lit(None).cast("decimal(10,2)").alias("total_venta")))
    cols = ["fp_id", "feria_id", "producto_id", "cantidad", "venta_id", "cantidad_vendida", "total_venta"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def run_fair_allotment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allotment rows with every matching sale of the same fair and product."""
    t = ShopTables(spark, tables_dir)
    return allotment_lines(t.feria_productos, t.ventas_feria)


# ---------------------------------------------------------------- sale checks

def payment_method(c) -> F.Column:
    """Payment method cleaned of surrounding white space and case; empty becomes NULL."""
    cleaned = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def sales_by_payment_method(ventas: DataFrame) -> DataFrame:
    return (ventas.withColumn("metodo", payment_method(F.col("metodo_pago")))
                  .groupBy("feria_id", "metodo")
                  .agg(F.count(F.lit(1)).alias("ventas"),
                       F.sum("cantidad_vendida").cast("long").alias("unidades"),
                       F.sum("total_venta").cast("decimal(20,2)").alias("ingresos")))


def run_sales_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per fair and cleaned payment method."""
    return sales_by_payment_method(read_table(spark, tables_dir, "ventas_feria"))


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def sales_out_of_fair_dates(ventas: DataFrame, ferias: DataFrame) -> DataFrame:
    """Sales dated (UTC) before their fair started or after it ended, with days outside."""
    f = (ferias.filter(F.col("fecha_inicio").isNotNull() & F.col("fecha_fin").isNotNull())
               .select(F.col("id").alias("feria_id"), "fecha_inicio", "fecha_fin"))
    d = utc_date(F.col("fecha_venta"))
    return (ventas.filter(F.col("fecha_venta").isNotNull())
                  .select("id", "feria_id", "fecha_venta")
                  .join(f, "feria_id", "inner")
                  .withColumn("_d", d)
                  .filter((F.col("_d") < F.col("fecha_inicio")) | (F.col("_d") > F.col("fecha_fin")))
                  .select("id", "feria_id", "fecha_venta",
                          F.when(F.col("_d") < F.col("fecha_inicio"),
                                 F.datediff("_d", "fecha_inicio"))
                           .otherwise(F.datediff("_d", "fecha_fin")).cast("int").alias("dias_fuera")))


def run_sales_out_of_fair_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales dated outside their fair, with the days outside."""
    t = ShopTables(spark, tables_dir)
    return sales_out_of_fair_dates(t.ventas_feria, t.ferias)


def sale_amount_check(ventas: DataFrame) -> DataFrame:
    """Sale rows whose total is not quantity x price, or whose quantity is not positive."""
    expected = F.col("cantidad_vendida") * F.col("precio_unitario")
    return (ventas.filter(F.col("cantidad_vendida").isNotNull() & F.col("precio_unitario").isNotNull()
                          & F.col("total_venta").isNotNull())
                  .filter((F.col("cantidad_vendida") <= 0) | (F.col("total_venta") != expected))
                  .select("id", "cantidad_vendida", "precio_unitario", "total_venta",
                          (F.col("total_venta") - expected).cast("decimal(22,2)").alias("diferencia")))


def run_sale_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows whose total is not quantity x price or whose quantity is not positive."""
    return sale_amount_check(read_table(spark, tables_dir, "ventas_feria"))


def sales_dedup(ventas: DataFrame) -> DataFrame:
    """Each distinct sale row once (rows equal in every column, NULL equal to NULL)."""
    return ventas.distinct()


def run_sales_dedup(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Sales with rows written twice kept once."""
    out = sales_dedup(read_table(spark, tables_dir, "ventas_feria"))
    if out_root:
        from vitrina.sources.sinks import write_version
        write_version(out, out_root, "ventas_feria")
    return out


def fair_daily_sales(ventas: DataFrame) -> DataFrame:
    """Sales rows, units and revenue per fair and UTC calendar day (sales without a date are
    left out), to follow how each day of a fair performs."""
    return (ventas.filter(F.col("fecha_venta").isNotNull())
                  .groupBy("feria_id", utc_date(F.col("fecha_venta")).alias("dia"))
                  .agg(F.count(F.lit(1)).cast("long").alias("ventas"),
                       F.sum("cantidad_vendida").cast("long").alias("unidades"),
                       F.sum("total_venta").cast("decimal(20,2)").alias("ingresos")))


def run_fair_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units and revenue per fair and UTC day."""
    return fair_daily_sales(read_table(spark, tables_dir, "ventas_feria"))


# ---------------------------------------------------------------- sketches

def approx_distinct_products_per_fair(ventas: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products sold per fair."""
    return (ventas.filter(F.col("feria_id").isNotNull())
                  .groupBy("feria_id")
                  .agg(F.approx_count_distinct("producto_id", rsd).cast("long").alias("productos_distintos")))


def run_approx_distinct_products_per_fair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products sold per fair (HyperLogLog++)."""
    return approx_distinct_products_per_fair(read_table(spark, tables_dir, "ventas_feria"))


def approx_sale_quantiles_per_fair(ventas: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of sale totals per fair from a mergeable quantile sketch
    (rank error about 1/accuracy of the rows)."""
    q = F.percentile_approx(F.col("total_venta").cast("double"), [0.5, 0.9], accuracy)
    return (ventas.filter(F.col("feria_id").isNotNull() & F.col("total_venta").isNotNull())
                  .groupBy("feria_id").agg(q.alias("_q"))
                  .select("feria_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def run_approx_sale_quantiles_per_fair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of sale totals per fair."""
    return approx_sale_quantiles_per_fair(read_table(spark, tables_dir, "ventas_feria"))


def top_products(ventas: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-selling products by units.

    Units per product are summed with partial aggregation (each map task keeps one running
    total per product, a summary no larger than the product count), so the figures are
    exact; the top ``k`` are then taken without a global sort.
    """
    units = (ventas.filter(F.col("producto_id").isNotNull())
                   .groupBy("producto_id").agg(F.sum("cantidad_vendida").cast("long").alias("unidades")))
    return units.orderBy(F.col("unidades").desc_nulls_last(), "producto_id").limit(k)


def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best-selling products by units."""
    return top_products(read_table(spark, tables_dir, "ventas_feria"))


# ---------------------------------------------------------------- fair list and lookup

def fair_list(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The fairs with their declared types, and the rows whose stored values do not fit."""
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/ferias.parquet")
    misfits = type_misfits(raw, schemas.FERIAS)
    typed = raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.FERIAS.fields])
    return typed, misfits


def run_fair_list(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The fairs read with their declared types; with ``out_root`` the rows whose stored
    values do not fit are written to a report."""
    typed, misfits = fair_list(spark, tables_dir)
    if out_root:
        from vitrina.sources.sinks import write_version
        write_version(misfits, out_root, "ferias_tipos_invalidos")
    return typed


def fair_lookup(ferias: DataFrame, ids: DataFrame) -> DataFrame:
    """Each requested fair id once, with ``found`` and the fair's name, dates and flag."""
    return lookup_keys(ids, ferias.select("id", "nombre", "fecha_inicio", "fecha_fin", "activo"), "id")


# ---------------------------------------------------------------- demand forecast

def demand_forecast(ventas: DataFrame, allotments: DataFrame, ferias: DataFrame,
                    productos: DataFrame, recent: int = 3, margin: float = 1.2) -> DataFrame:
    """Units each active product is expected to sell at its next fair.

    Every fair where the product was allotted or sold is one observation (units sold there,
    0 when allotted but unsold). The forecast blends the product's mean over all its fairs
    with the mean over its ``recent`` latest fairs. ``asignacion_sugerida`` sizes the
    allotment to cover the forecast with a safety ``margin`` and at least the product's 90th
    percentile of units per fair, since fairs differ widely in how much they sell.

    A best seller is present at every fair, so the latest fairs are picked with a
    ``row_number() <= recent`` filter, which Spark limits per group inside each map task
    before the shuffle; no product's whole history goes to one task.
    """
    sold = sold_per_pair(ventas)
    pairs = (allotments.select("feria_id", "producto_id")
             .unionByName(sold.select("feria_id", "producto_id")).distinct())
    fair_dates = ferias.select(F.col("id").alias("feria_id"), "fecha_inicio")
    obs = (pairs.join(sold, ["feria_id", "producto_id"], "left")
                .join(fair_dates, "feria_id", "inner")
                .select("producto_id", "feria_id", "fecha_inicio",
                        F.coalesce(F.col("_sold"), F.lit(0)).cast("double").alias("unidades")))
    overall = obs.groupBy("producto_id").agg(
        F.count(F.lit(1)).alias("ferias_observadas"),
        F.avg("unidades").alias("promedio_unidades"),
        F.percentile_approx("unidades", 0.9, 1000).alias("p90_unidades"),
        F.max("fecha_inicio").alias("ultima_feria"))
    w = Window.partitionBy("producto_id").orderBy(F.col("fecha_inicio").desc_nulls_last(),
                                                  F.col("feria_id").desc())
    latest = (obs.withColumn("_recency", F.row_number().over(w)).filter(F.col("_recency") <= recent)
                 .groupBy("producto_id").agg(F.avg("unidades").alias("promedio_reciente")))
    active = productos.filter(F.col("activo") == F.lit(True)).select(F.col("id").alias("producto_id"), "nombre")
    pred = 0.5 * F.col("promedio_unidades") + 0.5 * F.col("promedio_reciente")
    return (active.join(overall, "producto_id", "inner")
                  .join(latest, "producto_id", "inner")
                  .withColumn("unidades_previstas", F.round(pred, 2))
                  .withColumn("asignacion_sugerida",
                              F.ceil(F.greatest(pred * F.lit(margin), F.col("p90_unidades"))).cast("long")))


def run_fair_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected units per active product at its next fair, and a suggested allotment."""
    t = ShopTables(spark, tables_dir)
    return demand_forecast(t.ventas_feria, t.feria_productos, t.ferias, t.productos)
