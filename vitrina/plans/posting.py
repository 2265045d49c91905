"""Fair sales as complete rows of the sales table, and the prices they should have had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.ranking import with_new_ids
from vitrina.plans.products import product_patches
from vitrina.sources import requests as rq
from vitrina.sources.sinks import append_rows, batch_of
from vitrina.sources.tables import ShopTables


def price_sale_lines(lines: DataFrame, ferias: DataFrame, productos: DataFrame, allotments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give sale lines their price and total, and keep apart those that the sales table would refuse.

    The price is the one agreed for the fair (of several, that of the smallest allotment id), or else the product's
    public price. Refused, with ``motivo``: unknown ``feria`` or ``producto``, no ``cantidad``, no ``precio``, or a ``total`` beyond its type.
    """
    agreed = (allotments.filter("precio_feria is not null").groupBy("feria_id", "producto_id")
                        .agg(F.min_by("precio_feria", "id").alias("_agreed")))
    fairs = ferias.select(F.col("id").alias("feria_id"), F.lit(True).alias("_fair")).distinct()
    public = productos.groupBy(F.col("id").alias("producto_id")).agg(F.max("precio_publico").alias("_public"), F.lit(True).alias("_product"))
    priced = (lines.join(fairs, "feria_id", "left").join(public, "producto_id", "left").join(agreed, ["feria_id", "producto_id"], "left")
                   .withColumn("precio_unitario", F.coalesce("_agreed", "_public"))
                   .withColumn("total_venta", (F.col("cantidad") * F.col("precio_unitario")).try_cast("decimal(10,2)"))
                   .withColumn("motivo", F.when(F.col("_fair").isNull(), "feria").when(F.col("_product").isNull(), "producto")
                               .when(F.col("cantidad").isNull(), "cantidad").when(F.col("precio_unitario").isNull(), "precio")
                               .when(F.col("total_venta").isNull(), "total"))
                   .drop("_fair", "_product", "_agreed", "_public"))
    return priced.filter("motivo is null").drop("motivo"), priced.filter("motivo is not null").select(*lines.columns, "motivo")


def run_fair_sales_posting(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Sale lines of the request log as new rows of the sales table."""
    t = ShopTables(spark, tables_dir)
    good, refused = price_sale_lines(rq.sale_lines(t.solicitudes)[0], t.ferias, t.productos, t.feria_productos)
    rows = with_new_ids(good, t.ventas_feria, ["recibido_en", "solicitud_id", "linea"]).select(
        "id", "solicitud_id", "linea", "feria_id", "producto_id", F.col("cantidad").alias("cantidad_vendida"), "precio_unitario", "total_venta",
        F.col("recibido_en").alias("fecha_venta"), F.col("medio_pago").alias("metodo_pago"))
    if out_root:
        append_rows(rows.drop("solicitud_id", "linea"), out_root, "ventas_feria_nuevas", batch_of(tables_dir, "fair_sales_posting"))
        append_rows(refused, out_root, "lineas_rechazadas", batch_of(tables_dir, "fair_sales_posting"))
    return rows


def price_changes(patches: DataFrame) -> DataFrame:
    """Public prices that patches set: (producto_id, desde, hasta, precio); ``hasta`` is NULL for the last one."""
    sent = patches.filter(rq.has(F.col("campos"), "precio_publico")).groupBy(F.col("id").alias("producto_id"), F.col("recibido_en").alias("desde")).agg(
        F.max_by(F.struct(F.col("campos")["precio_publico"].try_cast("decimal(10,2)").alias("precio")), "solicitud_id").alias("_p"))
    following = F.lead("desde").over(Window.partitionBy("producto_id").orderBy("desde"))
    return sent.select("producto_id", "desde", following.alias("hasta"), "_p.precio")


def month(c: str) -> Column:
    return F.trunc(c, "month")


def sale_list_price(ventas: DataFrame, productos: DataFrame, changes: DataFrame) -> DataFrame:
    """Each sale with the public price in force when it was made.

    A sale after its product's last change takes that one; others meet the earlier changes of the same month,
    so a product with many sales is spread over its months and no sale is compared with all changes.
    """
    sales = ventas.select("id", "feria_id", "producto_id", "fecha_venta", "precio_unitario").distinct()
    last = changes.filter("hasta is null").select("producto_id", F.struct("desde", "precio").alias("_last"))
    known = productos.groupBy(F.col("id").alias("producto_id")).agg(F.max("precio_publico").alias("_stored"), F.lit(True).alias("_known")).join(last, "producto_id", "left")
    months = F.sequence(month("desde"), month("hasta"), F.expr("interval 1 month"))
    earlier = changes.filter("hasta is not null").select(
        F.col("producto_id").alias("_of"), F.struct("desde", "precio").alias("_earlier"), "hasta", F.explode(months).alias("_month"))
    joined = sales.join(known, "producto_id", "left").join(
        earlier, (F.col("producto_id") == F.col("_of")) & (month("fecha_venta") == F.col("_month"))
        & (F.col("fecha_venta") >= F.col("_earlier.desde")) & (F.col("fecha_venta") < F.col("hasta")), "left")
    valid = F.col("_known") & F.col("fecha_venta").isNotNull()
    change = F.when(valid, F.when(F.col("fecha_venta") >= F.col("_last.desde"), F.col("_last")).otherwise(F.col("_earlier")))
    out = joined.withColumn("_change", change).withColumn(
        "precio_lista", F.when(F.col("_change").isNotNull(), F.col("_change.precio")).otherwise(F.when(valid, F.col("_stored"))))
    return out.select("id", "feria_id", "producto_id", "fecha_venta", "precio_unitario", "precio_lista", F.col("_change.desde").alias("vigente_desde"),
                      (F.col("precio_unitario") - F.col("precio_lista")).cast("decimal(11,2)").alias("diferencia"))


def run_sale_list_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fair sale against the public price of its moment."""
    t = ShopTables(spark, tables_dir)
    return sale_list_price(t.ventas_feria, t.productos, price_changes(product_patches(t.solicitudes)[0]))
