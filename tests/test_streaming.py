"""Streaming jobs: after the whole stream the published result equals the batch job, and a
stop and restart in the middle neither loses nor repeats anything."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from vitrina.plans import fairs, intake
from vitrina.sources.tables import ShopTables
from vitrina.streaming import jobs


def split_into_files(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files that arrive out of order (reversed time ranges)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc_nulls_last())))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:02d}")


def same(a, b):
    ra = sorted(a.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))
    rb = sorted(b.select(*a.columns).collect(), key=lambda r: tuple((v is None, str(v)) for v in r))
    assert ra == rb


def test_sales_intake_stream_restart_equals_batch(spark):
    tables = os.path.join(data_root(), "odd")
    t = ShopTables(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-intake-")
    src = f"{work}/src"
    log = t.solicitudes
    split_into_files(spark, log, f"{work}/stage", 4, "recibido_en")
    # The first two files arrive, the job runs and stops, then the rest arrive.
    for p in (1, 2):
        spark.read.parquet(f"{work}/stage/part{p:02d}").write.mode("append").parquet(src)
    jobs.sales_intake_stream(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    for p in (3, 4):
        spark.read.parquet(f"{work}/stage/part{p:02d}").write.mode("append").parquet(src)
    jobs.sales_intake_stream(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=2)
    got = jobs.sales_intake_result(spark, f"{work}/out")
    want = intake.run_sales_intake_batch(spark, tables)
    assert got.count() == got.distinct().count()
    same(want, got)


def test_stock_and_revenue_streams_equal_batch(spark):
    tables = os.path.join(data_root(), "sf0.01")
    t = ShopTables(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-stock-")
    split_into_files(spark, t.ventas_feria, f"{work}/stage", 3, "fecha_venta")
    src = f"{work}/src"
    spark.read.parquet(f"{work}/stage/part01").write.mode("append").parquet(src)
    jobs.stock_position_stream(spark, src, t.feria_productos, t.productos, f"{work}/out", f"{work}/ckpt")
    jobs.fair_revenue_stream(spark, src, t.ferias, f"{work}/out", f"{work}/ckpt2")
    for p in (2, 3):
        spark.read.parquet(f"{work}/stage/part{p:02d}").write.mode("append").parquet(src)
    jobs.stock_position_stream(spark, src, t.feria_productos, t.productos, f"{work}/out", f"{work}/ckpt")
    jobs.fair_revenue_stream(spark, src, t.ferias, f"{work}/out", f"{work}/ckpt2")
    same(fairs.run_fair_inventory(spark, tables), jobs.stock_position_result(spark, f"{work}/out", t.feria_productos, t.productos))
    same(fairs.run_fair_sales_rollup(spark, tables), jobs.fair_revenue_result(spark, f"{work}/out"))


def test_a_batch_with_one_sale_publishes_one_position(spark):
    t = ShopTables(spark, os.path.join(data_root(), "sf0.001"))
    work = tempfile.mkdtemp(prefix="stream-one-")
    allotted = t.feria_productos.join(t.productos.select(F.col("id").alias("producto_id")), "producto_id", "left_semi")
    pair = allotted.groupBy("feria_id", "producto_id").count().filter("count = 1")
    one = t.ventas_feria.join(pair, ["feria_id", "producto_id"], "left_semi").select(*t.ventas_feria.columns).limit(1)
    for n, sales in enumerate((t.ventas_feria, one)):
        sales.coalesce(1).write.mode("append").parquet(f"{work}/src")
        jobs.stock_position_stream(spark, f"{work}/src", t.feria_productos, t.productos, f"{work}/out", f"{work}/ckpt")
        published = jobs.all_batches_with_id(spark, f"{work}/out", "posicion", jobs.POSITION_SCHEMA)
        assert published.filter(F.col("batch_id") == n).count() == 1 or n == 0
    same(fairs.fair_inventory(t.feria_productos, t.productos, spark.read.parquet(f"{work}/src")),
         jobs.stock_position_result(spark, f"{work}/out", t.feria_productos, t.productos))


def test_sales_intake_stream_replays_a_failed_batch_without_doubles(spark):
    import pytest

    tables = os.path.join(data_root(), "sf0.01")
    t = ShopTables(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-crash-")
    split_into_files(spark, t.solicitudes, f"{work}/src", 3, "recibido_en")
    src = f"{work}/src/*"

    def crash_on_second(batch_id):
        if batch_id == 1:
            raise RuntimeError("simulated crash after the batch was written")

    with pytest.raises(Exception):
        jobs.sales_intake_stream(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1,
                                 after_batch=crash_on_second)
    jobs.sales_intake_stream(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    got = jobs.sales_intake_result(spark, f"{work}/out")
    assert got.count() == got.distinct().count()
    same(intake.run_sales_intake_batch(spark, tables), got)


def test_continuous_trigger_runs_until_stopped(spark):
    tables = os.path.join(data_root(), "odd")
    t = ShopTables(spark, tables)
    work = tempfile.mkdtemp(prefix="stream-continuous-")
    q = jobs.fair_revenue_stream(spark, tables, t.ferias, f"{work}/out", f"{work}/ckpt",
                                 file_glob="ventas_feria.parquet", available_now=False)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    same(fairs.run_fair_sales_rollup(spark, tables), jobs.fair_revenue_result(spark, f"{work}/out"))
