"""Streaming jobs over arriving sales and requests.

Every job reads its source folder as a file stream with the table's declared schema,
keeps its running figures in Spark's state store (restored from the checkpoint on
restart) and publishes each micro-batch with ``foreachBatch`` into a folder named after
the batch id, written in overwrite mode. A batch that is replayed after a failure
rewrites the same folder, so nothing is counted or written twice; readers take the newest
complete batch (:func:`latest_batch`) or the union of all batches (:func:`all_batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrina import schemas
from vitrina.session import job_dir
from vitrina.sources.tables import ShopTables
from vitrina.plans.fairs import attach_fairs, sales_per_fair, stock_position
from vitrina.plans.users import apply_last_logins, login_events
from vitrina.sources import requests as rq


def table_stream(spark: SparkSession, path: str, schema: StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream of newly arriving files."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _publish(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/batch_id={batch_id}")


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        if timeout_s:
            q.awaitTermination(timeout_s)
        else:
            q.awaitTermination()
    return q


def all_batches(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Union of every published batch (empty with ``schema`` when nothing was published)."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}").drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_batch(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The most recent published batch of a job that publishes its full result each batch."""
    every = all_batches_with_id(spark, root, name, schema)
    newest = every.agg(F.max("batch_id")).scalar()
    return every.filter(F.col("batch_id") == newest).drop("batch_id")


def all_batches_with_id(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


# ---------------------------------------------------------------- sales intake

SALE_LINE_SCHEMA = ("solicitud_id bigint, linea int, feria_id bigint, producto_id bigint, cantidad int, "
                    "medio_pago string, recibido_en timestamp")


def sales_intake_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, after_batch=None):
    """Run the sale-request intake continuously: validate each body, append its lines to
    ``lineas_venta`` and quarantine rejected requests in ``solicitudes_rechazadas``.

    Late rows (older ``recibido_en`` than rows already seen) are taken like any other; a
    request shipped twice is kept once by a state-store de-duplication on its id.
    ``after_batch(batch_id)``, when given, runs once a batch's outputs are written (to notify
    readers, for instance); if it fails, the batch is replayed on restart and rewrites the
    same folders.
    """
    stream = table_stream(spark, source, schemas.SOLICITUDES, file_glob, max_files_per_trigger)
    sales = (stream.filter((F.col("metodo") == "POST") & (F.col("ruta") == rq.SALES_ROUTE))
                   .dropDuplicates(["solicitud_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        lines, rejected = rq.sale_lines_of(batch)
        _publish(lines, out_root, "lineas_venta", batch_id)
        _publish(rejected, out_root, "solicitudes_rechazadas", batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    return _run(sales.writeStream.foreachBatch(publish), checkpoint, available_now)


def sales_intake_result(spark: SparkSession, out_root: str) -> DataFrame:
    return all_batches(spark, out_root, "lineas_venta", SALE_LINE_SCHEMA)


# ---------------------------------------------------------------- stock position

POSITION_SCHEMA = ("feria_id bigint, producto_id bigint, nombre string, stock_inicial int, vendidos bigint, "
                   "stock_actual bigint, total decimal(10,2), total_linea decimal(31,2)")


def stock_position_stream(spark: SparkSession, source: str, allotments: DataFrame, productos: DataFrame,
                          out_root: str, checkpoint: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep units sold per (fair, product) as streaming state and publish, after each batch, the
    stock positions whose sales changed (allotment joined to sold units and product cost)."""
    stream = table_stream(spark, source, schemas.VENTAS_FERIA, file_glob, max_files_per_trigger)
    sold = stream.groupBy("feria_id", "producto_id").agg(F.sum("cantidad_vendida").alias("_sold"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = allotments.join(batch.select("feria_id", "producto_id"), ["feria_id", "producto_id"], "left_semi")
        _publish(stock_position(changed, productos, batch), out_root, "posicion", batch_id)

    return _run(sold.writeStream.outputMode("update").foreachBatch(publish), checkpoint, available_now)


def stock_position_result(spark: SparkSession, out_root: str, allotments: DataFrame, productos: DataFrame) -> DataFrame:
    """The newest published position of each allotment; allotments without sales have all their stock."""
    every = all_batches_with_id(spark, out_root, "posicion", POSITION_SCHEMA)
    key = ["feria_id", "producto_id", "stock_inicial"]
    rest = [c for c in every.columns if c not in (*key, "batch_id")]
    newest = (every.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_p"))
                   .select(*key, *(F.col("_p")[c].alias(c) for c in rest)))
    unsold = allotments.join(newest.select("feria_id", "producto_id").distinct(), ["feria_id", "producto_id"], "left_anti")
    none = spark.createDataFrame([], "feria_id long, producto_id long, _sold long")
    positions = stock_position(unsold, productos, none)
    return positions.unionByName(newest.select(*positions.columns))


# ---------------------------------------------------------------- fair revenue

ROLLUP_SCHEMA = ("feria_id bigint, feria_nombre string, fecha_inicio date, fecha_fin date, total_ventas bigint, "
                 "productos_vendidos bigint, ingresos_totales decimal(20,2), precio_promedio decimal(14,6)")


def fair_revenue_stream(spark: SparkSession, source: str, ferias: DataFrame, out_root: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Per-fair sales figures kept as streaming state; each batch publishes every fair with
    its current figures (fairs without sales included)."""
    stream = table_stream(spark, source, schemas.VENTAS_FERIA, file_glob, max_files_per_trigger)
    per_fair = sales_per_fair(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(attach_fairs(ferias, batch), out_root, "ventas_por_feria", batch_id)

    return _run(per_fair.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def fair_revenue_result(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_batch(spark, out_root, "ventas_por_feria", ROLLUP_SCHEMA)


# ---------------------------------------------------------------- last login

def last_login_stream(spark: SparkSession, source: str, usuarios: DataFrame, out_root: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Latest login per e-mail key kept as streaming state (out-of-order rows simply lose
    to a later time already seen); each batch publishes the users with their last login."""
    stream = table_stream(spark, source, schemas.SOLICITUDES, file_glob, max_files_per_trigger)
    latest = login_events(stream).groupBy("_key").agg(F.max("recibido_en").alias("_t"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(apply_last_logins(usuarios, batch).select("id", "last_login"), out_root, "ultimo_acceso", batch_id)

    return _run(latest.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def last_login_result(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_batch(spark, out_root, "ultimo_acceso", "id bigint, last_login timestamp")


# ---------------------------------------------------------------- whole runs over a tables folder

def _table_source(tables_dir: str, name: str) -> str:
    """The table as a streaming source, be it one file or a folder of part files.

    A stream wants a folder; a pattern that only the table matches stands for either.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def run_sales_intake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the intake stream over the request log of ``tables_dir`` to the end; return the
    sale lines it published."""
    work = job_dir(spark, "sales_intake_stream")
    sales_intake_stream(spark, _table_source(tables_dir, "solicitudes"), f"{work}/out", f"{work}/checkpoint")
    return sales_intake_result(spark, f"{work}/out")


def run_stock_position_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stock-position stream over the sales to the end; its latest result."""
    t = ShopTables(spark, tables_dir)
    work = job_dir(spark, "stock_position_stream")
    stock_position_stream(spark, _table_source(tables_dir, "ventas_feria"), t.feria_productos, t.productos,
                          f"{work}/out", f"{work}/checkpoint")
    return stock_position_result(spark, f"{work}/out", t.feria_productos, t.productos)


def run_fair_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-fair revenue stream over the sales to the end; its latest result."""
    t = ShopTables(spark, tables_dir)
    work = job_dir(spark, "fair_revenue_stream")
    fair_revenue_stream(spark, _table_source(tables_dir, "ventas_feria"), t.ferias, f"{work}/out", f"{work}/checkpoint")
    return fair_revenue_result(spark, f"{work}/out")


def run_last_login_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the last-login stream over the request log to the end; its latest result."""
    t = ShopTables(spark, tables_dir)
    work = job_dir(spark, "last_login_stream")
    last_login_stream(spark, _table_source(tables_dir, "solicitudes"), t.usuarios, f"{work}/out", f"{work}/checkpoint")
    return last_login_result(spark, f"{work}/out")
