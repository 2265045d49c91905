"""Typed access to the shop's tables stored as Parquet, one table per ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, pruning and pushdown intact)."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def type_misfits(raw: DataFrame, schema) -> DataFrame:
    """Rows of ``raw`` holding a value that does not fit its declared type.

    Each column is tried as its declared type; a non-null value that turns NULL does not fit.
    Returns ``(fila, columna, valor)`` with the row rendered as JSON.
    """
    checks = []
    for field in schema.fields:
        if field.name not in raw.columns:
            continue
        src = F.col(field.name)
        if raw.schema[field.name].dataType == field.dataType:
            continue
        fits = src.isNull() | src.try_cast(field.dataType).isNotNull()
        checks.append(F.when(~fits, F.struct(F.lit(field.name).alias("columna"),
                                               src.cast("string").alias("valor"))))
    if not checks:
        return raw.sparkSession.createDataFrame([], "fila string, columna string, valor string")
    return (raw.select(F.to_json(F.struct(*raw.columns)).alias("fila"),
                       F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("m"))
            .select("fila", "m.columna", "m.valor"))


class ShopTables:
    """Lazy, per-job handles on every shop table of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def categorias(self) -> DataFrame:
        return self.table("categorias")

    @cached_property
    def marcas(self) -> DataFrame:
        return self.table("marcas")

    @cached_property
    def impresoras(self) -> DataFrame:
        return self.table("impresoras")

    @cached_property
    def atributos(self) -> DataFrame:
        return self.table("atributos")

    @cached_property
    def productos(self) -> DataFrame:
        return self.table("productos")

    @cached_property
    def producto_atributos(self) -> DataFrame:
        return self.table("producto_atributos")

    @cached_property
    def producto_resenas(self) -> DataFrame:
        return self.table("producto_resenas")

    @cached_property
    def usuarios(self) -> DataFrame:
        return self.table("usuarios")

    @cached_property
    def ferias(self) -> DataFrame:
        return self.table("ferias")

    @cached_property
    def feria_productos(self) -> DataFrame:
        return self.table("feria_productos")

    @cached_property
    def ventas_feria(self) -> DataFrame:
        return self.table("ventas_feria")

    @cached_property
    def solicitudes(self) -> DataFrame:
        return self.table("solicitudes")

    @cached_property
    def solicitudes_admin(self) -> DataFrame:
        return self.table("solicitudes_admin")

    @cached_property
    def dimensiones(self) -> DataFrame:
        return self.table("dimensiones")

    @cached_property
    def usuarios_autorizados(self) -> DataFrame:
        return self.table("usuarios_autorizados")
