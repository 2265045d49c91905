"""Writing job results safely: new versions never overwrite their input, readers only see
complete versions, and appends can be replayed without duplicating rows.

Parquet cannot be overwritten while it is being read, so a job that changes a table writes
``<root>/<table>/vitrina_version=<version>``. Only after that write has committed is the
version recorded in ``<root>/<table>.versions``; :func:`latest_version` reads the newest
recorded one, so a job that died half-way never becomes visible.

Appends name the batch they belong to: ``<root>/<table>/lote=<batch>`` is written in
overwrite mode, so running the same batch again rewrites its own rows instead of adding a
second copy.
"""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name of the folder level that holds the version of a written table.
VERSION_KEY = "vitrina_version"
# Name of the folder level that holds the batch of an appended table.
BATCH_KEY = "lote"
# Column that marks a key whose rows were all removed.
EMPTY_KEY = "vitrina_vacio"


def new_version() -> str:
    """Name of a version; later names sort after earlier ones."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")


def batch_of(*parts: str) -> str:
    """A stable batch name for the inputs of a run (same inputs, same batch)."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def write_version(df: DataFrame, root: str, table: str, version: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table`` under ``root``; return the folder written."""
    version = version or new_version()
    base = root.rstrip("/")
    path = f"{base}/{table}/{VERSION_KEY}={version}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    marker = df.sparkSession.createDataFrame([(version, path)], "version string, path string")
    marker.withColumn("escrito_en", F.current_timestamp()).write.mode("append").parquet(f"{base}/{table}.versions")
    return path


def latest_version(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the newest complete version written by :func:`write_version`."""
    base = root.rstrip("/")
    newest = spark.read.parquet(f"{base}/{table}.versions").agg(F.max("version")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no complete version of {table} under {root}")
    return spark.read.parquet(f"{base}/{table}/{VERSION_KEY}={newest}")


def replace_keys(rows: DataFrame, keys: DataFrame, root: str, table: str, key: str) -> str:
    """Replace the rows of some keys in a table that has one folder for each value of ``key``.

    Only the folders of ``keys`` are written. A key without rows keeps a folder with one marker row, which
    :func:`read_by_key` leaves out.
    """
    cleared = keys.select(key).distinct().join(rows.select(key).distinct(), key, "left_anti")
    marked = rows.withColumn(EMPTY_KEY, F.lit(False)).unionByName(cleared.withColumn(EMPTY_KEY, F.lit(True)), allowMissingColumns=True)
    path = f"{root.rstrip('/')}/{table}.por_{key}"
    marked.repartition(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
    return path


def read_by_key(spark: SparkSession, root: str, table: str, key: str) -> DataFrame | None:
    """The table that :func:`replace_keys` keeps, or None if nothing was written yet."""
    try:
        found = spark.read.parquet(f"{root.rstrip('/')}/{table}.por_{key}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found.filter(~F.col(EMPTY_KEY)).drop(EMPTY_KEY)


def append_rows(df: DataFrame, root: str, table: str, batch: str | None = None) -> str:
    """Add the rows of one batch to an append-only table; replaying a batch replaces its
    own rows. Without ``batch`` a fresh one is used."""
    path = f"{root.rstrip('/')}/{table}/{BATCH_KEY}={batch or new_version()}"
    df.write.mode("overwrite").parquet(path)
    return path


def quarantine(rejected: DataFrame, root: str, job: str, batch: str) -> str:
    """Keep the requests that a job refused, in one layout for all jobs: ``solicitudes_rechazadas``.

    Columns that the job does not give stay NULL; ``motivo`` is the code of the broken rule.
    """
    columns = {"solicitud_id": "long", "recibido_en": "timestamp", "metodo": "string", "ruta": "string", "cuerpo": "string",
               "motivo": "string"}
    rows = rejected.select(F.lit(job).alias("trabajo"), *(
        (F.col(c) if c in rejected.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()))
    return append_rows(rows, root, "solicitudes_rechazadas", f"{job}-{batch}")


def read_appended(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every batch of an append-only table, without the batch column."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}").drop(BATCH_KEY)
