"""Session helpers: a sensible local session and the shared work folder of a job."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state that outgrows memory (every request id seen, every product sold) belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "vitrina",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    All timestamps are UTC; adaptive execution re-plans joins and partition counts from
    runtime sizes, so broadcast joins only happen for sides measured to be small.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python a few MB at a time, unless the session has a limit of its own.

    Spark's batches have a fixed number of rows, which takes much memory where texts are long.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def release_finished(spark: SparkSession) -> None:
    """Delete the shuffle files of DataFrames that nothing refers to any more.

    Spark does so when its driver collects garbage, which may come long after a large step has ended.
    What a finished query leaves behind is free only after a second collection.
    """
    gc.collect()
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.2)


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/vitrina/{job}/{run_id or uuid.uuid4().hex}"
