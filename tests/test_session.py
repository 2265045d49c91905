"""Shuffle files of finished steps go when asked for."""

from pathlib import Path

from vitrina.session import release_finished


def test_finished_steps_leave_no_shuffle_files(spark, scratch):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {p for d in folders for p in Path(d).rglob("shuffle_*.data")}

    def step() -> None:
        (spark.range(100).selectExpr("id", "id % 7 as k").mapInArrow(lambda batches: batches, "id long, k long")
         .repartition(3, "k").write.parquet(f"{scratch}/out"))

    before = files()
    step()
    made = files() - before
    release_finished(spark)
    assert made and not made & files()
