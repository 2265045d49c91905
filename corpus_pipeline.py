"""Prepare a training corpus: from raw documents to a de-duplicated, clean mix of sources.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and works on all
that its predecessor kept; ``run`` writes every step's result to the shared checkpoint folder and
reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.decontaminate import without_contaminated
from vitrina.llm.language import fit_if_labelled, identify_language
from vitrina.llm.line_dedup import dedup_lines
from vitrina.llm.mixing import mixed
from vitrina.llm.ngram_join import near_duplicates
from vitrina.session import bound_batches, job_dir


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def others_aside(stage: Stage) -> Stage:
    """Let a stage see the columns of documents only; all others travel as one, so their names never clash.

    Columns that the stage adds come last, unless the documents have one of that name.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        known = [c for c in docs.columns if c in COLUMNS]
        packed = [F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others")] if others else []
        bound_batches(spark)
        out = stage(spark, docs.select(*known, *packed), tables_dir)
        added = [c for c in out.columns if c not in (*docs.columns, "_others")]
        return out.select(*(F.col(c) if c in COLUMNS else F.col("_others").getField(c).alias(c) for c in docs.columns), *added)
    return run


@others_aside
def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: NULL texts and texts without letters.

    Where no document names its language there is none to learn, and every text with a letter stays.
    """
    model = fit_if_labelled(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_language(docs, model).where("lang_pred != 'und'").select(*docs.columns)


@others_aside
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier line nearly equals; documents of which nothing is left go."""
    cut = dedup_lines(docs).where("lines_removed = 0 or trim(text) != ''").drop("lines_removed")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


@others_aside
def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    first = near_duplicates(docs).where("doc_id <=> component_id").select("doc_id", "content").distinct()
    kept = docs.withColumn("_content", F.xxhash64("text")).join(
        first.withColumnsRenamed({"doc_id": "_id", "content": "_same"}),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_content") == F.col("_same")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_content"]).select(*docs.columns)


@others_aside
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), job_dir(spark, "contamination"))


@others_aside
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that the sources' words weigh 5 : 2 : 1."""
    return mixed(docs)


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
