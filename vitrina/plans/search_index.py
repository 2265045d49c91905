"""A stored index of three-letter pieces for the catalogue's text search.

Searching without it compares every product's whole texts with the term. The index names the few products
that hold all pieces of the term; only these are compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import fold
from vitrina.plans.catalog import SEARCH_COLUMNS, fold_text, text_search
from vitrina.session import job_dir
from vitrina.sources.tables import read_table

SIZE = 3


def pieces(text: Column) -> Column:
    """All runs of three characters of a text, folded as the search folds it."""
    return F.regexp_extract_all(fold(text), F.lit(f"(?s)(?=(.{{{SIZE}}}))."), F.lit(1))


def term_pieces(term: str) -> list[str]:
    """Pieces that a matching text must hold: those of the term's parts between wildcards."""
    parts = re.split("[%_]", fold_text(term))
    return sorted({part[i:i + SIZE] for part in parts for i in range(len(part) - SIZE + 1)})


def search_index(productos: DataFrame, columns=SEARCH_COLUMNS) -> DataFrame:
    """``(pieza, id)`` for every piece of the products' searchable texts, once for each row of a product."""
    found = F.array_distinct(F.concat(*(F.coalesce(pieces(F.col(c)), F.array().cast("array<string>")) for c in columns)))
    return productos.select(F.explode(found).alias("pieza"), "id")


def write_search_index(productos: DataFrame, path: str) -> None:
    """Store the index in files that each hold some products, in the order of their pieces.

    A search skips all other pieces within a file. Only the products' texts are dealt out, not their
    pieces, which are many times as large; a piece that most products hold is spread over all files.
    """
    parts = int(productos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = productos.select("id", *SEARCH_COLUMNS).repartition(parts)
    search_index(texts).sortWithinPartitions("pieza", "id").write.parquet(path)


def indexed_search(productos: DataFrame, index: DataFrame, term: str) -> DataFrame:
    """The products that :func:`vitrina.plans.catalog.text_search` finds, comparing only those that hold all pieces of ``term``.

    A term without three letters in a row has no pieces; then all products are compared.
    """
    wanted = term_pieces(term)
    if not wanted:
        return text_search(productos, term)
    holders = index.filter(F.col("pieza").isin(wanted)).groupBy("id").agg(F.size(F.collect_set("pieza")).alias("n")).filter(F.col("n") == len(wanted))
    return text_search(productos.join(holders.select("id"), "id", "left_semi"), term)


def run_indexed_text_search(spark: SparkSession, tables_dir: str, term: str = "Lámpara") -> DataFrame:
    """Index the products' texts, then find the term through the index."""
    productos, path = read_table(spark, tables_dir, "productos"), job_dir(spark, "search_index")
    write_search_index(productos, path)
    return indexed_search(productos, spark.read.parquet(path), term).select("id").distinct()
