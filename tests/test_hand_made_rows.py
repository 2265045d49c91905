"""Catalogue views, searches and streams on small made-up rows."""

import json
from collections import Counter
from decimal import Decimal

from vitrina import schemas
from vitrina.plans import intake
from vitrina.sources.sinks import new_version
from vitrina.sources.tables import ShopTables
from vitrina.streaming import jobs as streams


def table(spark, name: str, rows: list[dict]):
    """Rows of a shop table; fields that are not given are NULL."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def shop(spark):
    products = [
        {"id": 1, "nombre": "Lámpara", "categoria_id": 1, "marca_id": 1, "activo": True, "destacado": True, "precio_publico": Decimal("10.01"), "stock_actual": 0, "stock_minimo": 2},
        {"id": 2, "nombre": r"a\b", "categoria_id": 9, "activo": True, "destacado": True, "precio_publico": Decimal("99.00"), "stock_actual": 2, "stock_minimo": 2},
        {"id": 3, "nombre": "end\\", "activo": None, "destacado": True, "precio_publico": Decimal("5.00"), "stock_actual": 0, "stock_minimo": 1},
        {"id": 4, "nombre": "plain", "activo": True, "stock_actual": 5, "stock_minimo": 1},
    ]
    return (table(spark, "productos", products), table(spark, "categorias", [{"id": 1, "nombre": "Luz", "slug": "luz"}]),
            table(spark, "marcas", [{"id": 1, "nombre": "Uno"}]), table(spark, "impresoras", []))


def test_versions_sort_by_time():
    names = [new_version() for _ in range(300)]
    assert names == sorted(names)


def test_stream_reads_a_table_of_part_files(spark, sf0001, scratch):
    ShopTables(spark, sf0001).solicitudes.repartition(4).write.parquet(f"{scratch}/solicitudes.parquet")
    count = lambda df: Counter(map(str, df.collect()))
    from_folder = count(streams.run_sales_intake_stream(spark, scratch))
    assert from_folder and from_folder == count(streams.run_sales_intake_stream(spark, sf0001))
    assert sum(from_folder.values()) == intake.run_sales_intake_batch(spark, sf0001).count()
