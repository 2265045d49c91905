"""Laws the jobs promise (idempotence, invariance, no orphans left) and the operators'
behaviour on small hand-made frames with odd rows."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from vitrina import schemas
from vitrina.operators.hierarchy import walk_up
from vitrina.operators.ranking import row_numbers
from vitrina.plans import  products, related
from vitrina.sources.tables import ShopTables


def tables_at(name):
    return os.path.join(data_root(), name)


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_row_numbers_equal_window_on_skewed_groups(spark):
    # One hot group holds half of the rows; a NULL group and repeated order values are included.
    data = [(1 if i % 2 == 0 else (None if i % 7 == 0 else i % 5), i % 13, i) for i in range(3000)]
    df = spark.createDataFrame(data, "g int, t int, id int")
    order = [F.col("t").desc(), F.col("id").asc()]
    got = row_numbers(df, order, ["g"], name="rn", num_partitions=6).select("id", "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).select("id", "rn")
    assert rows(got) == rows(want)
    glob = row_numbers(df, order, name="rn", num_partitions=5).select("id", "rn")
    assert sorted(r.rn for r in glob.collect()) == list(range(1, 3001))


def test_walk_up_cycles_self_loops_and_unknown_parents(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 6), (7, 99), (8, 3)],
                                  "id int, padre_id int")
    got = {r.id: (list(r.path), r.fin) for r in walk_up(nodes).collect()}
    assert got == {1: ([1], "raiz"), 2: ([2, 1], "raiz"), 3: ([3, 2, 1], "raiz"), 4: ([4, 5], "ciclo"),
                   5: ([5, 4], "ciclo"), 6: ([6], "ciclo"), 7: ([7], "roto"), 8: ([8, 3, 2, 1], "raiz")}


def test_cascade_leaves_no_orphans_for_deleted_ids(spark):
    t = ShopTables(spark, tables_at("odd"))
    ids = products.delete_requests(t.solicitudes)
    tabs = {n: t[n] for n in ("productos",) + schemas.PRODUCT_CASCADE}
    changed, report = products.delete_cascade(tabs, ids)
    for child in schemas.PRODUCT_CASCADE:
        assert changed[child].join(ids, changed[child]["producto_id"] == ids["id"], "left_semi").count() == 0
    removed = {r.tabla: r.filas_borradas for r in report.collect()}
    for name, df in tabs.items():
        assert df.count() - changed[name].count() == removed[name]


def test_dedup_reruns_change_nothing(spark):
    t = ShopTables(spark, tables_at("odd"))
    once = t.ventas_feria.distinct()
    assert once.distinct().count() == once.count() == t.ventas_feria.distinct().count()


def test_related_products_handmade(spark):
    # Category 1 holds most products; brand NULL and category NULL rows included.
    data = [(i, 1, (i % 3) or None, True) for i in range(1, 40)] + \
           [(100, None, 1, True), (101, 2, 1, True), (102, 2, None, True), (103, 1, 1, False), (104, None, None, True)]
    p = spark.createDataFrame(data, "id long, categoria_id int, marca_id int, activo boolean")
    got = related.related_products(p, k=3).collect()
    by = {}
    for r in got:
        by.setdefault(r.producto_id, []).append((r.rango, r.relacionado_id, r.puntaje))
    assert sorted(by[3]) == [(1, 1, 2), (2, 2, 2), (3, 4, 2)]
    assert sorted(by[4]) == [(1, 1, 3), (2, 7, 3), (3, 10, 3)]
    assert sorted(by[100]) == [(1, 1, 1), (2, 4, 1), (3, 7, 1)]
    assert sorted(by[102]) == [(1, 101, 2)]
    assert 104 not in by and 103 not in by
    assert all(r.relacionado_id != 103 for r in got)


def test_create_rows_fresh_ids_slugs_and_unique_names(spark):
    from vitrina.plans.categories import create_rows

    target = spark.createDataFrame([(4, "Velas"), (9, "Hogar")], "id int, nombre string")
    batch = spark.createDataFrame([("Velas",), ("Árbol Ñandú",), ("Lámparas",), ("Lámparas",), (None,)], "nombre string")
    got = sorted(tuple(r) for r in create_rows(target, batch, with_slug=True).collect())
    assert got == [(10, "Lámparas", "lmparas"), (11, "Árbol Ñandú", "rbol-and")]
