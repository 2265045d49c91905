"""Writing results: versioned table writes, appends, and the command-line runner."""

import os
import tempfile

from conftest import data_root
from vitrina.plans import fairs, intake
from vitrina.sources.sinks import latest_version, read_appended, write_version


def test_versions_never_overwrite_and_latest_wins(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "id long, v string")
    p1 = write_version(first, root, "t", version="20260101T000000000001")
    p2 = write_version(second, root, "t", version="20260102T000000000001")
    assert p1 != p2 and os.path.isdir(p1) and os.path.isdir(p2)
    assert sorted(tuple(r) for r in latest_version(spark, root, "t").collect()) == [(1, "b"), (2, "c")]
    # A version whose write never completed is not recorded, so it is never read.
    second.write.parquet(f"{root}/t/vitrina_version=20270101T000000000001")
    assert sorted(tuple(r) for r in latest_version(spark, root, "t").collect()) == [(1, "b"), (2, "c")]


def test_jobs_write_their_steps(spark):
    tables = os.path.join(data_root(), "odd")
    root = tempfile.mkdtemp(prefix="steps-")
    dedup = fairs.run_sales_dedup(spark, tables, out_root=root)
    stored = latest_version(spark, root, "ventas_feria")
    assert stored.count() == dedup.count() == stored.distinct().count()
    lines = intake.run_sales_intake_batch(spark, tables, out_root=root)
    intake.run_sales_intake_batch(spark, tables, out_root=root)
    assert read_appended(spark, root, "lineas_venta").count() == lines.count()
    assert read_appended(spark, root, "solicitudes_rechazadas").count() > 0


def test_rejected_requests_carry_code_and_message(spark):
    from vitrina.sources import requests as rq
    from vitrina.sources.tables import read_table

    _, _, rejected = rq.payload_validation(read_table(spark, os.path.join(data_root(), "odd"), "solicitudes"))
    got = {(r.codigo, r.mensaje) for r in rejected.select("codigo", "mensaje").distinct().collect()}
    assert got and all(m == rq.REJECTION_MESSAGES[c] for c, m in got)


def test_batch_change_jobs_write_new_tables(spark):
    from vitrina.plans import categories, products

    tables = os.path.join(data_root(), "odd")
    root = tempfile.mkdtemp(prefix="changes-")
    ids = spark.createDataFrame([(1,), (2,), (9999,)], "id int")
    outcome = {r.id: r.resultado for r in categories.guarded_delete_job(spark, tables, ids, "marcas", root).collect()}
    stored = {r.id: r.activo for r in latest_version(spark, root, "marcas").collect()}
    assert outcome[9999] == "no_encontrado"
    assert all(stored[i] is False for i, res in outcome.items() if res == "desactivado")
    changes = spark.createDataFrame([(2, "Otra")], "id int, nombre_nuevo string")
    categories.rename_job(spark, tables, changes, root)
    assert latest_version(spark, root, "categorias").filter("id = 2").first().slug == "otra"
    batch = spark.createDataFrame([("Nueva X", "nueva-x", 1)], "nombre string, slug string, o int")
    assert categories.seed_job(spark, tables, batch, "o", root).count() == 1
    new = latest_version(spark, root, "categorias").filter("nombre = 'Nueva X'").first()
    assert new.id == spark.read.parquet(os.path.join(tables, "categorias.parquet")).agg({"id": "max"}).first()[0] + 1
    p = spark.read.parquet(os.path.join(tables, "productos.parquet"))
    ch = p.filter("id = 5").withColumn("stock_actual", p["stock_actual"] * 0 + 42).withColumn("seq", p["id"] * 0)
    products.upsert_job(spark, tables, ch, out_root=root)
    assert latest_version(spark, root, "productos").filter("id = 5").first().stock_actual == 42


def test_fair_list_reports_values_that_do_not_fit(spark):
    root = tempfile.mkdtemp(prefix="fair-list-")
    folder = os.path.join(root, "tables")
    src = spark.read.parquet(os.path.join(data_root(), "odd", "ferias.parquet"))
    (src.withColumn("id", src["id"].cast("string"))
        .withColumn("fecha_inicio", src["fecha_inicio"].cast("string"))
        .union(src.limit(1).selectExpr("'x' AS id", *[c if c != "fecha_inicio" else "'no-date' AS fecha_inicio"
                                                   for c in src.columns if c != "id"]))
        .write.parquet(os.path.join(folder, "ferias.parquet")))
    typed = fairs.run_fair_list(spark, folder, out_root=root)
    assert typed.count() == src.count() + 1
    bad = latest_version(spark, root, "ferias_tipos_invalidos")
    assert {r.columna for r in bad.collect()} == {"id", "fecha_inicio"}


def test_only_folders_of_requested_fairs_are_written(spark):
    from datetime import datetime

    from vitrina.sources.sinks import read_by_key
    from vitrina.sources.tables import ShopTables

    def snapshot() -> dict[str, set]:
        base = os.path.join(root, "feria_productos.por_feria_id")
        return {d: set(os.listdir(os.path.join(base, d))) for d in os.listdir(base) if "=" in d}

    source, root = ShopTables(spark, os.path.join(data_root(), "sf0.001")), tempfile.mkdtemp(prefix="by-fair-")
    folder = tempfile.mkdtemp(prefix="allotments-")
    source.feria_productos.unionByName(source.feria_productos.withColumn("feria_id", source.feria_productos.feria_id + 1000)).write.parquet(f"{folder}/feria_productos.parquet")
    fairs_held = sorted(r.feria_id for r in spark.read.parquet(f"{folder}/feria_productos.parquet").select("feria_id").distinct().collect())
    bodies = ['{"feria_id": %d, "productos": [{"producto_id": 5, "cantidad": 2}]}' % fairs_held[0], '{"feria_id": %d, "productos": []}' % fairs_held[-1]]

    def log(bodies: list[str]) -> None:
        rows = [(n, datetime(2026, 1, 1), "POST", "/api/post/inventario_feria", "a@x.cl", b) for n, b in enumerate(bodies)]
        spark.createDataFrame(rows, source.solicitudes.schema).write.mode("overwrite").parquet(f"{folder}/solicitudes.parquet")

    log([])
    intake.run_fair_allotment_replace(spark, folder, out_root=root)
    before = snapshot()
    log(bodies)
    expected = intake.run_fair_allotment_replace(spark, folder, out_root=root)
    after = snapshot()
    assert {d for d in after if after[d] != before.get(d)} == {f"feria_id={fairs_held[0]}", f"feria_id={fairs_held[-1]}"}
    stored = read_by_key(spark, root, "feria_productos", "feria_id").select(*expected.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.select(*(expected[c].cast(stored.schema[c].dataType) for c in expected.columns)).collect()))


def test_new_categories_brands_and_fairs_are_stored_with_unique_names_and_slugs(spark, sf0001, scratch):
    from vitrina.plans.categories import create_dimensions_job
    from vitrina.sources.tables import ShopTables

    # Made-up names; the second has the first one's slug.
    batch = spark.createDataFrame([("Zócalo Nuevo",), ("Zcalo Nuevo",), ("Zapatos Nuevos",), (None,)], "nombre string")
    created = create_dimensions_job(spark, sf0001, {"categorias": batch, "marcas": batch, "ferias": batch}, out_root=scratch).collect()
    for name in ("categorias", "marcas", "ferias"):
        old, new = ShopTables(spark, sf0001)[name], latest_version(spark, scratch, name)
        mine = {r.id: r.nombre for r in created if r.tabla == name}
        assert new.count() == old.count() + len(mine)
        assert {r.id: r.nombre for r in new.join(old.select("id"), "id", "left_anti").collect()} == mine
        assert sorted(mine.values()) == (["Zapatos Nuevos", "Zcalo Nuevo"] if "slug" in old.columns else ["Zapatos Nuevos", "Zcalo Nuevo", "Zócalo Nuevo"])
