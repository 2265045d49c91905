"""Declared constraints and the load that keeps them, against plain-Python versions of their rules."""

import os
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from test_brute_force import key, rows
from vitrina import schemas
from vitrina.plans import constraints
from vitrina.sources.sinks import latest_version, read_appended
from vitrina.sources.tables import ShopTables

FOLDERS = ["sf0.01", "odd"]


def broken(name: str, r: dict) -> list[tuple[str, str]]:
    """Rules that a row breaks on its own."""
    out = [("no_nulo", c) for c in schemas.NOT_NULL.get(name, ()) if r[c] is None]
    out += [("permitido", c) for c, allowed in schemas.ALLOWED_VALUES.get(name, {}).items() if r[c] is not None and r[c] not in allowed]
    out += [("rango", c) for c, (low, high) in schemas.VALUE_RANGES.get(name, {}).items() if r[c] is not None and not low <= r[c] <= high]
    return out + [("largo", c) for c, n in schemas.MAX_LENGTHS.get(name, {}).items() if r[c] is not None and len(r[c]) > n]


def unique_values(name: str, r: dict):
    for columns in schemas.UNIQUE_KEYS.get(name, ()):
        if all(r[c] is not None for c in columns):
            yield columns, tuple(key(r[c]) if isinstance(r[c], str) else r[c] for c in columns)


def distinct_rows(tables: str, name: str) -> list[dict]:
    return list({repr(r): r for r in rows(tables, name)}.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_violations(spark, folder):
    tables = os.path.join(data_root(), folder)
    data, expected = {n: distinct_rows(tables, n) for n in constraints.LOAD_ORDER}, set()
    for name, found in data.items():
        holders = defaultdict(set)
        for r in found:
            expected |= {(name, rule, c, r["id"]) for rule, c in broken(name, r)}
            for value in unique_values(name, r):
                holders[value].add(r["id"])
        expected |= {(name, "unico", ",".join(columns), i) for (columns, _), ids in holders.items() if len(ids) > 1 for i in ids}
    for child, col, parent in schemas.FOREIGN_KEYS:
        ids = {r["id"] for r in data[parent]}
        expected |= {(child, "clave_foranea", col, r["id"]) for r in data[child] if r[col] is not None and r[col] not in ids}
    got = constraints.run_constraint_violations(spark, tables).collect()
    assert {(r.tabla, r.regla, r.columna, r.id) for r in got} == expected


def test_texts_that_the_database_holds_for_equal_repeat(spark):
    users = spark.createDataFrame([(1, "Ana@x.cl"), (2, "aná@X.CL  "), (3, " ana@x.cl"), (4, "b@x.cl"), (4, "b@x.cl"), (5, None)], "id long, email string")
    table = users.selectExpr("id", "'n' nombre", "email", "'p' password", "'admin' rol", "true activo")
    got = constraints.constraint_violations({"usuarios": table}).collect()
    assert {(r.id, r.regla) for r in got} == {(1, "unico"), (2, "unico"), (5, "no_nulo")}


def test_rows_of_a_popular_reference_stay_where_they_are(spark):
    ids = spark.range(1, 4).select("id")
    reviews = spark.range(1000).selectExpr("id", "if(id = 7, 9L, 1L) producto_id", "1L usuario_id", "'n' nombre_cliente", "5 calificacion")
    products = ids.selectExpr("id", *(f"'n' || id {c}" for c in ("nombre", "imagen", "filamento", "sku", "slug")), *(f"cast(null as int) {p}_id" for p in ("categoria", "marca", "impresora")))
    got = constraints.constraint_violations({"producto_resenas": reviews, "productos": products})
    assert [tuple(r) for r in got.collect()] == [("producto_resenas", "clave_foranea", "producto_id", 7, "9")]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"BroadcastHashJoin \[[^]]*\bv#.*LeftSemi", plan) and "LeftAnti" not in plan


def load(data: dict[str, list[dict]]) -> tuple[dict, dict]:
    """Accepted rows and figures of a clean load."""
    accepted, figures = {}, {}
    for name in constraints.LOAD_ORDER:
        least: dict = {}
        for r in data[name]:
            for value in unique_values(name, r):
                least[value] = min(r["id"], least.get(value, r["id"]))
        kept = [dict(r) for r in data[name] if not broken(name, r) and not any(least[v] < r["id"] for v in unique_values(name, r))]
        accepted[name], cleared = kept, 0
        ids = {parent: {r["id"] for r in accepted[parent]} for child, _, parent, _ in schemas.ON_DELETE if child == name}
        final = []
        for r in kept:
            dangling = [(c, action) for child, c, parent, action in schemas.ON_DELETE if child == name and r[c] is not None and r[c] not in ids[parent]]
            if any(action == "CASCADE" for _, action in dangling):
                continue
            for c, _ in dangling:
                r[c] = None
            cleared += bool(dangling)
            final.append(r)
        accepted[name] = final
        figures[name] = (len(data[name]), len(final), len(data[name]) - len(final), cleared)
    return accepted, figures


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_load(spark, folder, scratch):
    tables = os.path.join(data_root(), folder)
    accepted, expected = load({n: distinct_rows(tables, n) for n in constraints.LOAD_ORDER})
    got = {r.tabla: tuple(r)[1:] for r in constraints.run_clean_schema_load(spark, tables, out_root=scratch).collect()}
    assert got == expected
    written = {n: latest_version(spark, scratch, n) for n in constraints.LOAD_ORDER}
    assert Counter(r.id for r in written["productos"].collect()) == Counter(r["id"] for r in accepted["productos"])
    assert read_appended(spark, scratch, "filas_rechazadas").count() == sum(f[2] for f in expected.values())
    again = constraints.clean_load(written).collect()
    assert {r.tabla: tuple(r)[1:] for r in again} == {n: (len(a), len(a), 0, 0) for n, a in accepted.items()}


def test_empty_tables(spark):
    empty = {n: ShopTables(spark, os.path.join(data_root(), "sf0.001"))[n].limit(0) for n in constraints.LOAD_ORDER}
    assert {tuple(r) for r in constraints.clean_load(empty).collect()} == {(n, 0, 0, 0, 0) for n in constraints.LOAD_ORDER}
