"""Jobs on administration requests, baskets and access against plain-Python versions of their rules."""

import json
import os
import re
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from conftest import data_root
from test_brute_force import  obj, rows
from vitrina.plans import  baskets

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request) -> str:
    return os.path.join(data_root(), request.param)


def requests(tables: str, log: str, method: str, route: str) -> list[dict]:
    """Distinct requests in order, with the id of their route."""
    found = {repr(r): r for r in rows(tables, log) if r["metodo"] == method and re.fullmatch(route, r["ruta"])}.values()
    return [{**r, "id": int(re.fullmatch(route, r["ruta"])[1])} for r in sorted(found, key=lambda r: (r["recibido_en"], r["solicitud_id"]))]


def calendar_date(value) -> date | None:
    try:
        return date.fromisoformat(value) if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value) else None
    except ValueError:
        return None


def slug(name: str) -> str:
    return re.sub(r"\s+", "-", re.sub(r"[^a-z0-9\s]", "", name.lower()))


def text(value, column: str):
    return None if value is None else int(value) if column in ("orden", "padre_id") else value


def number(value) -> int | None:
    try:
        return int(value)
    except (TypeError, ValueError):
        return None


def test_products_bought_together(spark, tables):
    single, pairs, total = Counter(), Counter(), 0
    for r in {repr(r): r for r in rows(tables, "solicitudes") if r["metodo"] == "POST" and r["ruta"] == "/api/post/ventas_feria"}.values():
        body = obj(r["cuerpo"])
        if body is None or body.get("feria_id") in (None, 0, "", "0") or not isinstance(body.get("ventas"), list):
            continue
        found = sorted({number(v.get("producto_id")) for v in body["ventas"] if isinstance(v, dict)} - {None})
        total += bool(found)
        single.update(found)
        pairs.update(combinations(found, 2))
    got = {(r.producto_a, r.producto_b): r for r in baskets.run_products_bought_together(spark, tables).collect()}
    assert {p: r.juntos for p, r in got.items()} == dict(pairs) and pairs
    for (a, b), r in got.items():
        assert (r.canastas_a, r.canastas_b) == (single[a], single[b])
        assert r.lift == pytest.approx(r.juntos * total / (single[a] * single[b]))


def changed_table(path: str) -> str | None:
    exact = {"/api/post/ventas_feria": "ventas_feria", "/api/post/inventario_feria": "feria_productos", "/api/post/feria": "ferias"}
    if path in exact or re.fullmatch(r"/api/(put/feria|del/ferias)/\d+", path):
        return exact.get(path, "ferias")
    if path.startswith("/api/usuario/"):
        return "usuarios"
    return next((t for t in ("productos", "categorias", "marcas") if t in path.split("/")), None)


def test_text_that_holds_a_list_is_no_list(spark):
    """Made-up requests whose lists were sent as text."""
    from datetime import datetime

    from vitrina.sources import requests as rq

    bodies = ['{"feria_id": 1, "ventas": "[{}]"}', '{"feria_id": 1, "ventas": [{"producto_id": 4}]}', '{"feria_id": 1, "productos": "[]"}']
    log = spark.createDataFrame([(n, datetime(2026, 1, 1), "POST", "/api/post/inventario_feria" if "productos" in b else "/api/post/ventas_feria", "a", b)
                                 for n, b in enumerate(bodies)], "solicitud_id long, recibido_en timestamp, metodo string, ruta string, usuario_email string, cuerpo string")
    assert {r.solicitud_id: r.codigo for r in rq.payload_validation(log)[0].collect()} == {0: "ventas", 1: None, 2: "productos"}
    lines, rejected = rq.sale_lines(log)
    assert [r.producto_id for r in lines.collect()] == [4] and [r.motivo for r in rejected.collect()] == ["ventas"]
