"""Posted sales, list prices, merged accounts and the search index against plain-Python versions of their rules."""

import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from conftest import data_root
from test_brute_force import distinct_requests, naive, obj, rows
from vitrina.plans import intake, posting, search_index
from vitrina.sources.sinks import read_appended


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    return os.path.join(data_root(), request.param)


def public_prices(tables: str) -> dict:
    prices: dict = {}
    for p in rows(tables, "productos"):
        prices[p["id"]] = max(filter(lambda x: x is not None, (p["precio_publico"], prices.get(p["id"]))), default=None)
    return prices


def test_posted_sales(spark, tables, scratch):
    lines = intake.run_sales_intake_batch(spark, tables).collect()
    fairs, public, agreed = {f["id"] for f in rows(tables, "ferias")}, public_prices(tables), {}
    for a in sorted(rows(tables, "feria_productos"), key=lambda a: a["id"]):
        if a["precio_feria"] is not None:
            agreed.setdefault((a["feria_id"], a["producto_id"]), a["precio_feria"])
    expected, refused = [], 0
    for r in sorted(lines, key=lambda r: (r.recibido_en, r.solicitud_id, r.linea)):
        price = agreed.get((r.feria_id, r.producto_id), public.get(r.producto_id))
        if r.feria_id not in fairs or r.producto_id not in public or r.cantidad is None or price is None or abs(r.cantidad * price) >= 10**8:
            refused += 1
            continue
        expected.append((r.solicitud_id, r.linea, r.feria_id, r.producto_id, r.cantidad, price, r.cantidad * price, r.recibido_en, r.medio_pago))
    top = max(v["id"] for v in rows(tables, "ventas_feria"))
    got = posting.run_fair_sales_posting(spark, tables, out_root=scratch).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(top + n, *e) for n, e in enumerate(expected, 1)] and refused
    assert read_appended(spark, scratch, "lineas_rechazadas").count() == refused


def test_list_prices(spark, tables):
    changes: dict = defaultdict(dict)
    for r in sorted(distinct_requests(tables), key=lambda r: r["solicitud_id"]):
        m, body = re.fullmatch(r"/api/v2/productos/(\d+)", r["ruta"]), obj(r["cuerpo"])
        if r["metodo"] == "PUT" and m and body and "precio_publico" in body:
            price = body["precio_publico"]
            changes[int(m[1])][naive(r["recibido_en"])] = None if price is None else Decimal(str(price)).quantize(Decimal("0.01"))
    public, expected = public_prices(tables), Counter()
    for v in {repr(v): v for v in rows(tables, "ventas_feria")}.values():
        at, product, price, since = naive(v["fecha_venta"]), v["producto_id"], None, None
        if at is not None and product in public:
            since = max((t for t in changes[product] if t <= at), default=None)
            price = public[product] if since is None else changes[product][since]
        expected[v["id"], v["feria_id"], product, at, v["precio_unitario"], price, since, None if price is None else v["precio_unitario"] - price] += 1
    got = Counter(map(tuple, posting.run_sale_list_price(spark, tables).collect()))
    assert got == expected and any(k[6] for k in got)


def test_index_keeps_the_pieces_of_a_product_together(spark, scratch):
    rows_ = [(1, "Lámpara 😀ab"), (1, "Lámpara"), (2, "la\nmpara"), (3, None), (4, "la"), (5, "x Lámpara de mesa")]
    products = spark.createDataFrame(rows_, "id long, nombre string").selectExpr("*", *(f"cast(null as string) {c}" for c in search_index.SEARCH_COLUMNS if c != "nombre"))
    assert "Exchange" not in search_index.search_index(products)._jdf.queryExecution().executedPlan().toString()
    search_index.write_search_index(products, f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    for term, ids in (("lampara", [1, 1, 5]), ("😀ab", [1]), ("a\nm", [2]), ("la", [1, 1, 2, 4, 5])):
        assert sorted(r.id for r in search_index.indexed_search(products, index, term).collect()) == ids, term
