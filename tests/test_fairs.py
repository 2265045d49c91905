"""Stock positions, sales roll-ups and attribute lists against plain-Python versions of their rules."""

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import data_root
from test_brute_force import rows
from vitrina.plans import fairs


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    return os.path.join(data_root(), request.param)


def positions(tables: str) -> list[tuple]:
    """(fair, product, name, allotted, sold, left, cost, value left); equal allotments of a pair share a row and repeat its sales."""
    sold: Counter = Counter()
    for v in rows(tables, "ventas_feria"):
        sold[v["feria_id"], v["producto_id"]] += v["cantidad_vendida"] or 0
    allotted = Counter((a["feria_id"], a["producto_id"], a["cantidad"]) for a in rows(tables, "feria_productos"))
    known = defaultdict(list)
    for p in rows(tables, "productos"):
        known[p["id"]].append(p)
    out = []
    for (fair, product, units), times in allotted.items():
        for p in known[product]:
            gone = sold[fair, product] * times
            left = None if units is None else units - gone
            out.append((fair, product, p["nombre"], units, gone, left, p["total"], None if None in (left, p["total"]) else left * p["total"]))
    return out


def total(values) -> object:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_stock_positions(spark, tables):
    assert Counter(map(tuple, fairs.run_fair_inventory(spark, tables).collect())) == Counter(positions(tables))


def test_sales_per_fair_and_dashboard(spark, tables):
    sales, stock = defaultdict(list), defaultdict(list)
    for v in rows(tables, "ventas_feria"):
        sales[v["feria_id"]].append(v)
    for p in positions(tables):
        stock[p[0]].append(p)
    rollup, dashboard = Counter(), Counter()
    for f in rows(tables, "ferias"):
        mine, left = sales[f["id"]], stock[f["id"]]
        prices = [v["precio_unitario"] for v in mine if v["precio_unitario"] is not None]
        mean = (sum(prices) / Decimal(len(prices))).quantize(Decimal("0.000001"), ROUND_HALF_UP) if prices else None
        figures = (len(mine), total(v["cantidad_vendida"] for v in mine), total(v["total_venta"] for v in mine))
        rollup[f["id"], f["nombre"], f["fecha_inicio"], f["fecha_fin"], *figures, mean] += 1
        dashboard[f["id"], f["nombre"], *figures, len(left), total(p[5] for p in left), total(p[7] for p in left)] += 1
    assert Counter(map(tuple, fairs.run_fair_sales_rollup(spark, tables).collect())) == rollup
    assert Counter(map(tuple, fairs.run_fair_dashboard(spark, tables).collect())) == dashboard
