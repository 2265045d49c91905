"""Jobs without an SQL form, checked against plain-Python versions of their rules on the
regular tables and on the copy with NULLs and repeated rows."""

import json
import math
import os
import re
from collections import defaultdict

import duckdb
import pytest

from conftest import data_root
from vitrina.functions.text import ACCENTED, UNACCENTED
from vitrina.plans import categories, fairs, intake, products, related

FOLDERS = ["sf0.01", "odd"]


def rows(tables, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(tables, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def key(email):
    if email is None:
        return None
    return email.rstrip(" ").lower().translate(str.maketrans(ACCENTED, UNACCENTED))


def obj(text):
    try:
        v = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def given(v):
    return v is not None and v != 0 and v != "" and v != "0"


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


@pytest.fixture(params=FOLDERS)
def tables(request):
    return os.path.join(data_root(), request.param)


def test_related_products_brute_force(spark, tables):
    prods = [p for p in rows(tables, "productos") if p["activo"] is True]
    expected = {}
    for a in prods:
        scored = []
        for b in prods:
            if b["id"] == a["id"]:
                continue
            s = 0
            if a["categoria_id"] is not None and a["categoria_id"] == b["categoria_id"]:
                s += 2
            if a["marca_id"] is not None and a["marca_id"] == b["marca_id"]:
                s += 1
            if s > 0:
                scored.append((-s, b["id"]))
        for r, (s, b) in enumerate(sorted(scored)[:6], start=1):
            expected[(a["id"], r)] = (b, -s)
    got = {(r.producto_id, r.rango): (r.relacionado_id, r.puntaje)
           for r in related.run_related_products(spark, tables).collect()}
    assert got == expected


def walk(cats):
    by_id = {c["id"]: c for c in cats}
    out = {}
    for c in cats:
        path, cur, broken = [c["id"]], c, False
        while True:
            p = cur["padre_id"]
            if p is None:
                break
            if p not in by_id or p in path:
                broken = True
                break
            path.append(p)
            cur = by_id[p]
        out[c["id"]] = (path, broken)
    return out


def test_category_ancestry_brute_force(spark, tables):
    cats = rows(tables, "categorias")
    names = {c["id"]: c["nombre"] for c in cats}
    expected = {i: (p[-1], len(p) - 1, " > ".join(names[x] for x in reversed(p)), b)
                for i, (p, b) in walk(cats).items()}
    got = {r.id: (r.raiz_id, r.profundidad, r.ruta, r.roto)
           for r in categories.run_category_ancestry(spark, tables).collect()}
    assert got == expected


def test_category_subtree_counts_brute_force(spark, tables):
    cats = rows(tables, "categorias")
    direct = defaultdict(int)
    for p in rows(tables, "productos"):
        if p["activo"] is True and p["categoria_id"] is not None:
            direct[p["categoria_id"]] += 1
    tree = defaultdict(int)
    for leaf, (path, _) in walk(cats).items():
        for anc in set(path):
            tree[anc] += direct.get(leaf, 0)
    expected = {c["id"]: (direct.get(c["id"], 0), tree.get(c["id"], 0)) for c in cats}
    got = {r.id: (r.total_directo, r.total_arbol)
           for r in categories.run_category_subtree_product_counts(spark, tables).collect()}
    assert got == expected


def test_approx_distinct_within_bound(spark, tables):
    exact = defaultdict(set)
    for v in rows(tables, "ventas_feria"):
        if v["feria_id"] is not None and v["producto_id"] is not None:
            exact[v["feria_id"]].add(v["producto_id"])
    got = {r.feria_id: r.productos_distintos
           for r in fairs.run_approx_distinct_products_per_fair(spark, tables).collect()}
    assert set(got) == set(exact)
    for f, s in exact.items():
        assert abs(got[f] - len(s)) <= 0.06 * len(s)


def test_approx_quantiles_rank_error(spark, tables):
    vals = defaultdict(list)
    for v in rows(tables, "ventas_feria"):
        if v["feria_id"] is not None and v["total_venta"] is not None:
            vals[v["feria_id"]].append(float(v["total_venta"]))
    got = {r.feria_id: (r.p50, r.p90) for r in fairs.run_approx_sale_quantiles_per_fair(spark, tables).collect()}
    assert set(got) == set(vals)
    for f, xs in vals.items():
        xs.sort()
        n = len(xs)
        for q, est in zip((0.5, 0.9), got[f]):
            lo = sum(1 for x in xs if x < est)
            hi = sum(1 for x in xs if x <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_products_exact(spark, tables):
    units = defaultdict(int)
    for v in rows(tables, "ventas_feria"):
        if v["producto_id"] is not None:
            units[v["producto_id"]] += v["cantidad_vendida"] or 0
    expected = sorted(units.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.producto_id, r.unidades) for r in fairs.run_approx_top_products(spark, tables).orderBy(
        "unidades", "producto_id").collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == expected


def distinct_requests(tables):
    seen, out = set(), []
    for r in rows(tables, "solicitudes"):
        k = tuple(r.values())
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def test_sales_intake_batch_brute_force(spark, tables):
    expected = set()
    for r in distinct_requests(tables):
        if r["metodo"] != "POST" or r["ruta"] != "/api/post/ventas_feria":
            continue
        b = obj(r["cuerpo"])
        if b is None or not given(b.get("feria_id")) or not isinstance(b.get("ventas"), list):
            continue
        for i, e in enumerate(b["ventas"]):
            e = e if isinstance(e, dict) else {}
            mp = e.get("medio_pago")
            expected.add((r["solicitud_id"], i, as_int(b["feria_id"]), as_int(e.get("producto_id")),
                          as_int(e.get("cantidad")), mp if mp is None or isinstance(mp, str) else json.dumps(mp),
                          naive(r["recibido_en"])))
    got = [tuple(x) for x in intake.run_sales_intake_batch(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_payload_validation_brute_force(spark, tables):
    def code(r):
        path = r["ruta"].split("?")[0]
        body = obj(r["cuerpo"])
        if r["metodo"] in ("POST", "PUT") and body is None:
            return "json"
        if path in ("/api/post/ventas_feria", "/api/post/inventario_feria"):
            if not given(body.get("feria_id")):
                return "feria_id"
            field = "ventas" if path.endswith("ventas_feria") else "productos"
            if not isinstance(body.get(field), list):
                return field
        if path == "/api/usuario/update-role":
            if not given(body.get("userId")) and not given(body.get("email")):
                return "clave"
            if body.get("role") in (None, ""):
                return "rol"
            if body.get("role") not in ("user", "admin", "webmaster"):
                return "rol_invalido"
        if path == "/api/usuario/last-login" and body.get("email") in (None, ""):
            return "email"
        if path in ("/api/usuario/profile", "/api/usuario/validar") and not re.search(r"[?&]email=", r["ruta"]):
            return "email"
        if r["metodo"] == "PUT" and re.fullmatch(r"/api/v2/productos/\d+", r["ruta"]) and body == {}:
            return "vacio"
        return None

    expected = sorted((r["solicitud_id"], r["ruta"], code(r) is None, code(r)) for r in distinct_requests(tables))
    got = sorted(tuple(x) for x in intake.run_payload_validation(spark, tables).collect())
    assert got == expected


def test_fair_allotment_replace_brute_force(spark, tables):
    latest = {}
    for r in distinct_requests(tables):
        if r["ruta"] != "/api/post/inventario_feria":
            continue
        b = obj(r["cuerpo"])
        if b is None or b.get("feria_id") is None or not isinstance(b.get("productos"), list):
            continue
        f = as_int(b["feria_id"])
        k = (r["recibido_en"], r["solicitud_id"])
        if f not in latest or k > latest[f][0]:
            latest[f] = (k, b["productos"])
    expected = []
    for fp in rows(tables, "feria_productos"):
        if fp["feria_id"] not in latest:
            expected.append((fp["id"], fp["feria_id"], fp["producto_id"], fp["cantidad"]))
    for f, (_, items) in latest.items():
        for e in items:
            expected.append((None, f, as_int(e.get("producto_id")), as_int(e.get("cantidad"))))
    got = [(r.id, r.feria_id, r.producto_id, r.cantidad)
           for r in intake.run_fair_allotment_replace(spark, tables).collect()]
    assert sorted_rows(got) == sorted_rows(expected)


def sorted_rows(xs):
    return sorted(xs, key=lambda t: tuple((v is None, v or 0) for v in t))


def test_product_patch_apply_brute_force(spark, tables):
    prods = {p["id"]: dict(p) for p in rows(tables, "productos")}
    patches = []
    for r in distinct_requests(tables):
        m = re.fullmatch(r"/api/v2/productos/(\d+)", r["ruta"])
        if r["metodo"] != "PUT" or not m:
            continue
        b = obj(r["cuerpo"])
        if b is None:
            continue
        patches.append((r["recibido_en"], r["solicitud_id"], int(m.group(1)), b))
    fields = ("nombre", "descripcion_corta", "precio_publico", "stock_actual", "activo")
    for t, _, pid, b in sorted(patches, key=lambda x: (x[0], x[1])):
        if pid not in prods:
            continue
        before = [prods[pid][f] for f in fields]
        prods[pid].update({f: b[f] for f in fields if f in b})
        if [None if x is None else str(x) if isinstance(x, str) else float(x) for x in before] != [
                None if x is None else str(x) if isinstance(x, str) else float(x) for x in (prods[pid][f] for f in fields)]:
            prods[pid]["updated_at"] = t

    def norm(p):
        price = p["precio_publico"]
        return (p["nombre"], p["descripcion_corta"], None if price is None else round(float(price), 2),
                p["stock_actual"], p["activo"], naive(p["updated_at"]))

    expected = {i: norm(p) for i, p in prods.items()}
    got = {r.id: (r.nombre, r.descripcion_corta, None if r.precio_publico is None else round(float(r.precio_publico), 2),
                  r.stock_actual, r.activo, r.updated_at)
           for r in products.run_product_patch_apply(spark, tables).collect()}
    assert got == expected


def test_product_creation_batch_numbering(spark, tables):
    top = max(p["id"] for p in rows(tables, "productos"))
    got = sorted(products.run_product_creation_batch(spark, tables).collect(),
                 key=lambda r: (r.created_at, r.solicitud_id))
    assert [r.id for r in got] == list(range(top + 1, top + 1 + len(got)))
    for r in got:
        digits = str(r.id)
        assert r.sku == "3D-" + (digits.zfill(4) if len(digits) < 4 else digits)
        assert r.slug.endswith("-" + digits)
    assert len({r.solicitud_id for r in got}) == len(got)


def test_demand_forecast_brute_force(spark, tables):
    sold = defaultdict(int)
    seen = set()
    for v in rows(tables, "ventas_feria"):
        if v["cantidad_vendida"] is not None:
            sold[(v["feria_id"], v["producto_id"])] += v["cantidad_vendida"]
        seen.add((v["feria_id"], v["producto_id"]))
    for fp in rows(tables, "feria_productos"):
        seen.add((fp["feria_id"], fp["producto_id"]))
    dates = {f["id"]: f["fecha_inicio"] for f in rows(tables, "ferias")}
    obs = defaultdict(list)
    for f, p in seen:
        if f in dates:
            obs[p].append((dates[f], f, float(sold.get((f, p), 0))))
    expected = {}
    for p in (x for x in rows(tables, "productos") if x["activo"] is True):
        xs = obs.get(p["id"])
        if not xs:
            continue
        mean = sum(u for _, _, u in xs) / len(xs)
        latest = sorted(xs, key=lambda t: (t[0] is not None, t[0] or 0, t[1]), reverse=True)[:3]
        pred = 0.5 * mean + 0.5 * sum(u for _, _, u in latest) / len(latest)
        units = sorted(u for _, _, u in xs)
        p90 = units[max(math.ceil(0.9 * len(units)) - 1, 0)]
        expected[p["id"]] = (len(xs), round(pred, 2), math.ceil(round(max(pred * 1.2, p90), 9)))
    got = {r.producto_id: (r.ferias_observadas, r.unidades_previstas, r.asignacion_sugerida)
           for r in fairs.run_fair_demand_forecast(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for k, (n, pred, sug) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - pred) < 0.011 and abs(got[k][2] - sug) <= 1


def test_product_documents_brute_force(spark, tables):
    attrs = {a["id"]: a for a in rows(tables, "atributos")}
    by_attr = defaultdict(list)
    for v in rows(tables, "producto_atributos"):
        if v["atributo_id"] in attrs:
            a = attrs[v["atributo_id"]]
            by_attr[v["producto_id"]].append(((a["orden"] is not None, a["orden"] or 0, v["atributo_id"]),
                                              v["atributo_id"], v["valor"]))
    by_rev = defaultdict(list)
    for r in rows(tables, "producto_resenas"):
        if r["aprobado"] is True:
            by_rev[r["producto_id"]].append((r["created_at"], r["id"]))
    got = related.run_product_detail_documents(spark, tables).collect()
    assert len(got) == len(rows(tables, "productos"))
    for d in got:
        want_attrs = [(i, v) for _, i, v in sorted(by_attr.get(d.id, []))]
        assert [(a.atributo_id, a.valor) for a in d.atributos] == want_attrs
        newest_first = sorted(by_rev.get(d.id, []), reverse=True,
                              key=lambda t: (t[0] is not None, t[0].timestamp() if t[0] else 0, t[1]))
        want_revs = [i for _, i in newest_first]
        assert [r.id for r in d.resenas] == want_revs
        assert (d.calificacion is None) == (not by_rev.get(d.id))
