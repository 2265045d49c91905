"""The custom operators against plain-Python versions on generated inputs: random group
sizes with NULLs and ties, random parent graphs with cycles, random insert batches and
random catalogues."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from vitrina.operators.hierarchy import walk_up
from vitrina.operators.ranking import row_numbers
from vitrina.plans.related import related_products

SETTINGS = settings(max_examples=8, deadline=None)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5)), min_size=1, max_size=300),
       st.integers(1, 7))
def test_row_numbers_equal_row_number_window(spark, data, parts):
    df = spark.createDataFrame([(g, t, i) for i, (g, t) in enumerate(data)], "g int, t int, id int")
    order = [F.col("t").desc(), F.col("id")]
    got = {r.id: r.rn for r in row_numbers(df, order, ["g"], name="rn", num_partitions=parts).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
            .collect()}
    assert got == want


@SETTINGS
@given(st.dictionaries(st.integers(1, 25), st.one_of(st.none(), st.integers(1, 30)), min_size=1, max_size=25))
def test_walk_up_equals_python_walk(spark, parents):
    nodes = spark.createDataFrame(list(parents.items()), "id int, padre_id int")
    want = {}
    for node in parents:
        path, cur, fin = [node], node, "raiz"
        while True:
            p = parents[cur]
            if p is None:
                break
            if p not in parents:
                fin = "roto"
                break
            if p in path:
                fin = "ciclo"
                break
            path.append(p)
            cur = p
        want[node] = (path, fin)
    got = {r.id: (list(r.path), r.fin) for r in walk_up(nodes, checkpoint_every=3).collect()}
    assert got == want


names = st.sampled_from(["a", "b", "c", "d", None])


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(1, 3)),
                          st.one_of(st.none(), st.booleans())), min_size=1, max_size=40),
       st.integers(1, 4))
def test_related_products_equals_all_pairs(spark, products, k):
    data = [(i + 1, c, m, a) for i, (c, m, a) in enumerate(products)]
    df = spark.createDataFrame(data, "id long, categoria_id int, marca_id int, activo boolean")
    active = [p for p in data if p[3] is True]
    want = {}
    for a in active:
        scored = sorted((-(2 * (a[1] is not None and a[1] == b[1]) + (a[2] is not None and a[2] == b[2])), b[0])
                        for b in active if b[0] != a[0])
        for r, (s, b) in enumerate([x for x in scored if x[0] < 0][:k], start=1):
            want[(a[0], r)] = (b, -s)
    got = {(r.producto_id, r.rango): (r.relacionado_id, r.puntaje) for r in related_products(df, k).collect()}
    assert got == want


field_values = st.one_of(st.none(), st.sampled_from(["x", "y", "7"]))
