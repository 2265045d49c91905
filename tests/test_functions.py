"""Column rules on small hand-made rows, odd ones included (NULLs, accents, no-break and
double spaces, emoji, edge dashes, long ids, negative and half-cent values)."""

from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.functions import text
from vitrina.plans.reviews import one_decimal_mean


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_slug_v1_rules(spark):
    def s(v):
        return one(spark, v, text.slug_v1(F.col("v")))
    assert s("Lámpara  Árbol") == "lmpara-rbol"
    assert s("-Caja grande-") == "-caja-grande-"
    assert s("A -- B") == "a-b"
    assert s("Búho 🦉 50%_off") == "bho-50off"
    assert s(None) is None


def test_slug_v2_and_category_slug(spark):
    assert one(spark, "Caja-XL  Ñandú", text.slug_v2(F.col("v"), F.lit(42))) == "cajaxl-and-42"
    assert one(spark, "ÁRBOL Ñ", text.name_slug(F.col("v"))) == "rbol-"
    assert one(spark, None, text.slug_v2(F.col("v"), F.lit(1))) is None


def test_slug_backfill_only_lower_case_letters_replaced(spark):
    assert one(spark, "Ñoño Árbol ópalo  x", text.slug_backfill(F.col("v"), F.lit(7))) == "ñono-árbol-opalo--x-7"


def test_sku_never_cuts(spark):
    got = [r.s for r in spark.createDataFrame([(7,), (123,), (9999,), (10000,), (1234567,)], "v long")
           .select(text.sku_code("v").alias("s")).collect()]
    assert got == ["3D-0007", "3D-0123", "3D-9999", "3D-10000", "3D-1234567"]


def test_markup_rounds_half_away_from_zero(spark):
    rows = [(Decimal("1.25"),), (Decimal("-1.25"),), (Decimal("0.01"),), (None,)]
    got = [r.p for r in spark.createDataFrame(rows, "v decimal(10,2)")
           .select(text.markup_price("v").alias("p")).collect()]
    assert got == [Decimal("1.75"), Decimal("-1.75"), Decimal("0.01"), None]


def test_fold_and_email_key(spark):
    assert one(spark, "ÑANDÚ Über Ágil", text.fold(F.col("v"))) == "nandu uber agil"
    assert one(spark, "  Iñaki@Example.COM  ", text.email_key(F.col("v"))) == "  inaki@example.com"
    assert one(spark, "sin-arroba", text.email_local_part(F.col("v"))) == "sin-arroba"
    assert one(spark, "a@b@c", text.email_local_part(F.col("v"))) == "a"


def test_one_decimal_mean_is_exact(spark):
    rows = [(87, 20), (43, 10), (9, 2), (7, 3), (0, 4), (-87, 20)]
    got = [r.t for r in spark.createDataFrame(rows, "s long, n long")
           .select(one_decimal_mean(F.col("s"), F.col("n")).alias("t")).collect()]
    assert got == ["4.4", "4.3", "4.5", "2.3", "0.0", "-4.4"]


def test_flag_text(spark):
    got = [r.f for r in spark.createDataFrame([("true",), ("1",), ("TRUE",), (None,)], "v string")
           .select(text.flag_text("v").alias("f")).collect()]
    assert got == [True, False, False, None]


# White space as JavaScript's \s understands it.
JS_SPACE = ("\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000\ufeff")


def slug_v1_py(s):
    import re

    kept = "".join(ch for ch in s.lower() if ch in "abcdefghijklmnopqrstuvwxyz0123456789-" or ch in JS_SPACE)
    return re.sub("-+", "-", re.sub("[" + re.escape(JS_SPACE) + "]+", "-", kept))


def slug_v2_py(s, i):
    import re

    kept = "".join(ch for ch in s.lower() if ch in "abcdefghijklmnopqrstuvwxyz0123456789" or ch in JS_SPACE)
    return re.sub("[" + re.escape(JS_SPACE) + "]+", "-", kept) + f"-{i}"


def test_slugs_match_plain_python_on_generated_names(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Generated names: Latin letters with and without accents, digits, every kind of white
    # space, dashes, wildcards and an emoji.
    alphabet = st.sampled_from(list("abcXYZáéíóúÁÉÑñüÜ09-_%") + list(JS_SPACE) + ["🦉", "ß"])
    names = st.lists(st.text(alphabet, max_size=30), min_size=50, max_size=50)

    @settings(max_examples=4, deadline=None)
    @given(names)
    def check(batch):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "id long, nombre string")
        got = df.select("id", text.slug_v1("nombre").alias("a"), text.slug_v2("nombre", "id").alias("b")).collect()
        for r in got:
            assert r.a == slug_v1_py(batch[r.id])
            assert r.b == slug_v2_py(batch[r.id], r.id)

    check()
