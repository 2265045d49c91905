"""The shop's declared constraints: a report of what breaks them, and a load that keeps them.

The constraints themselves are data in ``vitrina.schemas``. Texts under a unique constraint are
the same if they differ only in case, accents or trailing spaces, as the shop's database compares
them. A row stored twice is one row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina import schemas
from vitrina.functions.text import text_key
from vitrina.plans.quality import fk_values, orphan_values
from vitrina.session import job_dir
from vitrina.sources.sinks import append_rows, batch_of, write_version
from vitrina.sources.tables import ShopTables

# Parents before their children; a table may also refer to itself.
LOAD_ORDER = ("categorias", "marcas", "impresoras", "atributos", "usuarios", "ferias", "productos",
              "producto_atributos", "producto_resenas", "feria_productos", "ventas_feria")


def broken_row_rules(table: str) -> Column:
    """The rules that a row breaks on its own, as an array of (regla, columna, valor)."""
    def broken(rule: str, col: str, breaks: Column, value: Column) -> Column:
        return F.when(breaks, F.struct(F.lit(rule).alias("regla"), F.lit(col).alias("columna"),
                                       value.cast("string").alias("valor")))

    checks = [broken("no_nulo", c, F.col(c).isNull(), F.lit(None)) for c in schemas.NOT_NULL.get(table, ())]
    checks += [broken("permitido", c, ~F.col(c).isin(*allowed), F.col(c))
               for c, allowed in schemas.ALLOWED_VALUES.get(table, {}).items()]
    checks += [broken("rango", c, ~F.col(c).between(low, high), F.col(c))
               for c, (low, high) in schemas.VALUE_RANGES.get(table, {}).items()]
    checks += [broken("largo", c, F.length(c) > most, F.length(c)) for c, most in schemas.MAX_LENGTHS.get(table, {}).items()]
    return F.filter(F.array(*checks), lambda c: c.isNotNull())


def unique_values(df: DataFrame, table: str) -> Column:
    """The row's values under the table's unique constraints, as an array of (columna, clave, valor);
    ``clave`` is equal for values that count as the same. Values with a NULL part are left out."""
    def same(c: str) -> Column:
        return text_key(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c).cast("string")

    values = []
    for key in schemas.UNIQUE_KEYS.get(table, ()):
        filled = F.forall(F.array(*(F.col(c).isNotNull() for c in key)), lambda x: x)
        values.append(F.when(filled, F.struct(
            F.lit(",".join(key)).alias("columna"), F.concat_ws("\n", *(same(c) for c in key)).alias("clave"),
            F.concat_ws(",", *(F.col(c).cast("string") for c in key)).alias("valor"))))
    return F.filter(F.array(*values), lambda v: v.isNotNull())


def repeated_values(uniques: DataFrame, *by: str) -> DataFrame:
    """Values that rows with different ids have, with the smallest of these ids as ``primero``."""
    return (uniques.groupBy(*by, "clave").agg(F.min("id").alias("primero"), F.max("id").alias("_last"))
                   .filter("primero < _last").drop("_last"))


# ---------------------------------------------------------------- report

def _stored(values: DataFrame) -> DataFrame:
    """The same rows from the shared folder. Their size is then known, so that Spark sends few of them to all tasks."""
    folder = job_dir(values.sparkSession, "orphans")
    values.write.parquet(folder)
    return values.sparkSession.read.parquet(folder)


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of the declared constraints as (tabla, regla, columna, id, valor).

    Rules: ``no_nulo``, ``permitido`` (value outside the allowed set), ``rango``, ``largo`` (its value
    is the text's length), ``unico`` (every row that shares the value) and ``clave_foranea``. Each
    table is read once for its row rules, once for its unique values and twice for its references: first
    for the distinct values without a parent, then for the rows that hold one of these.
    """
    parts, uniques = [], []
    for name, df in tables.items():
        own = F.col("id").cast("long").alias("id")
        parts.append(df.select(F.lit(name).alias("tabla"), own, F.inline(broken_row_rules(name)))
                       .select("tabla", "regla", "columna", "id", "valor"))
        if name in schemas.UNIQUE_KEYS:
            uniques.append(df.select(F.lit(name).alias("tabla"), own, F.inline(unique_values(df, name))))
    if uniques:
        values = uniques[0]
        for u in uniques[1:]:
            values = values.unionByName(u)
        by = ["tabla", "columna", "clave"]
        parts.append(values.join(repeated_values(values, "tabla", "columna"), by, "left_semi")
                           .select("tabla", F.lit("unico").alias("regla"), "columna", "id", "valor"))
    fks = [fk for fk in schemas.FOREIGN_KEYS if fk[0] in tables and fk[2] in tables]
    if fks:
        orphans = _stored(orphan_values(tables, fks).select("tabla", "columna", "v"))
        parts.append(fk_values(tables, fks, with_id=True).join(orphans, ["tabla", "columna", "v"], "left_semi")
                     .select("tabla", F.lit("clave_foranea").alias("regla"), "columna", "id",
                             F.col("v").cast("string").alias("valor")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def run_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the declared constraints, one row each."""
    t = ShopTables(spark, tables_dir)
    return constraint_violations({name: t[name] for name in LOAD_ORDER})


# ---------------------------------------------------------------- clean load

def mark_refused(df: DataFrame, table: str) -> DataFrame:
    """Each distinct row with ``_motivo``: the first rule that it breaks on its own, or the unique value that a
    row with a smaller id has. NULL where the row is fine."""
    rows = df.distinct().withColumn("_motivo", F.get(F.transform(
        broken_row_rules(table), lambda b: F.struct(b.regla.alias("regla"), b.columna.alias("columna"))), F.lit(0)))
    if table not in schemas.UNIQUE_KEYS:
        return rows
    uniques = df.select("id", F.inline(unique_values(df, table)))
    # Only values that occur more than once leave this aggregation, so few rows are refused by it.
    later = (uniques.join(repeated_values(uniques, "columna"), ["columna", "clave"]).filter("id > primero")
                    .groupBy(F.col("id").alias("_later")).agg(F.collect_set(F.struct("columna", "clave")).alias("_taken")))
    mine = F.transform(unique_values(df, table), lambda v: F.struct(v.columna.alias("columna"), v.clave.alias("clave")))
    taken = F.get(F.array_intersect(mine, "_taken"), F.lit(0))
    return (rows.join(later, F.col("id") == F.col("_later"), "left")
                .withColumn("_motivo", F.coalesce("_motivo", F.when(taken.isNotNull(), F.struct(
                    F.lit("unico").alias("regla"), taken.columna.alias("columna")))))
                .drop("_later", "_taken"))


def resolve_references(rows: DataFrame, table: str, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Check the references of marked rows against the accepted parent ids.

    A value without an accepted parent becomes NULL where the shop declares SET NULL for the column
    (``_anulada`` is then true), and refuses the row elsewhere.
    """
    rows = rows.withColumn("_anulada", F.lit(False))
    for child, col, parent, action in schemas.ON_DELETE:
        if child != table:
            continue
        ids = accepted[parent].select(F.col("id").cast("long").alias("_parent"))
        # NULL references match no parent; a value of their own keeps them from meeting in one task.
        spread = F.coalesce(F.col(col).cast("long"), -1 - F.pmod(F.xxhash64("id"), F.lit(1 << 20)))
        rows = rows.withColumn("_ref", spread).join(ids, F.col("_ref") == F.col("_parent"), "left")
        dangling = F.col(col).isNotNull() & F.col("_parent").isNull()
        if action == "SET NULL":
            rows = rows.withColumn("_anulada", F.col("_anulada") | dangling).withColumn(col, F.when(~dangling, F.col(col)))
        else:
            rows = rows.withColumn("_motivo", F.coalesce("_motivo", F.when(dangling, F.struct(
                F.lit("clave_foranea").alias("regla"), F.lit(col).alias("columna")))))
        rows = rows.drop("_ref", "_parent")
    return rows


def clean_load(tables: Mapping[str, DataFrame], out_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Load all tables so that every declared constraint holds.

    First, rows that break a rule of their own or repeat a unique value of a smaller id are refused.
    Then references are resolved, parents first (see :func:`resolve_references`). Loading the accepted
    rows again refuses and clears nothing. With ``out_root``, the accepted rows are written as new
    versions of the tables, and refused ones, with the rule, to ``filas_rechazadas``. Returns, per
    table, the distinct rows read, accepted, refused, and accepted with a reference cleared.
    """
    parents = {parent for _, _, parent, _ in schemas.ON_DELETE}
    accepted: dict[str, DataFrame] = {}
    fine, report = F.col("_motivo").isNull(), None
    for name in LOAD_ORDER:
        marked = mark_refused(tables[name], name)
        accepted[name] = marked.filter(fine).select("id").distinct()  # what rows of the table itself may refer to
        rows = resolve_references(marked, name, accepted)
        if out_root:
            rows = rows.checkpoint()
        if name in parents:
            accepted[name] = rows.filter(fine).select("id").distinct().checkpoint()
        if out_root:
            own = tables[name].columns
            write_version(rows.filter(fine).select(*own), out_root, name)
            append_rows(rows.filter(~fine).select(
                F.lit(name).alias("tabla"), F.col("id").cast("long").alias("id"), "_motivo.regla", "_motivo.columna",
                F.to_json(F.struct(*own)).alias("fila")), out_root, "filas_rechazadas", f"{batch or 'carga'}-{name}")
        counts = rows.agg(F.count(F.lit(1)).alias("leidas"), F.count_if(fine).alias("aceptadas"),
                          F.count_if(~fine).alias("rechazadas"), F.count_if(fine & F.col("_anulada")).alias("anuladas"))
        counts = counts.select(F.lit(name).alias("tabla"), *counts.columns)
        report = counts if report is None else report.unionByName(counts)
    return report


def run_clean_schema_load(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Rows accepted, refused and cleared per table when all tables are loaded under their constraints."""
    t = ShopTables(spark, tables_dir)
    return clean_load({name: t[name] for name in LOAD_ORDER}, out_root, batch_of(tables_dir, "clean_schema_load"))
