"""Walking a parent-pointer hierarchy upward, to any depth, stopping at cycles.

Each round extends every unfinished path by one parent with an equi-join against the
node table; the loop ends when no path is unfinished. Lineage is cut with a reliable
checkpoint every few rounds so long chains do not grow the plan without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT, BROKEN, CYCLE = "raiz", "roto", "ciclo"


def walk_up(nodes: DataFrame, id_col: str = "id", parent_col: str = "padre_id",
            checkpoint_every: int = 8) -> DataFrame:
    """For every node: ``path`` (ids from the node up to the last node reached) and
    ``fin`` — ``raiz`` (reached a node without parent), ``roto`` (parent id unknown) or
    ``ciclo`` (the next parent is already on the path)."""
    parents = nodes.select(F.col(id_col).alias("_p_id"), F.col(parent_col).alias("_p_parent"))
    state = nodes.select(F.col(id_col).alias("id"), F.array(F.col(id_col)).alias("path"),
                         F.col(parent_col).alias("_next"), F.lit(None).cast("string").alias("fin"))
    rounds = 0
    while True:
        step = state.join(parents, state["_next"] == parents["_p_id"], "left")
        open_ = F.col("fin").isNull()
        at_root = open_ & F.col("_next").isNull()
        unknown = open_ & F.col("_next").isNotNull() & F.col("_p_id").isNull()
        cycle = open_ & F.col("_p_id").isNotNull() & F.array_contains("path", F.col("_next"))
        extend = open_ & F.col("_p_id").isNotNull() & ~F.array_contains("path", F.col("_next"))
        state = step.select(
            "id",
            F.when(extend, F.concat("path", F.array(F.col("_next")))).otherwise(F.col("path")).alias("path"),
            F.when(extend, F.col("_p_parent")).otherwise(F.col("_next")).alias("_next"),
            F.when(at_root, F.lit(ROOT)).when(unknown, F.lit(BROKEN)).when(cycle, F.lit(CYCLE))
             .otherwise(F.col("fin")).alias("fin"))
        rounds += 1
        if rounds % checkpoint_every == 0:
            state = state.checkpoint(eager=True)
        if state.filter(F.col("fin").isNull()).limit(1).count() == 0:
            break
    return state.select("id", "path", "fin")
