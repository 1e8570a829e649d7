"""Row numbers within groups that may be arbitrarily large.

``row_number()`` over a window sends every row of a group to one task. Ranking rows by a
unique 64-bit id is done here in four 16-bit levels instead: a row's rank is one plus the
number of rows of its group with a smaller id, and those rows are counted level by level as
the rows sharing the id's upper bits but having a smaller next 16-bit digit. Every window
then covers at most 2**16 distinct values, so a group holding a large share of all rows is
spread over many tasks, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16
LEVELS = 64 // DIGIT_BITS


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner equi-join on ``cols`` where null equals null (a group may have a null key)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def _prefix(id_col: str, level: int):
    """The id without its ``level`` lowest digits (arithmetic shift keeps the order)."""
    return F.shiftright(F.col(id_col), DIGIT_BITS * level) if level else F.col(id_col)


def rank_by_id(df: DataFrame, group: list[str], id_col: str, name: str) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row within ``group`` ordered by
    ``id_col``, which must be unique within a group and not null."""
    keys = [f"_p{k}" for k in range(LEVELS + 1)]
    base = df.withColumns({keys[k]: _prefix(id_col, k) for k in range(1, LEVELS)})
    # Level 0: position among rows sharing every digit but the lowest.
    low = Window.partitionBy(*group, keys[1]).orderBy(id_col)
    out = base.withColumn(name, F.row_number().over(low).cast("long"))
    for level in range(1, LEVELS):
        child = keys[level]
        parent = [keys[level + 1]] if level + 1 < LEVELS else []
        counts = base.groupBy(*group, *parent, child).agg(F.count(F.lit(1)).alias("_n"))
        earlier = (Window.partitionBy(*group, *parent).orderBy(child)
                   .rowsBetween(Window.unboundedPreceding, -1))
        offsets = counts.select(*group, child,
                                F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
        out = (_join_on(out, offsets, [*group, child])
               .withColumn(name, F.col(name) + F.col("_off")).drop("_off"))
    return out.drop(*keys[1:LEVELS])


def rank_by_key_then_id(df: DataFrame, group: list[str], key: str, id_col: str,
                        name: str) -> DataFrame:
    """``df`` with ``name``: the 1-based position within ``group`` ordered by ``key`` then
    ``id_col``. Rows of earlier keys are counted from per-key counts (one row per distinct
    key of a group), ties within a key are ranked by :func:`rank_by_id`."""
    counts = df.groupBy(*group, key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*group).orderBy(F.col(key).asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select(*group, key,
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = rank_by_id(df, [*group, key], id_col, name)
    return (_join_on(within, before, [*group, key])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before"))
