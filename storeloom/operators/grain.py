"""Grain-changing operators.

``keep_best`` picks one row per key with a groupBy over a struct minimum rather
than a ROW_NUMBER window. The aggregate is combined map-side, so a hot key (a
best-selling product, a generic SKU) is reduced to one candidate per input
partition before the shuffle instead of being sorted whole inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEST = "__best"
#: Rows of one key that one task numbers, about a gigabyte of order lines.
ROWS_PER_TASK = 1_000_000


def rollup_to_grain(
    df: DataFrame, key: str | Sequence[str], carry: Sequence[str], measures: Sequence[Column] = ()
) -> DataFrame:
    """Collapse rows to one per key, taking each carried column's MAX (NULLs ignored)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in carry], *measures)


def any_given(columns: Sequence[str]) -> Column:
    """Whether at least one of ``columns`` is not NULL."""
    return reduce(or_, [F.col(c).isNotNull() for c in columns])


def nest_columns(df: DataFrame, groups: dict[str, Sequence[str]]) -> DataFrame:
    """Move each group of columns into one struct column, which is NULL where all of them are.

    Most lines of an order leave the order's fields empty. As one NULL these take little room
    when rows are shuffled and sorted. The struct sorts like its columns one after another.
    """
    nested = {c for columns in groups.values() for c in columns}
    structs = [F.when(any_given(columns), F.struct(*columns)).alias(name) for name, columns in groups.items()]
    return df.select(*[c for c in df.columns if c not in nested], *structs)


def unnest_columns(df: DataFrame, groups: dict[str, Sequence[str]]) -> DataFrame:
    """Undo :func:`nest_columns`; the columns come last."""
    return df.select(*[c for c in df.columns if c not in groups], *[F.col(g)[c].alias(c) for g in groups for c in groups[g]])


def keep_best(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending, NULLs first).

    Columns of the row not named in ``order`` break any remaining tie in table
    order, so the winner is deterministic. Express descending or NULLs-last
    preferences in ``order`` itself (for example ``col.isNull()`` before ``col``).
    ``extra`` aggregates over all of the key's rows are appended as columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns or df.columns)
    rank_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    tail = [c for c in cols if c not in keys]
    candidate = F.struct(*rank_fields, *[F.col(c) for c in tail])
    picked = df.groupBy(*keys).agg(F.min(candidate).alias(_BEST), *extra)
    extra_names = [c for c in picked.columns if c not in keys and c != _BEST]
    return picked.select(
        *[F.col(c) if c in keys else F.col(_BEST)[c].alias(c) for c in cols],
        *extra_names,
    )


def number_within(
    df: DataFrame, key: str, order: Sequence[Column], name: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (a ROW_NUMBER sequence).

    ``order`` must be a total order of the rows (rows tying on all of it are
    identical), so the numbering is the same on every run; its first column sorts
    ascending. Rows are shuffled once, by key. Only keys with more than ``rows_per_task``
    rows, of which there can be few, are spread over many tasks.
    """
    large = df.groupBy(F.col(key).alias("__large")).agg(F.count(F.lit(1)).alias("__held")).where(F.col("__held") > rows_per_task)
    large = F.broadcast(large.select("__large"))
    is_large = F.col(key).eqNullSafe(F.col("__large"))
    number = F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint")
    # Dealt before the window, whose computed sort columns would otherwise be shuffled too.
    usual = df.join(large, is_large, "left_anti").repartition(key).withColumn(name, number)
    return usual.unionByName(_number_across_tasks(df.join(large, is_large, "left_semi"), key, order, name))


def _number_across_tasks(df: DataFrame, key: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows among those that agree on key and first column, shifted by the count of the key's earlier ones."""
    # A struct equals another one with a null in the same place, so rows without key are numbered too.
    place = F.struct(F.col(key).alias("key"), order[0].alias("first"))
    placed = df.withColumn("__place", place).drop(key)
    within = F.row_number().over(Window.partitionBy("__place").orderBy(*order[1:] or order))
    earlier = Window.partitionBy("__place.key").orderBy("__place.first").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("__place").agg(F.count(F.lit(1)).alias("__held"))
    before = counts.select("__place", F.coalesce(F.sum("__held").over(earlier), F.lit(0)).alias("__before"))
    numbered = placed.withColumn("__at", within).join(before, "__place")
    columns = [F.col("__place.key").alias(key) if c == key else F.col(c) for c in df.columns]
    return numbered.select(*columns, (F.col("__before") + F.col("__at")).cast("bigint").alias(name))


def fill_from_siblings(
    df: DataFrame,
    value: str,
    group: Column,
    rank: Column,
    tie: str,
    name: str | None = None,
) -> DataFrame:
    """Keep a row's value; when NULL take the value of the best sibling of equal or lower rank.

    Siblings share ``group``; among those with rank not above the row's own and
    a non-NULL value, the lowest rank wins, then the smallest ``tie``. The
    frame is a running RANGE frame, so a row never inherits from a larger size.
    """
    window = (
        Window.partitionBy(group)
        .orderBy(rank)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate = F.when(
        F.col(value).isNotNull(), F.struct(rank.alias("r"), F.col(tie).alias("t"), F.col(value).alias("v"))
    )
    inherited = F.min(candidate).over(window)["v"]
    return df.withColumn(name or value, F.coalesce(F.col(value), inherited))
