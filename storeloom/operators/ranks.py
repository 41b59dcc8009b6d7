"""Exact rank groups (fifths, tenths) of all rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rank error of the approximate percentiles that narrow the search, as a share of all rows.
PRECISION = 1e-5


def rank_limits(rows: DataFrame, value: Column, groups: int, spread: float = 2 * PRECISION) -> list:
    """The values that split all rows by rank: a row is above limit ``k`` when at least ``k / groups`` of all
    rows have a lower value. NULL is the lowest value.

    Approximate percentiles give a narrow range around each limit. Counting the rows below it
    and the values in it then finds the limit exactly; a range that misses it is widened.
    ``rows`` is read several times, so it should be a stored table.
    """
    about = F.coalesce(value.cast("double"), F.lit(float("-inf")))
    values = rows.select(value.alias("value"), about.alias("about"))
    shares = [min(max(k / groups + side, 0.0), 1.0) for k in range(1, groups) for side in (-spread, spread)]
    total, ends = values.agg(F.count(F.lit(1)), F.percentile_approx("about", shares, int(1 / PRECISION))).first()
    if not total:
        return [None] * (groups - 1)
    ranges = list(zip(ends[::2], ends[1::2]))
    counts = values.agg(*[
        F.count_if(found) for low, high in ranges for found in (F.col("about") < low, F.col("about") <= high)
    ]).first()
    limits = []
    for k, (low, high) in enumerate(ranges, start=1):
        rank, below, through = -(-k * total // groups), counts[2 * k - 2], counts[2 * k - 1]
        if not below < rank <= through:
            return rank_limits(rows, value, groups, spread * 10)
        near = values.where(F.col("about").between(low, high)).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        order = F.col("value").asc_nulls_first()
        reached = near.withColumn("rank", below + F.sum("rows").over(Window.orderBy(order))).where(F.col("rank") >= rank)
        limits.append(reached.orderBy(order).first()["value"])
    return limits


def rank_group(value: Column, limits: list) -> Column:
    """The group of a value from 1 (lowest), by the limits of :func:`rank_limits`; equal values share a group."""
    group = F.lit(1).cast("bigint")
    for limit in limits:
        above = value.isNotNull() if limit is None else F.coalesce(value > F.lit(limit), F.lit(False))
        group = group + above.cast("bigint")
    return group
