"""Rank groups against counting by hand, with ties, NULLs and few rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from storeloom.operators.ranks import rank_group, rank_limits

RANDOM = random.Random(5)


@pytest.mark.parametrize("values", [
    [RANDOM.randint(0, 10**15) for _ in range(3000)],
    [RANDOM.choice([1, 1, 1, 1, 2, 3, None]) for _ in range(500)],
    [None, None, None, 7],
    [4], [None], [],
], ids=["different", "ties", "mostly null", "one", "one null", "none"])
@pytest.mark.parametrize("spread", [2e-5, 1e-9])
def test_groups_count_lower_rows(spark, values, spread):
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    limits = rank_limits(rows, F.col("v"), 5, spread)
    found = rows.select("v", rank_group(F.col("v"), limits).alias("found")).collect()
    keys = [float("-inf") if v is None else v for v in values]
    for v, group in found:
        lower = sum(k < (float("-inf") if v is None else v) for k in keys)
        assert group == 1 + 5 * lower // len(values)
