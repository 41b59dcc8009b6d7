"""Invariants on generated tables: grains hold, nothing is lost, revenue ties out,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from storeloom.plans import analysis, marts, staging
from storeloom.sources.tables import read_raw_table


def test_grains_parity_and_tie_out(spark, data_root):
    from storeloom.plans import jobs

    d = str(data_root / "sf0.01")
    assert jobs.product_duplicate_skus(spark, d).count() == 0
    assert jobs.historical_duplicate_keys(spark, d).count() == 0
    assert jobs.order_duplicate_numbers(spark, d).count() == 0
    line = jobs.line_row_parity(spark, d).first()
    assert line.staging_rows == line.fact_rows
    order = jobs.order_row_parity(spark, d).first()
    assert order.staging_rows == order.fact_rows
    assert jobs.family_revenue_tie_out(spark, d).first().difference == Decimal(0)


def _build(spark, d, parts):
    raw_orders = read_raw_table(spark, d, "order_export").repartition(parts)
    raw_products = read_raw_table(spark, d, "product_export").repartition(parts)
    lines = staging.stg_order_items(raw_orders)
    dim = marts.dim_products(staging.stg_products(raw_products))
    hist = marts.dim_products_historical(dim, lines)
    items = marts.fct_order_items(lines)
    orders = marts.fct_orders(staging.stg_orders(lines))
    report = analysis.product_performance_by_family(items, orders, analysis.product_family_map(hist))
    return hist, items, report


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = str(data_root / "sf0.001")
    one = _build(spark, d, 1)
    many = _build(spark, d, 13)
    for a, b in zip(one, many):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_sold_key_is_in_the_spine(spark, data_root):
    from storeloom.plans import jobs

    d = str(data_root / "sf0.01")
    items = jobs.fct_order_items(spark, d).where(F.col("product_key").isNotNull())
    spine = jobs.dim_products_historical(spark, d)
    assert items.join(spine, "product_key", "left_anti").count() == 0
