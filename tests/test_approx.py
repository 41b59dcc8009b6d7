"""Approximate queries against exact answers on the generated tables (held-out accuracy)."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeloom.functions.dates import utc_month
from storeloom.functions.text import is_blank, norm
from storeloom.plans import jobs


def test_distinct_customers_within_two_percent(spark, data_root):
    d = str(data_root / "sf0.01")
    est = {r.month: r for r in jobs.approx_distinct_customers_monthly(spark, d).collect()}
    orders = jobs.stg_orders(spark, d).where(F.col("created_at_ts").isNotNull() & ~is_blank("customer_email"))
    exact = orders.groupBy(utc_month("created_at_ts").alias("month")).agg(
        F.count_distinct(norm("customer_email")).alias("n"), F.count(F.lit(1)).alias("orders")
    ).collect()
    assert {r.month for r in exact} == set(est)
    close = sum(abs(est[r.month].distinct_customers_estimate - r.n) <= 0.02 * r.n for r in exact)
    assert close >= 0.95 * len(exact)
    assert all(est[r.month].orders == r.orders for r in exact)


def test_latency_quantiles_rank_error(spark, data_root):
    d = str(data_root / "sf0.01")
    from storeloom.plans.reports import _fulfilled_live_orders

    values = {}
    for r in _fulfilled_live_orders(jobs.fct_orders(spark, d)).collect():
        values.setdefault(r.month, []).append(r.hours)
    for r in jobs.approx_fulfillment_latency_quantiles(spark, d).collect():
        xs = sorted(values[r.month])
        n = len(xs)
        assert r.orders == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            below = sum(x < v for x in xs)
            at_most = sum(x <= v for x in xs)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n + 1


def test_hot_skus_are_the_heavy_ones(spark, data_root):
    d = str(data_root / "sf0.01")
    lines = jobs.stg_order_items(spark, d).where(F.col("quantity").isNotNull())
    s = norm("sku")
    per = lines.where(s.isNotNull() & (s != "")).groupBy(s.alias("sku")).agg(F.sum("quantity").alias("u")).collect()
    total = sum(r.u for r in per)
    got = {r.sku: r.units_estimate for r in jobs.approx_hot_skus(spark, d).collect()}
    for r in per:
        share = r.u / total
        if share >= 0.01:
            assert abs(got[r.sku] - r.u) <= 0.005 * total
        if share < 0.005:
            assert r.sku not in got
