"""Predictive reports measured on held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storeloom.plans import forecasting, jobs
from storeloom.session import ship_package


def test_propensity_beats_chance_on_later_cohorts(spark, data_root):
    b = jobs._b(spark, str(data_root / "sf0.01"))
    scored, auc = forecasting.repeat_purchase_propensity(b.fct_orders, b.dim_customers)
    assert auc > 0.55
    probs = [r.repeat_probability for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_forecast_beats_last_value_on_held_out_weeks(spark, data_root):
    ship_package(spark)
    b = jobs._b(spark, str(data_root / "sf0.01"))
    weekly = forecasting.weekly_family_units(b.live_order_lines, b.product_family_map)
    r = forecasting.forecast_backtest(weekly).agg(F.avg("mae").alias("m"), F.avg("naive_mae").alias("n")).first()
    assert r.m < r.n


def test_forecast_follows_a_trend(spark):
    ship_package(spark)
    start = dt.date(2024, 1, 1)
    # An invented family selling 10 more units every week.
    rows = [("fam", start + dt.timedelta(weeks=i), float(10 * i)) for i in range(40)]
    weekly = spark.createDataFrame(rows, "product_family_key string, week_start date, units double")
    out = forecasting.family_demand_forecast(weekly).orderBy("week_start").collect()
    assert len(out) == 12 and out[0].week_start == start + dt.timedelta(weeks=40)
    assert all(b.forecast_units >= a.forecast_units for a, b in zip(out, out[1:]))
    assert out[0].forecast_units > 380
