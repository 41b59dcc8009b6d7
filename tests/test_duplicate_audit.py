"""Repeated rows are told apart exactly, without shuffling whole rows."""

from __future__ import annotations

import datetime as dt

from storeloom.plans.reports import raw_duplicate_audit

TIME = dt.datetime(2024, 5, 1)


def test_rows_repeat_only_when_all_values_are_equal(spark):
    rows = [("ab", "c", TIME), ("a", "bc", TIME), ("", None, TIME), (None, "", TIME), ("-", None, TIME), (None, "-", TIME)]
    rows += [("ab", "c", TIME), (None, "", TIME), ("ab", "c", TIME + dt.timedelta(microseconds=1))]
    orders = spark.createDataFrame(rows, "name string, email string, exported_at timestamp")
    audit = raw_duplicate_audit(orders, orders.select("name"), orders.limit(0))
    found = {r.table_name: tuple(r)[1:] for r in audit.collect()}
    assert found["order_export"] == (9, 7, 2, 2, 6)
    assert found["product_export"] == (9, 5, 4, 2, 5)
    assert found["customer_export"] == (0, 0, 0, 0, 0)
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(row_digest" in plan and "hashpartitioning(name" not in plan
