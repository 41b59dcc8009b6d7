"""Plan shape: column pruning reaches the Parquet scan and best-row picks are aggregations."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from storeloom.plans import history, incremental, jobs, marts, reports, staging
from storeloom.sources.exports import raw_schema


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str, table: str) -> list[set[str]]:
    schemas = []
    for line in plan.splitlines():
        if "FileScan" in line and f"{table}.parquet" in line:
            match = re.search(r"ReadSchema: struct<([^>]*)>", line)
            if match:
                schemas.append({field.split(":")[0] for field in match.group(1).split(",")})
    return schemas


def test_family_report_reads_only_needed_order_columns(spark, data_root):
    plan = _plan(jobs.family_performance_by_key(spark, str(data_root / "sf0.001")))
    scans = _read_schemas(plan, "order_export")
    assert scans, plan
    needed = {"name", "lineitem_sku", "lineitem_name", "lineitem_quantity", "lineitem_price",
              "created_at", "cancelled_at", "vendor", "tags", "exported_at"}
    for columns in scans:
        assert columns <= needed, columns


def test_best_row_per_key_is_an_aggregation(spark, data_root):
    plan = _plan(jobs.latest_sale_per_product(spark, str(data_root / "sf0.001")))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_shares_use_a_scalar_subquery_not_a_cross_join(spark, data_root):
    plan = _plan(jobs.payment_method_mix(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Subquery" in plan


def test_product_reports_read_lines_once(spark, data_root):
    plan = _plan(jobs.product_sales(spark, str(data_root / "sf0.001")))
    assert "Union" not in plan
    assert 1 <= len(_read_schemas(plan, "order_export")) <= 2


def _one_line(spark, folder):
    """A stored order export of one invented line."""
    values = {f.name: "1" for f in raw_schema("order_export")} | {"name": "#1", "exported_at": datetime(2024, 1, 1)}
    path = str(folder / "order_export.parquet")
    spark.createDataFrame([values], raw_schema("order_export")).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as they run on tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copies_are_judged_with_one_shuffle_and_one_sort(spark, scratch, shuffled_joins):
    plan = _plan(history.judge_copies(_one_line(spark, scratch)))
    assert plan.count("Exchange ") == 1 and len(re.findall(r"\bSort \[", plan)) == 1, plan


def test_staged_orders_meet_their_line_counts_without_another_shuffle(spark, scratch, shuffled_joins):
    plan = _plan(staging.stg_orders(staging.stg_order_items(_one_line(spark, scratch))))
    assert plan.count("Exchange ") == 3, plan


def test_order_fields_are_sorted_after_the_shuffle(spark, scratch, shuffled_joins):
    plan = _plan(staging.stg_orders(staging.stg_order_items(_one_line(spark, scratch))))
    below = plan[plan.index("partial_max("):]
    assert "Exchange " in below, plan


def test_header_conflicts_leave_out_lines_without_order_fields(spark, scratch):
    plan = _plan(reports.order_header_conflicts(staging.stg_order_items(_one_line(spark, scratch))))
    aggregated = plan[plan.index("partial_min("):]
    assert "isnotnull(risk_level" in aggregated, plan


def test_line_numbers_shuffle_empty_order_fields_as_one_null(spark, scratch):
    plan = _plan(marts.fct_order_items(staging.stg_order_items(_one_line(spark, scratch))))
    window = next(line for line in plan.splitlines() if "Window [row_number()" in line)
    assert "__fields" in window and "billing_city" not in window, window


def test_merged_lines_are_shuffled_once_and_numbered_when_stored(spark, scratch, shuffled_joins):
    raw = _one_line(spark, scratch)
    incremental.apply_order_batches(spark, raw, str(scratch / "store"))
    store = incremental.OrderLineStore(spark, str(scratch / "store"))
    plan = _plan(marts.keyed_lines(store.stored(store.parts())))
    assert "Exchange " not in plan and "Window" not in plan, plan


def test_usual_orders_are_numbered_with_one_shuffle_of_whole_lines(spark, scratch, shuffled_joins):
    plan = _plan(marts.fct_order_items(staging.stg_order_items(_one_line(spark, scratch))))
    usual = plan[plan.index("Window [row_number()"):]
    assert re.search(r"Exchange hashpartitioning\(order_number#\d+, ", usual), plan
    assert "SortMergeJoin" not in usual[:usual.index("Exchange ")], plan
