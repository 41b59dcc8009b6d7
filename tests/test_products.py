"""Restocking and name matching on invented products."""

from __future__ import annotations

import datetime as dt
import re

from storeloom.plans.matching import unlisted_product_matches
from storeloom.plans.restocking import period_sales, restock_plan, restock_quality

LAST = dt.date(2024, 12, 31)


def _sales(spark, lines):
    products = spark.createDataFrame(
        [("mug", 5, True), ("cap", -3, True), ("pin", None, True), ("new", 2, True), ("gone", 9, False), (None, 1, True)],
        "product_key string, inventory_quantity long, in_catalog_export boolean",
    )
    return period_sales(products, spark.createDataFrame(lines, "product_key string, quantity long, order_date date"))


def test_orders_cover_steady_sales_and_owed_stock(spark):
    lines = [(key, 4, LAST - dt.timedelta(days=84 * n + 83 * (n % 2))) for n in range(6) for key in ("mug", "cap", "pin", "gone")]
    sales = _sales(spark, [*lines, ("mug", None, LAST), (None, 3, LAST), ("mug", 50, None)])
    plan = {r.product_key: (r.expected_units, r.reorder_units) for r in restock_plan(sales).collect()}
    assert plan == {"mug": (4.0, 0), "cap": (4.0, 7), "pin": (4.0, None), "new": (0.0, 0)}
    assert tuple(restock_quality(sales).first())[1:] == (0.0, 0.0)


def test_no_sales_at_all(spark):
    sales = _sales(spark, [])
    assert {r.product_key: r.reorder_units for r in restock_plan(sales).collect()} == {"mug": 0, "cap": 3, "pin": None, "new": 0}
    assert restock_quality(sales).count() == 1


def test_names_match_from_seven_tenths_on(spark):
    names = [
        ("a", "Haunted Teapot Sticker", True), ("b", "Ox", True), ("c", None, True),
        ("u1", " HAUNTED teapot stickers - Large", False), ("u2", "ox", False), ("u3", "Haunted Lamp", False),
        ("u4", "!!", False), ("u5", None, False),
    ]
    products = spark.createDataFrame(names, "product_key string, product_name string, in_catalog_export boolean")
    families = products.selectExpr("product_key", "upper(product_key) AS product_family_key")
    found = {r.product_key: (r.catalog_family_key, r.similarity) for r in unlisted_product_matches(products, families).collect()}
    assert found == {"u1": ("A", 20 / 21), "u2": ("B", 1.0), "u3": (None, None)}


def test_names_that_share_too_little_are_not_compared(spark):
    rows = [("a", "Haunted Teapot", True), ("u", "Haunted Lamp", False)]
    products = spark.createDataFrame(rows, "product_key string, product_name string, in_catalog_export boolean")
    families = products.selectExpr("product_key", "product_key AS product_family_key")
    plan = unlisted_product_matches(products, families)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*rare.*least\(", plan), plan
