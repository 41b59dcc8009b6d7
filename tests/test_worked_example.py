"""End-to-end results on the invented example store, checked against hand-derived values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storeloom.plans import jobs
from tests.example_store import write_tables


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("example-store")))


def rows(spark, store, name):
    return getattr(jobs, name)(spark, store).collect()


def test_row_counts(spark, store):
    expected = {
        "stg_order_items": 10, "stg_orders": 4, "stg_products": 5, "stg_customers": 3,
        "dim_products": 4, "dim_products_historical": 9, "dim_customers": 2,
        "fct_order_items": 10, "fct_orders": 4, "product_performance_by_family": 7,
    }
    got = {name: len(rows(spark, store, name)) for name in expected}
    assert got == expected


def test_catalog_titles(spark, store):
    titles = {r.sku: r.title for r in rows(spark, store, "dim_products")}
    assert titles == {"CAT-S": "Cat Tee", "CAT-M": "Cat Tee", "CAT-XS": None, "pin": "Moon Pin"}


def test_catalog_keeps_active_row(spark, store):
    cat_m = [r for r in rows(spark, store, "dim_products") if r.sku == "CAT-M"][0]
    assert cat_m.handle == "cat-tee" and cat_m.price == Decimal("20.000000000")


def test_historical_sources(spark, store):
    by_source = {}
    for r in rows(spark, store, "dim_products_historical"):
        by_source.setdefault(r.source_type, set()).add(r.product_key)
    assert by_source == {
        "catalog": {"SKU|cat-s", "SKU|cat-m", "SKU|cat-xs", "NAME|moon_pin"},
        "order_only_sku": {"SKU|dog-l"},
        "order_only_name": {"NAME|bat_sticker", "NAME|owl_sticker", "NAME|ringer_tee_small", "NAME|ringer_tee_x_large"},
    }
    unseen = {r.product_key for r in rows(spark, store, "dim_products_historical") if not r.seen_in_orders}
    assert unseen == {"SKU|cat-xs"}


def test_customer_history(spark, store):
    got = {r.customer_email: r for r in rows(spark, store, "dim_customers")}
    ann = got["ann@example.com"]
    assert ann.lifetime_order_count_from_orders == 2
    assert ann.shopify_customer_id == 11
    bo = got["bo@example.com"]
    assert bo.first_order_at is None and bo.lifetime_order_count_from_orders is None


def test_customer_history_is_utc(spark, store):
    from storeloom.functions.dates import utc_date

    df = jobs.dim_customers(spark, store).where("customer_email = 'ann@example.com'")
    r = df.select(utc_date("first_order_at").alias("d1"), utc_date("last_order_at").alias("d2"),
                  "first_order_at", "last_order_at").first()
    assert (r.d1, r.d2) == (dt.date(2024, 3, 2), dt.date(2024, 3, 7))
    seconds = df.selectExpr("unix_seconds(first_order_at) a", "unix_seconds(last_order_at) b").first()
    assert seconds.a == int(dt.datetime(2024, 3, 2, 6, 30, tzinfo=dt.timezone.utc).timestamp())
    assert seconds.b == int(dt.datetime(2024, 3, 7, 17, 0, tzinfo=dt.timezone.utc).timestamp())


def test_line_keys_and_revenue(spark, store):
    lines = {r.order_item_key: r for r in rows(spark, store, "fct_order_items")}
    assert [lines[f"#1002-00{i}"].product_name for i in range(1, 5)] == [
        "Ringer Tee - Small", "Ringer Tee - X-Large", "Dog Tee - L", "Owl Sticker",
    ]
    cat_m = lines["#1001-002"]
    assert cat_m.sku == "cat-m"
    assert cat_m.gross_item_revenue == Decimal("20.000000000")
    assert cat_m.net_item_revenue_before_refunds == Decimal("15.000000000")
    assert lines["#1004-001"].product_key is None


def test_order_rollup(spark, store):
    o = {r.order_number: r for r in rows(spark, store, "fct_orders")}["#1002"]
    assert (o.total_items, o.line_item_count, o.distinct_sku_count) == (4, 4, 2)


def test_checks(spark, store):
    def one(name):
        return rows(spark, store, name)[0]

    assert rows(spark, store, "historical_duplicate_keys") == []
    assert rows(spark, store, "residual_size_audit") == []
    assert one("line_product_coverage").unmatched_fact_rows == 1
    assert one("orders_unmatched_customers").unmatched_orders_with_email == 1
    assert one("line_unmatched_customers").unmatched_fact_rows_with_email == 1
    assert one("product_null_titles").null_title_rows == 1
    assert one("catalog_null_names").null_catalog_product_name_rows == 1
    assert one("orders_blank_email").null_email_orders == 1
    assert one("refund_profile").refunded_orders == 1
    assert len(rows(spark, store, "generic_sku_audit")) == 3
    tie = one("family_revenue_tie_out")
    assert (tie.expected_gross_revenue, tie.actual_gross_revenue, tie.difference) == (
        Decimal("139.000000000"), Decimal("139.000000000"), Decimal("0E-9"),
    )


def test_family_report(spark, store):
    got = sorted(
        (
            (r.product_family_key, r.product_family_name, r.orders_containing_family, r.units_sold,
             r.gross_family_revenue, r.avg_revenue_per_order_line, r.first_order_date, r.last_order_date)
            for r in rows(spark, store, "product_performance_by_family")
        ),
        key=lambda t: (t[0] or "", t[1] or ""),
    )
    d2, d5 = dt.date(2024, 3, 2), dt.date(2024, 3, 5)
    def m(v):
        return Decimal(v).quantize(Decimal("1.000000000"))

    assert got == [
        (None, None, 1, None, None, None, None, None),
        ("bat_sticker", "Bat Sticker", 1, 2, m("10"), m("10"), d2, d2),
        ("cat", "Cat Tee", 1, 3, m("60"), m("30"), d2, d2),
        ("dog", "Dog Tee - L", 1, 1, m("15"), m("15"), d5, d5),
        ("owl_sticker", "Owl Sticker", 1, 1, m("4"), m("4"), d5, d5),
        ("ringer_tee", "Ringer Tee - Small", 1, 1, m("25"), m("25"), d5, d5),
        ("ringer_tee", "Ringer Tee - X-Large", 1, 1, m("25"), m("25"), d5, d5),
    ]


def test_validation_report_covers_all_statements(spark, store):
    report = rows(spark, store, "validation_report")
    assert {r.statement for r in report} == set(range(1, 32))
