"""Scalar rules: typing, keys, stems, slugs, family keys and line keys."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeloom.config import DEFAULT_VOCABULARY as V
from storeloom.functions import (
    clean_title, line_product_key, name_family, product_family_key, size_rank, sku_stem, slug,
    to_decimal, to_instant, to_long, utrim,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize(("text", "expected"), [
    ("7", 7), (" 1", 1), ("-3 ", -3), ("+5", 5), ("1.0", None), ("", None), ("x", None),
    ("two", None), ("0x1F", None), ("99999999999999999999", None), (None, None),
])
def test_to_long(spark, text, expected):
    assert one(spark, to_long("v"), text) == expected


@pytest.mark.parametrize(("text", "expected"), [
    ("19.99", Decimal("19.99")), ("28.00", Decimal("28")), ("1,200.00", None), ("$28.00", None),
    ("28,00", None), ("free", None), (" 5.5 ", Decimal("5.5")), ("1.1234567891", None), ("-0.5", Decimal("-0.5")),
])
def test_to_decimal(spark, text, expected):
    assert one(spark, to_decimal("v"), text) == expected


@pytest.mark.parametrize(("text", "utc_micros"), [
    ("2024-03-01 22:30:00 -0800", 1709361000 * 10**6),
    ("2024-03-01 22:30:00 -08:00", 1709361000 * 10**6),
    ("2024-03-01 22:30:00 +0000", 1709332200 * 10**6),
    ("2024-02-30 00:00:00 +0000", None),
    ("2024-03-01 22:30:00", None),
    ("2024-03-01T22:30:00-08:00", None),
    ("03/01/2024 22:30", None),
    ("not a date", None),
    ("cancelled", None),
])
def test_to_instant(spark, text, utc_micros):
    assert one(spark, F.unix_micros(to_instant("v")), text) == utc_micros


def test_unicode_trim(spark):
    # Made-up padded value: tab, no-break space and ideographic space around the text.
    assert one(spark, utrim("v"), "\t  Ann@Example.com 　") == "Ann@Example.com"
    assert one(spark, utrim("v"), "   ") == ""


def test_slugs_and_names(spark):
    assert one(spark, slug("v"), "Tee (Large)") == "tee_large_"
    assert one(spark, slug("v"), "Café Tee") == "caf_tee"
    assert one(spark, name_family("v"), "Tee - 3X-Large") == "tee"
    assert one(spark, name_family("v"), "Tee - 5X-Large") == "tee_5x"
    assert one(spark, name_family("v"), "Tee - S") == "tee_s"
    assert one(spark, name_family("v"), "tee x large") == "tee"


def test_stems_and_ranks(spark):
    assert one(spark, sku_stem("v", V.catalog_sku_sizes), "TEE-XXL") == "tee-xxl"
    assert one(spark, sku_stem("v", V.family_sku_sizes), "TEE-XXL") == "tee"
    assert [one(spark, size_rank("v"), s) for s in ("a-XS", "a-s", "a-5xl", "a-xxl", "a")] == [1, 2, 9, 99, 99]


def test_titles(spark):
    assert one(spark, clean_title("v"), "  Size S - Cat Tee ") == "Cat Tee"
    assert one(spark, clean_title("v"), "SIZE 2xl-Cat Tee") == "Cat Tee"
    assert one(spark, clean_title("v"), "   ") is None
    assert one(spark, clean_title("v"), "Sizes matter") == "Sizes matter"


def test_product_keys(spark):
    df = spark.createDataFrame(
        [(" CAT-S ", "x"), ("Sticker", "Bat Sticker"), ("", "Moon Pin"), (None, None), ("pin", None)],
        "sku string, name string",
    )
    got = [r.k for r in df.select(line_product_key("sku", "name").alias("k")).collect()]
    assert got == ["SKU|cat-s", "NAME|bat_sticker", "NAME|moon_pin", None, None]


def test_family_keys(spark):
    df = spark.createDataFrame(
        [("NAME|bat_sticker", "sticker-s", "Bat Sticker"), ("SKU|sticker-s", "sticker-s", "Sticker"),
         ("SKU|rt-001-xl", "RT-001-XL", "Ringer"), ("NAME|x", None, None)],
        "k string, sku string, name string",
    )
    got = [r.f for r in df.select(product_family_key("k", "sku", "name").alias("f")).collect()]
    assert got == ["bat_sticker", "sku|sticker-s", "rt-001", "name|x"]


def test_line_numbers_cut_to_three_characters(spark):
    from storeloom.plans.marts import fct_order_items
    from storeloom.plans.staging import ORDER_LINE_COLUMNS

    rows = [tuple(f"#9-{i:04d}" if c == "sku" else ("#9" if c == "order_number" else None)
                  for c in ORDER_LINE_COLUMNS) for i in range(1, 1001)]
    schema = ", ".join(
        f"{c} bigint" if c in ("shopify_order_id", "quantity") else
        f"{c} timestamp" if c.endswith("_ts") else
        f"{c} decimal(38,9)" if c in ("lineitem_price", "compare_at_price", "lineitem_discount", "order_subtotal",
                                      "order_shipping", "order_taxes", "order_total", "order_discount_amount",
                                      "refunded_amount") else f"{c} string"
        for c in ORDER_LINE_COLUMNS
    )
    keys = {r.order_item_number: r.order_item_key
            for r in fct_order_items(spark.createDataFrame(rows, schema)).collect()}
    assert keys[100] == keys[1000] == "#9-100"
    assert keys[7] == "#9-007"


def test_hot_orders_are_numbered_across_tasks(spark):
    from storeloom.plans.marts import fct_order_items
    from storeloom.plans.staging import stg_order_items
    from tests.example_store import raw_tables

    raw, _, _ = raw_tables(spark)
    # Invented: the example lines repeated 30 times under two order numbers, plus the originals.
    many = raw.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(30)))).drop("copy").unionByName(raw)
    lines = stg_order_items(many).repartition(7)
    numbers = fct_order_items(lines).groupBy("order_number").agg(
        F.count("*").alias("lines"), F.sort_array(F.collect_list("order_item_number")).alias("numbers"))
    found = numbers.collect()
    assert sum(r.lines for r in found) == 31 * 10
    assert all(r.numbers == list(range(1, r.lines + 1)) for r in found)


def test_one_order_over_many_ranges_keeps_its_order(spark):
    from storeloom.operators.grain import number_within

    rows = spark.range(5_000).select(F.lit("#1").alias("o"), F.pmod(F.col("id") * 7919, F.lit(5_000)).alias("v"))
    rows = rows.unionByName(spark.range(3).select(F.lit(None).cast("string").alias("o"), F.col("id").alias("v")))
    numbered = number_within(rows.repartition(5), "o", [F.col("v")], "n")
    assert numbered.count() == 5_003 and numbered.where("n != v + 1").isEmpty()


def test_large_and_small_keys_are_numbered_alike(spark):
    from storeloom.operators.grain import number_within

    rows = spark.range(400).select(F.when(F.col("id") < 300, "#1").when(F.col("id") < 390, "#2").alias("o"), F.col("id").alias("v"))
    first = {"#1": 0, "#2": 300, None: 390}
    for limit in (1, 100, 1000):
        numbered = number_within(rows.repartition(3), "o", [F.col("v")], "n", rows_per_task=limit).collect()
        assert len(numbered) == 400 and all(r.n == r.v - first[r.o] + 1 for r in numbered)


def test_nested_columns_are_null_where_all_are_and_come_back(spark):
    from storeloom.operators.grain import nest_columns, unnest_columns

    rows = spark.createDataFrame([(1, None, None), (2, "", None), (3, None, 7)], "id int, a string, b int")
    nested = nest_columns(rows, {"both": ["a", "b"]})
    assert [r.id for r in nested.where("both IS NULL").collect()] == [1]
    assert unnest_columns(nested, {"both": ["a", "b"]}).orderBy("id").collect() == rows.orderBy("id").collect()


def test_money_is_exact_without_limits_on_price(spark):
    from decimal import Decimal

    from storeloom.functions.money import money_mul

    rows = [(2, Decimal("200000000000.123456789")), (-3, Decimal("-0.333333333")), (10**18, Decimal("99999999999999.5")), (None, Decimal(1))]
    found = spark.createDataFrame(rows, "q long, p decimal(38,9)").select(money_mul("q", "p")).collect()
    assert [r[0] for r in found] == [Decimal("400000000000.246913578"), Decimal("0.999999999"), None, None]


def test_rounded_mean_is_exact_at_half_cents(spark):
    from storeloom.functions.money import rounded_mean

    # Invented groups: means of exactly x.xx5, a negative one, and one just below a half cent.
    rows = [("a", "0.010"), ("a", "0.000"), ("b", "-0.015"), ("c", "0.004999999"), ("c", "0.005000000"),
            ("c", "0.005000000"), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v string").withColumn("v", F.col("v").cast("decimal(38,9)"))
    sums = df.groupBy("g").agg(F.sum("v").alias("t"), F.count("v").alias("n"))
    got = {r.g: r.m for r in sums.select("g", rounded_mean("t", "n").alias("m")).collect()}
    assert got == {"a": Decimal("0.01"), "b": Decimal("-0.02"), "c": Decimal("0.00"), "d": None}
