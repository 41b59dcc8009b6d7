"""Each check must report a planted defect (invented rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeloom.plans import quality


def test_duplicate_keys_and_profile(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    dups = {r.k: r.row_count for r in quality.duplicate_keys(df, "k").collect()}
    assert dups == {"a": 2, None: 2}
    p = quality.key_profile(df, "k", distinct_name="d").first()
    assert (p.row_count, p.d) == (5, 2)


def test_join_coverage_counts_fanout_and_nulls(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("x",), (None,), ("",)], "k string")
    dim = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    r = quality.join_coverage(fact, F.col("k"), dim, "k", "rows", "unmatched").first()
    assert (r.rows, r.unmatched) == (7, 3)
    r = quality.join_coverage(fact, F.col("k"), dim, "k", "rows", "unmatched", F.col("k").isNotNull()).first()
    assert (r.rows, r.unmatched) == (7, 2)


def test_row_parity_detects_loss(spark):
    a = spark.range(5)
    b = spark.range(4)
    r = quality.row_parity(a, b).first()
    assert (r.staging_rows, r.fact_rows) == (5, 4)


def test_tie_out_detects_missing_revenue(spark):
    from storeloom.plans.analysis import family_revenue_tie_out

    items = spark.createDataFrame(
        [("#1", 2, "5.00"), ("#1", 1, "3.00"), ("#2", 1, "7.00")], "order_number string, quantity bigint, p string"
    ).withColumn("lineitem_price", F.col("p").cast("decimal(38,9)")).withColumn("order_item_key", F.lit("k")).withColumn(
        "product_key", F.lit("SKU|x"))
    orders = spark.createDataFrame(
        [("#1", None, None), ("#2", None, None)], "order_number string, created_at_ts timestamp, cancelled_at_ts timestamp"
    )
    report = spark.createDataFrame([("12.00",)], "g string").select(F.col("g").cast("decimal(38,9)").alias("gross_family_revenue"))
    r = family_revenue_tie_out(items, orders, report).first()
    assert (str(r.expected_gross_revenue), str(r.difference)) == ("20.000000000", "8.000000000")
