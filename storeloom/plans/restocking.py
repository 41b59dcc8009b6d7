"""How many units of each listed product to reorder for the next 12 weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 84
#: Periods of sales that a forecast looks back on.
HISTORY = 4
#: Candidate forecasts: the share of the mean of all periods, against the latest one.
MEAN_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


def period_sales(products: DataFrame, live_lines: DataFrame) -> DataFrame:
    """Listed products with ``sold``: their units in each of the last 12-week periods, latest first."""
    latest = live_lines.agg(F.max("order_date").alias("latest")).first()["latest"]
    age = F.floor(F.datediff(F.lit(latest).cast("date"), "order_date") / PERIOD_DAYS)
    sums = [F.coalesce(F.sum(F.when(age == n, F.col("quantity"))), F.lit(0)) for n in range(HISTORY + 2)]
    sold = live_lines.groupBy("product_key").agg(F.array(*sums).alias("sold"))
    listed = products.where("in_catalog_export AND product_key IS NOT NULL").select("product_key", "inventory_quantity")
    none = F.array_repeat(F.lit(0).cast("bigint"), HISTORY + 2)
    return listed.join(sold, "product_key", "left").withColumn("sold", F.coalesce("sold", none))


def expected_units(mean_share: float, age: int) -> Column:
    """Units expected in the period before which ``age`` periods of ``sold`` are left out."""
    before = [F.get("sold", F.lit(age + n)) for n in range(HISTORY)]
    mean = sum(before[1:], before[0]) / HISTORY
    return F.greatest(mean_share * mean + (1 - mean_share) * before[0], F.lit(0.0))


def _errors(sales: DataFrame, age: int) -> dict[float, float]:
    """Total absolute error of each candidate in the period that ``age`` - 1 later ones follow."""
    actual = F.get("sold", F.lit(age - 1))
    totals = [F.coalesce(F.sum(F.abs(expected_units(share, age) - actual)), F.lit(0.0)) for share in MEAN_SHARES]
    return dict(zip(MEAN_SHARES, sales.agg(*totals).first()))


def restock_quality(sales: DataFrame) -> DataFrame:
    """Total absolute error in the latest period, forecast from earlier sales only, and that of repeated sales."""
    chosen = _errors(sales, 2)
    held_out = _errors(sales, 1)
    share = min(chosen, key=chosen.get)
    row = [(share, float(held_out[share]), float(sales.agg(F.sum(F.abs(F.expr("sold[0] - sold[1]")))).first()[0] or 0))]
    return sales.sparkSession.createDataFrame(row, "mean_share double, error double, error_of_repeated_sales double")


def restock_plan(sales: DataFrame) -> DataFrame:
    """Expected units of the next 12 weeks, and how many to reorder so that stock covers them.

    The forecast mixes the latest period with the mean of four, in the shares that did best on
    the latest period. Negative stock is owed to buyers and adds to the order.
    """
    errors = _errors(sales, 1)
    planned = sales.withColumn("expected_units", expected_units(min(errors, key=errors.get), 0))
    missing = F.ceil(F.col("expected_units") - F.col("inventory_quantity"))
    reorder = F.when(F.col("inventory_quantity").isNotNull(), F.greatest(missing, F.lit(0))).cast("bigint")
    return planned.select("product_key", "inventory_quantity", "expected_units", reorder.alias("reorder_units"))
