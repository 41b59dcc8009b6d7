"""An order's shipping, taxes and refund divided among its lines, to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.functions.money import MONEY, money_mul, money_sub
from storeloom.functions.products import line_product_key
from storeloom.plans import sqltext as q
from storeloom.plans.history import REPAIRED_LINES_SQL

#: Each share, and the order amount that it is part of.
DIVIDED = {"shipping": "order_shipping", "taxes": "order_taxes", "refund": "refunded_amount"}
_LINE_ORDER = ("sku", "product_name", "quantity", "lineitem_price", "lineitem_discount")
_WHOLE = "decimal(38,0)"


def _cents(amount: Column, part: Column, whole: Column) -> Column:
    """``amount × part / whole`` in cents, rounded half away from zero, exactly; ``part`` and ``whole`` in billionths.

    The amount's dollars are divided first and the remainder together with its fraction, which
    keeps every product within 38 digits for totals below 10^19.
    """
    size = F.abs(amount)
    dollars = F.floor(size).cast("decimal(29,0)")
    fraction = ((size - dollars) * 1_000_000_000).cast("decimal(10,0)")
    product = F.try_multiply(dollars, part).cast(_WHOLE)
    rest = (product % whole).cast(_WHOLE)
    quotient = ((product - rest) / whole).cast("decimal(29,0)")
    small = (F.try_multiply(rest, F.lit(1_000_000_000)) + F.try_multiply(fraction, part)).cast(_WHOLE)
    unit = (whole * 10_000_000).cast(_WHOLE)
    half = (small + (unit / 2).cast(_WHOLE)).cast(_WHOLE)
    cents = quotient * 100 + ((half - half % unit) / unit).cast("decimal(29,0)")
    return F.signum(amount).cast("int") * cents.cast("decimal(29,0)")


def order_amounts_by_line(repaired_lines: DataFrame) -> DataFrame:
    """Every line with its share of the order's shipping, taxes and refund, by line revenue.

    Lines of negative revenue get nothing, and an order without revenue is divided evenly.
    Each line gets the rounded running total less that of the line before, so shares add up
    to the order's rounded amount. An amount that is NULL has NULL shares.
    """
    zero = F.lit(0).cast(MONEY)
    amount = money_sub(money_mul("quantity", "lineitem_price"), F.coalesce("lineitem_discount", zero))
    revenue = F.coalesce(amount, zero)
    lines = repaired_lines.select(
        "order_number", *_LINE_ORDER, *DIVIDED.values(), (F.greatest(revenue, zero) * 1_000_000_000).cast(_WHOLE).alias("weight"),
    )
    order = Window.partitionBy("order_number")
    so_far = order.orderBy(*_LINE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumns({
        "whole": F.sum("weight").over(order).cast(_WHOLE), "lines": F.count(F.lit(1)).over(order).cast(_WHOLE),
        "part": F.sum("weight").over(so_far).cast(_WHOLE), "place": F.count(F.lit(1)).over(so_far).cast(_WHOLE),
        **{total: F.max(total).over(order) for total in DIVIDED.values()},
    })
    even = F.col("whole") == 0
    part, whole = F.when(even, F.col("place")).otherwise(F.col("part")), F.when(even, F.col("lines")).otherwise(F.col("whole"))
    before = part - F.when(even, 1).otherwise(F.col("weight"))
    product = line_product_key("sku", "product_name").alias("product_key")
    return lines.select("order_number", *_LINE_ORDER, product, revenue.alias("line_revenue"), *[
        ((_cents(F.col(total), part, whole) - _cents(F.col(total), before.cast(_WHOLE), whole)) * F.lit(0.01).cast("decimal(2,2)"))
        .cast(MONEY).alias(name)
        for name, total in DIVIDED.items()
    ])


def _share_sql(total: str) -> str:
    # Amounts in billionths and weights in hundred-thousandths keep the products within 128 bits.
    def cents(part: str) -> str:
        size = f"abs(CAST({total} * 1000000000 AS HUGEINT))"
        return f"(2 * {size} * ({part}) + whole * 10000000) // (2 * whole * 10000000)"

    return f"CAST(sign({total}) * ({cents('part')} - {cents('part - weight')}) * 0.01 AS DECIMAL(38,9))"


_REVENUE = f"coalesce({q.money_mul('quantity', 'lineitem_price')} - coalesce(lineitem_discount, 0), 0)"
# Rounded running shares of each order amount, less those of the line before.
ORDER_AMOUNTS_SQL = f"""
SELECT order_number, {', '.join(_LINE_ORDER)}, product_key, line_revenue,
  {', '.join(f'{_share_sql(total)} AS {name}' for name, total in DIVIDED.items())}
FROM (SELECT * REPLACE (CASE WHEN revenue = 0 THEN 1 ELSE weight END AS weight),
    sum(CASE WHEN revenue = 0 THEN 1 ELSE weight END) OVER (PARTITION BY order_number) AS whole,
    sum(CASE WHEN revenue = 0 THEN 1 ELSE weight END) OVER (PARTITION BY order_number ORDER BY place) AS part
  FROM (SELECT order_number, {', '.join(_LINE_ORDER)}, {q.product_key('sku', 'product_name')} AS product_key,
      CAST({_REVENUE} AS DECIMAL(38,9)) AS line_revenue, CAST(greatest({_REVENUE}, 0) * 100000 AS HUGEINT) AS weight,
      sum(greatest({_REVENUE}, 0)) OVER (PARTITION BY order_number) AS revenue,
      {', '.join(f'max({total}) OVER (PARTITION BY order_number) AS {total}' for total in DIVIDED.values())},
      row_number() OVER (PARTITION BY order_number ORDER BY {', '.join(f'{c} NULLS FIRST' for c in _LINE_ORDER)}) AS place
    FROM ({REPAIRED_LINES_SQL})))"""
