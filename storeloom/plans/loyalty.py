"""Who the good customers are, and which product families bring them in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions.money import MONEY, money_sub
from storeloom.operators.ranks import rank_group, rank_limits
from storeloom.plans.analysis import attach_families, family_sql
from storeloom.plans.reports import CUSTOMER_LIFETIME_VALUE_SQL

#: Customers are ranked into fifths.
SCORES = 5


def customer_segments(lifetime_values: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by how recently, how often and for how much they bought.

    A score tells in which fifth of all customers someone ranks, counting those with a lower
    value; equal values get equal scores. ``segment`` is the three digits, best '555'.
    """
    scores = {}
    for name, value in (
        ("recency_score", F.unix_micros("last_order_at")),
        ("frequency_score", F.col("orders")),
        ("monetary_score", F.col("net_spend")),
    ):
        scores[name] = rank_group(value, rank_limits(lifetime_values, value, SCORES))
    scored = lifetime_values.select("customer_email", "last_order_at", "orders", "net_spend", *[
        score.alias(name) for name, score in scores.items()
    ])
    return scored.withColumn("segment", F.concat(*scores))


def entry_family_value(orders: DataFrame, product_lines: DataFrame, family_map: DataFrame) -> DataFrame:
    """What became of the customers whose first order held a product family.

    A customer counts fully in each family of the first order; products without a family
    form the NULL family. Cancelled and undated orders and guests without email are left out.
    """
    live = orders.where("cancelled_at_ts IS NULL AND created_at_ts IS NOT NULL AND customer_email <> ''")
    zero = F.lit(0).cast(MONEY)
    net = money_sub(F.coalesce("order_total", zero), F.coalesce("refunded_amount", zero))
    customers = live.select("customer_email", "created_at_ts", "order_number", net.alias("net")).groupBy("customer_email").agg(
        F.min(F.struct("created_at_ts", "order_number", "net")).alias("first"),
        (F.count(F.lit(1)) - 1).alias("later_orders"),
        F.sum("net").cast(MONEY).alias("net"),
    ).select(
        F.col("first.order_number").alias("order_number"), "later_orders",
        money_sub("net", "first.net").alias("later_net_spend"),
    )
    bought = product_lines.select("order_number", "product_key").join(customers, "order_number").distinct()
    families = attach_families(bought, family_map).drop("product_key", "product_family_name").distinct()
    returned = F.count_if(F.col("later_orders") > 0)
    return families.groupBy("product_family_key").agg(
        F.count(F.lit(1)).alias("new_customers"),
        returned.alias("returning_customers"),
        (returned / F.count(F.lit(1))).alias("return_rate"),
        F.sum("later_orders").alias("later_orders"),
        F.sum("later_net_spend").cast(MONEY).alias("later_net_spend"),
    )


def _score_sql(value: str) -> str:
    return f"1 + ({SCORES} * (rank() OVER (ORDER BY {value} NULLS FIRST) - 1)) // count(*) OVER ()"


# Each customer's fifth by rank among all customers.
CUSTOMER_SEGMENTS_SQL = f"""
SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment FROM (
  SELECT customer_email, last_order_at, orders, net_spend, {_score_sql('last_order_at')} AS recency_score,
    {_score_sql('orders')} AS frequency_score, {_score_sql('net_spend')} AS monetary_score
  FROM ({CUSTOMER_LIFETIME_VALUE_SQL}))"""
# Later orders of the customers whose first order held each family.
ENTRY_FAMILY_SQL = family_sql("""
SELECT product_family_key, count(*) AS new_customers, count(*) FILTER (later > 0) AS returning_customers,
  count(*) FILTER (later > 0) / count(*) AS return_rate, CAST(sum(later) AS BIGINT) AS later_orders,
  CAST(sum(spend) AS DECIMAL(38,9)) AS later_net_spend
FROM (
  SELECT DISTINCT o.customer_email, f.product_family_key, o.later, o.spend
  FROM (
    SELECT customer_email, order_number, row_number() OVER w AS place, count(*) OVER c - 1 AS later,
      sum(coalesce(order_total, 0) - coalesce(refunded_amount, 0)) OVER c
        - (coalesce(order_total, 0) - coalesce(refunded_amount, 0)) AS spend
    FROM fct_orders WHERE cancelled_at_ts IS NULL AND created_at_ts IS NOT NULL AND customer_email <> ''
    WINDOW w AS (PARTITION BY customer_email ORDER BY created_at_ts, order_number), c AS (PARTITION BY customer_email)
  ) o JOIN fct_order_items i ON i.order_number = o.order_number
  LEFT JOIN product_family_map f ON f.product_key = i.product_key
  WHERE o.place = 1)
GROUP BY 1""")
