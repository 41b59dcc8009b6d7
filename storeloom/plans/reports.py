"""Business reports over the marts: sales, customers, refunds, fulfilment and catalog health.

Every report aggregates the whole fact tables. Joins to dimensions happen
after the facts are reduced to one row per join key, and totals used for
shares are scalar subqueries, so no report moves a whole table (or one hot
key's rows) through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.config import DEFAULT_VOCABULARY, Vocabulary
from storeloom.functions.dates import hours_between, month_of, utc_month
from storeloom.functions.money import MONEY, money_mul, money_round, money_sub
from storeloom.functions.products import product_family_key, sku_is_usable
from storeloom.functions.text import is_blank, norm
from storeloom.operators.grain import any_given, nest_columns
from storeloom.plans.analysis import attach_families, live_orders
from storeloom.plans.staging import ORDER_HEADER_COLUMNS, SPARSE_HEADER_COLUMNS


def _ratio(numerator: str, denominator: str):
    return F.col(numerator).cast("double") / F.col(denominator).cast("double")


def live_fact_lines(fct_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Every line-fact column of uncancelled orders, plus the order's UTC date."""
    return fct_items.join(live_orders(fct_orders), "order_number", "inner")


def uncancelled_orders(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.where(F.col("cancelled_at_ts").isNull())


def product_sales(fct_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Orders, lines, units and exact revenue per historical product key (uncancelled orders)."""
    return live_fact_lines(fct_items, fct_orders).groupBy("product_key").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum("gross_item_revenue").cast(MONEY).alias("gross_revenue"),
        F.sum("net_item_revenue_before_refunds").cast(MONEY).alias("net_revenue_before_refunds"),
    )


def average_order_value(fct_orders: DataFrame) -> DataFrame:
    """Average order total of uncancelled orders, per currency (no conversion)."""
    base = uncancelled_orders(fct_orders).where(F.col("order_total").isNotNull())
    return base.groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(MONEY).alias("total_revenue"),
    ).withColumn("average_order_value", _ratio("total_revenue", "orders"))


def repeat_vs_one_time_customers(dim_customers: DataFrame) -> DataFrame:
    """Exported customers split into no orders, one order and repeat buyers."""
    n = F.col("lifetime_order_count_from_orders")
    kind = F.when(n.isNull(), "no_orders").when(n == 1, "one_time").when(n >= 2, "repeat")
    total = dim_customers.agg(F.count(F.lit(1))).scalar()
    return (
        dim_customers.groupBy(kind.alias("customer_type"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("customer_type").isNotNull())
        .withColumn("share", F.col("customers").cast("double") / total.cast("double"))
    )


def refund_patterns_monthly(fct_orders: DataFrame) -> DataFrame:
    """Refund count, amount and rate per UTC order month (all orders)."""
    refunded = F.coalesce(F.col("refunded_amount") > 0, F.lit(False))
    return fct_orders.groupBy(utc_month("created_at_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(refunded).alias("refunded_orders"),
        F.sum(F.when(refunded, F.col("refunded_amount"))).cast(MONEY).alias("refunded_amount"),
    ).withColumn("refund_rate", _ratio("refunded_orders", "orders"))


def _sales_by_product(live_lines: DataFrame) -> DataFrame:
    return live_lines.groupBy("product_key").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("gross_item_revenue").cast(MONEY).alias("gross_revenue"),
        F.max("order_date").alias("last_order_date"),
    )


def product_mix_by_category(live_lines: DataFrame, dim_hist: DataFrame) -> DataFrame:
    """Share of uncancelled gross revenue per catalog product category."""
    per_product = _sales_by_product(live_lines)
    categories = dim_hist.where(F.col("product_key").isNotNull()).select("product_key", "product_category")
    by_category = (
        per_product.join(categories, "product_key", "left")
        .groupBy("product_category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
        )
    )
    total = live_lines.agg(F.sum("gross_item_revenue")).scalar()
    return by_category.withColumn(
        "revenue_share", F.col("gross_revenue").cast("double") / total.cast("double")
    )


def monthly_family_revenue(live_lines: DataFrame, family_map: DataFrame) -> DataFrame:
    """Orders, units and gross revenue per product family and UTC order month."""
    lines = attach_families(live_lines, family_map)
    return lines.groupBy("product_family_key", month_of("order_date").alias("month")).agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").alias("units_sold"),
        money_round(F.sum("gross_item_revenue")).alias("gross_revenue"),
    )


def family_variant_drilldown(live_lines: DataFrame, family_map: DataFrame) -> DataFrame:
    """Sales of each product key (size or variant) within its family, with its unit share."""
    sold = live_lines.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").alias("units_sold"),
        F.sum("gross_item_revenue").cast(MONEY).alias("gross_revenue"),
    )
    per_variant = attach_families(sold, family_map)
    family_units = F.sum("units_sold").over(Window.partitionBy("product_family_key"))
    return per_variant.withColumn(
        "unit_share",
        F.when(family_units != 0, F.col("units_sold").cast("double") / family_units.cast("double")),
    ).select(
        "product_family_key", "product_key", "product_family_name", "orders",
        "units_sold", "gross_revenue", "unit_share",
    )


def daily_sales_summary(fct_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Daily orders, lines, units, gross and net line revenue over uncancelled orders."""
    return live_fact_lines(fct_items, fct_orders).groupBy("order_date").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("gross_item_revenue").cast(MONEY).alias("gross_revenue"),
        F.sum("net_item_revenue_before_refunds").cast(MONEY).alias("net_revenue_before_refunds"),
    )


def sales_by_region(fct_orders: DataFrame) -> DataFrame:
    """Uncancelled orders, order totals and refunds per shipping country and province."""
    return uncancelled_orders(fct_orders).groupBy("shipping_country", "shipping_province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(MONEY).alias("order_total"),
        F.sum("refunded_amount").cast(MONEY).alias("refunded_amount"),
    )


def payment_method_mix(fct_orders: DataFrame) -> DataFrame:
    """Uncancelled orders and order totals per payment method, with the order share."""
    live = uncancelled_orders(fct_orders)
    total = live.agg(F.count(F.lit(1))).scalar()
    return live.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(MONEY).alias("order_total"),
    ).withColumn("order_share", F.col("orders").cast("double") / total.cast("double"))


def customer_lifetime_value(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer email: uncancelled orders, spend, refunds, net spend and order span."""
    live = uncancelled_orders(fct_orders).where(
        F.col("customer_email").isNotNull() & (F.col("customer_email") != F.lit(""))
    )
    per_email = live.groupBy("customer_email").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("order_total").cast(MONEY).alias("gross_spend"),
        F.sum("refunded_amount").cast(MONEY).alias("refunded"),
        F.min("created_at_ts").alias("first_order_at"),
        F.max("created_at_ts").alias("last_order_at"),
    )
    known = dim_customers.select("customer_email").distinct().withColumn("in_customer_export", F.lit(True))
    return per_email.join(known, "customer_email", "left").select(
        "customer_email", "orders", "gross_spend", "refunded",
        money_sub(F.coalesce("gross_spend", F.lit(0)), F.coalesce("refunded", F.lit(0))).alias("net_spend"),
        "first_order_at", "last_order_at",
        F.coalesce("in_customer_export", F.lit(False)).alias("in_customer_export"),
    )


def cohort_retention_monthly(fct_orders: DataFrame) -> DataFrame:
    """Customers grouped by first order month, and how many order in each later month.

    Activity is first reduced to distinct (customer, month) pairs, so the
    per-customer window only sees a customer's active months.
    """
    live = uncancelled_orders(fct_orders).where(
        F.col("created_at_ts").isNotNull()
        & F.col("customer_email").isNotNull()
        & (F.col("customer_email") != F.lit(""))
    )
    active = live.select("customer_email", utc_month("created_at_ts").alias("month")).distinct()
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_email"))
    )
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("bigint")
    counts = with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def catalog_coverage_gap(dim_hist: DataFrame, live_lines: DataFrame) -> DataFrame:
    """Products sold but missing from the current catalog, with their uncancelled sales."""
    gap = dim_hist.where(~F.col("in_catalog_export") & F.col("product_key").isNotNull()).select(
        "product_key", "source_type", "sku", "product_name"
    )
    return gap.join(_sales_by_product(live_lines), "product_key", "left").select(
        "product_key", "source_type", "sku", "product_name",
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("gross_revenue", F.lit(0)).cast(MONEY).alias("gross_revenue"),
        "last_order_date",
    )


def sell_through_by_variant(
    dim_products: DataFrame, live_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Units sold against stock on hand per current catalog SKU."""
    keyed = dim_products.select(
        "sku",
        F.when(sku_is_usable("sku", vocab), F.concat(F.lit("SKU|"), norm("sku"))).alias("product_key"),
        "inventory_quantity",
    )
    units = live_lines.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("quantity").alias("units")
    )
    joined = keyed.join(units, "product_key", "left")
    sold = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    denominator = sold + F.col("inventory_quantity")
    return joined.select(
        "sku", "product_key", "inventory_quantity", sold.alias("units_sold"),
        F.when(
            F.col("inventory_quantity").isNotNull() & (denominator > 0),
            sold.cast("double") / denominator.cast("double"),
        ).alias("sell_through"),
    )


def discount_rate_by_family(
    fct_items: DataFrame, fct_orders: DataFrame, family_map: DataFrame
) -> DataFrame:
    """Line discounts as a share of gross revenue per product family (uncancelled orders)."""
    sold = live_fact_lines(fct_items, fct_orders).groupBy("product_key").agg(
        F.sum("gross_item_revenue").alias("gross_revenue"),
        F.sum(F.coalesce("lineitem_discount", F.lit(0))).alias("discount"),
    )
    out = attach_families(sold, family_map).groupBy("product_family_key").agg(
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"), F.sum("discount").cast(MONEY).alias("discount")
    )
    return out.withColumn(
        "discount_rate",
        F.when(
            F.col("gross_revenue").isNotNull() & (F.col("gross_revenue") != 0),
            _ratio("discount", "gross_revenue"),
        ),
    )


def gross_margin_by_family(
    fct_items: DataFrame, fct_orders: DataFrame, dim_hist: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """What each product family earns after the cost of its goods (uncancelled orders).

    Lines of products without a known cost count towards ``net_revenue`` only. Lines
    are summed per product first, so a best seller meets its cost as one row.
    """
    revenue, quantity = F.col("net_item_revenue_before_refunds"), F.col("quantity")
    sold = live_fact_lines(fct_items, fct_orders).groupBy("product_key").agg(
        F.sum(revenue).alias("net_revenue"),
        F.sum(F.when(quantity.isNotNull(), revenue)).alias("countable"),
        F.sum(F.when(revenue.isNotNull(), quantity)).alias("units"),
    )
    products = dim_hist.where(F.col("product_key").isNotNull()).select(
        "product_key",
        "cost_per_item",
        product_family_key("product_key", "sku", "product_name", vocab).alias("product_family_key"),
    )
    out = sold.join(products, "product_key", "left").groupBy("product_family_key").agg(
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
        F.sum(F.when(F.col("cost_per_item").isNotNull(), F.col("countable"))).cast(MONEY).alias("costed_revenue"),
        F.sum(money_mul("units", "cost_per_item")).cast(MONEY).alias("cost"),
    )
    out = out.withColumn("gross_margin", money_sub("costed_revenue", "cost"))
    return out.withColumn("margin_rate", F.when(F.col("costed_revenue") != 0, _ratio("gross_margin", "costed_revenue")))


def _fulfilled_live_orders(fct_orders: DataFrame) -> DataFrame:
    return uncancelled_orders(fct_orders).where(
        F.col("created_at_ts").isNotNull()
        & F.col("paid_at_ts").isNotNull()
        & F.col("fulfilled_at_ts").isNotNull()
    ).select(
        utc_month("created_at_ts").alias("month"),
        hours_between("paid_at_ts", "fulfilled_at_ts").alias("hours"),
    )


def fulfillment_latency_monthly(fct_orders: DataFrame) -> DataFrame:
    """Mean and largest hours from payment to fulfilment per UTC order month."""
    return _fulfilled_live_orders(fct_orders).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


def approx_fulfillment_latency_quantiles(fct_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 payment-to-fulfilment hours per month.

    ``percentile_approx`` keeps a mergeable quantile summary per month, so
    the work is combined map-side; its rank error is 1/accuracy.
    """
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return _fulfilled_live_orders(fct_orders).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("__q")
    ).select(
        "month", "orders",
        F.col("__q")[0].alias("p50_hours"),
        F.col("__q")[1].alias("p90_hours"),
        F.col("__q")[2].alias("p99_hours"),
    )


def approx_distinct_customers_monthly(stg_orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct ordering customers per UTC month (HyperLogLog++), exact order counts."""
    base = stg_orders.where(F.col("created_at_ts").isNotNull() & ~is_blank("customer_email"))
    return base.groupBy(utc_month("created_at_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct(norm("customer_email"), rsd).cast("double").alias("distinct_customers_estimate"),
    )


def approx_hot_skus(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs carrying at least ``min_share`` of all sold units: the keys that skew product joins.

    Units are summed per normalized SKU with map-side combining, then
    compared with the grand total (a scalar subquery); the sums are exact.
    """
    s = norm("sku")
    lines = order_lines.where(F.col("quantity").isNotNull() & s.isNotNull() & (s != F.lit(""))).select(
        s.alias("sku"), "quantity"
    )
    per_sku = lines.groupBy("sku").agg(F.sum("quantity").alias("units_estimate"))
    total = lines.agg(F.sum("quantity")).scalar()
    return per_sku.where(
        F.col("units_estimate").cast("double") >= F.lit(min_share) * total.cast("double")
    ).select("sku", "units_estimate")


def late_export_audit(staged_lines_with_export: DataFrame, min_days: int = 7) -> DataFrame:
    """Orders first exported more than ``min_days`` whole days after they were created."""
    per_order = staged_lines_with_export.groupBy("order_number").agg(
        F.max("created_at_ts").alias("created_at_ts"),
        F.min("exported_at").alias("first_exported_at"),
    )
    lag = F.floor(
        (F.unix_micros("first_exported_at") - F.unix_micros("created_at_ts")) / F.lit(86_400_000_000)
    ).cast("bigint")
    return per_order.where(F.col("created_at_ts").isNotNull()).withColumn("lag_days", lag).where(
        F.col("lag_days") > min_days
    )


def order_header_conflicts(order_lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on an order-level field (2+ distinct non-NULL values).

    A first pass flags (order, column) pairs whose MIN and MAX differ, in the
    same single aggregation that stages orders; only the lines of flagged
    orders are then unpivoted to count their distinct values exactly. Lines without any
    such field cannot disagree and are left out, as the first pass sorts whole rows.
    """
    cols = list(ORDER_HEADER_COLUMNS)
    order_lines = order_lines.where(any_given(cols))
    nested = nest_columns(order_lines, {"fields": SPARSE_HEADER_COLUMNS})
    field = {c: F.col("fields")[c] if c in SPARSE_HEADER_COLUMNS else F.col(c) for c in cols}
    bounds = nested.groupBy("order_number").agg(
        *[(F.min(field[c]) != F.max(field[c])).alias(c) for c in cols]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    flagged = bounds.selectExpr("order_number", f"stack({len(cols)}, {stack}) as (column_name, conflict)").where(
        F.col("conflict")
    ).select("order_number", "column_name")
    # Instants compare by their microseconds, never by zone-dependent text.
    types = dict(order_lines.dtypes)
    as_text = ", ".join(
        f"'{c}', cast(unix_micros(`{c}`) as string)" if types[c] == "timestamp" else f"'{c}', cast(`{c}` as string)"
        for c in cols
    )
    values = (
        order_lines.join(flagged.select("order_number").distinct(), "order_number", "left_semi")
        .selectExpr("order_number", f"stack({len(cols)}, {as_text}) as (column_name, value)")
        .where(F.col("value").isNotNull())
        .join(flagged, ["order_number", "column_name"], "left_semi")
    )
    return values.groupBy("order_number", "column_name").agg(
        F.count_distinct("value").alias("distinct_values")
    )


def customer_export_reconciliation(dim_customers: DataFrame) -> DataFrame:
    """The shop's own order count per customer against the count derived from orders."""
    shop = F.col("total_orders")
    derived = F.col("lifetime_order_count_from_orders")
    both = shop.isNotNull() & derived.isNotNull()
    return dim_customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(derived.isNull()).alias("no_history"),
        F.count_if(shop.isNull()).alias("unparsed_total_orders"),
        F.count_if(both & (shop == derived)).alias("matching"),
        F.count_if(both & (shop != derived)).alias("differing"),
    )


def sold_price_vs_catalog(dim_products: DataFrame, fct_items: DataFrame) -> DataFrame:
    """Prices actually charged per catalog SKU against its current catalog price.

    Lines are first reduced to (product key, price) with a count, so a hot
    product joins the catalog as a handful of rows.
    """
    prices = fct_items.where(F.col("lineitem_price").isNotNull()).groupBy(
        "product_key", "lineitem_price"
    ).agg(F.count(F.lit(1)).alias("__n"))
    catalog = dim_products.select(
        "sku", F.col("price").alias("catalog_price"),
        F.concat(F.lit("SKU|"), norm("sku")).alias("product_key"),
    )
    joined = catalog.join(prices, "product_key", "inner")
    below = F.coalesce(F.col("lineitem_price") < F.col("catalog_price"), F.lit(False))
    return joined.groupBy("sku", "catalog_price").agg(
        F.sum("__n").cast("bigint").alias("lines"),
        F.min("lineitem_price").alias("min_sold_price"),
        F.max("lineitem_price").alias("max_sold_price"),
        F.coalesce(F.sum(F.when(below, F.col("__n"))), F.lit(0)).cast("bigint").alias("lines_below_catalog"),
    )


def _row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 over the exact values of ``columns``; NULL differs from every text, and lengths keep values apart."""
    exact = [F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in df.select(*columns).dtypes]
    texts = [value.cast("string") for value in exact]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*marked), 256)).alias("row_digest")


def raw_duplicate_audit(raw_orders: DataFrame, raw_products: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Exact repeated rows per landed export: the trace of files loaded twice.

    Rows are compared on all columns with NULLs equal (grouping semantics), by a digest
    of their values, so that whole rows are neither sorted nor shuffled.
    For orders the count is repeated without the export batch time, which
    exposes orders re-exported unchanged in a later batch.
    """
    def profile(name: str, df: DataFrame, ignore: list[str]) -> DataFrame:
        groups = df.groupBy(_row_digest(df, df.columns)).agg(F.count(F.lit(1)).alias("__n"))
        stats = groups.agg(
            F.sum("__n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("__n") > 1).alias("repeated_groups"),
        )
        if ignore:
            kept = [c for c in df.columns if c not in ignore]
            ignoring = df.select(_row_digest(df, kept)).distinct().agg(F.count(F.lit(1)).alias("distinct_rows_ignoring_batch"))
            stats = _one_row_pair(stats, ignoring)
        else:
            stats = stats.withColumn("distinct_rows_ignoring_batch", F.col("distinct_rows"))
        return stats.select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            "distinct_rows",
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
            "repeated_groups",
            "distinct_rows_ignoring_batch",
        )

    return (
        profile("order_export", raw_orders, ["exported_at"])
        .unionByName(profile("product_export", raw_products, []))
        .unionByName(profile("customer_export", raw_customers, []))
    )


def _one_row_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    from storeloom.plans.analysis import side_by_side

    return side_by_side(a, b)



# -- DuckDB reference SQL ------------------------------------------------------------

def _sql(final: str) -> str:
    from storeloom.plans.analysis import family_sql

    return family_sql(final)


def _q():
    from storeloom.plans import sqltext

    return sqltext


_LIVE_FACT = "(SELECT i.*, CAST(timezone('UTC', o.created_at_ts) AS DATE) AS order_date FROM fct_order_items i JOIN fct_orders o ON i.order_number = o.order_number WHERE o.cancelled_at_ts IS NULL)"
_LIVE_ORDERS = "(SELECT * FROM fct_orders WHERE cancelled_at_ts IS NULL)"

PRODUCT_SALES_SQL = _sql(f"""
SELECT product_key, count(DISTINCT order_number) AS order_count, count(*) AS line_count,
  CAST(sum(quantity) AS BIGINT) AS units_sold,
  CAST(sum(gross_item_revenue) AS DECIMAL(38,9)) AS gross_revenue,
  CAST(sum(net_item_revenue_before_refunds) AS DECIMAL(38,9)) AS net_revenue_before_refunds
FROM {_LIVE_FACT} GROUP BY product_key""")

AVERAGE_ORDER_VALUE_SQL = _sql(f"""
SELECT currency, count(*) AS orders, CAST(sum(order_total) AS DECIMAL(38,9)) AS total_revenue,
  CAST(sum(order_total) AS DOUBLE) / count(*) AS average_order_value
FROM {_LIVE_ORDERS} WHERE order_total IS NOT NULL GROUP BY currency""")

REPEAT_CUSTOMERS_SQL = _sql("""
SELECT customer_type, count(*) AS customers, count(*) / (SELECT count(*) FROM dim_customers) AS share
FROM (SELECT CASE WHEN lifetime_order_count_from_orders IS NULL THEN 'no_orders'
                  WHEN lifetime_order_count_from_orders = 1 THEN 'one_time'
                  WHEN lifetime_order_count_from_orders >= 2 THEN 'repeat' END AS customer_type
      FROM dim_customers)
WHERE customer_type IS NOT NULL GROUP BY customer_type""")

REFUND_PATTERNS_SQL = _sql("""
SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_at_ts) AS DATE)) AS DATE) AS month,
  count(*) AS orders,
  count(*) FILTER (WHERE refunded_amount > 0) AS refunded_orders,
  CAST(sum(refunded_amount) FILTER (WHERE refunded_amount > 0) AS DECIMAL(38,9)) AS refunded_amount,
  (count(*) FILTER (WHERE refunded_amount > 0)) / count(*) AS refund_rate
FROM fct_orders GROUP BY 1""")

PRODUCT_MIX_SQL = _sql("""
SELECT d.product_category, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
  CAST(sum(l.gross_item_revenue) AS DECIMAL(38,9)) AS gross_revenue,
  CAST(sum(l.gross_item_revenue) AS DOUBLE) / (SELECT CAST(sum(gross_item_revenue) AS DOUBLE) FROM live_order_lines) AS revenue_share
FROM live_order_lines l LEFT JOIN dim_products_historical d ON l.product_key = d.product_key
GROUP BY 1""")

MONTHLY_FAMILY_REVENUE_SQL = _sql("""
SELECT f.product_family_key, CAST(date_trunc('month', l.order_date) AS DATE) AS month,
  count(DISTINCT l.order_number) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
  CAST(round(sum(l.gross_item_revenue), 2) AS DECIMAL(38,9)) AS gross_revenue
FROM live_order_lines l LEFT JOIN product_family_map f ON l.product_key = f.product_key
GROUP BY 1, 2""")

VARIANT_DRILLDOWN_SQL = _sql("""
SELECT product_family_key, product_key, product_family_name, orders, units_sold, gross_revenue,
  CASE WHEN sum(units_sold) OVER (PARTITION BY product_family_key) <> 0
       THEN units_sold / sum(units_sold) OVER (PARTITION BY product_family_key) END AS unit_share
FROM (
  SELECT f.product_family_key, l.product_key, f.product_family_name,
    count(DISTINCT l.order_number) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
    CAST(sum(l.gross_item_revenue) AS DECIMAL(38,9)) AS gross_revenue
  FROM live_order_lines l LEFT JOIN product_family_map f ON l.product_key = f.product_key
  GROUP BY 1, 2, 3)""")

DAILY_SALES_SQL = _sql(f"""
SELECT order_date, count(DISTINCT order_number) AS orders, count(*) AS lines,
  CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(gross_item_revenue) AS DECIMAL(38,9)) AS gross_revenue,
  CAST(sum(net_item_revenue_before_refunds) AS DECIMAL(38,9)) AS net_revenue_before_refunds
FROM {_LIVE_FACT} GROUP BY order_date""")

SALES_BY_REGION_SQL = _sql(f"""
SELECT shipping_country, shipping_province, count(*) AS orders,
  CAST(sum(order_total) AS DECIMAL(38,9)) AS order_total,
  CAST(sum(refunded_amount) AS DECIMAL(38,9)) AS refunded_amount
FROM {_LIVE_ORDERS} GROUP BY 1, 2""")

PAYMENT_MIX_SQL = _sql(f"""
SELECT payment_method, count(*) AS orders, CAST(sum(order_total) AS DECIMAL(38,9)) AS order_total,
  count(*) / (SELECT count(*) FROM {_LIVE_ORDERS}) AS order_share
FROM {_LIVE_ORDERS} GROUP BY 1""")

CUSTOMER_LIFETIME_VALUE_SQL = _sql(f"""
SELECT o.customer_email, count(DISTINCT o.order_number) AS orders,
  CAST(sum(o.order_total) AS DECIMAL(38,9)) AS gross_spend,
  CAST(sum(o.refunded_amount) AS DECIMAL(38,9)) AS refunded,
  CAST(coalesce(sum(o.order_total), 0) - coalesce(sum(o.refunded_amount), 0) AS DECIMAL(38,9)) AS net_spend,
  min(o.created_at_ts) AS first_order_at, max(o.created_at_ts) AS last_order_at,
  o.customer_email IN (SELECT customer_email FROM dim_customers WHERE customer_email IS NOT NULL) AS in_customer_export
FROM {_LIVE_ORDERS} o WHERE o.customer_email IS NOT NULL AND o.customer_email <> ''
GROUP BY o.customer_email""")

COHORT_RETENTION_SQL = _sql(f"""
SELECT * FROM (WITH act AS (
  SELECT DISTINCT customer_email, CAST(date_trunc('month', CAST(timezone('UTC', created_at_ts) AS DATE)) AS DATE) AS month
  FROM {_LIVE_ORDERS} WHERE created_at_ts IS NOT NULL AND customer_email IS NOT NULL AND customer_email <> ''),
coh AS (SELECT customer_email, min(month) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort_month,
  CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS BIGINT) AS months_since,
  count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM act a JOIN coh c USING (customer_email) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2)""")

CATALOG_COVERAGE_GAP_SQL = _sql("""
SELECT d.product_key, d.source_type, d.sku, d.product_name,
  CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units_sold,
  CAST(coalesce(sum(l.gross_item_revenue), 0) AS DECIMAL(38,9)) AS gross_revenue,
  max(l.order_date) AS last_order_date
FROM dim_products_historical d LEFT JOIN live_order_lines l ON l.product_key = d.product_key
WHERE NOT d.in_catalog_export AND d.product_key IS NOT NULL
GROUP BY 1, 2, 3, 4""")


def _sell_through_sql() -> str:
    q = _q()
    key = f"CASE WHEN {q.usable_sku('sku')} THEN 'SKU|' || {q.norm('sku')} END"
    return _sql(f"""
SELECT p.sku, p.product_key, p.inventory_quantity,
  CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
  CASE WHEN p.inventory_quantity IS NOT NULL AND coalesce(u.units, 0) + p.inventory_quantity > 0
       THEN coalesce(u.units, 0) / (coalesce(u.units, 0) + p.inventory_quantity) END AS sell_through
FROM (SELECT sku, {key} AS product_key, inventory_quantity FROM dim_products) p
LEFT JOIN (SELECT product_key, sum(quantity) AS units FROM live_order_lines GROUP BY 1) u
  ON p.product_key = u.product_key""")


SELL_THROUGH_SQL = _sell_through_sql()

DISCOUNT_RATE_SQL = _sql(f"""
SELECT f.product_family_key,
  CAST(sum(l.gross_item_revenue) AS DECIMAL(38,9)) AS gross_revenue,
  CAST(sum(coalesce(l.lineitem_discount, 0)) AS DECIMAL(38,9)) AS discount,
  CASE WHEN sum(l.gross_item_revenue) <> 0
       THEN CAST(sum(coalesce(l.lineitem_discount, 0)) AS DOUBLE) / CAST(sum(l.gross_item_revenue) AS DOUBLE) END AS discount_rate
FROM {_LIVE_FACT} l LEFT JOIN product_family_map f ON l.product_key = f.product_key
GROUP BY 1""")

GROSS_MARGIN_SQL = _sql(f"""
SELECT product_family_key, net_revenue, costed_revenue, cost,
  CAST(costed_revenue - cost AS DECIMAL(38,9)) AS gross_margin,
  CASE WHEN costed_revenue <> 0 THEN CAST(costed_revenue - cost AS DOUBLE) / CAST(costed_revenue AS DOUBLE) END AS margin_rate
FROM (
  SELECT f.product_family_key, CAST(sum(l.net_item_revenue_before_refunds) AS DECIMAL(38,9)) AS net_revenue,
    CAST(sum(l.net_item_revenue_before_refunds) FILTER (l.quantity IS NOT NULL AND h.cost_per_item IS NOT NULL)
      AS DECIMAL(38,9)) AS costed_revenue,
    CAST(sum({_q().money_mul('l.quantity', 'h.cost_per_item')})
      FILTER (l.net_item_revenue_before_refunds IS NOT NULL) AS DECIMAL(38,9)) AS cost
  FROM {_LIVE_FACT} l LEFT JOIN product_family_map f ON l.product_key = f.product_key
  LEFT JOIN dim_products_historical h ON l.product_key = h.product_key
  GROUP BY 1)""")

_FULFILLED = f"""(SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_at_ts) AS DATE)) AS DATE) AS month,
  (epoch_us(fulfilled_at_ts) - epoch_us(paid_at_ts)) / 3600000000.0 AS hours
  FROM {_LIVE_ORDERS} WHERE created_at_ts IS NOT NULL AND paid_at_ts IS NOT NULL AND fulfilled_at_ts IS NOT NULL)"""

FULFILLMENT_LATENCY_SQL = _sql(f"""
SELECT month, count(*) AS orders, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM {_FULFILLED} GROUP BY 1""")


def _late_export_sql() -> str:
    from storeloom.plans.sqltext import with_views
    from storeloom.plans.staging import STAGED_ORDER_LINES_WITH_EXPORT_BODY

    return with_views([("lines", STAGED_ORDER_LINES_WITH_EXPORT_BODY)], """
SELECT order_number, created_at_ts, first_exported_at,
  CAST(floor((epoch_us(first_exported_at) - epoch_us(created_at_ts)) / 86400000000.0) AS BIGINT) AS lag_days
FROM (SELECT order_number, max(created_at_ts) AS created_at_ts, min(exported_at) AS first_exported_at
      FROM lines GROUP BY order_number)
WHERE created_at_ts IS NOT NULL
  AND floor((epoch_us(first_exported_at) - epoch_us(created_at_ts)) / 86400000000.0) > 7""")


LATE_EXPORT_SQL = _late_export_sql()

HEADER_CONFLICTS_SQL = _sql("\nUNION ALL\n".join(
    f"SELECT order_number, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values "
    f"FROM stg_order_items GROUP BY order_number HAVING count(DISTINCT {c}) >= 2"
    for c in ORDER_HEADER_COLUMNS
))

RECONCILIATION_SQL = _sql("""
SELECT count(*) AS customers,
  count(*) FILTER (WHERE lifetime_order_count_from_orders IS NULL) AS no_history,
  count(*) FILTER (WHERE total_orders IS NULL) AS unparsed_total_orders,
  count(*) FILTER (WHERE total_orders = lifetime_order_count_from_orders) AS matching,
  count(*) FILTER (WHERE total_orders <> lifetime_order_count_from_orders) AS differing
FROM dim_customers""")


def _sold_price_sql() -> str:
    q = _q()
    return _sql(f"""
SELECT p.sku, p.price AS catalog_price, count(*) AS lines,
  min(i.lineitem_price) AS min_sold_price, max(i.lineitem_price) AS max_sold_price,
  count(*) FILTER (WHERE i.lineitem_price < p.price) AS lines_below_catalog
FROM dim_products p JOIN fct_order_items i ON i.product_key = 'SKU|' || {q.norm('p.sku')}
WHERE i.lineitem_price IS NOT NULL
GROUP BY p.sku, p.price""")


SOLD_PRICE_SQL = _sold_price_sql()


def _hot_skus_sql() -> str:
    from storeloom.plans.sqltext import with_views
    from storeloom.plans.staging import STAGING_VIEWS

    q = _q()
    return with_views(STAGING_VIEWS[:1], f"""
SELECT sku, CAST(units AS BIGINT) AS units_estimate FROM (
  SELECT {q.norm('sku')} AS sku, sum(quantity) AS units FROM stg_order_items
  WHERE quantity IS NOT NULL AND {q.norm('sku')} <> '' GROUP BY 1)
WHERE units >= 0.01 * (SELECT sum(quantity) FROM stg_order_items
                       WHERE quantity IS NOT NULL AND {q.norm('sku')} <> '')""")


HOT_SKUS_SQL = _hot_skus_sql()

RAW_DUPLICATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies,
  (SELECT count(*) FROM (SELECT *, count(*) AS __n FROM {t} GROUP BY ALL HAVING count(*) > 1)) AS repeated_groups,
  (SELECT count(*) FROM (SELECT DISTINCT * {"EXCLUDE (exported_at)" if t == "order_export" else ""} FROM {t})) AS distinct_rows_ignoring_batch"""
    for t in ("order_export", "product_export", "customer_export")
)
