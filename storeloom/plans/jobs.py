"""Named warehouse queries: each takes a session and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Each builds the
models it needs from ``<tables_dir>/{order,product,customer}_export.parquet`` and
returns a DataFrame over the whole tables. Jobs named after a staging or mart table
store it first, replacing the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeloom.plans import (
    allocation, analysis, customers, history, loyalty, marts, matching, quality, recommendations, reports, restocking, staging,
)
from storeloom.plans.build import WarehouseBuild
from storeloom.plans.incremental import store_root_for
from storeloom.functions.text import is_blank, norm
from storeloom.session import checkpoint_root
from storeloom.sources.tables import Warehouse, publish_view
from pyspark.sql import functions as F


def _b(spark: SparkSession, tables_dir: str) -> WarehouseBuild:
    return WarehouseBuild(spark, tables_dir)


def _stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Rebuild one table, replace the stored one by it, and return it read back."""
    return stored_tables(spark).replace(name, getattr(_b(spark, tables_dir), name))


def stored_tables(spark: SparkSession) -> Warehouse:
    """The tables that the jobs named like them keep below the shared checkpoint folder."""
    return Warehouse(spark, f"{checkpoint_root(spark)}/tables")


# -- staging ---------------------------------------------------------------------

def stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order lines: one typed row per raw order line."""
    return _stored(spark, tables_dir, "stg_order_items")


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders: one row per order number with header maxima and line roll-ups."""
    return _stored(spark, tables_dir, "stg_orders")


def stg_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged product variants with a SKU."""
    return _stored(spark, tables_dir, "stg_products")


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers, one row per raw row."""
    return _stored(spark, tables_dir, "stg_customers")


def staging_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank raw values per typed column, and how many typing turns into NULL."""
    b = _b(spark, tables_dir)
    return staging.staging_cast_failures(b.raw_orders, b.raw_products, b.raw_customers)


def raw_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each landed export."""
    b = _b(spark, tables_dir)
    return reports.raw_duplicate_audit(b.raw_orders, b.raw_products, b.raw_customers)


# -- marts -----------------------------------------------------------------------

def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog: one row per SKU."""
    return _stored(spark, tables_dir, "dim_products")


def dim_products_historical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product spine of everything listed or sold: one row per product key."""
    return _stored(spark, tables_dir, "dim_products_historical")


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported customers with their order history."""
    return _stored(spark, tables_dir, "dim_customers")


def fct_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line fact: one row per staged line."""
    return _stored(spark, tables_dir, "fct_order_items")


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order fact: one row per order number."""
    return _stored(spark, tables_dir, "fct_orders")


def customer_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order time and distinct orders per normalized email."""
    from storeloom.plans.marts import customer_order_history as history

    return history(_b(spark, tables_dir).order_headers)


def latest_sale_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest sold line per product key."""
    from storeloom.plans.marts import latest_sale_per_product as latest

    return latest(_b(spark, tables_dir).stg_order_items)


# -- family analysis ------------------------------------------------------------------

def product_family_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family key and display name of every historical product key."""
    return _b(spark, tables_dir).product_family_map


def live_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of uncancelled orders dated by the order's UTC creation date."""
    b = _b(spark, tables_dir)
    return analysis.live_order_lines(b.fct_order_items, b.order_headers)


def product_performance_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per product family and name over uncancelled orders, published as a view over the stored marts."""
    tables, b = stored_tables(spark), _b(spark, tables_dir)
    b.stg_order_items = tables.replace("stg_order_items", b.stg_order_items)  # staged once for all three marts
    lines, orders, products = (
        tables.replace(name, getattr(b, name)) for name in ("fct_order_items", "fct_orders", "dim_products_historical")
    )
    report = analysis.product_performance_by_family(lines, orders, analysis.product_family_map(products))
    return publish_view(report, "product_performance_by_family")


def family_performance_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per product family key alone."""
    b = _b(spark, tables_dir)
    return analysis.family_performance_by_key(b.product_lines, b.order_headers, b.product_family_map)


def family_revenue_tie_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family report revenue against uncancelled line revenue."""
    b = _b(spark, tables_dir)
    return analysis.family_revenue_tie_out(b.product_lines, b.order_headers, b.product_performance_by_family)


def residual_size_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family report rows whose key still ends in a size token."""
    return analysis.residual_size_audit(_b(spark, tables_dir).product_performance_by_family)


def top_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best-selling family report rows."""
    return analysis.top_families(_b(spark, tables_dir).product_performance_by_family, 50)


# -- reports -----------------------------------------------------------------------

def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines, units and exact revenue per historical product key over uncancelled orders."""
    b = _b(spark, tables_dir)
    return reports.product_sales(b.product_lines, b.order_headers)


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average order total of uncancelled orders per currency."""
    return reports.average_order_value(_b(spark, tables_dir).order_headers)


def repeat_vs_one_time_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported customers split into no orders, one order and repeat buyers."""
    return reports.repeat_vs_one_time_customers(_b(spark, tables_dir).dim_customers)


def refund_patterns_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund count, amount and rate per UTC order month."""
    return reports.refund_patterns_monthly(_b(spark, tables_dir).order_headers)


def product_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of uncancelled gross revenue per catalog product category."""
    b = _b(spark, tables_dir)
    return reports.product_mix_by_category(b.live_order_lines, b.dim_products_historical)


def monthly_family_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and gross revenue per product family and UTC order month."""
    b = _b(spark, tables_dir)
    return reports.monthly_family_revenue(b.live_order_lines, b.product_family_map)


def family_variant_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each product key within its family, with its share of the family's units."""
    b = _b(spark, tables_dir)
    return reports.family_variant_drilldown(b.live_order_lines, b.product_family_map)


def daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders, lines, units, gross and net line revenue over uncancelled orders."""
    b = _b(spark, tables_dir)
    return reports.daily_sales_summary(b.product_lines, b.order_headers)


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncancelled orders, order totals and refunds per shipping country and province."""
    return reports.sales_by_region(_b(spark, tables_dir).order_headers)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncancelled orders and order totals per payment method, with the order share."""
    return reports.payment_method_mix(_b(spark, tables_dir).order_headers)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer email: uncancelled orders, spend, refunds, net spend and order span."""
    b = _b(spark, tables_dir)
    return reports.customer_lifetime_value(b.order_headers, b.dim_customers)


def cohort_retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first-order month and how many order again in each later month."""
    return reports.cohort_retention_monthly(_b(spark, tables_dir).order_headers)


def catalog_coverage_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold but missing from the current catalog, with their uncancelled sales."""
    b = _b(spark, tables_dir)
    return reports.catalog_coverage_gap(b.dim_products_historical, b.live_order_lines)


def sell_through_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold against stock on hand per current catalog SKU."""
    b = _b(spark, tables_dir)
    return reports.sell_through_by_variant(b.dim_products, b.live_order_lines)


def discount_rate_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line discounts as a share of gross revenue per product family."""
    b = _b(spark, tables_dir)
    return reports.discount_rate_by_family(b.product_lines, b.order_headers, b.product_family_map)


def gross_margin_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue less the known cost of goods per product family."""
    b = _b(spark, tables_dir)
    return reports.gross_margin_by_family(b.product_lines, b.order_headers, b.dim_products_historical)


def fulfillment_latency_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest payment-to-fulfilment hours per UTC order month."""
    return reports.fulfillment_latency_monthly(_b(spark, tables_dir).order_headers)


def late_export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders first exported more than seven days after they were created."""
    return reports.late_export_audit(_b(spark, tables_dir).stg_order_items_with_export)


def order_header_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose lines disagree on an order-level field."""
    return reports.order_header_conflicts(_b(spark, tables_dir).stg_order_items)


def customer_export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's own order count per customer against the count from orders."""
    return reports.customer_export_reconciliation(_b(spark, tables_dir).dim_customers)


def sold_price_vs_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices charged per catalog SKU against its current catalog price."""
    b = _b(spark, tables_dir)
    return reports.sold_price_vs_catalog(b.dim_products, b.product_lines)


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per UTC month."""
    return reports.approx_distinct_customers_monthly(_b(spark, tables_dir).order_headers)


def approx_fulfillment_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 payment-to-fulfilment hours per month."""
    return reports.approx_fulfillment_latency_quantiles(_b(spark, tables_dir).order_headers)


def approx_hot_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs carrying at least 1% of all sold units."""
    return reports.approx_hot_skus(_b(spark, tables_dir).stg_order_items)


# -- checks -----------------------------------------------------------------------

def customer_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension rows against distinct emails."""
    return quality.key_profile(_b(spark, tables_dir).dim_customers, "customer_email", distinct_name="distinct_emails")


def customer_duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails on more than one customer dimension row."""
    return quality.duplicate_keys(_b(spark, tables_dir).dim_customers, "customer_email")


def orders_unmatched_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders whose email finds no customer."""
    b = _b(spark, tables_dir)
    return quality.join_coverage(
        b.order_headers, norm("customer_email"), b.dim_customers, "customer_email",
        "total_orders", "unmatched_orders_with_email", F.col("customer_email").isNotNull(),
    )


def product_sku_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog rows against distinct SKUs."""
    return quality.key_profile(_b(spark, tables_dir).dim_products, "sku", distinct_name="distinct_skus")


def product_duplicate_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs on more than one current catalog row."""
    return quality.duplicate_keys(_b(spark, tables_dir).dim_products, "sku")


def product_null_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog rows still without a title."""
    return quality.count_where(_b(spark, tables_dir).dim_products, F.col("title").isNull(), "null_title_rows")


def historical_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product spine rows against distinct product keys."""
    return quality.key_profile(
        _b(spark, tables_dir).dim_products_historical, "product_key", distinct_name="distinct_product_keys"
    )


def historical_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys on more than one product spine row."""
    return quality.duplicate_keys(_b(spark, tables_dir).dim_products_historical, "product_key")


def historical_source_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product spine rows per source: catalog, sold-only by SKU, sold-only by name."""
    return quality.breakdown(_b(spark, tables_dir).dim_products_historical, "source_type")


def catalog_null_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog-sourced product spine rows without a product name."""
    dim = _b(spark, tables_dir).dim_products_historical
    return quality.count_where(
        dim, (F.col("source_type") == "catalog") & F.col("product_name").isNull(), "null_catalog_product_name_rows"
    )


def line_row_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines against line-fact rows."""
    b = _b(spark, tables_dir)
    return quality.row_parity(b.stg_order_items, b.product_lines)


def line_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line keys on more than one line-fact row."""
    return quality.duplicate_keys(_b(spark, tables_dir).fct_order_items, "order_item_key")


def line_product_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-fact rows whose product key finds no product spine row."""
    b = _b(spark, tables_dir)
    return quality.join_coverage(
        b.product_lines, F.col("product_key"), b.dim_products_historical, "product_key",
        "fact_rows", "unmatched_fact_rows",
    )


def line_unmatched_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-fact rows whose email finds no customer."""
    b = _b(spark, tables_dir)
    return quality.join_coverage(
        b.product_lines, F.col("customer_email"), b.dim_customers, "customer_email",
        "fact_rows", "unmatched_fact_rows_with_email", F.col("customer_email").isNotNull(),
    )


def order_row_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders against order-fact rows."""
    b = _b(spark, tables_dir)
    return quality.row_parity(b.stg_orders, b.fct_orders)


def order_duplicate_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers on more than one order-fact row."""
    return quality.duplicate_keys(_b(spark, tables_dir).fct_orders, "order_number")


def fct_orders_unmatched_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-fact rows whose email finds no customer."""
    b = _b(spark, tables_dir)
    return quality.join_coverage(
        b.order_headers, F.col("customer_email"), b.dim_customers, "customer_email",
        "fact_rows", "unmatched_fact_rows_with_email", F.col("customer_email").isNotNull(),
    )


def orders_blank_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without a usable email."""
    return quality.count_where(_b(spark, tables_dir).order_headers, is_blank("customer_email"), "null_email_orders")


def refund_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders and orders with a positive refunded amount."""
    return quality.refund_profile(_b(spark, tables_dir).order_headers)


def generic_sku_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a generic SKU or a sticker or greeting-card name."""
    return quality.generic_sku_audit(_b(spark, tables_dir).dim_products_historical)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 31 validation statements as the audit table stored by the refresh of these inputs.

    The refresh writes each mart once, so the checks scan stored tables
    instead of recomputing the chain per statement; an already committed
    refresh of unchanged inputs is reused.
    """
    from storeloom.plans.refresh import refresh_warehouse_for

    warehouse, run = refresh_warehouse_for(spark, tables_dir)
    return warehouse.read("validation_report", run)


# -- order history -----------------------------------------------------------------

def order_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of every order across the exports; new batches are merged into the stored history."""
    root = f"{store_root_for(spark, tables_dir)}/order_history"
    return history.update_history(spark, _b(spark, tables_dir).raw_orders, root, complete=True)


def revenue_revisions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue of each order month as known at the end of later months."""
    return history.revenue_revisions_by_month(history.order_states(_b(spark, tables_dir).stg_order_items_with_export))


def repaired_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order lines without copies that the order's subtotal rules out, stored and read back.

    The removed copies are stored as ``removed_order_lines``, and the orders whose lines
    do not add up as ``orders_off_subtotal``.
    """
    tables = stored_tables(spark)
    judged = tables.replace("judged_order_lines", history.judge_copies(_b(spark, tables_dir).raw_orders))
    tables.replace("removed_order_lines", history.removed_order_lines(judged))
    tables.replace("orders_off_subtotal", history.orders_off_subtotal(judged))
    return tables.replace("repaired_order_lines", history.repaired_order_lines(judged))


def order_amounts_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order lines with their share of the order's shipping, taxes and refund, stored and read back."""
    shares = allocation.order_amounts_by_line(repaired_order_lines(spark, tables_dir))
    return stored_tables(spark).replace("order_amounts_by_line", shares)


# -- products ----------------------------------------------------------------------

def restock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each listed product to reorder for the next 12 weeks of sales.

    The error of such a forecast for the last 12 weeks is stored as ``restock_quality``, next to
    that of expecting every product to repeat its sales.
    """
    b = _b(spark, tables_dir)
    tables = stored_tables(spark)
    sales = tables.replace("period_sales", restocking.period_sales(b.dim_products_historical, b.live_order_lines))
    tables.replace("restock_quality", restocking.restock_quality(sales))
    return restocking.restock_plan(sales)


def unlisted_product_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog family whose name is most like that of each product sold but not listed."""
    products = stored_tables(spark).replace("dim_products_historical", _b(spark, tables_dir).dim_products_historical)
    return matching.unlisted_product_matches(products, analysis.product_family_map(products))


# -- people ------------------------------------------------------------------------

def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person behind customer accounts and guest orders.

    The person of every account and email is stored as ``customer_people``.
    """
    b = _b(spark, tables_dir)
    tables = stored_tables(spark)
    orders = tables.replace("customer_order_history", marts.customer_order_history(b.order_headers))
    people = tables.replace("customer_people", customers.person_map(b.raw_customers, orders))
    return customers.customer_master(people, orders)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    values = stored_tables(spark).replace("customer_lifetime_value", customer_lifetime_value(spark, tables_dir))
    return loyalty.customer_segments(values)


def entry_family_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers and their later spend, by the product families of their first order."""
    b = _b(spark, tables_dir)
    return loyalty.entry_family_value(b.order_headers, b.product_lines, b.product_family_map)


def customer_family_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten product families that each customer is likeliest to buy next.

    How well such lists did on the last 90 days is stored as ``recommendation_quality``,
    next to the figure for recommending what sells most.
    """
    b = _b(spark, tables_dir)
    tables = stored_tables(spark)
    purchases = recommendations.family_purchases(b.live_order_lines, b.order_headers, b.product_family_map)
    purchases = tables.replace("family_purchases", purchases)
    tables.replace("recommendation_quality", recommendations.recommendation_quality(purchases))
    return recommendations.recommend_families(purchases)


# -- incremental -------------------------------------------------------------------

def incremental_order_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the order export's batches into the stored staged lines (rerun-safe), then
    rebuild the staged orders and both facts from the merged lines."""
    from storeloom.plans.incremental import OrderLineStore, apply_order_batches, rebuild_from_lines
    from storeloom.session import checkpoint_root

    checkpoint_root(spark)
    raw = _b(spark, tables_dir).raw_orders
    root = store_root_for(spark, tables_dir)
    lines = apply_order_batches(spark, raw, root, complete=True)
    rebuild_from_lines(OrderLineStore(spark, root))
    return lines


def sales_by_product_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncancelled units and revenue per connected product identity."""
    b = _b(spark, tables_dir)
    identities = analysis.product_identity_components(b.stg_order_items).checkpoint(eager=True)
    return analysis.sales_by_product_identity(b.live_order_lines, identities)


def product_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU and name keys sold together, linked into connected product identities."""
    return analysis.product_identity_components(_b(spark, tables_dir).stg_order_items)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all staging and mart tables plus the checks, returning the family report.

    Tables are stored under the shared checkpoint folder, one warehouse per
    input folder.
    """
    from storeloom.plans.refresh import refresh_warehouse_for, stored_report

    warehouse, run = refresh_warehouse_for(spark, tables_dir)
    return stored_report(warehouse, run)


# -- predictive --------------------------------------------------------------------

def repeat_purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each first-time customer orders again within 180 days (logistic regression)."""
    from storeloom.plans.forecasting import repeat_purchase_propensity as score
    from storeloom.session import checkpoint_root

    checkpoint_root(spark)
    b = _b(spark, tables_dir)
    scored, _ = score(b.fct_orders, b.dim_customers)
    return scored


def family_weekly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product family and UTC week (Monday start) over uncancelled orders."""
    from storeloom.plans.forecasting import weekly_family_units

    b = _b(spark, tables_dir)
    return weekly_family_units(b.live_order_lines, b.product_family_map)


def family_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per product family forecast for the next 12 weeks."""
    from storeloom.plans.forecasting import family_demand_forecast as forecast
    from storeloom.plans.forecasting import weekly_family_units
    from storeloom.session import ship_package

    ship_package(spark)
    b = _b(spark, tables_dir)
    return forecast(weekly_family_units(b.live_order_lines, b.product_family_map))
