"""Data-quality checks: grain, parity, join coverage, profiles and audits.

Each check returns a small DataFrame of metrics or offending rows. Checks that
join a fact to a dimension first reduce the fact to one row per join key with a
count, so a hot key (a best-selling product, a wholesale customer) travels as
one row instead of millions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.config import DEFAULT_VOCABULARY, Vocabulary
from storeloom.functions.text import is_blank, norm
from storeloom.plans.analysis import side_by_side
from storeloom.session import checkpoint_root


def key_profile(df: DataFrame, key: str, rows_name: str = "row_count", distinct_name: str | None = None) -> DataFrame:
    """Rows against distinct non-NULL keys; equal when the key is the grain."""
    return df.agg(
        F.count(F.lit(1)).alias(rows_name),
        F.count_distinct(key).alias(distinct_name or f"distinct_{key}s"),
    )


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Number of rows, as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values on two or more rows (a NULL key forms its own group); should be empty."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def row_parity(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows against fact rows; equal when no row was lost or multiplied."""
    return side_by_side(row_count(staged, "staging_rows"), row_count(fact, "fact_rows"))


def join_coverage(
    fact: DataFrame,
    fact_key: Column,
    dim: DataFrame,
    dim_key: str,
    rows_name: str,
    unmatched_name: str,
    only_present: Column | None = None,
) -> DataFrame:
    """Left-join coverage of a fact on a dimension, as joined rows and unmatched rows.

    A fact row matching k dimension rows counts k times, as in the SQL join. A
    NULL key never matches. With ``only_present`` only fact rows for which it
    holds count as unmatched (for example rows that have an email at all).
    """
    present = only_present if only_present is not None else F.lit(True)
    fact_keys = fact.groupBy(fact_key.alias("__k"), present.alias("__present")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    dim_keys = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__m")
    )
    joined = fact_keys.join(dim_keys, "__k", "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("__n") * F.coalesce(F.col("__m"), F.lit(1))), F.lit(0)).cast("bigint").alias(rows_name),
        F.coalesce(
            F.sum(F.when(F.col("__m").isNull() & F.coalesce(F.col("__present"), F.lit(False)), F.col("__n"))),
            F.lit(0),
        ).cast("bigint").alias(unmatched_name),
    )


def breakdown(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of a column."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def count_where(df: DataFrame, condition: Column, name: str) -> DataFrame:
    """Rows satisfying a condition, as a one-row frame."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias(name))


def refund_profile(fct_orders: DataFrame) -> DataFrame:
    """All orders and orders with a positive refunded amount."""
    return fct_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.coalesce(F.col("refunded_amount") > 0, F.lit(False))).alias("refunded_orders"),
    )


def generic_sku_audit(dim_hist: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Products with a generic SKU or a sticker / greeting-card name, to check they stay apart."""
    sku = norm(F.coalesce(F.col("sku"), F.lit("")))
    name = norm(F.coalesce(F.col("product_name"), F.lit("")))
    hit = sku.isin(*vocab.generic_skus) | name.contains("sticker") | name.contains("greeting card")
    return (
        dim_hist.where(hit)
        .select("product_key", "sku", "product_name", "source_type")
        .orderBy(F.col("product_key").asc_nulls_first(), F.col("product_name").asc_nulls_first())
    )


# -- the full validation suite -------------------------------------------------

VALIDATION_REPORT_COLUMNS: tuple[str, ...] = (
    "statement", "check_name", "subject", "kind", "detail",
)


def _as_report_rows(statement: int, check_name: str, subject: str, kind: str, df: DataFrame) -> DataFrame:
    detail = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(
        F.lit(statement).alias("statement"),
        F.lit(check_name).alias("check_name"),
        F.lit(subject).alias("subject"),
        F.lit(kind).alias("kind"),
        detail.alias("detail"),
    )


def _with_lengths(listings: list[tuple[int, str, str, DataFrame]]) -> DataFrame:
    """The rows of each listing, and one row with its length, so that an empty listing leaves a trace too."""
    rows = [_as_report_rows(number, name, subject, "offender", found) for number, name, subject, found in listings]
    found = reduce(DataFrame.unionByName, rows)
    checkpoint_root(found.sparkSession)
    found = found.checkpoint()
    names = found.sparkSession.createDataFrame(
        [listing[:3] for listing in listings], "statement int, check_name string, subject string"
    )
    lengths = names.join(found.groupBy("statement").agg(F.count(F.lit(1)).alias("rows")), "statement", "left")
    length = F.to_json(F.struct(F.coalesce("rows", F.lit(0)).alias("listed_rows")))
    return found.unionByName(
        lengths.select("statement", "check_name", "subject", F.lit("metric").alias("kind"), length.alias("detail"))
    )


def validation_report(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    dim_products: DataFrame,
    dim_hist: DataFrame,
    dim_customers: DataFrame,
    fct_items: DataFrame,
    fct_orders: DataFrame,
    family_report: DataFrame,
    fact_total_revenue: DataFrame,
    vocab: Vocabulary = DEFAULT_VOCABULARY,
    top_n: int = 50,
) -> DataFrame:
    """All 31 validation statements as one audit table.

    One row per metric row or offending row: ``statement`` numbers the check,
    ``kind`` is 'metric' or 'offender' (listings also add a 'metric' row with
    their length), and ``detail`` holds the row as JSON.
    """
    from storeloom.plans.analysis import residual_size_audit, top_families

    has_email = F.col("customer_email").isNotNull()
    frames: list[DataFrame] = []
    listings: list[tuple[int, str, str, DataFrame]] = []
    add = frames.append
    # customer dimension
    add(_as_report_rows(1, "customer_key_profile", "dim_customers", "metric",
                        key_profile(dim_customers, "customer_email", distinct_name="distinct_emails")))
    listings.append((2, "customer_duplicate_emails", "dim_customers", duplicate_keys(dim_customers, "customer_email")))
    add(_as_report_rows(3, "orders_unmatched_customers", "stg_orders", "metric",
                        join_coverage(stg_orders, norm("customer_email"), dim_customers, "customer_email",
                                      "total_orders", "unmatched_orders_with_email", has_email)))
    # current catalog
    add(_as_report_rows(4, "product_row_count", "dim_products", "metric", row_count(dim_products)))
    add(_as_report_rows(5, "product_distinct_skus", "dim_products", "metric",
                        dim_products.agg(F.count_distinct("sku").alias("distinct_skus"))))
    listings.append((6, "product_duplicate_skus", "dim_products", duplicate_keys(dim_products, "sku")))
    add(_as_report_rows(7, "product_null_titles", "dim_products", "metric",
                        count_where(dim_products, F.col("title").isNull(), "null_title_rows")))
    # historical products
    add(_as_report_rows(8, "historical_key_profile", "dim_products_historical", "metric",
                        key_profile(dim_hist, "product_key", distinct_name="distinct_product_keys")))
    listings.append((9, "historical_duplicate_keys", "dim_products_historical", duplicate_keys(dim_hist, "product_key")))
    add(_as_report_rows(10, "historical_source_breakdown", "dim_products_historical", "metric",
                        breakdown(dim_hist, "source_type")))
    add(_as_report_rows(11, "catalog_null_names", "dim_products_historical", "metric",
                        count_where(dim_hist, (F.col("source_type") == "catalog") & F.col("product_name").isNull(),
                                    "null_catalog_product_name_rows")))
    # line fact
    add(_as_report_rows(12, "line_row_parity", "fct_order_items", "metric", row_parity(stg_order_items, fct_items)))
    listings.append((13, "line_duplicate_keys", "fct_order_items", duplicate_keys(fct_items, "order_item_key")))
    add(_as_report_rows(14, "line_product_coverage", "fct_order_items", "metric",
                        join_coverage(fct_items, F.col("product_key"), dim_hist, "product_key",
                                      "fact_rows", "unmatched_fact_rows")))
    add(_as_report_rows(15, "line_unmatched_customers", "fct_order_items", "metric",
                        join_coverage(fct_items, F.col("customer_email"), dim_customers, "customer_email",
                                      "fact_rows", "unmatched_fact_rows_with_email", has_email)))
    # order fact
    add(_as_report_rows(16, "order_row_parity", "fct_orders", "metric", row_parity(stg_orders, fct_orders)))
    listings.append((17, "order_duplicate_numbers", "fct_orders", duplicate_keys(fct_orders, "order_number")))
    add(_as_report_rows(18, "fct_orders_unmatched_customers", "fct_orders", "metric",
                        join_coverage(fct_orders, F.col("customer_email"), dim_customers, "customer_email",
                                      "fact_rows", "unmatched_fact_rows_with_email", has_email)))
    add(_as_report_rows(19, "orders_blank_email", "fct_orders", "metric",
                        count_where(fct_orders, is_blank("customer_email"), "null_email_orders")))
    add(_as_report_rows(20, "refund_profile", "fct_orders", "metric", refund_profile(fct_orders)))
    # family analysis
    add(_as_report_rows(21, "historical_key_profile", "dim_products_historical", "metric",
                        key_profile(dim_hist, "product_key", distinct_name="distinct_product_keys")))
    listings.append((22, "historical_duplicate_keys", "dim_products_historical", duplicate_keys(dim_hist, "product_key")))
    add(_as_report_rows(23, "line_row_parity", "fct_order_items", "metric", row_parity(stg_order_items, fct_items)))
    add(_as_report_rows(24, "line_key_profile", "fct_order_items", "metric",
                        key_profile(fct_items, "order_item_key", distinct_name="distinct_order_item_keys")))
    listings.append((25, "line_duplicate_keys", "fct_order_items", duplicate_keys(fct_items, "order_item_key")))
    add(_as_report_rows(26, "line_product_coverage", "fct_order_items", "metric",
                        join_coverage(fct_items, F.col("product_key"), dim_hist, "product_key",
                                      "fact_rows", "unmatched_fact_rows").select("unmatched_fact_rows")))
    add(_as_report_rows(27, "historical_source_breakdown", "dim_products_historical", "metric",
                        breakdown(dim_hist, "source_type")))
    listings.append((28, "generic_sku_audit", "dim_products_historical", generic_sku_audit(dim_hist, vocab)))
    add(_as_report_rows(29, "family_revenue_tie_out", "product_performance_by_family", "metric",
                        fact_total_revenue))
    listings.append((30, "residual_size_audit", "product_performance_by_family",
                       residual_size_audit(family_report, vocab.audit_name_sizes)))
    add(_as_report_rows(31, "top_families", "product_performance_by_family", "offender",
                        top_families(family_report, top_n)))
    return reduce(DataFrame.unionByName, [*frames, _with_lengths(listings)])


# -- DuckDB reference SQL ------------------------------------------------------------

def _sql(final: str) -> str:
    from storeloom.plans.analysis import family_sql

    return family_sql(final)


def _blank(e: str) -> str:
    from storeloom.plans.sqltext import blank

    return blank(e)


def _norm(e: str) -> str:
    from storeloom.plans.sqltext import norm

    return norm(e)


CUSTOMER_KEY_PROFILE_SQL = _sql(
    "SELECT count(*) AS row_count, count(DISTINCT customer_email) AS distinct_emails FROM dim_customers")
CUSTOMER_DUPLICATE_EMAILS_SQL = _sql(
    "SELECT customer_email, count(*) AS row_count FROM dim_customers GROUP BY 1 HAVING count(*) > 1")
ORDERS_UNMATCHED_CUSTOMERS_SQL = _sql(f"""
SELECT count(*) AS total_orders,
  count(*) FILTER (WHERE o.customer_email IS NOT NULL AND c.customer_email IS NULL) AS unmatched_orders_with_email
FROM stg_orders o LEFT JOIN dim_customers c ON {_norm('o.customer_email')} = c.customer_email""")
PRODUCT_SKU_PROFILE_SQL = _sql("SELECT count(*) AS row_count, count(DISTINCT sku) AS distinct_skus FROM dim_products")
PRODUCT_DUPLICATE_SKUS_SQL = _sql("SELECT sku, count(*) AS row_count FROM dim_products GROUP BY 1 HAVING count(*) > 1")
PRODUCT_NULL_TITLES_SQL = _sql("SELECT count(*) AS null_title_rows FROM dim_products WHERE title IS NULL")
HISTORICAL_KEY_PROFILE_SQL = _sql(
    "SELECT count(*) AS row_count, count(DISTINCT product_key) AS distinct_product_keys FROM dim_products_historical")
HISTORICAL_DUPLICATE_KEYS_SQL = _sql(
    "SELECT product_key, count(*) AS row_count FROM dim_products_historical GROUP BY 1 HAVING count(*) > 1")
HISTORICAL_SOURCE_BREAKDOWN_SQL = _sql(
    "SELECT source_type, count(*) AS row_count FROM dim_products_historical GROUP BY 1")
CATALOG_NULL_NAMES_SQL = _sql("""
SELECT count(*) AS null_catalog_product_name_rows FROM dim_products_historical
WHERE source_type = 'catalog' AND product_name IS NULL""")
LINE_ROW_PARITY_SQL = _sql(
    "SELECT (SELECT count(*) FROM stg_order_items) AS staging_rows, (SELECT count(*) FROM fct_order_items) AS fact_rows")
LINE_DUPLICATE_KEYS_SQL = _sql(
    "SELECT order_item_key, count(*) AS row_count FROM fct_order_items GROUP BY 1 HAVING count(*) > 1")
LINE_PRODUCT_COVERAGE_SQL = _sql("""
SELECT count(*) AS fact_rows, count(*) FILTER (WHERE p.product_key IS NULL) AS unmatched_fact_rows
FROM fct_order_items f LEFT JOIN dim_products_historical p ON f.product_key = p.product_key""")
LINE_UNMATCHED_CUSTOMERS_SQL = _sql("""
SELECT count(*) AS fact_rows,
  count(*) FILTER (WHERE f.customer_email IS NOT NULL AND c.customer_email IS NULL) AS unmatched_fact_rows_with_email
FROM fct_order_items f LEFT JOIN dim_customers c ON f.customer_email = c.customer_email""")
ORDER_ROW_PARITY_SQL = _sql(
    "SELECT (SELECT count(*) FROM stg_orders) AS staging_rows, (SELECT count(*) FROM fct_orders) AS fact_rows")
ORDER_DUPLICATE_NUMBERS_SQL = _sql(
    "SELECT order_number, count(*) AS row_count FROM fct_orders GROUP BY 1 HAVING count(*) > 1")
FCT_ORDERS_UNMATCHED_CUSTOMERS_SQL = _sql("""
SELECT count(*) AS fact_rows,
  count(*) FILTER (WHERE f.customer_email IS NOT NULL AND c.customer_email IS NULL) AS unmatched_fact_rows_with_email
FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_email = c.customer_email""")
ORDERS_BLANK_EMAIL_SQL = _sql(
    f"SELECT count(*) AS null_email_orders FROM fct_orders WHERE {_blank('customer_email')}")
REFUND_PROFILE_SQL = _sql(
    "SELECT count(*) AS total_orders, count(*) FILTER (WHERE refunded_amount > 0) AS refunded_orders FROM fct_orders")


def _generic_audit_sql() -> str:
    from storeloom.plans.sqltext import GENERIC

    sku = _norm("coalesce(sku, '')")
    name = _norm("coalesce(product_name, '')")
    return _sql(f"""
SELECT product_key, sku, product_name, source_type FROM dim_products_historical
WHERE {sku} IN ({GENERIC}) OR {name} LIKE '%sticker%' OR {name} LIKE '%greeting card%'
ORDER BY product_key NULLS FIRST, product_name NULLS FIRST""")


GENERIC_SKU_AUDIT_SQL = _generic_audit_sql()
