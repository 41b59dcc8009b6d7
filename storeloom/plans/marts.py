"""Mart layer: the star schema.

* ``dim_products`` — the current catalog, one row per SKU;
* ``dim_products_historical`` — every product ever listed or sold, deleted and
  blank-SKU products included, one row per product key;
* ``dim_customers`` — exported customers with their order history;
* ``fct_order_items`` — one row per order line with a line key, product key
  and line revenue;
* ``fct_orders`` — one row per order.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.config import DEFAULT_VOCABULARY, Vocabulary
from storeloom.functions import (
    clean_title,
    is_blank,
    line_product_key,
    norm,
    size_rank,
    sku_is_usable,
    sku_stem,
    slug,
)
from storeloom.functions.money import money_mul, money_sub
from storeloom.operators.grain import fill_from_siblings, keep_best, nest_columns, number_within, unnest_columns
from storeloom.plans import sqltext as q
from storeloom.plans.staging import ORDER_COLUMNS, ORDER_LINE_COLUMNS, SPARSE_HEADER_COLUMNS, STAGING_VIEWS

# Current catalog columns, in table order.
PRODUCT_COLUMNS: tuple[str, ...] = (
    "sku", "handle", "title", "body_html", "vendor", "product_category", "type",
    "tags", "published", "option1_name", "option1_value", "option2_name",
    "option2_value", "option3_name", "option3_value", "price", "compare_at_price",
    "inventory_quantity", "weight_grams", "variant_inventory_tracker",
    "variant_inventory_policy", "variant_fulfillment_service",
    "variant_requires_shipping", "variant_taxable", "image_src", "image_position",
    "image_alt_text", "variant_barcode", "variant_image", "variant_weight_unit",
    "cost_per_item", "status",
)

# Historical product columns, in table order.
HISTORICAL_PRODUCT_COLUMNS: tuple[str, ...] = (
    "product_key", "normalized_sku", "normalized_product_name", "sku", "product_name",
    *[c for c in PRODUCT_COLUMNS if c not in ("sku", "title")],
    "in_catalog_export", "seen_in_orders", "source_type",
)

# Customer dimension columns copied from the staged customers.
CUSTOMER_COPIED_COLUMNS: tuple[str, ...] = (
    "shopify_customer_id", "first_name", "last_name", "accepts_email_marketing",
    "accepts_sms_marketing", "total_orders", "total_spent", "tax_exempt",
    "default_address_city", "default_address_province_code",
    "default_address_country_code", "default_address_zip",
)

# Order-level amounts that the line fact leaves to the order fact.
ORDER_AMOUNT_COLUMNS: tuple[str, ...] = (
    "order_subtotal", "order_shipping", "order_taxes", "order_total",
    "order_discount_amount", "refunded_amount",
)

# Line fact columns, in table order.
LINE_FACT_COLUMNS: tuple[str, ...] = (
    "order_item_key", "shopify_order_id", "order_number", "order_item_number",
    "product_key", "sku", "product_name", "customer_email", "created_at_ts",
    "paid_at_ts", "fulfilled_at_ts", "cancelled_at_ts", "financial_status",
    "fulfillment_status", "lineitem_fulfillment_status", "currency", "order_source",
    "risk_level", "quantity", "lineitem_price", "compare_at_price",
    "lineitem_discount", "gross_item_revenue", "net_item_revenue_before_refunds",
    "vendor", "billing_city", "billing_province", "billing_country",
    "shipping_city", "shipping_province", "shipping_country", "payment_method",
    "shipping_method", "tags",
)

# Columns that lines of an order sort by first, and what NULL counts as.
_LINE_DEFAULTS = {"sku": "", "product_name": "", "quantity": 0, "lineitem_price": 0}
_LINE_RUNS = [
    (of_order, list(run))
    for of_order, run in groupby(
        [x for x in ORDER_LINE_COLUMNS if x not in _LINE_DEFAULTS and x != "order_number"], lambda x: x in SPARSE_HEADER_COLUMNS
    )
]
# Neighbouring order fields, which travel and sort as one column, but for emails, which more lines have.
LINE_FIELDS = {f"__fields{i}": run for i, (of_order, run) in enumerate(_LINE_RUNS) if of_order}


def dim_products(products: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per SKU (exact text): the best variant row, with a cleaned, sibling-filled title.

    The kept row prefers an active status, a non-blank title, a price, a cost,
    an image position, the lowest image position and the lowest handle. An
    untitled size inherits the clean title of the smallest titled sibling of
    equal or smaller size within its SKU stem; an XS never inherits from an S.
    """
    c = F.col
    best = keep_best(
        products,
        "sku",
        order=[
            ~F.coalesce(F.lower(c("status")) == F.lit("active"), F.lit(False)),
            is_blank("title"),
            c("price").isNull(),
            c("cost_per_item").isNull(),
            c("image_position").isNull(),
            c("image_position"),
            c("handle"),
        ],
        columns=[c_ for c_ in PRODUCT_COLUMNS],
    )
    prepared = best.withColumns(
        {
            "__clean": clean_title("title", vocab),
            "__stem": sku_stem("sku", vocab.catalog_sku_sizes),
            "__rank": size_rank("sku", vocab),
        }
    )
    filled = fill_from_siblings(
        prepared, "__clean", group=c("__stem"), rank=c("__rank"), tie="sku", name="__title"
    )
    return filled.withColumn("title", c("__title")).select(*PRODUCT_COLUMNS)


def latest_sale_per_product(
    order_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Newest sold line per product key, describing products that exist only in sales.

    Lines need a non-blank SKU or name; cancelled orders count. The latest
    ``created_at_ts`` wins (unparsed times last), then the smallest SKU, name,
    vendor and tags. ``sold_lines`` counts the key's qualifying lines.
    """
    c = F.col
    sold = order_lines.where(~is_blank("sku") | ~is_blank("product_name")).select(
        line_product_key("sku", "product_name", vocab).alias("product_key"),
        "sku", "product_name", "vendor", "tags", "created_at_ts",
    )
    return keep_best(
        sold,
        "product_key",
        order=[c("created_at_ts").isNull(), -F.unix_micros(c("created_at_ts"))],
        columns=["product_key", "sku", "product_name", "vendor", "tags", "created_at_ts"],
        extra=[F.count(F.lit(1)).alias("sold_lines")],
    )


def dim_products_historical(
    catalog: DataFrame, order_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Product spine: the current catalog merged with everything ever sold, one row per key.

    A product's key is ``SKU|<sku>`` for a usable SKU, else ``NAME|<slug>``.
    Sold-only products are described by their latest sold line. Per key the
    catalog row wins, then a row with a name, then one with a vendor, then the
    smallest SKU; the provenance flags OR over all of the key's rows.
    """
    c = F.col
    usable = sku_is_usable("sku", vocab)
    catalog_rows = catalog.select(
        line_product_key("sku", "title", vocab).alias("product_key"),
        F.when(usable, norm("sku")).alias("normalized_sku"),
        F.when(~usable, slug("title")).alias("normalized_product_name"),
        c("sku"),
        c("title").alias("product_name"),
        *[c(x) for x in PRODUCT_COLUMNS if x not in ("sku", "title")],
        F.lit(True).alias("in_catalog_export"),
        F.lit(False).alias("seen_in_orders"),
        F.lit("catalog").alias("source_type"),
    )
    latest = latest_sale_per_product(order_lines, vocab)
    sold_usable = sku_is_usable("sku", vocab)
    sold_rows = latest.select(
        "product_key",
        F.when(sold_usable, norm("sku")).alias("normalized_sku"),
        F.when(~sold_usable, slug("product_name")).alias("normalized_product_name"),
        "sku", "product_name", "vendor", "tags",
        F.lit(False).alias("in_catalog_export"),
        F.lit(True).alias("seen_in_orders"),
        F.when(sold_usable, F.lit("order_only_sku")).otherwise(F.lit("order_only_name")).alias("source_type"),
    )
    combined = catalog_rows.unionByName(sold_rows, allowMissingColumns=True)
    picked = keep_best(
        combined,
        "product_key",
        order=[
            ~c("in_catalog_export"),
            is_blank("product_name"),
            is_blank("vendor"),
            c("sku"),
        ],
        columns=list(HISTORICAL_PRODUCT_COLUMNS),
        extra=[
            F.max("in_catalog_export").alias("__any_catalog"),
            F.max("seen_in_orders").alias("__any_orders"),
        ],
    )
    return picked.withColumns(
        {"in_catalog_export": c("__any_catalog"), "seen_in_orders": c("__any_orders")}
    ).select(*HISTORICAL_PRODUCT_COLUMNS)


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Per normalized email: first and last order time and distinct orders (cancelled count)."""
    return (
        orders.where(~is_blank("customer_email"))
        .groupBy(norm("customer_email").alias("customer_email"))
        .agg(
            F.min("created_at_ts").alias("first_order_at"),
            F.max("created_at_ts").alias("last_order_at"),
            F.count_distinct("order_number").alias("order_count"),
        )
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Exported customers with a usable email, enriched with their order history.

    Rows are not deduplicated; a customer without orders has NULL history
    (not 0), and emails seen only in orders get no row. The history is
    aggregated to one row per email before the join.
    """
    base = customers.where(~is_blank("customer_email")).select(
        norm("customer_email").alias("customer_email"), *CUSTOMER_COPIED_COLUMNS
    )
    history = customer_order_history(orders).withColumnRenamed(
        "order_count", "lifetime_order_count_from_orders"
    )
    return base.join(history, "customer_email", "left").select(
        "customer_email", *CUSTOMER_COPIED_COLUMNS,
        "first_order_at", "last_order_at", "lifetime_order_count_from_orders",
    )


def product_lines(order_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The line fact without line keys and numbers, which reports on products do not need."""
    gross = money_mul("quantity", "lineitem_price")
    return order_lines.select(
        *[x for x in LINE_FACT_COLUMNS[1:3]],
        line_product_key("sku", "product_name", vocab).alias("product_key"),
        *[x for x in LINE_FACT_COLUMNS[5:22]],
        gross.alias("gross_item_revenue"),
        money_sub(gross, F.coalesce(F.col("lineitem_discount"), F.lit(0))).alias(
            "net_item_revenue_before_refunds"
        ),
        *LINE_FACT_COLUMNS[24:],
        *[x for x in order_lines.columns if x == "order_item_number"],
    )


def line_order(packed_lines: DataFrame) -> list[Column]:
    """How the lines of an order sort, over lines packed by ``nest_columns(lines, LINE_FIELDS)``.

    By SKU, name, quantity and price (NULL as '' or 0), then by the remaining columns.
    """
    c = F.col
    known = [F.coalesce(c(x), F.lit(value).cast(packed_lines.schema[x].dataType)) for x, value in _LINE_DEFAULTS.items()]
    rest = [x for i, (of_order, run) in enumerate(_LINE_RUNS) for x in ([f"__fields{i}"] if of_order else run)]
    return [*known, *[c(x).asc_nulls_first() for x in (*rest, *_LINE_DEFAULTS)]]


def fct_order_items(order_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per staged line with line key, product key and line revenue.

    Lines are numbered within their order as :func:`line_order` sorts them, so repeated
    identical lines get distinct numbers.
    """
    packed = nest_columns(order_lines, LINE_FIELDS)
    numbered = number_within(packed, "order_number", line_order(packed), "order_item_number")
    return keyed_lines(unnest_columns(numbered, LINE_FIELDS), vocab)


def keyed_lines(numbered_lines: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The line fact of lines that have their ``order_item_number``.

    The key pads the number to three characters and cuts it there, so line 1000 repeats line 100's key.
    """
    number = F.lpad(F.col("order_item_number").cast("string"), vocab.line_number_width, "0")
    lines = product_lines(numbered_lines, vocab)
    return lines.withColumn("order_item_key", F.concat("order_number", F.lit("-"), number)).select(*LINE_FACT_COLUMNS)


def fct_orders(orders: DataFrame) -> DataFrame:
    """One row per order number, order number first; every order stays (cancelled too)."""
    cols = ["order_number", *[x for x in ORDER_COLUMNS if x != "order_number"]]
    return orders.withColumn("customer_email", norm("customer_email")).select(*cols)


# -- DuckDB reference SQL ------------------------------------------------------------

_STG_PRODUCT_COLUMNS = [c for c in PRODUCT_COLUMNS if c != "sku"]
_CATALOG_SIZES = DEFAULT_VOCABULARY.catalog_sku_sizes
_RANK_SQL = "CASE " + " ".join(
    f"WHEN suffix({q.norm('sku')}, '-{size}') THEN {i}" for i, size in enumerate(_CATALOG_SIZES, start=1)
) + " ELSE 99 END"
_TITLE_PREFIX_SQL = r"(?i)^size[\t\n\x0B\f\r ]+[a-z0-9]+[\t\n\x0B\f\r ]*-[\t\n\x0B\f\r ]*"

# Current catalog: best row per SKU, titles cleaned and filled from smaller siblings.
CURRENT_PRODUCTS_BODY = f"""
SELECT sku, {", ".join("coalesce(clean_title, inherited_title) AS title" if c == "title" else c for c in _STG_PRODUCT_COLUMNS)}
FROM (
  SELECT k.*, (
    SELECT t.clean_title FROM kept t
    WHERE t.stem = k.stem AND t.size_rank <= k.size_rank AND t.clean_title IS NOT NULL
    ORDER BY t.size_rank, t.sku LIMIT 1
  ) AS inherited_title
  FROM kept k
)"""
_KEPT_BODY = f"""
SELECT * EXCLUDE (rn),
  regexp_replace(nullif({q.utrim('title')}, ''), '{_TITLE_PREFIX_SQL}', '') AS clean_title,
  regexp_replace({q.norm('sku')}, '-({"|".join(_CATALOG_SIZES)})$', '') AS stem,
  {_RANK_SQL} AS size_rank
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sku ORDER BY
      CASE WHEN lower(status) = 'active' THEN 0 ELSE 1 END,
      CASE WHEN {q.blank('title')} THEN 1 ELSE 0 END,
      CASE WHEN price IS NULL THEN 1 ELSE 0 END,
      CASE WHEN cost_per_item IS NULL THEN 1 ELSE 0 END,
      CASE WHEN image_position IS NULL THEN 1 ELSE 0 END,
      image_position NULLS FIRST, handle NULLS FIRST,
      {", ".join(f"{c} NULLS FIRST" for c in _STG_PRODUCT_COLUMNS)}
  ) AS rn
  FROM stg_products
) WHERE rn = 1"""

_SOLD_USABLE = f"(sku IS NOT NULL AND {q.usable_sku('sku')})"
# Latest sold line per product key, with the key's number of sold lines.
LATEST_SALE_BODY = f"""
SELECT product_key, sku, product_name, vendor, tags, created_at_ts, sold_lines FROM (
  SELECT *, row_number() OVER (
      PARTITION BY product_key ORDER BY created_at_ts DESC NULLS LAST,
      sku NULLS FIRST, product_name NULLS FIRST, vendor NULLS FIRST, tags NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY product_key) AS sold_lines
  FROM (
    SELECT {q.product_key('sku', 'product_name')} AS product_key, sku, product_name, vendor, tags, created_at_ts
    FROM stg_order_items
    WHERE NOT {q.blank('sku')} OR NOT {q.blank('product_name')}
  )
) WHERE rn = 1"""

_HIST_TAIL = [c for c in HISTORICAL_PRODUCT_COLUMNS if c != "product_key"]
# Historical product spine: catalog merged with everything sold, one row per key.
HISTORICAL_PRODUCTS_BODY = f"""
SELECT {", ".join("any_catalog AS in_catalog_export" if c == "in_catalog_export" else "any_orders AS seen_in_orders" if c == "seen_in_orders" else c for c in HISTORICAL_PRODUCT_COLUMNS)}
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY product_key ORDER BY
      CASE WHEN in_catalog_export THEN 0 ELSE 1 END,
      CASE WHEN {q.blank('product_name')} THEN 1 ELSE 0 END,
      CASE WHEN {q.blank('vendor')} THEN 1 ELSE 0 END,
      {", ".join(f"{c} NULLS FIRST" for c in _HIST_TAIL)}) AS rn,
    bool_or(in_catalog_export) OVER (PARTITION BY product_key) AS any_catalog,
    bool_or(seen_in_orders) OVER (PARTITION BY product_key) AS any_orders
  FROM (
    SELECT {q.product_key('sku', 'title')} AS product_key,
      CASE WHEN {_SOLD_USABLE} THEN {q.norm('sku')} END AS normalized_sku,
      CASE WHEN NOT {_SOLD_USABLE} THEN {q.slug('title')} END AS normalized_product_name,
      sku, title AS product_name,
      {", ".join(c for c in PRODUCT_COLUMNS if c not in ("sku", "title"))},
      TRUE AS in_catalog_export, FALSE AS seen_in_orders, 'catalog' AS source_type
    FROM dim_products
    UNION ALL BY NAME
    SELECT product_key,
      CASE WHEN {_SOLD_USABLE} THEN {q.norm('sku')} END AS normalized_sku,
      CASE WHEN NOT {_SOLD_USABLE} THEN {q.slug('product_name')} END AS normalized_product_name,
      sku, product_name, vendor, tags,
      FALSE AS in_catalog_export, TRUE AS seen_in_orders,
      CASE WHEN {_SOLD_USABLE} THEN 'order_only_sku' ELSE 'order_only_name' END AS source_type
    FROM latest_sale_per_product
  )
) WHERE rn = 1"""

# Order history per normalized email, from staged orders.
ORDER_HISTORY_BODY = f"""
SELECT {q.norm('customer_email')} AS customer_email,
  min(created_at_ts) AS first_order_at, max(created_at_ts) AS last_order_at,
  count(DISTINCT order_number) AS order_count
FROM stg_orders WHERE NOT {q.blank('customer_email')}
GROUP BY 1"""

# Customer dimension.
CUSTOMERS_BODY = f"""
SELECT {q.norm('c.customer_email')} AS customer_email,
  {", ".join(f"c.{x}" for x in CUSTOMER_COPIED_COLUMNS)},
  h.first_order_at, h.last_order_at, h.order_count AS lifetime_order_count_from_orders
FROM stg_customers c
LEFT JOIN customer_order_history h ON {q.norm('c.customer_email')} = h.customer_email
WHERE NOT {q.blank('c.customer_email')}"""

_LINE_KEYS = ("sku", "product_name", "quantity", "lineitem_price")
_LINE_ORDER = ", ".join(
    ["coalesce(sku, '')", "coalesce(product_name, '')", "coalesce(quantity, 0)", "coalesce(lineitem_price, 0)"]
    + [f"{c} NULLS FIRST" for c in ORDER_LINE_COLUMNS if c not in _LINE_KEYS and c != "order_number"]
    + [f"{c} NULLS FIRST" for c in _LINE_KEYS]
)
_GROSS_SQL = q.money_mul("quantity", "lineitem_price")
_LINE_EXPR = {
    "order_item_key": "order_number || '-' || lpad(CAST(order_item_number AS VARCHAR), 3, '0')",
    "product_key": q.product_key("sku", "product_name"),
    "gross_item_revenue": _GROSS_SQL,
    "net_item_revenue_before_refunds": f"CAST({_GROSS_SQL} - coalesce(lineitem_discount, 0) AS DECIMAL(38,9))",
}
# Line fact.
LINE_FACT_BODY = (
    "SELECT " + ", ".join(f"{_LINE_EXPR[c]} AS {c}" if c in _LINE_EXPR else c for c in LINE_FACT_COLUMNS)
    + f"\nFROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY {_LINE_ORDER}) AS order_item_number"
    + " FROM stg_order_items)"
)
# Order fact.
ORDER_FACT_BODY = "SELECT order_number, " + ", ".join(
    f"{q.norm('customer_email')} AS customer_email" if c == "customer_email" else c
    for c in ORDER_COLUMNS if c != "order_number"
) + " FROM stg_orders"

MART_VIEWS = STAGING_VIEWS + [
    ("kept", _KEPT_BODY),
    ("dim_products", CURRENT_PRODUCTS_BODY),
    ("latest_sale_per_product", LATEST_SALE_BODY),
    ("dim_products_historical", HISTORICAL_PRODUCTS_BODY),
    ("customer_order_history", ORDER_HISTORY_BODY),
    ("dim_customers", CUSTOMERS_BODY),
    ("fct_order_items", LINE_FACT_BODY),
    ("fct_orders", ORDER_FACT_BODY),
]


def mart_sql(final: str) -> str:
    """A reference statement over the staging and mart CTEs."""
    return q.with_views(MART_VIEWS, final)


CURRENT_PRODUCTS_SQL = mart_sql("SELECT * FROM dim_products")
HISTORICAL_PRODUCTS_SQL = mart_sql("SELECT * FROM dim_products_historical")
CUSTOMERS_SQL = mart_sql("SELECT * FROM dim_customers")
LINE_FACT_SQL = mart_sql("SELECT * FROM fct_order_items")
ORDER_FACT_SQL = mart_sql("SELECT * FROM fct_orders")
ORDER_HISTORY_SQL = mart_sql("SELECT * FROM customer_order_history")
LATEST_SALE_SQL = mart_sql("SELECT * FROM latest_sale_per_product")
