"""Staging layer: typed, renamed copies of the raw exports.

Bad values become NULL instead of failing the load, and no raw row is lost:
order lines keep repeats, product variants drop only rows without a SKU,
customers keep blank emails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions import norm, to_decimal, to_instant, to_long, utrim
from storeloom.operators.grain import any_given, nest_columns, rollup_to_grain
from storeloom.plans import sqltext as q

# Staged order line columns, in table order.
ORDER_LINE_COLUMNS: tuple[str, ...] = (
    "shopify_order_id", "order_number", "sku", "product_name", "customer_email",
    "created_at_ts", "paid_at_ts", "fulfilled_at_ts", "cancelled_at_ts",
    "financial_status", "fulfillment_status", "lineitem_fulfillment_status",
    "currency", "order_source", "risk_level", "quantity", "lineitem_price",
    "compare_at_price", "lineitem_discount", "order_subtotal", "order_shipping",
    "order_taxes", "order_total", "order_discount_amount", "refunded_amount",
    "vendor", "billing_city", "billing_province", "billing_country",
    "shipping_city", "shipping_province", "shipping_country", "payment_method",
    "shipping_method", "tags",
)

# Order-level (header) columns that an order's lines repeat, rolled up by MAX.
ORDER_HEADER_COLUMNS: tuple[str, ...] = (
    "shopify_order_id", "customer_email", "created_at_ts", "paid_at_ts",
    "fulfilled_at_ts", "cancelled_at_ts", "financial_status", "fulfillment_status",
    "currency", "order_source", "risk_level", "order_subtotal", "order_shipping",
    "order_taxes", "order_total", "order_discount_amount", "refunded_amount",
    "billing_city", "billing_province", "billing_country", "shipping_city",
    "shipping_province", "shipping_country", "payment_method", "shipping_method",
    "tags",
)

# Header columns that exports mostly leave empty on all but one line of an order.
SPARSE_HEADER_COLUMNS: tuple[str, ...] = tuple(c for c in ORDER_HEADER_COLUMNS if c != "customer_email")

# Staged order columns, in table order.
ORDER_COLUMNS: tuple[str, ...] = (
    "shopify_order_id", "order_number", "customer_email", "created_at_ts",
    "paid_at_ts", "fulfilled_at_ts", "cancelled_at_ts", "financial_status",
    "fulfillment_status", "currency", "order_source", "risk_level",
    "order_subtotal", "order_shipping", "order_taxes", "order_total",
    "order_discount_amount", "refunded_amount", "total_items", "line_item_count",
    "distinct_sku_count", "billing_city", "billing_province", "billing_country",
    "shipping_city", "shipping_province", "shipping_country", "payment_method",
    "shipping_method", "tags",
)

# How each typed raw column of the three exports is typed: (table, raw column, kind).
TYPED_RAW_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("order_export", "id", "long"),
    ("order_export", "created_at", "instant"),
    ("order_export", "paid_at", "instant"),
    ("order_export", "fulfilled_at", "instant"),
    ("order_export", "cancelled_at", "instant"),
    ("order_export", "lineitem_quantity", "long"),
    ("order_export", "lineitem_price", "decimal"),
    ("order_export", "lineitem_compare_at_price", "decimal"),
    ("order_export", "lineitem_discount", "decimal"),
    ("order_export", "subtotal", "decimal"),
    ("order_export", "shipping", "decimal"),
    ("order_export", "taxes", "decimal"),
    ("order_export", "total", "decimal"),
    ("order_export", "discount_amount", "decimal"),
    ("order_export", "refunded_amount", "decimal"),
    ("product_export", "variant_price", "decimal"),
    ("product_export", "variant_compare_at_price", "decimal"),
    ("product_export", "variant_inventory_qty", "long"),
    ("product_export", "variant_grams", "long"),
    ("product_export", "image_position", "long"),
    ("product_export", "cost_per_item", "decimal"),
    ("customer_export", "customer_id", "long"),
    ("customer_export", "total_spent", "decimal"),
    ("customer_export", "total_orders", "long"),
)

TYPERS = {"long": to_long, "decimal": to_decimal, "instant": to_instant}


def stg_order_items(raw_orders: DataFrame, keep_exported_at: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """One staged row per raw order line; 2 integers, 9 amounts and 4 instants typed.

    SKU and product name stay exactly as exported (the product key normalizes
    them later); the email is trimmed and lower-cased. Columns named in ``also`` pass through.
    """
    c = F.col
    cols = [
        to_long("id").alias("shopify_order_id"),
        c("name").alias("order_number"),
        c("lineitem_sku").alias("sku"),
        c("lineitem_name").alias("product_name"),
        norm("email").alias("customer_email"),
        to_instant("created_at").alias("created_at_ts"),
        to_instant("paid_at").alias("paid_at_ts"),
        to_instant("fulfilled_at").alias("fulfilled_at_ts"),
        to_instant("cancelled_at").alias("cancelled_at_ts"),
        c("financial_status"),
        c("fulfillment_status"),
        c("lineitem_fulfillment_status"),
        c("currency"),
        c("source").alias("order_source"),
        c("risk_level"),
        to_long("lineitem_quantity").alias("quantity"),
        to_decimal("lineitem_price").alias("lineitem_price"),
        to_decimal("lineitem_compare_at_price").alias("compare_at_price"),
        to_decimal("lineitem_discount").alias("lineitem_discount"),
        to_decimal("subtotal").alias("order_subtotal"),
        to_decimal("shipping").alias("order_shipping"),
        to_decimal("taxes").alias("order_taxes"),
        to_decimal("total").alias("order_total"),
        to_decimal("discount_amount").alias("order_discount_amount"),
        to_decimal("refunded_amount").alias("refunded_amount"),
        c("vendor"),
        c("billing_city"),
        c("billing_province"),
        c("billing_country"),
        c("shipping_city"),
        c("shipping_province"),
        c("shipping_country"),
        c("payment_method"),
        c("shipping_method"),
        c("tags"),
    ]
    if keep_exported_at:
        cols.append(c("exported_at"))
    return raw_orders.select(*cols, *also)


def stg_orders(order_lines: DataFrame, with_sku_count: bool = True) -> DataFrame:
    """One row per order number: each header field's MAX plus line roll-ups.

    MAX is taken column by column, so an order may mix values from different
    lines (a later line saying 'refunded' wins over 'paid'). A NULL order
    number forms one row. Lines are counted per order and SKU, then per order. Only
    lines that give a header field take part in the maxima, which Spark finds by sorting whole rows.
    They are sorted after the shuffle, whose partitions are smaller than the files' splits.
    Consumers that never read ``distinct_sku_count`` can pass ``with_sku_count=False``:
    one aggregation then does it all and reads few columns (that column is NULL).
    """
    if not with_sku_count:
        rolled = rollup_to_grain(
            order_lines,
            key="order_number",
            carry=ORDER_HEADER_COLUMNS,
            measures=[F.sum("quantity").alias("total_items"), F.count(F.lit(1)).alias("line_item_count")],
        )
        return rolled.withColumn("distinct_sku_count", F.lit(None).cast("bigint")).select(*ORDER_COLUMNS)
    # A struct equals another one with a null in the same place, so lines without order number meet too.
    keyed = order_lines.withColumn("__order", F.struct("order_number"))
    headed = nest_columns(keyed.where(any_given(ORDER_HEADER_COLUMNS)), {"__fields": SPARSE_HEADER_COLUMNS})
    headers = headed.repartition("__order").groupBy("__order").agg(
        F.max("customer_email").alias("customer_email"), *[F.max(F.col("__fields")[c]).alias(c) for c in SPARSE_HEADER_COLUMNS]
    )
    skus = keyed.groupBy("__order", "sku").agg(F.sum("quantity").alias("__items"), F.count(F.lit(1)).alias("__lines"))
    counts = skus.groupBy("__order").agg(
        F.sum("__items").alias("total_items"),
        F.sum("__lines").alias("line_item_count"),
        F.count("sku").alias("distinct_sku_count"),
    )
    return counts.join(headers, "__order", "left").withColumn("order_number", F.col("__order.order_number")).select(*ORDER_COLUMNS)


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Typed product variants; rows whose trimmed SKU is blank are dropped, duplicates kept."""
    c = F.col
    sku = utrim("variant_sku")
    return raw_products.where(sku != F.lit("")).select(
        c("handle"), c("title"), c("body_html"), c("vendor"), c("product_category"),
        c("type"), c("tags"), c("published"), c("option1_name"), c("option1_value"),
        c("option2_name"), c("option2_value"), c("option3_name"), c("option3_value"),
        sku.alias("sku"),
        to_decimal("variant_price").alias("price"),
        to_decimal("variant_compare_at_price").alias("compare_at_price"),
        to_long("variant_inventory_qty").alias("inventory_quantity"),
        to_long("variant_grams").alias("weight_grams"),
        c("variant_inventory_tracker"), c("variant_inventory_policy"),
        c("variant_fulfillment_service"), c("variant_requires_shipping"),
        c("variant_taxable"), c("image_src"),
        to_long("image_position").alias("image_position"),
        c("image_alt_text"), c("variant_barcode"), c("variant_image"),
        c("variant_weight_unit"),
        to_decimal("cost_per_item").alias("cost_per_item"),
        c("status"),
    )


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Typed customers, one row per raw row; names, address, phone and note trimmed."""
    c = F.col
    return raw_customers.select(
        to_long("customer_id").alias("shopify_customer_id"),
        norm("email").alias("customer_email"),
        utrim("first_name").alias("first_name"),
        utrim("last_name").alias("last_name"),
        c("accepts_email_marketing"),
        c("accepts_sms_marketing"),
        utrim("default_address_company").alias("default_address_company"),
        utrim("default_address_address1").alias("default_address_address1"),
        utrim("default_address_address2").alias("default_address_address2"),
        utrim("default_address_city").alias("default_address_city"),
        utrim("default_address_province_code").alias("default_address_province_code"),
        utrim("default_address_country_code").alias("default_address_country_code"),
        utrim("default_address_zip").alias("default_address_zip"),
        utrim("default_address_phone").alias("default_address_phone"),
        utrim("phone").alias("phone"),
        to_decimal("total_spent").alias("total_spent"),
        to_long("total_orders").alias("total_orders"),
        utrim("note").alias("note"),
        c("tax_exempt"),
        c("tags"),
    )


def staging_cast_failures(
    raw_orders: DataFrame, raw_products: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Per typed raw column: non-blank values, and how many of them typing turns into NULL.

    Each table is scanned once; the per-column counts are unpivoted into rows.
    """
    tables = {"order_export": raw_orders, "product_export": raw_products, "customer_export": raw_customers}
    parts = []
    for table, df in tables.items():
        specs = [(col, kind) for t, col, kind in TYPED_RAW_COLUMNS if t == table]
        aggs = []
        for col, kind in specs:
            nonblank = F.col(col).isNotNull() & (utrim(col) != F.lit(""))
            aggs.append(F.count_if(nonblank).alias(f"n__{col}"))
            aggs.append(F.count_if(nonblank & TYPERS[kind](col).isNull()).alias(f"f__{col}"))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{col}', `n__{col}`, `f__{col}`" for col, _ in specs)
        parts.append(
            wide.selectExpr(f"stack({len(specs)}, {stack}) as (column_name, nonblank, failed)")
            .select(F.lit(table).alias("table_name"), "column_name", "nonblank", "failed")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- DuckDB reference SQL ------------------------------------------------------------

_LINE_SELECT = ",\n  ".join([
    f"{q.to_long('id')} AS shopify_order_id",
    "name AS order_number",
    "lineitem_sku AS sku",
    "lineitem_name AS product_name",
    f"{q.norm('email')} AS customer_email",
    f"{q.to_instant('created_at')} AS created_at_ts",
    f"{q.to_instant('paid_at')} AS paid_at_ts",
    f"{q.to_instant('fulfilled_at')} AS fulfilled_at_ts",
    f"{q.to_instant('cancelled_at')} AS cancelled_at_ts",
    "financial_status", "fulfillment_status", "lineitem_fulfillment_status", "currency",
    "source AS order_source", "risk_level",
    f"{q.to_long('lineitem_quantity')} AS quantity",
    f"{q.to_decimal('lineitem_price')} AS lineitem_price",
    f"{q.to_decimal('lineitem_compare_at_price')} AS compare_at_price",
    f"{q.to_decimal('lineitem_discount')} AS lineitem_discount",
    f"{q.to_decimal('subtotal')} AS order_subtotal",
    f"{q.to_decimal('shipping')} AS order_shipping",
    f"{q.to_decimal('taxes')} AS order_taxes",
    f"{q.to_decimal('total')} AS order_total",
    f"{q.to_decimal('discount_amount')} AS order_discount_amount",
    f"{q.to_decimal('refunded_amount')} AS refunded_amount",
    "vendor", "billing_city", "billing_province", "billing_country", "shipping_city",
    "shipping_province", "shipping_country", "payment_method", "shipping_method", "tags",
])

# Staged order lines, one per raw line.
STAGED_ORDER_LINES_BODY = f"SELECT\n  {_LINE_SELECT}\nFROM order_export"
# The same with the export batch time kept.
STAGED_ORDER_LINES_WITH_EXPORT_BODY = f"SELECT\n  {_LINE_SELECT},\n  exported_at\nFROM order_export"

_ORDER_AGG = {c: f"max({c}) AS {c}" for c in ORDER_HEADER_COLUMNS}
_ORDER_AGG.update(
    order_number="order_number",
    total_items="CAST(sum(quantity) AS BIGINT) AS total_items",
    line_item_count="count(*) AS line_item_count",
    distinct_sku_count="count(DISTINCT sku) AS distinct_sku_count",
)
# Staged orders, one per order number.
STAGED_ORDERS_BODY = (
    "SELECT\n  " + ",\n  ".join(_ORDER_AGG[c] for c in ORDER_COLUMNS)
    + "\nFROM stg_order_items\nGROUP BY order_number"
)

# Staged product variants with a SKU.
STAGED_PRODUCTS_BODY = "SELECT\n  " + ",\n  ".join([
    "handle", "title", "body_html", "vendor", "product_category", "type", "tags", "published",
    "option1_name", "option1_value", "option2_name", "option2_value", "option3_name", "option3_value",
    f"{q.utrim('variant_sku')} AS sku",
    f"{q.to_decimal('variant_price')} AS price",
    f"{q.to_decimal('variant_compare_at_price')} AS compare_at_price",
    f"{q.to_long('variant_inventory_qty')} AS inventory_quantity",
    f"{q.to_long('variant_grams')} AS weight_grams",
    "variant_inventory_tracker", "variant_inventory_policy", "variant_fulfillment_service",
    "variant_requires_shipping", "variant_taxable", "image_src",
    f"{q.to_long('image_position')} AS image_position",
    "image_alt_text", "variant_barcode", "variant_image", "variant_weight_unit",
    f"{q.to_decimal('cost_per_item')} AS cost_per_item",
    "status",
]) + f"\nFROM product_export\nWHERE {q.utrim('variant_sku')} <> ''"

_TRIMMED_CUSTOMER = (
    "first_name", "last_name", "default_address_company", "default_address_address1",
    "default_address_address2", "default_address_city", "default_address_province_code",
    "default_address_country_code", "default_address_zip", "default_address_phone", "phone", "note",
)
# Staged customers, one per raw row.
STAGED_CUSTOMERS_BODY = "SELECT\n  " + ",\n  ".join([
    f"{q.to_long('customer_id')} AS shopify_customer_id",
    f"{q.norm('email')} AS customer_email",
    *[
        f"{q.utrim(c)} AS {c}" if c in _TRIMMED_CUSTOMER else c
        for c in (
            "first_name", "last_name", "accepts_email_marketing", "accepts_sms_marketing",
            "default_address_company", "default_address_address1", "default_address_address2",
            "default_address_city", "default_address_province_code", "default_address_country_code",
            "default_address_zip", "default_address_phone", "phone",
        )
    ],
    f"{q.to_decimal('total_spent')} AS total_spent",
    f"{q.to_long('total_orders')} AS total_orders",
    f"{q.utrim('note')} AS note",
    "tax_exempt", "tags",
]) + "\nFROM customer_export"

STAGING_VIEWS = [
    ("stg_order_items", STAGED_ORDER_LINES_BODY),
    ("stg_orders", STAGED_ORDERS_BODY),
    ("stg_products", STAGED_PRODUCTS_BODY),
    ("stg_customers", STAGED_CUSTOMERS_BODY),
]

STAGED_ORDER_LINES_SQL = q.with_views(STAGING_VIEWS[:1], "SELECT * FROM stg_order_items")
STAGED_ORDERS_SQL = q.with_views(STAGING_VIEWS[:2], "SELECT * FROM stg_orders")
STAGED_PRODUCTS_SQL = q.with_views(STAGING_VIEWS[2:3], "SELECT * FROM stg_products")
STAGED_CUSTOMERS_SQL = q.with_views(STAGING_VIEWS[3:4], "SELECT * FROM stg_customers")

_typer_sql = {"long": q.to_long, "decimal": q.to_decimal, "instant": q.to_instant}
# Non-blank raw values per typed column and how many typing turns into NULL.
CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {q.utrim(c)} <> '') AS nonblank, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {q.utrim(c)} <> '' AND ({_typer_sql[k](c)}) IS NULL) AS failed "
    f"FROM {t}"
    for t, c, k in TYPED_RAW_COLUMNS
)
