"""Landing of the store's CSV exports as all-text raw tables.

An export is a folder of CSV files with a header row. Headers are the shop's
own ('Lineitem sku', 'Created at', 'Body (HTML)') and map to lower-case
underscore names. Values are kept exactly as exported: no trimming, case
folding or typing; an empty field, quoted or not, becomes NULL. Product bodies
and customer notes span lines, so files are parsed in multi-line mode (one task
per file): land many moderately sized files rather than one huge one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw order export columns (one row per order line), in export order.
ORDER_EXPORT_COLUMNS: tuple[str, ...] = (
    "name", "email", "financial_status", "paid_at", "fulfillment_status",
    "fulfilled_at", "currency", "subtotal", "shipping", "taxes", "total",
    "discount_amount", "created_at", "lineitem_quantity", "lineitem_name",
    "lineitem_price", "lineitem_compare_at_price", "lineitem_sku",
    "lineitem_fulfillment_status", "billing_city", "billing_province",
    "billing_country", "shipping_city", "shipping_province", "shipping_country",
    "payment_method", "shipping_method", "refunded_amount", "vendor", "id",
    "tags", "risk_level", "source", "lineitem_discount", "cancelled_at",
    "exported_at",
)

# Raw product export columns (about one row per variant), in export order.
PRODUCT_EXPORT_COLUMNS: tuple[str, ...] = (
    "handle", "title", "body_html", "vendor", "product_category", "type", "tags",
    "published", "option1_name", "option1_value", "option2_name", "option2_value",
    "option3_name", "option3_value", "variant_sku", "variant_grams",
    "variant_inventory_tracker", "variant_inventory_qty", "variant_inventory_policy",
    "variant_fulfillment_service", "variant_price", "variant_compare_at_price",
    "variant_requires_shipping", "variant_taxable", "variant_barcode", "image_src",
    "image_position", "image_alt_text", "variant_image", "variant_weight_unit",
    "cost_per_item", "status",
)

# Raw customer export columns (about one row per account), in export order.
CUSTOMER_EXPORT_COLUMNS: tuple[str, ...] = (
    "customer_id", "first_name", "last_name", "email", "accepts_email_marketing",
    "default_address_company", "default_address_address1", "default_address_address2",
    "default_address_city", "default_address_province_code",
    "default_address_country_code", "default_address_zip", "default_address_phone",
    "phone", "accepts_sms_marketing", "total_spent", "total_orders", "note",
    "tax_exempt", "tags",
)

_EXPORTS = {
    "order_export": ORDER_EXPORT_COLUMNS,
    "product_export": PRODUCT_EXPORT_COLUMNS,
    "customer_export": CUSTOMER_EXPORT_COLUMNS,
}

# Columns that are not text in the landed table.
_TYPED_COLUMNS = {"exported_at": T.TimestampType()}

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def export_columns(kind: str) -> tuple[str, ...]:
    """Raw column names of one export kind."""
    try:
        return _EXPORTS[kind]
    except KeyError:
        raise ValueError(f"unknown export {kind!r}; expected one of {sorted(_EXPORTS)}") from None


def header_to_column(header: str) -> str:
    """Map an export header to its raw column name ('Body (HTML)' -> 'body_html')."""
    return re.sub(r"[^a-z0-9]+", "_", header.strip().lower()).strip("_")


def raw_schema(kind: str) -> T.StructType:
    """Landed schema of an export: every column text except the typed ones."""
    return T.StructType(
        [T.StructField(c, _TYPED_COLUMNS.get(c, T.StringType()), True) for c in export_columns(kind)]
    )


def read_export(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read every CSV file of one export folder as an all-text raw table.

    The header of one file decides the column order; it is mapped to raw
    names and checked against the export's column set, then the files are read
    with an explicit all-text schema so nothing is inferred. A file whose header
    has other names or another order stops the read, so no value can land in the
    wrong column.
    """
    expected = export_columns(kind)
    discovered = spark.read.options(**CSV_OPTIONS).csv(path).columns
    mapped = [header_to_column(h) for h in discovered]
    missing = [c for c in expected if c not in mapped]
    unknown = [c for c in mapped if c not in expected]
    if missing or unknown or len(set(mapped)) != len(mapped):
        raise ValueError(
            f"{kind} headers do not match the export: missing={missing} unknown={unknown}"
        )
    text_schema = T.StructType([T.StructField(h, T.StringType(), True) for h in discovered])
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .schema(text_schema)
        .csv(path)
        .toDF(*mapped)
    )
    return normalize_landed(raw, kind)


def normalize_landed(raw: DataFrame, kind: str) -> DataFrame:
    """Export columns in export order; empty text becomes NULL and typed columns are cast."""
    out = []
    for c in export_columns(kind):
        value = F.nullif(F.col(c), F.lit(""))
        typed = _TYPED_COLUMNS.get(c)
        out.append((value.try_cast(typed) if typed is not None else value).alias(c))
    return raw.select(*out)


def column_to_header(column: str) -> str:
    """The export header of a raw column ('lineitem_sku' -> 'Lineitem sku')."""
    text = column.replace("_", " ")
    return text[:1].upper() + text[1:]


# Options for writing export-shaped CSV: RFC 4180 quoting, whitespace kept,
# NULL as an empty field, instants as ISO text with offset.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_export(df: DataFrame, path: str, kind: str, file_rows: int = 1_000_000) -> None:
    """Write a raw table as an export folder of CSV files with the shop's headers.

    Files hold up to ``file_rows`` rows, so their number grows with the table and
    landing, which cannot split a file with multi-line fields, stays parallel.
    """
    cols = export_columns(kind)
    out = df.select(*[F.col(c).alias(column_to_header(c)) for c in cols])
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


def land_export(spark: SparkSession, source_path: str, kind: str, warehouse_root: str) -> DataFrame:
    """Land one export folder as a raw table of the warehouse, replacing the previous one.

    Readers see the previous table until the new one is complete, also if landing stops
    half way. Returns the stored table read back.
    """
    from storeloom.sources.tables import Warehouse

    return Warehouse(spark, warehouse_root).replace(kind, read_export(spark, source_path, kind))
