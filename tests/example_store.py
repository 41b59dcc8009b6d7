"""A tiny invented store (19 raw rows) whose results were derived by hand.

It exercises title prefixes, sibling title fill, catalog deduplication,
generic SKUs, blank-SKU sales, cancelled orders, unparseable values and UTC
order dates. All names, emails and numbers are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeloom.sources.exports import CUSTOMER_EXPORT_COLUMNS, ORDER_EXPORT_COLUMNS, PRODUCT_EXPORT_COLUMNS

PRODUCTS = [
    dict(handle="cat-tee", title="Size S - Cat Tee", variant_sku="CAT-S", variant_price="20.00", status="active"),
    dict(handle="cat-tee", title=None, variant_sku="CAT-M", variant_price="20.00", status="active"),
    dict(handle="cat-tee", title=None, variant_sku="CAT-XS", variant_price="20.00", status="active"),
    dict(handle="cat-old", title="Old Cat Tee", variant_sku="CAT-M", variant_price="18.00", status="archived"),
    dict(handle="cat-tee", title=None, variant_sku=None, variant_price=None, status=None),
    dict(handle="moon-pin", title="Moon Pin", variant_sku="pin", variant_price="8.00", status="active"),
]

_HEADER_1001 = dict(id="1", email="Ann@Example.com", created_at="2024-03-01 22:30:00 -0800", refunded_amount="0.00")
_HEADER_1002 = dict(id="2", email="guest@example.com", created_at="2024-03-05 10:00:00 -0800", refunded_amount="25.00")
_HEADER_1003 = dict(
    id="3", email="ann@example.com", created_at="2024-03-07 09:00:00 -0800",
    cancelled_at="2024-03-07 10:00:00 -0800", refunded_amount="0.00",
)


def _line(name, sku, item, qty, price, discount=None, **header):
    return dict(
        name=name, lineitem_sku=sku, lineitem_name=item, lineitem_quantity=qty,
        lineitem_price=price, lineitem_discount=discount,
        exported_at="2024-04-01 00:00:00", **header,
    )


ORDERS = [
    _line("#1001", "CAT-S", "Cat Tee - S", "2", "20.00", **_HEADER_1001),
    _line("#1001", "cat-m", "Cat Tee - M", "1", "20.00", "5.00"),
    _line("#1001", "sticker", "Bat Sticker", "2", "5.00"),
    _line("#1002", None, "Ringer Tee - X-Large", "1", "25.00", **_HEADER_1002),
    _line("#1002", None, "Ringer Tee - Small", "1", "25.00"),
    _line("#1002", "sticker", "Owl Sticker", "1", "4.00"),
    _line("#1002", "DOG-L", "Dog Tee - L", "1", "15.00"),
    _line("#1003", "CAT-S", "Cat Tee - S", "1", "20.00", **_HEADER_1003),
    _line("#1003", "pin", "Moon Pin", "1", "8.00"),
    _line("#1004", None, None, "x", "3.00", id="4", created_at="not a date"),
]

CUSTOMERS = [
    dict(customer_id="11", email="ANN@example.com"),
    dict(customer_id="12", email="bo@example.com"),
    dict(customer_id="13", email=None),
]


def _frame(spark: SparkSession, rows: list[dict], columns) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)
    if "exported_at" in columns:
        df = df.withColumn("exported_at", df["exported_at"].cast("timestamp"))
    return df


def raw_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(order_export, product_export, customer_export) of the example store."""
    return (
        _frame(spark, ORDERS, ORDER_EXPORT_COLUMNS),
        _frame(spark, PRODUCTS, PRODUCT_EXPORT_COLUMNS),
        _frame(spark, CUSTOMERS, CUSTOMER_EXPORT_COLUMNS),
    )


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the example store as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in zip(("order_export", "product_export", "customer_export"), raw_tables(spark)):
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
