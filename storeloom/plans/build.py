"""One warehouse build over a folder of raw tables, with every model as a lazy DataFrame.

``WarehouseBuild`` wires the models in dependency order (raw exports →
staging → marts → family report) without running anything: each attribute is
a DataFrame whose plan Catalyst optimizes as a whole when an action runs, so a
report that needs three columns of the line fact scans only those.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storeloom.config import DEFAULT_VOCABULARY, Vocabulary
from storeloom.plans import analysis, marts, staging
from storeloom.sources.tables import read_raw_table


class WarehouseBuild:
    """Lazy models of one build; raw tables are ``<tables_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str, vocab: Vocabulary = DEFAULT_VOCABULARY):
        self.spark = spark
        self.tables_dir = tables_dir
        self.vocab = vocab

    # raw exports
    @cached_property
    def raw_orders(self) -> DataFrame:
        return read_raw_table(self.spark, self.tables_dir, "order_export")

    @cached_property
    def raw_products(self) -> DataFrame:
        return read_raw_table(self.spark, self.tables_dir, "product_export")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_raw_table(self.spark, self.tables_dir, "customer_export")

    # staging
    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw_orders)

    @cached_property
    def stg_order_items_with_export(self) -> DataFrame:
        return staging.stg_order_items(self.raw_orders, keep_exported_at=True)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.stg_order_items)

    @cached_property
    def order_headers(self) -> DataFrame:
        """The order fact without its distinct-SKU count, for consumers of header fields only."""
        return marts.fct_orders(staging.stg_orders(self.stg_order_items, with_sku_count=False))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw_products)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_customers)

    # marts
    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.vocab)

    @cached_property
    def dim_products_historical(self) -> DataFrame:
        return marts.dim_products_historical(self.dim_products, self.stg_order_items, self.vocab)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.order_headers)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.stg_order_items, self.vocab)

    @cached_property
    def product_lines(self) -> DataFrame:
        return marts.product_lines(self.stg_order_items, self.vocab)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders)

    # analysis
    @cached_property
    def product_family_map(self) -> DataFrame:
        return analysis.product_family_map(self.dim_products_historical, self.vocab)

    @cached_property
    def live_order_lines(self) -> DataFrame:
        """Uncancelled lines without line keys, for reports."""
        return analysis.live_order_lines(self.product_lines, self.order_headers)

    @cached_property
    def product_performance_by_family(self) -> DataFrame:
        return analysis.product_performance_by_family(
            self.product_lines, self.order_headers, self.product_family_map
        )
