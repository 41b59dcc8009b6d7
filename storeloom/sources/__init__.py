"""Sources and sinks: landed exports, stored tables and published views."""

from storeloom.sources.exports import (
    CUSTOMER_EXPORT_COLUMNS,
    ORDER_EXPORT_COLUMNS,
    PRODUCT_EXPORT_COLUMNS,
    export_columns,
    header_to_column,
    land_export,
    read_export,
)
from storeloom.sources.tables import Warehouse, publish_view, read_raw_table, save_table

__all__ = [
    "CUSTOMER_EXPORT_COLUMNS", "ORDER_EXPORT_COLUMNS", "PRODUCT_EXPORT_COLUMNS",
    "export_columns", "header_to_column", "land_export", "read_export",
    "Warehouse", "publish_view", "read_raw_table", "save_table",
]
