"""Structured Streaming jobs over order export files arriving in a folder."""

from storeloom.streaming.ingest import ingest_order_lines, order_export_stream, refused_files, staged_lines, start_line_ingest
from storeloom.streaming.daily_revenue import daily_revenue_totals, run_daily_revenue, start_daily_revenue

__all__ = [
    "ingest_order_lines", "order_export_stream", "refused_files", "staged_lines", "start_line_ingest",
    "daily_revenue_totals", "run_daily_revenue", "start_daily_revenue",
]
