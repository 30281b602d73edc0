"""Incremental merges and Structured Streaming loads of the sales lines."""

from tidewater.streaming.merge import SalesMergeTable, daily_revenue, daily_revenue_changes
from tidewater.streaming.sales_streams import (
    daily_revenue_table,
    daily_revenue_view,
    fact_sales_view,
    read_sales_stream,
    silver_sales_view,
    stream_daily_revenue,
    stream_into_table,
)

__all__ = [
    "SalesMergeTable", "daily_revenue", "daily_revenue_changes", "daily_revenue_table", "daily_revenue_view",
    "fact_sales_view", "read_sales_stream", "silver_sales_view", "stream_daily_revenue",
    "stream_into_table",
]
