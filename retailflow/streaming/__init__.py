"""Structured Streaming forms of the orders sync."""

from retailflow.streaming.sales_totals import SalesTotals, start_sales_totals

__all__ = [
    "SalesTotals",
    "start_sales_totals",
]
