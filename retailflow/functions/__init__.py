"""Column expressions: money, text cleaning, JSON fields, dates and platform."""

from retailflow.functions.dates import local_date, month_start, next_day, utc_wall_time
from retailflow.functions.json import json_field_text
from retailflow.functions.money import checked_decimal, line_amount, minor_to_major, order_total
from retailflow.functions.platform import classify_platform
from retailflow.functions.text import clean_text, normalize_column_name, strip_whitespace

__all__ = [
    "checked_decimal",
    "classify_platform",
    "clean_text",
    "json_field_text",
    "line_amount",
    "local_date",
    "minor_to_major",
    "month_start",
    "next_day",
    "normalize_column_name",
    "order_total",
    "strip_whitespace",
    "utc_wall_time",
]
