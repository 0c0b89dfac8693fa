"""Column expressions: parsing dirty text, calendar fields, labels and rounding.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from dailycast.functions.calendar import day_of_week, format_day, format_instant, is_weekend, month_start
from dailycast.functions.labels import sanitize_label
from dailycast.functions.parsing import (
    census_day,
    clean_decimal,
    count_status,
    feed_day,
    is_missing_text,
    shelter_id_text,
    whole_number,
)

__all__ = [
    "census_day",
    "clean_decimal",
    "count_status",
    "day_of_week",
    "feed_day",
    "format_day",
    "format_instant",
    "is_missing_text",
    "is_weekend",
    "month_start",
    "sanitize_label",
    "shelter_id_text",
    "whole_number",
]
