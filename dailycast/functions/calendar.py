"""Calendar fields and display formats of census days (session time zone UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(day: str | Column) -> Column:
    """Monday 0 to Sunday 6 (``weekday``; ``dayofweek`` would start on Sunday at 1)."""
    return F.weekday(_col(day)).cast("int")


def is_weekend(day: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (day_of_week(day) >= 5).cast("int")


def month_start(day: str | Column) -> Column:
    """The first day of the day's month, as a date."""
    return F.trunc(F.to_date(_col(day)), "month")


def format_day(day: str | Column) -> Column:
    """'yyyy-MM-dd' text of a day."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def format_instant(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def first_of_month(day: dt.date, months_back: int = 0) -> dt.date:
    """The first day of the month ``months_back`` months before the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return dt.date(year, month + 1, 1)
