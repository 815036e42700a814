"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, substring_index, to_date, trunc


def in_year(column: str, year: int) -> Column:
    """Check whether a date falls in ``year``, using a range to allow Parquet predicate pushdown."""
    return col(column).between(date(year, 1, 1), date(year, 12, 31))


def month_start(column: Column | str) -> Column:
    """Truncate a date or a timestamp without time zone to the first day of its month."""
    return trunc(to_date(column), "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def hour_of(time_text: Column | str) -> Column:
    """Extract the hour from an ``HH:mm:ss`` string."""
    return substring_index(time_text, ":", 1).try_cast("int")
