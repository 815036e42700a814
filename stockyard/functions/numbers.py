"""Exact arithmetic on counts and monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, try_divide

Number = Decimal | int | float | str


def exact(number: Number) -> Column:
    """Return a decimal literal. A float literal would coerce comparisons to floating point."""
    return lit(Decimal(str(number)))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money(amount: Column, scale: int = 2) -> Column:
    """Cast an amount to the maximum-precision decimal type used for all report totals."""
    return amount.cast(f"decimal(38,{scale})")


def sum_money(amount: Column | str, scale: int = 2) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return to_money(coalesce_zero(F.sum(amount)), scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def truncated_mean(total: Column, count: Column) -> Column:
    """Return the mean truncated toward zero (7.5 to 7, -3.5 to -3), or null if the count is 0."""
    return call_function("div", total, nullif(count, lit(0)))
