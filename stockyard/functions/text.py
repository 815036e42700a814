"""The company's string collation: case-insensitive, accent-sensitive, trailing spaces ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, rtrim


def match_key_sql(expression: str) -> str:
    return f"lower(rtrim({expression}))"


def match_key(text: Column | str) -> Column:
    """Return the normalised key used to compare, group and sort a string."""
    return lower(rtrim(text))


def matches(text: Column | str, *values: str) -> Column:
    """Check whether a string is in ``values`` after normalisation. Null input returns null."""
    return match_key(text).isin([value.rstrip(" ").lower() for value in values])
