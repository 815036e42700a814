"""Strict casting of string literals from INSERT statements to their declared types.

Spark's casts are too lenient for validation: they accept padding, exponents and partial dates. A
literal is cast only if it fully matches its type's format. These helpers build SQL strings because
a row of any of the fifteen tables needs hundreds of expressions, which Spark can parse in one call.
"""

from __future__ import annotations

from stockyard.schema import ColumnType

_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"

# Regex that a literal must match, keyed by ColumnType.kind.
_LITERAL_PATTERNS = {
    "integer": "-?[0-9]+",
    "decimal": "-?[0-9]+([.][0-9]+)?",
    "date": _DAY,
    "time": _TIME,
    "timestamp": f"{_DAY} {_TIME}",
}


def exceeds_length_sql(expression: str, max_length: int) -> str:
    """Build a SQL predicate for strings longer than ``max_length``, ignoring trailing spaces."""
    return f"length(rtrim({expression})) > {max_length}"


def try_cast_sql(literal: str, col_type: ColumnType) -> str:
    """Build SQL that casts a string expression to ``col_type``, yielding null instead of failing.

    Decimals are rounded half away from zero, and missing seconds in a time default to zero.
    Strings are trimmed only of trailing spaces beyond the declared length.
    """
    if col_type.kind == "text":
        is_valid = f"NOT {exceeds_length_sql('x', col_type.length)}"
        converted = f"left(x, {col_type.length})"
    else:
        is_valid = rf"x RLIKE r'\A{_LITERAL_PATTERNS[col_type.kind]}\z'"
        converted = (
            "rpad(x, 8, ':00')"
            if col_type.kind == "time"
            else f"try_cast(x AS {col_type.sql})"
        )
    # The lambda evaluates the literal once. It also stops Spark's codegen from fusing dozens of
    # casts into one method, which would be too large for the JVM to compile.
    return f"transform(array({literal}), x -> if({is_valid}, {converted}, NULL))[0]"
