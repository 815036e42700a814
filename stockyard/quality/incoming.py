"""Parse raw inserts into typed columns and a validation result.

A raw row contains a table name and parallel string arrays of column names and literals. These
terms are used throughout the checks and loaders:

- **Well-formed**: the table is declared, the arrays have equal length, and the names are distinct
  columns of that table.
- **Typed value**: a literal cast to its column's type. An omitted column takes its default. An
  explicit null or a failed cast yields null.
- **Valid**: well-formed, with no type mismatches, null required values or rule violations.
  Validation is row-level and does not check key constraints.

Rows for all tables are parsed in a single scan. A column name has the same storage type in every
table, so the tables share one wide schema, from which Spark prunes unused columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stockyard.functions.literals import try_cast_sql
from stockyard.schema import INSERT_DATE_DEFAULT, LOAD_ORDER, TABLES, Field, Table

RAW_COLUMNS = [
    "row_id",
    "batch_id",
    "received_at",
    "table_name",
    "column_names",
    "column_values",
]
# Sort key for versions of the same record; higher values arrived later.
ARRIVAL_ORDER_COLUMNS = ["received_at", "row_id"]


def literal_sql(column: str) -> str:
    """Return SQL for a column's raw literal in a well-formed row (null if omitted)."""
    return f"get(column_values, int(array_position(column_names, '{column}')) - 1)"


def is_omitted_sql(column: str) -> str:
    return f"NOT array_contains(column_names, '{column}')"


def type_mismatch_sql(column: str) -> str:
    """Return a SQL predicate for parsed rows where a column's non-null literal failed to cast."""
    return f"{column} IS NULL AND {literal_sql(column)} IS NOT NULL"


def default_sql(field: Field) -> str:
    """Return SQL for a column's default, using ``received_at`` for the insert date."""
    return (
        "date(received_at)" if field.default == INSERT_DATE_DEFAULT else field.default
    )


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows, which are identical in every column."""
    return df.distinct()


def parse_raw_rows(raw_rows: DataFrame, *table_names: str) -> DataFrame:
    """Parse and validate raw rows, optionally filtering to ``table_names``.

    Adds ``well_formed``, ``fault`` and one typed column per declared column name. A typed column
    is null unless the row is well-formed and its table has that column. ``fault`` is null for valid
    rows, and otherwise the first of 'malformed', 'type', 'not_null' and 'rule' that applies.
    """
    tables = [TABLES[name] for name in table_names] or LOAD_ORDER
    return _with_typed_columns(raw_rows, table_names).selectExpr(
        "*", _pushdown_barrier_sql(_validation_error_sql(tables), "fault")
    )


def get_well_formed_rows(raw_rows: DataFrame, *table_names: str) -> DataFrame:
    """Return well-formed rows parsed as in :func:`parse_raw_rows`, without computing ``fault``."""
    return _with_typed_columns(raw_rows, table_names).where("well_formed")


def get_malformed_rows(raw_rows: DataFrame) -> DataFrame:
    return raw_rows.where(f"NOT {_well_formed_sql(LOAD_ORDER)}")


def get_valid_rows(raw_rows: DataFrame, table_name: str) -> DataFrame:
    """Return a table's valid rows with arrival-order and declared columns, keeping redeliveries."""
    valid_rows = parse_raw_rows(raw_rows, table_name).where("fault IS NULL")
    return valid_rows.select(*ARRIVAL_ORDER_COLUMNS, *TABLES[table_name].columns)


def entry_sql(condition: str = "true", **columns: str) -> str:
    """Build a SQL struct for :func:`explode_entries_by_table`; null unless ``condition`` holds."""
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return f"if({condition}, struct({struct_fields}), NULL)"


def explode_entries_by_table(build_entries: Callable[[Table], Iterable[str]]) -> Column:
    """Return a generator column that emits one row per non-null entry for the input row's table."""
    sql_by_table = {table.name: ", ".join(build_entries(table)) for table in LOAD_ORDER}
    cases = " ".join(
        f"WHEN '{name}' THEN array({sql})" for name, sql in sql_by_table.items() if sql
    )
    return expr(f"inline(array_compact(CASE table_name {cases} END))")


def _with_typed_columns(raw_rows: DataFrame, table_names: Sequence[str]) -> DataFrame:
    tables = [TABLES[name] for name in table_names] or LOAD_ORDER
    if table_names:
        raw_rows = raw_rows.where(col("table_name").isin(*table_names))
    flagged_rows = raw_rows.selectExpr(
        "*", _pushdown_barrier_sql(_well_formed_sql(tables), "well_formed")
    )
    return flagged_rows.selectExpr("*", *_typed_columns_sql(tables))


def _pushdown_barrier_sql(expression: str, alias: str) -> str:
    """Wrap an expression in a one-element generator so Spark cannot inline it into filters."""
    return f"explode(array({expression})) AS {alias}"


def _well_formed_sql(tables: Sequence[Table]) -> str:
    cases = " ".join(
        f"WHEN '{t.name}' THEN array({', '.join(map(repr, t.columns))})" for t in tables
    )
    # The intersection drops unknown, null and duplicate column names.
    known_count = (
        f"array_size(array_intersect(column_names, CASE table_name {cases} END))"
    )
    name_count = "array_size(column_names)"
    value_count = "array_size(column_values)"
    return f"coalesce({name_count} = {value_count} AND {name_count} = {known_count}, false)"


def _typed_columns_sql(tables: Sequence[Table]) -> list[str]:
    """Build one CASE expression per column name, with a branch per distinct cast and default."""
    casts_by_column: dict[str, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for table in tables:
        for field in table.fields:
            cast_sql = try_cast_sql(literal_sql(field.name), field.type)
            if field.default:
                cast_sql = f"if({is_omitted_sql(field.name)}, {default_sql(field)}, {cast_sql})"
            casts_by_column[field.name][cast_sql].append(repr(table.name))
    return [
        "CASE "
        + " ".join(
            f"WHEN well_formed AND table_name IN ({', '.join(table_names)}) THEN {cast_sql}"
            for cast_sql, table_names in tables_by_cast.items()
        )
        + f" END AS {column}"
        for column, tables_by_cast in casts_by_column.items()
    ]


def _validation_error_sql(tables: Sequence[Table]) -> str:
    def errors_sql(table: Table) -> str:
        checks = {
            "type": [type_mismatch_sql(name) for name in table.columns],
            "not_null": [f"{name} IS NULL" for name in table.required],
            "rule": [f"NOT ({field.rule})" for field in table.fields if field.rule],
        }
        error_exprs = [
            f"if({' OR '.join(conditions)}, '{error_type}', NULL)"
            for error_type, conditions in checks.items()
            if conditions
        ]
        return f"array({', '.join(error_exprs)})"

    cases = " ".join(
        f"WHEN '{table.name}' THEN {errors_sql(table)}" for table in tables
    )
    return f"if(well_formed, get(array_compact(CASE table_name {cases} END), 0), 'malformed')"
