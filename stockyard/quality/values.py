"""Row-level validation and type conversion for raw inserts.

These need no joins and shuffle only to deduplicate redeliveries. The checks deduplicate only the
violations, not the full input.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockyard.quality.incoming import (
    default_sql,
    drop_redeliveries,
    explode_entries_by_table,
    entry_sql,
    literal_sql,
    get_malformed_rows,
    type_mismatch_sql,
    is_omitted_sql,
    parse_raw_rows,
    get_well_formed_rows,
)
from stockyard.schema import LOAD_ORDER, Table
from stockyard.sources.tables import Source, open_tables

_ROW_KEY = ["row_id", "table_name"]


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Report malformed rows and literals that are too long, out of range or unparseable.

    ``rule`` is the column name, or 'malformed' for the single violation of a malformed row.
    """

    def build_type_checks(table: Table) -> Iterator[str]:
        for name in table.columns:
            yield entry_sql(
                type_mismatch_sql(name), rule=repr(name), raw_value=literal_sql(name)
            )

    raw_rows = open_tables(spark, source).incoming_rows
    type_errors = get_well_formed_rows(raw_rows).select(
        *_ROW_KEY, explode_entries_by_table(build_type_checks)
    )
    malformed = get_malformed_rows(raw_rows).select(
        *_ROW_KEY, lit("malformed").alias("rule")
    )
    return drop_redeliveries(
        type_errors.unionByName(malformed, allowMissingColumns=True)
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Report required columns that are ``omitted`` or explicitly null in well-formed rows.

    Literals that fail to cast are reported by :func:`check_type_bounds` instead.
    """

    def build_null_checks(table: Table) -> Iterator[str]:
        for name in table.required:
            is_null = f"{literal_sql(name)} IS NULL"
            yield entry_sql(is_null, rule=repr(name), omitted=is_omitted_sql(name))

    rows = get_well_formed_rows(open_tables(spark, source).incoming_rows)
    return drop_redeliveries(
        rows.select(*_ROW_KEY, explode_entries_by_table(build_null_checks))
    )


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Report rule violations in the typed values of well-formed rows. A null result passes."""

    def build_rule_checks(table: Table) -> Iterator[str]:
        for field in table.fields:
            if field.rule:
                literal = literal_sql(field.name)
                yield entry_sql(
                    f"NOT ({field.rule})", rule=repr(field.name), raw_value=literal
                )

    rows = get_well_formed_rows(open_tables(spark, source).incoming_rows)
    return drop_redeliveries(
        rows.select(*_ROW_KEY, explode_entries_by_table(build_rule_checks))
    )


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the final literal of each column that has a default, for every well-formed row.

    Only omitted columns are ``defaulted``; explicit nulls and invalid literals are left unchanged.
    """

    def build_defaults(table: Table) -> Iterator[str]:
        for field in table.fields:
            if field.default:
                omitted = is_omitted_sql(field.name)
                value = f"if({omitted}, string({default_sql(field)}), {literal_sql(field.name)})"
                yield entry_sql(
                    column_name=repr(field.name), final_value=value, defaulted=omitted
                )

    tables_with_defaults = [
        table.name for table in LOAD_ORDER if any(build_defaults(table))
    ]
    rows = get_well_formed_rows(
        open_tables(spark, source).incoming_rows, *tables_with_defaults
    )
    return drop_redeliveries(
        rows.select(*_ROW_KEY, explode_entries_by_table(build_defaults))
    )


def conform_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typed value of each declared column in each valid row as a canonical string.

    The result covers all tables. Use :func:`stockyard.quality.incoming.get_valid_rows` for the
    rows of a single table with its declared columns and types.
    """

    def build_typed_values(table: Table) -> Iterator[str]:
        for name in table.columns:
            yield entry_sql(column_name=repr(name), typed_value=f"string({name})")

    rows = parse_raw_rows(drop_redeliveries(open_tables(spark, source).incoming_rows))
    return rows.where("fault IS NULL").select(
        *_ROW_KEY, explode_entries_by_table(build_typed_values)
    )
