"""Tests for parsing and validating raw inserts. The invalid literals are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stockyard import open_tables, schema
from stockyard.functions.literals import try_cast_sql
from stockyard.quality import identities, values
from stockyard.quality.incoming import get_valid_rows, parse_raw_rows
from stockyard.sources.frames import create_small_df
from tests.support import (
    make_employee,
    collect_in_order,
    make_insert,
    make_dispatch_note,
    order,
    make_product,
    rows,
)


def test_schema_definitions_are_complete():
    tables = schema.LOAD_ORDER
    fields = [field for table in tables for field in table.fields]
    assert (len(tables), len(fields)) == (15, 75)
    assert sum(len(table.foreign_keys) for table in tables) == 21
    assert sum(len(table.required) for table in tables) == 55
    assert sum(field.unique for field in fields) == 3
    assert sum(bool(field.rule) for field in fields) == 9
    assert sum(bool(field.default) for field in fields) == 2


def test_columns_with_same_name_have_same_sql_type():
    fields = [field for table in schema.LOAD_ORDER for field in table.fields]
    assert len({(f.name, f.type.sql) for f in fields}) == len({f.name for f in fields})


@pytest.mark.parametrize(
    "declared, fitting, unfit",
    [
        (
            schema.INT,
            {"007": 7, "-0": 0, "-2147483648": -(2**31), "0" * 60 + "1": 1},
            ["2147483648", "2.5", "", " 1", "1\n", "+1", "1e2", "٣"],
        ),
        (schema.ID, {"9223372036854775807": 2**63 - 1}, ["9223372036854775808"]),
        (
            schema.decimal(10, 2),
            {
                "40": 40,
                "0.125": Decimal("0.13"),
                "-0.125": Decimal("-0.13"),
                "1." + "9" * 3000: 2,
            },
            ["99999999.995", "12,50", ".5", "5.", "1E2", "NaN", "9" * 3000],
        ),
        (schema.decimal(5, 2), {"999.994": Decimal("999.99")}, ["1000"]),
        (
            schema.DATE,
            {"2020-02-29": date(2020, 2, 29), "0001-01-01": date.min},
            ["2019-02-29", "0000-01-01", "2019-1-1", "2019-01-01T00:00", "12019-01-01"],
        ),
        (
            schema.TIME,
            {"08:15": "08:15:00", "23:59:59": "23:59:59"},
            ["24:00", "8:15", "08:15:60"],
        ),
        (
            schema.TIMESTAMP,
            {"2018-11-04 00:30": datetime(2018, 11, 4, 0, 30)},
            [
                "2018-11-04",
                "2018-11-04T00:30",
                "2018-11-04 00:30:00Z",
                "2018-11-31 00:30",
            ],
        ),
        (
            schema.text(3),
            {"": "", "😀é€": "😀é€", "ab    ": "ab "},
            ["abcd", " abc", "abc\t"],
        ),
    ],
    ids=lambda value: value.kind if isinstance(value, schema.ColumnType) else "",
)
def test_try_cast_accepts_only_strictly_valid_literals(spark, declared, fitting, unfit):
    literals_df = create_small_df(
        spark, [(text,) for text in (*fitting, *unfit)], "literal string"
    )
    cast_df = literals_df.selectExpr("literal", try_cast_sql("literal", declared))
    assert dict(collect_in_order(cast_df)) == fitting | dict.fromkeys(unfit)


def test_reports_first_validation_error(spark, export):
    source = export(
        incoming_rows=[
            make_insert(1, "stock", physical_zone_id="x", quantity=-1, colour="red"),
            make_insert(2, "stock", physical_zone_id="x", quantity=-1),
            make_insert(3, "stock", physical_zone_id=1, quantity=-1),
            make_insert(4, "stock", physical_zone_id=1, product_ref=1, quantity=-1),
            make_insert(5, "stock", quantity=0, product_ref=1, physical_zone_id=1),
        ]
    )
    errors_df = parse_raw_rows(open_tables(spark, source).incoming_rows).select(
        "row_id", "fault"
    )
    assert rows(errors_df) == [
        (1, "malformed"),
        (2, "type"),
        (3, "not_null"),
        (4, "rule"),
        (5, None),
    ]


def test_valid_rows_match_declared_schema(spark, awkward):
    raw_df = open_tables(spark, awkward).incoming_rows
    for table in schema.LOAD_ORDER:
        expected_dtypes = [(field.name, field.type.sql) for field in table.fields]
        assert (
            get_valid_rows(raw_df, table.name).drop("row_id", "received_at").dtypes
            == expected_dtypes
        )


def test_defaults_apply_only_to_omitted_columns(spark, export):
    source = export(
        incoming_rows=[
            make_insert(1, "sales_orders", order_id=1),
            make_insert(2, "sales_orders", status=None),
            make_insert(3, "dispatch_notes", minute=24 * 60 - 1, dispatch_id=1),
            make_insert(4, "dispatch_notes", creation_date="soon"),
        ]
    )
    result = values.apply_defaults(spark, source).select(
        "row_id", "final_value", "defaulted"
    )
    assert rows(result) == [
        (1, "Pendente", True),
        (2, None, False),
        (3, "2020-04-01", True),
        (4, "soon", False),
    ]


def test_duplicate_customer_matching_is_transitive_and_ignores_blanks(spark, export):
    identifiers = [("t1", "m1"), ("T1 ", "m2"), (" ", "m2"), ("", "t1"), (None, None)]
    source = export(
        incoming_rows=[
            make_insert(
                row_id,
                "customers",
                customer_id=1,
                name="N",
                id_geo_zone=1,
                tax_id=tax_id,
                mobile=mobile,
            )
            for row_id, (tax_id, mobile) in enumerate(identifiers)
        ]
    )
    groups_df = identities.customer_duplicate_groups(spark, source).drop("customer_id")
    assert rows(groups_df) == [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1)]
