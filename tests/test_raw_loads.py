"""Tests for batch-level and row-level loading of raw inserts."""

import itertools
import random
from collections import defaultdict

import pytest

from stockyard import open_tables
from stockyard.loading.monthly import refresh_monthly_volume
from stockyard.loading.quarantine import load_with_quarantine
from stockyard.plain_sql import load_plain_sql
from stockyard.quality.values import conform_types
from stockyard.schema import LOAD_ORDER
from stockyard.sources.editions import Editions, WorkingCopy
from tests.support import (
    add_file,
    connect_duckdb,
    make_insert,
    make_employee_insert,
    rows,
    make_warehouse,
)

BASE_TABLES = {"geographic_zones": [(1, "Porto")], "warehouses": [make_warehouse(1)]}


def read_working_copy(spark, source, output):
    return WorkingCopy(Editions(spark, output), open_tables(spark, source)).tables()


def get_unique_keys(table, row: dict) -> list[tuple]:
    primary_key = (table.name, *[int(row[name]) for name in table.key])
    unique_columns = [name for name in table.unique if row[name] is not None]
    return [
        primary_key,
        *[(table.name, name, row[name].rstrip(" ").lower()) for name in unique_columns],
    ]


def simulate_sequential_inserts(spark, source) -> list[tuple]:
    """Return the outcome of each batch as if a database ran the inserts sequentially."""
    valid_rows = defaultdict(dict)
    batches = defaultdict(set)
    accepted = set()
    for row_id, _, column, value in (
        connect_duckdb(source).sql(load_plain_sql(conform_types)).fetchall()
    ):
        valid_rows[row_id][column] = value
    incoming_rows = connect_duckdb(source).sql(
        "SELECT batch_id, table_name, row_id FROM incoming_rows"
    )
    for batch_id, table_name, row_id in incoming_rows.fetchall():
        batches[batch_id, table_name].add(row_id)

    existing_keys = set()
    for table in LOAD_ORDER:
        for row in open_tables(spark, source)[table.name].toArrow().to_pylist():
            existing_keys.update(get_unique_keys(table, row))
        for batch in sorted(batch for batch in batches if batch[1] == table.name):
            if not batches[batch] <= valid_rows.keys():
                continue
            batch_rows = [valid_rows[row_id] for row_id in batches[batch]]
            new_keys = [
                key for row in batch_rows for key in get_unique_keys(table, row)
            ]
            parent_keys = {
                (foreign_key.parent, *[int(row[name]) for name in foreign_key.columns])
                for row in batch_rows
                for foreign_key in table.foreign_keys
                if all(row[name] is not None for name in foreign_key.columns)
            }
            if len(set(new_keys) - existing_keys) == len(
                new_keys
            ) and parent_keys - existing_keys <= set(new_keys):
                existing_keys.update(new_keys)
                accepted.add(batch)
    return sorted(
        (*batch, len(row_ids), batch in accepted) for batch, row_ids in batches.items()
    )


@pytest.mark.parametrize(
    "load, verdicts",
    [
        (
            load_with_quarantine,
            [
                (1, "products", "loaded"),
                (2, "products", "duplicate"),
                (3, "price_history", "loaded"),
                (4, "products", "loaded"),
            ],
        ),
    ],
)
def test_incremental_load_extends_working_copy_without_reprocessing(
    spark, export, output, monkeypatch, load, verdicts
):
    source = export(
        incoming_rows=[make_insert(1, "products", product_ref=1, name="First")]
    )
    original_append = WorkingCopy.append

    def crash_after_append(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(WorkingCopy, "append", crash_after_append)
        load(spark, source, output=output)
    assert read_working_copy(spark, source, output).products.isEmpty()

    load(spark, source, output=output)
    price_values = {
        "history_id": 1,
        "product_ref": 1,
        "sell_price": 5,
        "start_date": "2020-01-01",
    }
    new_rows = [
        make_insert(2, "products", product_ref=1, name="Again"),
        make_insert(3, "price_history", batch=1, **price_values),
        make_insert(4, "products", batch=1, product_ref=2, name="Straggler"),
    ]
    add_file(source, "incoming_rows", new_rows)
    assert rows(load(spark, source, output=output)) == verdicts
    working_copy = read_working_copy(spark, source, output)
    assert rows(working_copy.products.select("name")) == [("First",), ("Straggler",)]
    assert working_copy.price_history.count() == 1


def test_orphans_cascade_through_tables_and_supervisors(spark, export):
    supervisor_chain = [
        make_employee_insert(100 + n, 100 + n, supervisor_id=101 + n) for n in range(40)
    ]
    order_values = {"order_id": 1, "registration_date": "2020-01-01", "customer_id": 1}
    source = export(
        **BASE_TABLES,
        incoming_rows=[
            make_insert(
                1, "warehouses", warehouse_id=2, name="W", address="A", id_geo_zone=9
            ),
            make_employee_insert(2, 140, warehouse_id=2),
            *supervisor_chain,
            make_insert(3, "sales_orders", **order_values, salesperson_id=100),
            make_insert(
                4, "dispatch_notes", dispatch_id=1, order_id=1, resp_employee_id=7
            ),
            make_insert(5, "customers", customer_id=1, name="C", id_geo_zone=1),
            make_employee_insert(6, 7, supervisor_id=8),
            make_employee_insert(7, 8, supervisor_id=7),
            make_employee_insert(8, 140),
        ],
    )
    outcomes = dict(
        load_with_quarantine(spark, source).select("row_id", "outcome").collect()
    )
    orphans = dict.fromkeys([1, 2, 3, 4, *range(100, 140)], "orphan")
    assert outcomes == orphans | dict.fromkeys([5, 6, 7], "loaded") | {8: "duplicate"}
