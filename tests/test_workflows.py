"""Tests for jobs that modify or split data, using small datasets with hand-computed results."""

import uuid
from datetime import date
from decimal import Decimal

import pytest
from stockyard.loading.archive import Archive, archive_closed_orders
from stockyard.loading.extracts import publish_warehouse_extracts
from stockyard.loading.picking import pick_and_post_stock
from stockyard.models.billing import transport_billing_audit
from stockyard.sources.editions import Editions
from tests.support import (
    make_employee,
    make_insert,
    make_dispatch_note,
    order,
    make_product,
    rows,
    make_warehouse,
    make_zone,
)

COMPANY_TABLES = {
    "geographic_zones": [(1, "Porto")],
    "warehouses": [make_warehouse(1)],
    "physical_zones": [make_zone(1, capacity=5)],
    "employees": [make_employee(1)],
    "products": [
        make_product(1, price=9, history=[(1, 5, "2018-01-01", None)]),
        make_product(2),
    ],
    "stock_definitions": [(1, 1, 8)],
    "stock": [(1, 1, 5)],
    "sales_orders": [order(1, status="Pendente", customer=7)],
    "sales_order_lines": [(1, 1, 2)],
}


def make_order_insert(row_id, order_id, customer_id=7, **overrides):
    defaults = {
        "registration_date": "2019-01-01",
        "customer_id": customer_id,
        "salesperson_id": 1,
    }
    return make_insert(
        row_id, "sales_orders", order_id=order_id, **defaults | overrides
    )


def get_changed_table_counts(result):
    return {name: tuple(counts) for _, name, *counts in rows(result) if any(counts[2:])}


def test_oldest_order_is_picked_first_and_stock_posting_is_idempotent(
    spark, export, output
):
    source = export(
        employees=[make_employee(1)],
        physical_zones=[
            make_zone(1),
            make_zone(2),
            make_zone(3),
            make_zone(4, warehouse_id=2),
        ],
        stock=[(1, 1, 3), (2, 1, 0), (3, 1, 6), (4, 1, 50)],
        sales_orders=[
            order(1, day="2019-01-02", status="Pendente"),
            order(2, day="2019-01-01", status="PENDENTE "),
            order(3, day="2018-01-01", status=None),
            order(4, day="2018-01-01", status="Pendente"),
        ],
        sales_order_lines=[(1, 1, 10), (2, 1, 7), (3, 1, 1), (4, 1, 1)],
        dispatch_notes=[
            make_dispatch_note(1, 2, None),
            make_dispatch_note(2, 4, "2018-01-02"),
        ],
        dispatch_note_lines=[(1, 1, 4, 2), (2, 1, 4, 5)],
    )
    expected = [(1, 1, 3, 1, 4, 0), (2, 1, 1, 1, 3, 0), (2, 1, 3, 1, 2, 4)]
    for _ in range(2):
        assert rows(pick_and_post_stock(spark, source, output=output)) == expected
    assert rows(Editions(spark, output).read("stock")) == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 0),
        (4, 1, 50),
    ]


def test_orders_are_archived_when_last_activity_is_before_cutoff(spark, export, output):
    source = export(
        sales_orders=[
            *[order(order_id, day="2018-12-31") for order_id in (1, 2, 3)],
            order(4, day="2018-01-01", status=None),
        ],
        sales_order_lines=[(1, 1, 1), (2, 1, 1), (99, 1, 1)],
        dispatch_notes=[
            make_dispatch_note(
                1, 1, "2018-12-31", transports=[(1, 9, "2018-12-31 23:59", 1, 1)]
            ),
            make_dispatch_note(
                2, 2, "2018-12-31", transports=[(2, 9, "2019-01-01 00:00", 1, 1)]
            ),
            make_dispatch_note(3, 3, None),
        ],
        dispatch_note_lines=[(2, 1, 1, 1), (99, 1, 1, 1)],
    )
    store = Editions(spark, output)
    first_result = rows(archive_closed_orders(spark, source, output=output))
    assert rows(Archive(store).archived("sales_orders").select("order_id")) == [(1,)]
    assert rows(archive_closed_orders(spark, source, output=output)) == first_result
    assert len(list(store.newest_first())) == 1

    assert rows(
        archive_closed_orders(spark, source, cutoff=date(2019, 1, 2), output=output)
    ) == [
        ("dispatch_note_lines", 2018, 0, 1),
        ("dispatch_note_lines", None, 1, 0),
        ("dispatch_notes", 2018, 1, 2),
        ("sales_order_lines", 2018, 0, 2),
        ("sales_order_lines", None, 1, 0),
        ("sales_orders", 2018, 2, 2),
        ("transports", 2018, 0, 2),
    ]


def test_billing_audit_flags_hours_above_three_times_peer_median(spark, export):
    def make_transports(first_id, *hours):
        return [
            (first_id + n, 9, "2019-01-01 08:00", hours_used, 10)
            for n, hours_used in enumerate(hours)
        ]

    source = export(
        dispatch_notes=[
            make_dispatch_note(
                1,
                1,
                None,
                transports=make_transports(100, 6, "6.01", None, 0, *[2] * 30),
            ),
            make_dispatch_note(
                2, 1, None, transports=make_transports(200, 40, *[8] * 30)
            ),
            make_dispatch_note(3, 1, None, transports=make_transports(300, 50, 1, 1)),
        ],
        dispatch_note_lines=[(1, 1, 1, 3), (2, 1, 1, 1), (2, 2, 1, 3)],
    )
    assert rows(transport_billing_audit(spark, source)) == [
        (1, 101, 9, 3, Decimal("6.01"), 10, 2.0, pytest.approx(40.1)),
        (2, 200, 9, 4, 40, 10, 8.0, 320.0),
        (3, 300, 9, 0, 50, 10, 1.0, 490.0),
    ]
