"""Job tests on a small dataset of boundary values, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from stockyard.jobs import JOBS
from tests.support import (
    make_employee,
    make_insert,
    make_dispatch_note,
    order,
    make_product,
    rows,
    make_warehouse,
    write_export,
    make_zone,
)

day = date.fromisoformat
SPECIAL = "Produto espetacular."
NO_STOCK = "ZONA FISICA SEM STOCK"
ORDER_VALUES = {
    "registration_date": "2020-04-01",
    "customer_id": 1,
    "salesperson_id": 1,
}
PRICE_HISTORY_VALUES = {"history_id": 9, "product_ref": 1}

COMPANY_TABLES = {
    "geographic_zones": [(1, "PORTO "), (2, "Faro")],
    "warehouses": [
        make_warehouse(1, "A"),
        make_warehouse(2, "B", region=2),
        make_warehouse(3, "C"),
    ],
    "physical_zones": [
        make_zone(1, capacity=15),
        make_zone(2, 2, capacity="14.5"),
        make_zone(3, 3),
    ],
    "employees": [
        make_employee(1),
        make_employee(2, boss=1, category="MOTORISTA "),
        make_employee(3, warehouse_id=2, boss=1),
    ],
    "products": [
        make_product(
            1,
            "b",
            60,
            100,
            [(1, 90, "2015-01-01", "2018-10-15"), (2, 95, "2018-10-16", None)],
        ),
        make_product(2, SPECIAL, None, "0.01", [(3, 1, "2015-01-01", "2018-10-16")]),
        make_product(3, "B", 5, None),
    ],
    "stock_definitions": [(1, 1, 10), (2, 3, 11)],
    "stock": [(1, 1, 15), (1, 2, 0), (2, 1, 0), (2, 3, 15)],
    "sales_orders": [
        order(1, 1, "2015-12-31"),
        order(2, 3, "2015-01-01"),
        order(3, 3, "2018-03-01", "Pendente", customer=2),
        order(4, 1, "2018-10-16", "pendente "),
        order(5, 1, "2015-01-01", "Cancelada"),
    ],
    # Orders 1, 2 and 5 total 1000, 1000.01 and 1100. Orders 3 and 4 have no lines.
    "sales_order_lines": [(1, 1, 10), (2, 1, 10), (2, 2, 1), (5, 1, 11), (5, 3, 2)],
    "dispatch_notes": [
        make_dispatch_note(1, 1, "2016-01-10", "09:59:59", by=2),
        make_dispatch_note(
            2,
            1,
            "2016-01-11",
            "09:00:00",
            by=2,
            transports=[(1, 9, "2016-01-10 23:59", 1, 1)],
        ),
        make_dispatch_note(3, 5, "2014-12-31", by=1),
        make_dispatch_note(4, 2, None, by=2),
        make_dispatch_note(5, 99, None, by=1),
    ],
    "dispatch_note_lines": [(1, 1, 1, 4), (2, 1, 1, 6), (3, 1, 1, 11)],
    "incoming_rows": [
        make_insert(
            1, "sales_orders", order_id=1, **ORDER_VALUES, status="Cancelada", minute=1
        ),
        make_insert(2, "sales_orders", order_id=1, **ORDER_VALUES, status="Processada"),
        make_insert(3, "sales_orders", order_id=6, **ORDER_VALUES),
        make_insert(4, "sales_orders", order_id=7, **ORDER_VALUES, status=" Pendente"),
        make_insert(
            5,
            "sales_orders",
            order_id=None,
            customer_id=1,
            salesperson_id=1,
            status=None,
        ),
        make_insert(
            6,
            "price_history",
            **PRICE_HISTORY_VALUES,
            sell_price=7,
            start_date="2016-03-01",
            end_date="2016-03-01",
        ),
        make_insert(
            7,
            "price_history",
            **PRICE_HISTORY_VALUES,
            sell_price=7,
            start_date="2016-03-02",
            end_date="2016-03-01",
        ),
        make_insert(
            8,
            "price_history",
            **PRICE_HISTORY_VALUES,
            sell_price=8,
            start_date="2018-10-16",
        ),
    ],
}
CENT, OVER = Decimal("0.01"), Decimal("1000.01")
JOB_PARAMETERS = {
    "pending_order_ages": {"today": day("2019-03-01")},
    "suggested_minimums": {"weeks": 2},
}


@pytest.fixture(scope="module")
def company(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("company"), **COMPANY_TABLES)


@pytest.mark.parametrize("days, products", [(1020, [(1,), (3,)]), (1021, [(3,)])])
def test_dead_stock_includes_product_once_last_order_is_outside_lookback_window(
    spark, company, days, products
):
    assert (
        rows(JOBS["dead_stock"](spark, company, days=days).select("product_ref"))
        == products
    )
