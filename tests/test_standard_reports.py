"""Edge case tests for the twelve standard reports, with hand-computed expected results."""

import pytest

from stockyard.plans import inventory
from tests.support import (
    make_employee,
    collect_in_order,
    make_dispatch_note,
    order,
    make_product,
    rows,
    make_warehouse,
    make_zone,
)


def test_best_seller_tie_is_broken_by_lowest_product_ref(spark, export):
    source = export(
        warehouses=[make_warehouse(1)],
        physical_zones=[
            make_zone(1, name="Twin"),
            make_zone(2, name="Twin"),
            make_zone(3),
            make_zone(4),
        ],
        stock=[(1, 7, 1), (2, 7, 1), (3, 7, 0), (4, 8, 1)],
        sales_order_lines=[(1, 7, 2), (2, 7, 3), (1, 8, 5)],
    )
    assert rows(inventory.best_seller_locations(spark, source)) == [
        ("W", "Twin"),
        ("W", "Twin"),
    ]


def test_runner_up_does_not_replace_out_of_stock_best_seller(spark, export):
    source = export(
        warehouses=[make_warehouse(1)],
        physical_zones=[make_zone(1)],
        stock=[(1, 8, 1)],
        sales_order_lines=[(1, 7, 9), (1, 8, 5)],
    )
    assert rows(inventory.best_seller_locations(spark, source)) == []


@pytest.mark.parametrize("held, expected", [(4, [("Empty row",), ("More",)]), (0, [])])
def test_finds_warehouses_with_all_products_of_largest_warehouse(
    spark, export, held, expected
):
    names = ["Largest", "More", "Empty row", "Lacking"]
    source = export(
        warehouses=[
            make_warehouse(key, name) for key, name in enumerate(names, start=1)
        ],
        employees=[make_employee(1, warehouse_id=1), make_employee(2, warehouse_id=2)],
        physical_zones=[make_zone(key, key) for key in range(1, 5)] + [make_zone(5, 4)],
        stock=[(1, 1, held), (1, 2, held), (1, 9, 0)]
        + [(2, 1, 1), (2, 2, 1), (2, 3, 1), (3, 1, 1), (3, 2, 0), (4, 1, 1), (5, 1, 1)],
    )
    assert rows(inventory.warehouses_covering_largest(spark, source)) == expected


@pytest.mark.parametrize(
    "name, expected",
    [
        ("xpto ", [("Z1", None), ("Z2", None)]),
        ("Zeros", [(None, "ZONA FISICA SEM STOCK")]),
        ("Bare", [(None, "ZONA FISICA SEM STOCK")]),
        ("XPTÓ", [(None, "ZONA FISICA SEM STOCK")]),
    ],
)
def test_most_stocked_zones_merges_same_name_warehouses_or_reports_no_stock(
    spark, export, name, expected
):
    names = ["XPTO", "Xpto", "Zeros", "Bare"]
    source = export(
        warehouses=[
            make_warehouse(key, name) for key, name in enumerate(names, start=1)
        ],
        physical_zones=[
            make_zone(1, 1),
            make_zone(2, 2),
            make_zone(3, 3),
            make_zone(4, 4),
            make_zone(5, 1),
        ],
        stock=[(1, 1, 4), (1, 2, 6), (2, 1, 10), (3, 1, 0), (5, 1, 9)],
    )
    assert rows(inventory.most_stocked_zones(spark, source, warehouse=name)) == expected


def test_only_zones_exactly_at_capacity_are_listed_by_name_descending(spark, export):
    source = export(
        physical_zones=[
            make_zone(key, 1, name, 100) for key, name in enumerate("aBcDe")
        ]
        + [make_zone(5, 1, "f", "100.50")],
        stock=[
            (0, 1, 100),
            (1, 1, 100),
            (2, 1, 60),
            (2, 2, 40),
            (3, 1, 99),
            (4, 1, 101),
            (5, 1, 100),
        ],
    )
    assert collect_in_order(inventory.zones_at_capacity(spark, source)) == [
        ("c", 1),
        ("B", 1),
        ("a", 1),
    ]


def test_overstock_counts_sales_once_and_merges_same_name_products(spark, export):
    source = export(
        physical_zones=[make_zone(1, 1), make_zone(2, 1), make_zone(3, 2)],
        products=[
            make_product(1, "Under"),
            make_product(2, "cabo"),
            make_product(3, "Cabo "),
            make_product(4, "anilha"),
        ],
        stock_definitions=[(1, 1, 10), (1, 2, 10), (2, 2, 1), (1, 3, 0), (1, 4, 0)],
        stock=[
            (1, 1, 7),
            (2, 1, 7),
            (1, 2, 7),
            (2, 2, 8),
            (3, 2, 9),
            (1, 3, 0),
            (1, 4, 1),
        ],
        sales_orders=[
            order(1, day="2019-12-31"),
            order(2, day="2019-02-01"),
            order(3, day="2020-01-01"),
        ],
        sales_order_lines=[
            (1, 1, 1),
            (1, 2, 2),
            (1, 3, 4),
            (1, 4, 1),
            (2, 2, 8),
            (3, 2, 16),
        ],
    )
    result = collect_in_order(inventory.overstock_monthly_sales(spark, source))
    assert result == [("anilha", 12, 1), ("cabo", 2, 8), ("Cabo ", 12, 6)]
