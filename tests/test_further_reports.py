"""Edge case tests for reports with complex rules, using hand-computed expected results."""

from stockyard.plans import inventory, products, replenishment
from tests.support import (
    make_employee,
    make_dispatch_note,
    order,
    make_product,
    rows,
    make_warehouse,
    make_zone,
)


def test_fillable_order_requires_all_stock_in_single_warehouse(spark, export):
    warehouse_stock = {
        -1: {1: 5},
        3: {2: 9},
        63: {1: 5, 2: 5},
        64: {1: 5, 2: 4},
        2**40: {1: 9, 2: 5},
    }
    source = export(
        physical_zones=[make_zone(key, key) for key in warehouse_stock],
        stock=[
            (key, ref, units)
            for key, stock in warehouse_stock.items()
            for ref, units in stock.items()
        ],
        sales_orders=[order(key, status="Pendente") for key in range(1, 6)],
        sales_order_lines=[
            (1, 1, 5),
            (2, 1, 5),
            (2, 2, 5),
            (3, 1, 9),
            (3, 2, 9),
            (4, 7, 1),
        ],
    )
    assert rows(replenishment.single_warehouse_fillable_orders(spark, source)) == [
        (1, 1, 4, -1),
        (2, 2, 2, 63),
        (3, 2, 0, None),
        (4, 1, 0, None),
    ]


def test_stock_is_allocated_to_oldest_order_first(spark, export):
    order_dates = {1: "2019-02-01", 2: "2019-02-01", 3: "2019-01-01"}
    source = export(
        employees=[make_employee(1)],
        physical_zones=[make_zone(1), make_zone(2)],
        stock=[(1, 7, 4), (2, 7, 3)],
        sales_orders=[
            order(key, day=day, status="PENDENTE") for key, day in order_dates.items()
        ],
        sales_order_lines=[(key, 7, 5) for key in order_dates],
    )
    result = replenishment.pending_order_allocation(spark, source)
    allocations = rows(result.select("order_id", "units_ahead", "allocated"))
    assert allocations == [(1, 5, 2), (2, 10, 0), (3, 0, 5)]


def test_nearest_source_breaks_ties_by_lowest_id(spark, export):
    locations = {
        1: (40, -8),
        2: (40, "-7.1"),
        3: (40, "-8.9"),
        4: (40, -8),
        5: (None, -8),
    }
    source = export(
        warehouses=[
            make_warehouse(key, at=coords) for key, coords in locations.items()
        ],
        physical_zones=[make_zone(key, key) for key in locations],
        stock=[(2, 7, 5), (3, 7, 5), (4, 7, 5)],
        stock_definitions=[(1, 7, 5), (4, 7, 1), (5, 7, 1)],
    )
    result = replenishment.nearest_surplus_source(spark, source)
    assert rows(result.select("warehouse_id", "source_warehouse_id")) == [
        (1, 2),
        (5, None),
    ]


def test_zero_stock_row_counts_toward_coverage_but_not_product_range(spark, export):
    source = export(
        warehouses=[make_warehouse(1), make_warehouse(2)],
        physical_zones=[make_zone(1, 1), make_zone(2, 2)],
        stock=[(1, 63, 1), (1, 64, 1), (2, 63, 1), (2, 64, 0)],
    )
    result = rows(inventory.warehouse_range_coverage(spark, source))
    assert result == [(1, 2, 2, 2, True, False), (2, 1, 1, 1, True, False)]


def test_previous_price_applies_after_promotion_ends(spark, export):
    history = [(1, 10, "2018-01-01", "2019-06-30"), (2, 7, "2018-12-30", "2019-01-02")]
    order_dates = ["2017-12-31", "2018-12-29", "2019-01-02", "2019-01-03", "2019-07-01"]
    source = export(
        products=[make_product(1, price=12, history=history)],
        sales_orders=[order(key, day=day) for key, day in enumerate(order_dates)],
        sales_order_lines=[(key, 1, 1) for key in range(len(order_dates))],
    )
    result = rows(products.order_values_at_historic_prices(spark, source))
    assert [row[3:] for row in result] == [
        (None, 12),
        (10, 12),
        (7, 12),
        (10, 12),
        (None, 12),
    ]


def test_price_history_gap_is_measured_from_max_preceding_end_date(spark, export):
    history = [
        (1, 10, "2019-01-01", "2019-01-31"),
        (2, 10, "2019-01-10", "2019-01-12"),
        (3, 10, "2019-02-01", "2019-02-10"),
        (4, 10, "2019-02-14", None),
    ]
    source = export(products=[make_product(1, price=11, history=history)])
    assert rows(products.price_history_audit(spark, source)) == [
        (1, 2, "overlap", None),
        (1, 4, "gap", 3),
        (1, 4, "not_current", None),
    ]
