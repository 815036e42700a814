"""Intermediate results of the standard reports, used to explain why a row appears in a report.

Each drilldown is a single relational step over the same relations that the reports use, with the
same default parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_date,
    datediff,
    desc,
    expr,
    lit,
    month,
    when,
)

from stockyard.functions.dates import hour_of
from stockyard.functions.numbers import Number, to_money, coalesce_zero, truncated_mean
from stockyard.functions.text import match_key, matches
from stockyard.operators.relational import max_rows_per_group
from stockyard.operators.tasks import rebalance_by_key
from stockyard.plans import inventory, relations
from stockyard.plans.logistics import LOGISTICS_CATEGORIES
from stockyard.schema import PENDING, TABLES
from stockyard.sources.tables import Source, open_tables

# Stock


def table_rows(
    spark: SparkSession, source: Source, *, table: str = "stock"
) -> DataFrame:
    """Return the given table with only the columns declared in its schema."""
    return open_tables(spark, source)[table].select(*TABLES[table].columns)


def best_selling_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product with the most units ordered."""
    return relations.best_seller(open_tables(spark, source)).withColumnRenamed(
        "total", "units"
    )


def best_seller_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return all stock rows for the best-selling product, including those with zero quantity."""
    t = open_tables(spark, source)
    return t.stock.where(
        col("product_ref") == relations.best_seller(t).select("product_ref").scalar()
    )


def largest_warehouse_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products in stock at the warehouse with the most employees."""
    return inventory.largest_warehouse_products(open_tables(spark, source))


def covering_warehouse_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the IDs of other warehouses that carry every product in stock at the largest one."""
    return inventory.find_covering_warehouses(open_tables(spark, source))


def stock_outside_largest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock rows with a positive quantity, excluding the largest warehouse."""
    t = open_tables(spark, source)
    is_other_warehouse = col("warehouse_id") != relations.largest_warehouse_id(t)
    available_stock = relations.stock_with_zones(t).where(
        is_other_warehouse & (col("quantity") > 0)
    )
    return available_stock.select(
        "warehouse_id", "physical_zone_id", "product_ref", "quantity"
    )


def products_per_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct products with a stock row in each warehouse."""
    stock = relations.stock_with_zones(open_tables(spark, source))
    return stock.groupBy("warehouse_id").agg(
        count_distinct("product_ref").alias("product_count")
    )


def zone_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Left join zones to their stock rows; a zone with none appears once, with nulls."""
    t = open_tables(spark, source)
    zones = t.physical_zones.select("physical_zone_id", "designation")
    return zones.join(t.stock, "physical_zone_id", "left")


def zone_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total units in each zone, or 0 if it has no stock rows."""
    t = open_tables(spark, source)
    zones = t.physical_zones.join(relations.zone_totals(t), "physical_zone_id", "left")
    return zones.select("physical_zone_id", coalesce_zero("units").alias("units"))


def highest_zone_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the maximum units in any zone, null if there is no stock."""
    return relations.zone_totals(open_tables(spark, source)).agg(
        F.max("units").alias("units")
    )


def fullest_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the zones with the most units company-wide, including ties."""
    totals = relations.zone_totals(open_tables(spark, source))
    return max_rows_per_group(totals.select("physical_zone_id", "units"), "units")


def fullest_zones_by_warehouse_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``most_stocked_zones`` result (zones or no-stock message) per warehouse name."""
    t = open_tables(spark, source)
    warehouses = t.warehouses.withColumn("name_key", match_key("name"))
    names = warehouses.groupBy("name_key").agg(F.min("name").alias("WarehouseName"))
    zones = inventory.stocked_zones(t).join(warehouses, "warehouse_id")
    return names.join(
        max_rows_per_group(zones, "units", per=["name_key"]), "name_key", "left"
    ).select(
        "WarehouseName",
        col("designation").alias("PhysicalZoneDesignation"),
        when(col("units").isNull(), inventory.NO_STOCK_MESSAGE).alias("Result"),
    )


def empty_zone_notices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the no-stock message for each empty zone."""
    t = open_tables(spark, source)
    stocked_zones = relations.zone_totals(t).where("units > 0")
    empty_zones = t.physical_zones.join(stocked_zones, "physical_zone_id", "left_anti")
    return empty_zones.select(
        "physical_zone_id", lit(inventory.NO_STOCK_MESSAGE).alias("Result")
    )


def zones_without_room(spark: SparkSession, source: Source) -> DataFrame:
    """Return the zones at or over capacity. Units are integers; capacity may be fractional."""
    t = open_tables(spark, source)
    return (
        t.physical_zones.join(relations.zone_totals(t), "physical_zone_id")
        .where("units >= capacity_volume")
        .selectExpr(
            "physical_zone_id",
            "units",
            "capacity_volume",
            "units = capacity_volume AS exactly_full",
        )
    )


def overstocked_positions(
    spark: SparkSession, source: Source, *, factor: Number = Decimal("1.5")
) -> DataFrame:
    """Return the warehouse-product pairs with at least ``factor`` times their minimum stock."""
    return relations.overstock(open_tables(spark, source), factor)


# Staff


def headcounts(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees per warehouse, omitting warehouses with none."""
    employees = open_tables(spark, source).employees
    return employees.groupBy("warehouse_id").agg(count("*").alias("employee_count"))


def supervisors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the IDs referenced as any employee's supervisor."""
    return relations.get_supervisor_ids(open_tables(spark, source).employees)


def staff_without_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the employees with no direct reports."""
    return relations.get_non_supervisors(open_tables(spark, source)).select(
        "employee_id", "name"
    )


def logistics_staff(
    spark: SparkSession,
    source: Source,
    *,
    categories: Sequence[str] = LOGISTICS_CATEGORIES,
) -> DataFrame:
    """Return the employees in dispatch-handling categories, matched by normalized name."""
    employees = open_tables(spark, source).employees
    return employees.where(matches("category", *categories)).select(
        "employee_id", "name", "category"
    )


def orders_per_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per employee, with 0 for employees who have none."""
    t = open_tables(spark, source)
    order_counts = t.employees.join(
        relations.count_orders_by_employee(t.sales_orders), "employee_id", "left"
    )
    return order_counts.select(
        "employee_id", "name", coalesce_zero("order_count").alias("order_count")
    )


def staff_with_big_orders(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2015,
    order_value: Number = Decimal(1000),
) -> DataFrame:
    """Return the employees who sold an order worth more than ``order_value`` in ``year``."""
    t = open_tables(spark, source)
    salesperson_ids = relations.get_salesperson_ids(
        relations.get_high_value_orders(t, year, order_value)
    )
    return t.employees.join(salesperson_ids, "employee_id", "left_semi").select(
        "employee_id", "name"
    )


def staff_who_never_sold(
    spark: SparkSession, source: Source, *, never_sold: str = "Produto espetacular."
) -> DataFrame:
    """Return the employees with no orders for any product named ``never_sold``."""
    t = open_tables(spark, source)
    salesperson_ids = relations.get_salesperson_ids_for_product(t, never_sold)
    return t.employees.join(salesperson_ids, "employee_id", "left_anti").select(
        "employee_id", "name"
    )


def big_seller_ids(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2015,
    order_value: Number = Decimal(1000),
    never_sold: str = "Produto espetacular.",
) -> DataFrame:
    """Return the IDs of salespeople with an order worth more than ``order_value`` in ``year``.

    Anyone who has sold a product named ``never_sold`` is excluded.
    """
    t = open_tables(spark, source)
    salesperson_ids = relations.get_salesperson_ids(
        relations.get_high_value_orders(t, year, order_value)
    )
    return salesperson_ids.subtract(
        relations.get_salesperson_ids_for_product(t, never_sold)
    )


# Orders


def orders_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its salesperson's warehouse and that warehouse's region."""
    t = open_tables(spark, source)
    warehouse_regions = t.warehouses.join(t.geographic_zones, "id_geo_zone")
    salesperson_locations = relations.get_salesperson_warehouses(t).join(
        warehouse_regions, "warehouse_id"
    )
    return t.sales_orders.join(salesperson_locations, "salesperson_id").selectExpr(
        "order_id", "warehouse_id", "name AS warehouse_name", "designation AS region"
    )


def orders_in_period(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2018, 3, 1),
    end: date = date(2018, 10, 15),
) -> DataFrame:
    """Return the orders registered between ``start`` and ``end``, inclusive."""
    return open_tables(spark, source).sales_orders.where(
        col("registration_date").between(start, end)
    )


def backlogs_over_region_peak(
    spark: SparkSession,
    source: Source,
    *,
    region: str = "Porto",
    start: date = date(2018, 3, 1),
    end: date = date(2018, 10, 15),
) -> DataFrame:
    """Return the individual warehouses with more pending orders than any warehouse in ``region``.

    Each row includes the warehouse's order count and the region's maximum.
    """
    t = open_tables(spark, source)
    backlogs = relations.get_warehouse_backlogs(t, PENDING, start, end)
    region_peak = relations.max_backlog_in_region(t, backlogs, region).alias(
        "region_peak"
    )
    return backlogs.select("warehouse_id", "order_count", region_peak).where(
        "order_count > region_peak"
    )


def pending_order_ages(
    spark: SparkSession, source: Source, *, today: date | None = None
) -> DataFrame:
    """Return each pending order's age in days as of ``today`` (default: the current date)."""
    pending_orders = open_tables(spark, source).sales_orders.where(
        relations.is_pending()
    )
    age_days = datediff(lit(today) if today else current_date(), "registration_date")
    return pending_orders.select(
        "order_id", "registration_date", age_days.alias("age_days")
    )


def orders_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by registration year."""
    orders = open_tables(spark, source).sales_orders
    return orders.groupBy(F.year("registration_date").alias("order_year")).agg(
        count("*").alias("order_count")
    )


def orders_per_month_of_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by calendar month of registration, across all years."""
    orders = open_tables(spark, source).sales_orders
    return orders.groupBy(month("registration_date").alias("month")).agg(
        count("*").alias("order_count")
    )


def seasonal_units(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the units ordered by product and calendar month, across all years."""
    lines = relations.join_lines_to_orders(open_tables(spark, source))
    lines = lines.withColumn("month", month("registration_date"))
    by_product_month = rebalance_by_key(lines, "product_ref", "month").groupBy(
        "product_ref", "month"
    )
    return by_product_month.agg(F.sum("quantity").alias("units"))


def line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's exact value and profit at current prices."""
    lines = relations.with_line_amounts(open_tables(spark, source))
    return lines.select("order_id", "product_ref", "line_value", "profit")


def seller_line_profits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the salesperson, product name and profit for each order line."""
    t = open_tables(spark, source)
    lines = relations.with_line_amounts(t, relations.join_lines_to_orders(t))
    return lines.selectExpr(
        "salesperson_id", "product_name AS ProductName", "profit AS Profit"
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's total units and revenue, null where there are no values to sum."""
    t = open_tables(spark, source)
    totals = relations.with_order_totals(t.sales_orders, t)
    return totals.select("order_id", "units", to_money(col("revenue")).alias("revenue"))


def orders_above_value(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2015,
    order_value: Number = Decimal(1000),
) -> DataFrame:
    """Return the orders in ``year`` worth more than ``order_value``."""
    orders = relations.get_high_value_orders(
        open_tables(spark, source), year, order_value
    )
    return orders.withColumn("revenue", to_money(col("revenue")))


def price_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all products sorted by name, then by selling price descending."""
    products = open_tables(spark, source).products.select(
        "product_ref", "name", "current_sell_price"
    )
    return products.orderBy(
        match_key("name"), desc("current_sell_price"), "product_ref"
    )


def unexpired_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price intervals that are open-ended or end on or after the latest order date."""
    t = open_tables(spark, source)
    is_unexpired = col("end_date").isNull() | (
        col("end_date") >= relations.latest_order_date(t)
    )
    return t.price_history.where(is_unexpired).select(*TABLES["price_history"].columns)


# Dispatch


def notes_with_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dispatch notes that have a matching order."""
    t = open_tables(spark, source)
    notes = t.dispatch_notes.select(*TABLES["dispatch_notes"].columns).alias("note")
    orders = t.sales_orders.alias("sale")
    return notes.join(orders, expr("note.order_id = sale.order_id")).select("note.*")


def note_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the signed delay in days from order to dispatch note, null for undated notes."""
    delays = relations.get_dispatch_delays(open_tables(spark, source))
    return delays.select("dispatch_id", "order_id", "delay_days")


def delayed_notes(
    spark: SparkSession, source: Source, *, delay_days: int = 10
) -> DataFrame:
    """Return dispatch notes created more than ``delay_days`` after their order, at any time."""
    return note_delays(spark, source).where(col("delay_days") > delay_days)


def notes_per_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count dispatch notes by hour of day; notes with no creation time have a null hour."""
    notes = open_tables(spark, source).dispatch_notes
    return notes.groupBy(hour_of("creation_time").alias("hour")).agg(
        count("*").alias("note_count")
    )


def dated_notes_per_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Count each responsible employee's dispatch notes, in total and with a creation date."""
    by_employee = open_tables(spark, source).dispatch_notes.groupBy("resp_employee_id")
    return by_employee.agg(
        count("*").alias("note_count"), count("creation_date").alias("dated_notes")
    )


def mean_delay_per_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean dispatch delay per responsible employee, truncated to whole days.

    Rows are grouped by ID, so employees who share a name are reported separately.
    """
    by_employee = relations.get_dispatch_delays(open_tables(spark, source)).groupBy(
        "resp_employee_id"
    )
    return by_employee.agg(
        truncated_mean(F.sum("delay_days"), count("delay_days")).alias("mean_days")
    )
