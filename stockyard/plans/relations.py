"""Shared business definitions used by multiple reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, struct

from stockyard.functions.dates import in_year
from stockyard.functions.numbers import Number, exact, coalesce_zero
from stockyard.functions.text import matches
from stockyard.operators.relational import scalar_aggregate, top_group
from stockyard.operators.tasks import (
    rebalance_by_key,
    with_hash_join_hint,
    repartition_by_workload,
)
from stockyard.schema import CANCELLED, PENDING
from stockyard.sources.tables import Tables


def zone_totals(t: Tables) -> DataFrame:
    """Return total ``units`` and the in-stock ``product_count`` for each zone with stock rows."""
    return t.stock.groupBy("physical_zone_id").agg(
        F.sum("quantity").alias("units"),
        count_if(col("quantity") > 0).alias("product_count"),
    )


def stock_with_zones(t: Tables) -> DataFrame:
    """Return stock rows with the ``warehouse_id`` and ``designation`` of their zone."""
    zones = t.physical_zones.select("physical_zone_id", "warehouse_id", "designation")
    return t.stock.join(zones, "physical_zone_id")


def on_hand(t: Tables) -> DataFrame:
    """Sum units ``on_hand`` across zones for each warehouse and product with a stock row."""
    by_product = stock_with_zones(t).groupBy("warehouse_id", "product_ref")
    return by_product.agg(F.sum("quantity").alias("on_hand"))


def stock_balances(t: Tables) -> DataFrame:
    """Return on-hand minus minimum stock per warehouse and product. Missing values count as 0."""
    on_hand = stock_with_zones(t).selectExpr(
        "warehouse_id", "product_ref", "bigint(quantity) AS units"
    )
    negated_minimums = t.stock_definitions.selectExpr(
        "warehouse_id", "product_ref", "-bigint(min_stock) AS units"
    )
    by_product = on_hand.unionByName(negated_minimums).groupBy(
        "warehouse_id", "product_ref"
    )
    return by_product.agg(F.sum("units").alias("balance"))


def overstock(t: Tables, factor: Number) -> DataFrame:
    """Return stock definitions with stock rows totalling at least ``factor`` times the minimum."""
    stock_levels = t.stock_definitions.join(on_hand(t), ["warehouse_id", "product_ref"])
    return stock_levels.where(col("on_hand") >= col("min_stock") * exact(factor))


def best_seller(t: Tables) -> DataFrame:
    """Return the product with the highest ``total`` units ordered, breaking ties by lowest key."""
    return top_group(t.sales_order_lines, "product_ref", F.sum("quantity"))


def largest_warehouse_id(t: Tables) -> Column:
    """Return a scalar subquery for the warehouse with the most employees (lowest ID on ties)."""
    return (
        top_group(t.employees, "warehouse_id", count("*"))
        .select("warehouse_id")
        .scalar()
    )


def get_supervisor_ids(employees: DataFrame) -> DataFrame:
    """Return the distinct supervisor IDs of the given employees as ``employee_id``."""
    return (
        employees.select(col("supervisor_id").alias("employee_id")).dropna().distinct()
    )


def get_non_supervisors(t: Tables) -> DataFrame:
    """Return employees who do not supervise anyone, including themselves."""
    return t.employees.join(get_supervisor_ids(t.employees), "employee_id", "left_anti")


def count_orders_by_employee(orders: DataFrame) -> DataFrame:
    """Return the ``order_count`` of each salesperson in ``orders``, keyed by ``employee_id``."""
    by_salesperson = orders.groupBy(col("salesperson_id").alias("employee_id"))
    return by_salesperson.agg(count("*").alias("order_count"))


def get_salesperson_warehouses(t: Tables) -> DataFrame:
    return t.employees.select(
        col("employee_id").alias("salesperson_id"), "warehouse_id"
    )


def with_warehouse(orders: DataFrame, t: Tables) -> DataFrame:
    """Add the salesperson's ``warehouse_id``, dropping orders with no matching salesperson."""
    return orders.join(get_salesperson_warehouses(t), "salesperson_id")


def is_pending() -> Column:
    return matches("status", PENDING)


def is_not_cancelled() -> Column:
    """Return a predicate for non-cancelled orders, including those with a null status."""
    return col("status").isNull() | ~matches("status", CANCELLED)


def first_order_date(t: Tables) -> Column:
    return scalar_aggregate(t.sales_orders, F.min("registration_date"))


def latest_order_date(t: Tables) -> Column:
    """Return the latest order date, used as the as-of date to keep reports reproducible."""
    return scalar_aggregate(t.sales_orders, F.max("registration_date"))


def get_warehouse_backlogs(t: Tables, status: str, start: date, end: date) -> DataFrame:
    """Return warehouses with orders matching a status and date range, and their ``order_count``."""
    orders = t.sales_orders.where(col("registration_date").between(start, end))
    return (
        count_orders_by_employee(orders.where(matches("status", status)))
        .join(t.employees, "employee_id")
        .groupBy("warehouse_id")
        .agg(F.sum("order_count").alias("order_count"))
        .join(t.warehouses, "warehouse_id")
    )


def max_backlog_in_region(t: Tables, backlogs: DataFrame, region: str) -> Column:
    """Return the highest warehouse ``order_count`` in a region, or 0, as a scalar subquery."""
    regions = t.geographic_zones.where(matches("designation", region))
    return scalar_aggregate(
        backlogs.join(regions, "id_geo_zone", "left_semi"),
        coalesce_zero(F.max("order_count")),
    )


def join_lines_to_orders(t: Tables) -> DataFrame:
    """Join order lines to their orders."""
    return t.sales_order_lines.join(t.sales_orders, "order_id")


def with_line_amounts(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Add ``product_name``, ``line_value`` and ``profit`` to order lines, using current prices.

    Order lines do not store a price. An amount is null if the product or a required price is
    missing.
    """
    products = t.products.select(
        "product_ref",
        col("name").alias("product_name"),
        "current_sell_price",
        "purchase_price",
    )
    price = col("current_sell_price")
    quantity = col("quantity")
    return (
        (t.sales_order_lines if lines is None else lines)
        .join(products, "product_ref", "left")
        .withColumn("line_value", quantity * price)
        .withColumn("profit", quantity * (price - col("purchase_price")))
    )


def with_order_totals(
    orders: DataFrame, t: Tables, lines: DataFrame | None = None
) -> DataFrame:
    """Add each order's ``line_count``, ``units``, ``revenue`` and ``profit``.

    A total is null if there are no values to aggregate. ``profit_lines`` counts the lines with a
    non-null profit. Lines are aggregated before the join to orders. The price lookup, aggregation
    and join run in separate stages.
    """
    priced_lines = with_line_amounts(
        t.replacing(products=with_hash_join_hint(t.products)), lines
    )
    totals = (
        rebalance_by_key(priced_lines, "order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_value").alias("revenue"),
            F.sum("profit").alias("profit"),
            count("profit").alias("profit_lines"),
        )
    )
    # Repartitioning a subset of orders would prevent skew-join optimisation of the line lookup.
    if lines is None:
        order_count = t.sales_orders.count()
        orders, totals = (
            repartition_by_workload(df, ["order_id"], order_count)
            for df in (orders, totals)
        )
    return orders.join(totals, "order_id", "left")


def with_order_size(orders: DataFrame, t: Tables) -> DataFrame:
    """Add each order's ``line_count`` and ``units`` (0 if no lines) without reading prices."""
    order_sizes = t.sales_order_lines.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
    return orders.join(order_sizes, "order_id", "left").fillna(
        0, ["line_count", "units"]
    )


def get_lines_for_orders(orders: DataFrame, t: Tables) -> DataFrame:
    """Return the lines of the given orders, so that only those lines need a price lookup."""
    return t.sales_order_lines.join(orders.select("order_id"), "order_id")


def get_high_value_orders(t: Tables, year: int, revenue_threshold: Number) -> DataFrame:
    """Return orders in ``year`` whose ``revenue`` exceeds ``revenue_threshold``."""
    orders = t.sales_orders.where(in_year("registration_date", year))
    lines = with_line_amounts(t, t.sales_order_lines.join(orders, "order_id"))
    # Group by a struct so that Spark can still split skewed partitions in the join.
    return (
        lines.groupBy(struct("order_id", "salesperson_id").alias("sale"))
        .agg(F.sum("line_value").alias("revenue"))
        .where(col("revenue") > exact(revenue_threshold))
        .select("sale.*", "revenue")
    )


def get_salesperson_ids(orders: DataFrame) -> DataFrame:
    """Return the distinct salesperson IDs of the given orders as ``employee_id``."""
    return orders.select(col("salesperson_id").alias("employee_id")).distinct()


def get_salesperson_ids_for_product(t: Tables, product_name: str) -> DataFrame:
    """Return the distinct ``employee_id`` values of those who sold a product with this name."""
    matching_products = t.products.where(matches("name", product_name)).select(
        "product_ref"
    )
    lines = t.sales_order_lines.join(matching_products, "product_ref")
    return get_salesperson_ids(t.sales_orders.join(lines, "order_id", "left_semi"))


def get_dispatch_delays(t: Tables) -> DataFrame:
    """Join dispatch notes to orders and add ``delay_days`` since the order (null if undated)."""
    dispatches = t.dispatch_notes.join(t.sales_orders, "order_id")
    return dispatches.withColumn(
        "delay_days", datediff("creation_date", "registration_date")
    )


def with_first_dispatch(orders: DataFrame, t: Tables) -> DataFrame:
    """Add each order's ``first_dispatch_date``, or null if it has no dated dispatch note."""
    first_dispatches = t.dispatch_notes.groupBy("order_id").agg(
        F.min("creation_date").alias("first_dispatch_date")
    )
    return orders.join(first_dispatches, "order_id", "left")


def get_transport_costs(t: Tables) -> DataFrame:
    """Return transports with their ``order_id`` and ``cost``.

    Exports denormalise the order ID and hourly rate onto each transport; flat tables need joins.
    """
    transports = t.transports
    if "order_id" not in transports.columns:
        transports = transports.join(
            t.dispatch_notes.select("dispatch_id", "order_id"), "dispatch_id"
        )
    if "cost_per_hour" not in transports.columns:
        rates = t.carriers.select("carrier_id", "cost_per_hour")
        transports = transports.join(rates, "carrier_id", "left")
    return transports.withColumn("cost", col("hours_used") * col("cost_per_hour"))
