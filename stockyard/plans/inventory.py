"""Inventory reports: stock locations, capacity utilisation and valuation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    date_sub,
    datediff,
    expr,
    greatest,
    lit,
    min_by,
    month,
    struct,
    when,
)

from stockyard.functions import bitmaps
from stockyard.functions.dates import in_year
from stockyard.functions.numbers import (
    Number,
    to_money,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from stockyard.functions.text import match_key, matches
from stockyard.operators.relational import (
    groups_containing_all,
    scalar_aggregate,
    max_rows_per_group,
)
from stockyard.plans import relations
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, Tables, open_tables

# Message used in the company's reports; Portuguese for "storage zone without stock".
NO_STOCK_MESSAGE = "ZONA FISICA SEM STOCK"


def best_seller_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the zones that have the company's best-selling product in stock.

    Orders are counted regardless of status. If the best seller is out of stock, the result is
    empty; there is no fallback to the next best seller.
    """
    t = open_tables(spark, source)
    best_seller_ref = relations.best_seller(t).select("product_ref").scalar()
    return (
        relations.stock_with_zones(t)
        .where((col("product_ref") == best_seller_ref) & (col("quantity") > 0))
        .join(t.warehouses, "warehouse_id")
        .selectExpr("name AS WarehouseName", "designation AS PhysicalZoneDesignation")
    )


def best_seller_per_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Return each warehouse's best seller and the zones that stock it there, null if none do."""
    t = open_tables(spark, source)
    product_sales = (
        t.sales_order_lines.join(
            relations.with_warehouse(t.sales_orders, t), "order_id"
        )
        .groupBy("warehouse_id", "product_ref")
        .agg(F.sum("quantity").alias("units"))
    )
    best_sellers = product_sales.groupBy("warehouse_id").agg(
        min_by("product_ref", struct(-col("units"), "product_ref")).alias(
            "product_ref"
        ),
        F.max("units").alias("units_sold"),
    )
    stock_locations = (
        relations.stock_with_zones(t)
        .where("quantity > 0")
        .selectExpr(
            "warehouse_id",
            "product_ref",
            "physical_zone_id",
            "quantity AS zone_quantity",
        )
    )
    return best_sellers.join(stock_locations, ["warehouse_id", "product_ref"], "left")


def largest_warehouse_products(t: Tables) -> DataFrame:
    """Return the distinct products in stock at the warehouse with the most employees."""
    is_largest_warehouse = col("warehouse_id") == relations.largest_warehouse_id(t)
    available_stock = relations.stock_with_zones(t).where(
        is_largest_warehouse & (col("quantity") > 0)
    )
    return available_stock.select("product_ref").distinct()


def find_covering_warehouses(t: Tables) -> DataFrame:
    """Return IDs of other warehouses with a stock row for every product in stock at the largest."""
    covering_warehouses = groups_containing_all(
        relations.stock_with_zones(t), "warehouse_id", largest_warehouse_products(t)
    )
    return covering_warehouses.where(
        col("warehouse_id") != relations.largest_warehouse_id(t)
    )


def warehouses_covering_largest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the warehouses that carry every product in stock at the one with the most employees.

    A warehouse carries a product if it has a stock row for it, even with zero quantity, and it may
    carry additional products. If the largest warehouse has no stock, the result is empty.
    """
    t = open_tables(spark, source)
    return t.warehouses.join(find_covering_warehouses(t), "warehouse_id").selectExpr(
        "name AS WarehouseName"
    )


def stocked_zones(t: Tables) -> DataFrame:
    """Return the non-empty zones with their total ``units``."""
    return t.physical_zones.join(
        relations.zone_totals(t).where("units > 0"), "physical_zone_id"
    )


def most_stocked_zones(
    spark: SparkSession, source: Source, *, warehouse: str = "XPTO"
) -> DataFrame:
    """Return the zones with the most units across the warehouses named ``warehouse``.

    Each row has either a ``PhysicalZoneDesignation`` or, if those warehouses have no stock, the
    no-stock message in ``Result``.
    """
    t = open_tables(spark, source)
    matching_warehouses = t.warehouses.where(matches("name", warehouse))
    warehouse_zones = t.physical_zones.join(
        matching_warehouses, "warehouse_id", "left_semi"
    )
    zones = stocked_zones(t.replacing(physical_zones=warehouse_zones))
    max_units = zones.agg(F.max("units").alias("units"))
    top_zones = zones.join(max_units, "units").selectExpr(
        "designation AS PhysicalZoneDesignation"
    )
    message = max_units.where("units IS NULL").select(
        lit(NO_STOCK_MESSAGE).alias("Result")
    )
    return top_zones.unionByName(message, allowMissingColumns=True)


def most_stocked_zones_everywhere(spark: SparkSession, source: Source) -> DataFrame:
    """Return the zones with the most units per warehouse, or the no-stock message if empty."""
    t = open_tables(spark, source)
    top_zones = max_rows_per_group(stocked_zones(t), "units", per=["warehouse_id"])
    return t.warehouses.join(top_zones, "warehouse_id", "left").select(
        "warehouse_id",
        "physical_zone_id",
        "designation",
        coalesce_zero("units").alias("units"),
        when(col("units").isNull(), NO_STOCK_MESSAGE).alias("message"),
    )


def zones_at_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the zones that are exactly at capacity, sorted by name descending."""
    t = open_tables(spark, source)
    return (
        t.physical_zones.join(relations.zone_totals(t), "physical_zone_id")
        .where("units = capacity_volume")
        .selectExpr("designation AS ZoneName", "warehouse_id AS WarehouseCode")
        .orderBy(match_key("ZoneName").desc())
    )


def zone_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each zone's fill ratio and state: 'empty', 'has_room', 'full' or 'overfull'.

    Each unit is assumed to have a volume of 1.
    """
    t = open_tables(spark, source)
    units = coalesce_zero("units")
    capacity = col("capacity_volume")
    fill_state = (
        when(units == 0, "empty")
        .when(units == capacity, "full")
        .when(units > capacity, "overfull")
        .otherwise("has_room")
    )
    return t.physical_zones.join(
        relations.zone_totals(t), "physical_zone_id", "left"
    ).select(
        "physical_zone_id",
        "warehouse_id",
        units.alias("units"),
        coalesce_zero("product_count").alias("product_count"),
        safe_divide(units, capacity).alias("fill_ratio"),
        fill_state.alias("fill_state"),
    )


def overstock_monthly_sales(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2019,
    factor: Number = Decimal("1.5"),
) -> DataFrame:
    """Return the monthly units sold in ``year`` for products overstocked in any warehouse.

    Overstocked means at least ``factor`` times the warehouse's minimum. Sales are company-wide,
    products that share a name are aggregated together, and rows are sorted by name and month.
    """
    t = open_tables(spark, source)
    overstocked_products = t.products.join(
        relations.overstock(t, factor), "product_ref", "left_semi"
    )
    return (
        relations.join_lines_to_orders(t)
        .where(in_year("registration_date", year))
        .groupBy("product_ref", month("registration_date").alias("Month"))
        .agg(F.sum("quantity").alias("units"))
        .join(
            overstocked_products.withColumn("name_key", match_key("name")),
            "product_ref",
        )
        .groupBy("name_key", "Month")
        .agg(F.min("name").alias("ProductName"), F.sum("units").alias("MonthlyVolume"))
        .orderBy("name_key", "Month")
        .select("ProductName", "Month", "MonthlyVolume")
    )


def stock_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Value each warehouse's stock at purchase and selling prices, and count unpriced units."""
    t = open_tables(spark, source)
    units = col("on_hand")
    purchase_price = col("purchase_price")
    sell_price = col("current_sell_price")
    valuations = (
        relations.on_hand(t)
        .join(t.products, "product_ref", "left")
        .groupBy("warehouse_id")
        .agg(
            F.sum(units).alias("units"),
            count_if(units > 0).alias("product_count"),
            sum_money(units * purchase_price).alias("cost_value"),
            sum_money(units * sell_price).alias("sell_value"),
            F.sum(when(purchase_price.isNull() | sell_price.isNull(), units)).alias(
                "unpriced_units"
            ),
        )
    )
    return (
        t.warehouses.select("warehouse_id")
        .join(valuations, "warehouse_id", "left")
        .fillna(0)
    )


def dead_stock(spark: SparkSession, source: Source, *, days: int = 365) -> DataFrame:
    """Return in-stock products with no orders in the ``days`` ending on the latest order date."""
    t = open_tables(spark, source)
    stocked_products = (
        t.stock.groupBy("product_ref")
        .agg(F.sum("quantity").alias("units"))
        .where("units > 0")
    )
    last_order_dates = (
        relations.join_lines_to_orders(t)
        .groupBy("product_ref")
        .agg(F.max("registration_date").alias("last_order_date"))
    )
    days_since_last_order = datediff(relations.latest_order_date(t), "last_order_date")
    return (
        stocked_products.join(last_order_dates, "product_ref", "left")
        .where(col("last_order_date").isNull() | (days_since_last_order >= days))
        .join(t.products, "product_ref", "left")
        .select(
            "product_ref",
            "units",
            "last_order_date",
            to_money(col("units") * col("purchase_price")).alias("cost_value"),
        )
    )


def days_of_cover(spark: SparkSession, source: Source, *, days: int = 90) -> DataFrame:
    """Estimate the days of stock cover per warehouse and product at the recent picking rate.

    The rate is measured over the ``days`` ending on the latest dispatch note date.
    """
    t = open_tables(spark, source)
    latest_dispatch_date = scalar_aggregate(t.dispatch_notes, F.max("creation_date"))
    recent_notes = t.dispatch_notes.where(
        col("creation_date") > date_sub(latest_dispatch_date, days)
    )
    picked_totals = (
        t.dispatch_note_lines.join(recent_notes.select("dispatch_id"), "dispatch_id")
        .join(t.physical_zones, "physical_zone_id")
        .groupBy("warehouse_id", "product_ref")
        .agg(F.sum("quantity").alias("picked_units"))
        .where("picked_units > 0")
    )
    return (
        picked_totals.join(
            relations.on_hand(t), ["warehouse_id", "product_ref"], "left"
        )
        .fillna(0, ["on_hand"])
        .withColumn(
            "cover_days", safe_divide(col("on_hand") * days, col("picked_units"))
        )
    )


def warehouse_range_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """For each warehouse pair, compute how much of the first's product range the second carries.

    A range is the set of products with units in stock; a product counts as carried even if its
    stock row has zero quantity. Ranges are compared as bitmaps, with 64 products per word. The
    result contains every ordered pair, so it grows quadratically with the number of warehouses.
    """
    t = open_tables(spark, source)
    product_mask = bitmaps.bit_mask("product_ref")
    bitmap_words = materialize(
        relations.stock_with_zones(t)
        .groupBy("warehouse_id", bitmaps.bitmap_word_index("product_ref").alias("word"))
        .agg(
            bit_or(when(col("quantity") > 0, product_mask).otherwise(0)).alias("held"),
            bit_or(product_mask).alias("carried"),
        )
    )
    overlap_counts = (
        bitmap_words.join(_with_other_prefix(bitmap_words, but="word"), "word")
        .groupBy("warehouse_id", "other_warehouse_id")
        .agg(
            expr("sum(bit_count(held & other_carried))").alias("covered_products"),
            expr("sum(bit_count(held & other_held))").alias("held_by_both"),
        )
    )
    range_sizes = bitmap_words.groupBy("warehouse_id").agg(
        F.sum(bit_count("held")).alias("range_size")
    )
    warehouse_ranges = t.warehouses.select("warehouse_id").join(
        range_sizes, "warehouse_id", "left"
    )
    range_size = col("range_size")
    max_range_size = greatest("range_size", "other_range_size")
    return (
        warehouse_ranges.crossJoin(_with_other_prefix(warehouse_ranges))
        .where("warehouse_id != other_warehouse_id")
        .join(overlap_counts, ["warehouse_id", "other_warehouse_id"], "left")
        .fillna(0)
        .select(
            "warehouse_id",
            "other_warehouse_id",
            range_size.alias("required_products"),
            "covered_products",
            ((range_size > 0) & (col("covered_products") == range_size)).alias(
                "covers"
            ),
            ((range_size > 0) & (col("held_by_both") == max_range_size)).alias(
                "same_range"
            ),
        )
    )


def _with_other_prefix(df: DataFrame, but: str | None = None) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != but}
    )
