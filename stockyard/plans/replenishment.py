"""Replenishment planning: shortfalls, warehouse transfers and allocation to pending orders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from stockyard.functions import bitmaps
from stockyard.functions.geo import distance_km
from stockyard.functions.numbers import to_money, coalesce_zero
from stockyard.operators.joins import attach
from stockyard.operators.relational import scalar_aggregate
from stockyard.operators.running import with_preceding_totals
from stockyard.operators.transport import min_cost_moves
from stockyard.plans import relations
from stockyard.sources.editions import Editions
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, Tables, open_tables

_STOCK_KEY = ["warehouse_id", "product_ref"]


def stock_shortfalls(spark: SparkSession, source: Source) -> DataFrame:
    """Return products below minimum stock in each warehouse, with their reorder cost."""
    t = open_tables(spark, source)
    return (
        t.stock_definitions.join(relations.on_hand(t), _STOCK_KEY, "left")
        .fillna(0, ["on_hand"])
        .withColumn("shortfall", col("min_stock") - col("on_hand"))
        .where("shortfall > 0")
        .join(t.products, "product_ref", "left")
        .withColumn("reorder_cost", to_money(col("shortfall") * col("purchase_price")))
        .select(*_STOCK_KEY, "min_stock", "on_hand", "shortfall", "reorder_cost")
    )


def suggested_minimums(
    spark: SparkSession,
    source: Source,
    *,
    weeks: int = 52,
    lead_weeks: float = 2.0,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Suggest a minimum stock for each warehouse and product picked in the last ``weeks``.

    The minimum covers mean demand over the lead time (``lead_weeks``) plus ``safety_factor``
    standard deviations of that demand; 1.65 gives a 95% service level. Weeks are counted back from
    the latest dispatch note, and those without picks count as 0.
    """
    t = open_tables(spark, source)
    age_days = datediff(
        scalar_aggregate(t.dispatch_notes, F.max("creation_date")), "creation_date"
    )
    notes = t.dispatch_notes.select("dispatch_id", floor(age_days / 7).alias("week"))
    total = F.sum("units")
    sum_squares = F.sum(F.pow("units", 2))
    stddev = sqrt(greatest(weeks * sum_squares - F.pow(total, 2), lit(0.0))) / weeks
    reorder_point = (
        lead_weeks * total / weeks + safety_factor * math.sqrt(lead_weeks) * stddev
    )
    return (
        t.dispatch_note_lines.join(notes.where(col("week") < weeks), "dispatch_id")
        .join(t.physical_zones, "physical_zone_id")
        .groupBy(*_STOCK_KEY, "week")
        .agg(F.sum("quantity").alias("units"))
        .groupBy(*_STOCK_KEY)
        .agg(
            (total / weeks).alias("weekly_units"),
            ceil(reorder_point).alias("suggested_min"),
        )
        .join(t.stock_definitions, _STOCK_KEY, "left")
    )


def _get_warehouse_locations(t: Tables) -> DataFrame:
    """Return warehouse coordinates as a ``site`` struct, skipping rows where either is null."""
    geocoded = t.warehouses.dropna(subset=["latitude", "longitude"])
    return geocoded.select(
        "warehouse_id", struct("latitude", "longitude").alias("site")
    )


def nearest_surplus_source(spark: SparkSession, source: Source) -> DataFrame:
    """Find the nearest warehouse with enough surplus to cover each shortfall in full.

    Shortfalls are evaluated independently, so the same surplus may be matched more than once; see
    :func:`stock_rebalancing_plan` for a jointly feasible set of transfers. The source warehouse is
    null if no warehouse has enough surplus, or if coordinates are missing.
    """
    t = open_tables(spark, source)
    balances = materialize(relations.stock_balances(t))
    shortfalls = (
        balances.where("balance < 0")
        .select(*_STOCK_KEY, (-col("balance")).alias("shortfall"))
        .join(_get_warehouse_locations(t), "warehouse_id", "left")
    )
    surpluses = (
        balances.where("balance > 0")
        .join(_get_warehouse_locations(t), "warehouse_id")
        .selectExpr(
            "product_ref AS spare_product",
            "warehouse_id AS source_warehouse_id",
            "balance AS spare",
            "site AS source_site",
        )
    )
    # Each shortfall joins to at most one surplus per warehouse, pre-aggregated before the shuffle.
    can_supply = expr(
        "product_ref = spare_product AND spare >= shortfall AND site IS NOT NULL"
    )
    distance = when(
        col("spare").isNotNull(), distance_km(col("site"), col("source_site"))
    )
    return (
        shortfalls.join(surpluses, can_supply, "left")
        .groupBy(*_STOCK_KEY, "shortfall")
        .agg(
            F.min(struct(distance.alias("distance_km"), "source_warehouse_id")).alias(
                "nearest"
            )
        )
        .select(
            *_STOCK_KEY,
            "shortfall",
            "nearest.source_warehouse_id",
            "nearest.distance_km",
        )
    )


def stock_rebalancing_plan(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Plan transfers that cover as much of the shortfall as possible at minimum distance.

    Publishes the ``transfers`` table under ``output`` and returns one summary row per product.
    Each product is an independent transportation problem with at most one node per warehouse,
    regardless of the number of stock rows. Warehouses without coordinates are excluded.
    """
    t = open_tables(spark, source)
    costs = flatten(
        transform(
            "givers",
            lambda src: transform(
                "takers", lambda dst: distance_km(src.site, dst.site)
            ),
        )
    )
    problems = _build_transport_problems(t).withColumn("costs", costs).hint("rebalance")
    moves = min_cost_moves(col("givers.units"), col("takers.units"), col("costs"))
    origin = col("givers")[col("giver")]
    destination = col("takers")[col("taker")]
    total_columns = ["units_short", "units_spare"]
    transfers = materialize(
        problems.select("*", inline(moves)).select(
            "product_ref",
            origin.warehouse_id.alias("source_warehouse_id"),
            destination.warehouse_id.alias("destination_warehouse_id"),
            "units",
            distance_km(origin.site, destination.site).alias("distance_km"),
            *total_columns,
        )
    )
    with Editions(spark, output).publishing() as version_path:
        transfers.drop(*total_columns).write.parquet(f"{version_path}/transfers")
    return transfers.groupBy("product_ref", *total_columns).agg(
        F.sum("units").alias("units_moved"),
        F.sum(col("units") * col("distance_km")).alias("unit_km"),
    )


def _build_transport_problems(t: Tables) -> DataFrame:
    """Collect supply (``givers``) and demand (``takers``) nodes for each product that has both."""
    units = F.abs("balance")
    has_surplus = col("balance") > 0
    node = struct("warehouse_id", units.alias("units"), "site")
    return (
        relations.stock_balances(t)
        .where("balance != 0")
        .join(_get_warehouse_locations(t), "warehouse_id")
        .groupBy("product_ref")
        .agg(
            F.sum(when(~has_surplus, units)).alias("units_short"),
            F.sum(when(has_surplus, units)).alias("units_spare"),
            sort_array(collect_list(when(has_surplus, node))).alias("givers"),
            sort_array(collect_list(when(~has_surplus, node))).alias("takers"),
        )
        .where("units_short > 0 AND units_spare > 0")
    )


def pending_order_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each warehouse's stock to its pending order lines, oldest first (FIFO)."""
    t = open_tables(spark, source)
    pending_orders = relations.with_warehouse(
        t.sales_orders.where(relations.is_pending()), t
    )
    pending_orders = pending_orders.select(
        "order_id", "warehouse_id", "registration_date"
    )
    lines = t.sales_order_lines.join(pending_orders, "order_id")
    # Union stock in as null-dated rows that sort first, avoiding a skewed join on hot products.
    running_totals = with_preceding_totals(
        lines.unionByName(relations.on_hand(t), allowMissingColumns=True),
        per=_STOCK_KEY,
        order=[asc_nulls_first("registration_date"), asc_nulls_first("order_id")],
        totals={"units_ahead": col("quantity"), "supply": col("on_hand")},
    )
    remaining_stock = greatest(col("supply") - col("units_ahead"), lit(0))
    return running_totals.where("order_id IS NOT NULL").select(
        "order_id",
        "product_ref",
        "warehouse_id",
        "quantity",
        "units_ahead",
        least(remaining_stock, "quantity").alias("allocated"),
    )


def single_warehouse_fillable_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count the warehouses that could ship each non-empty pending order in full.

    Also returns the lowest eligible warehouse ID. Orders are evaluated independently and do not
    reserve stock. Eligible warehouses are encoded as bitmaps of 64 IDs each, so a line is not
    duplicated for every warehouse that stocks its product.
    """
    t = open_tables(spark, source)
    pending_orders = t.sales_orders.where(relations.is_pending())
    lines = materialize(relations.get_lines_for_orders(pending_orders, t))
    demand_key = ["product_ref", "quantity"]
    warehouse_bitmaps = (
        lines.select(*demand_key)
        .distinct()
        .join(relations.on_hand(t), "product_ref")
        .where("on_hand >= quantity")
        .groupBy(*demand_key, bitmaps.bitmap_word_index("warehouse_id").alias("word"))
        .agg(bit_or(bitmaps.bit_mask("warehouse_id")).alias("able"))
    )
    line_counts = lines.groupBy("order_id").agg(count("*").alias("line_count"))
    order_bitmaps = (
        attach(lines, warehouse_bitmaps, demand_key)
        .groupBy("order_id", "word")
        .agg(count("*").alias("line_count"), bit_and("able").alias("able"))
        .where("able != 0")
    )
    return (
        line_counts.join(order_bitmaps, ["order_id", "line_count"], "left")
        .groupBy("order_id", "line_count")
        .agg(
            coalesce_zero(F.sum(bit_count("able"))).alias("warehouse_count"),
            F.min(bitmaps.lowest_set_id("word", "able")).alias("first_warehouse_id"),
        )
    )
