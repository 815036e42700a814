"""Warehouse slotting: assigning products to zones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
)

from stockyard.functions.numbers import Number, exact, coalesce_zero
from stockyard.operators.companions import companions
from stockyard.operators.components import with_component_id
from stockyard.operators.joins import attach
from stockyard.operators.packing import allocate_to_bins
from stockyard.operators.relational import scalar_aggregate, union_all
from stockyard.operators.running import with_preceding_totals
from stockyard.plans import relations
from stockyard.sources.scratch import materialize, materialized
from stockyard.sources.tables import Source, open_tables

_POSITION_KEY = ["warehouse_id", "product_ref"]
_ZONE_KEY = ["warehouse_id", "physical_zone_id"]
_SLOT_KEY = [*_ZONE_KEY, "product_ref"]


@materialized
def zone_reslotting_plan(
    spark: SparkSession,
    source: Source,
    *,
    min_notes: int = 2,
    merges: int = 2,
    face_share: Number = Decimal("0.25"),
    staple_share: float = 0.1,
) -> DataFrame:
    """Plan stock moves that respect zone capacity and reduce the zones visited per dispatch note.

    Products are clustered by co-occurrence, using pairs that share at least ``min_notes`` dispatch
    notes. A cluster's home zone is the one that already holds most of its stock. Each of its
    products gets a pick face there, sized at ``face_share`` of its units. The pick face of a staple
    (a product on at least ``staple_share`` of all notes) is split across the home zones. All other
    units stay in place unless their zone is full, in which case they overflow to the zones with the
    most free capacity. Stock never moves between warehouses.

    Returns one row per zone and product with current or planned stock, with ``current_units`` and
    ``planned_units``. Units that exceed a warehouse's capacity are assigned a null zone.
    """
    tables = open_tables(spark, source)
    picks = materialize(
        tables.dispatch_note_lines.select("product_ref", "dispatch_id").distinct()
    )
    products = picks.groupBy("product_ref").agg(count("*").alias("notes"))
    # In a small catalogue every product has a large share, so also require twice the average count.
    staple_threshold = greatest(
        scalar_aggregate(picks, count_distinct("dispatch_id")) * staple_share,
        scalar_aggregate(products, avg("notes")) * 2,
    )
    products = materialize(
        products.withColumn("staple", col("notes") >= staple_threshold)
    )
    clusters = _cluster_products(picks, products.where("NOT staple"), min_notes, merges)
    stock = materialize(
        relations.stock_with_zones(tables)
        .where("quantity > 0")
        .join(products, "product_ref", "left")
        .join(clusters, "product_ref", "left")
        .selectExpr(
            *_SLOT_KEY,
            "quantity",
            "notes",
            "staple",
            "coalesce(cluster, product_ref) AS cluster",
        )
    )
    zones = tables.physical_zones.selectExpr(
        *_ZONE_KEY, "bigint(floor(capacity_volume)) AS capacity"
    )
    planned = _allocate_lots_to_zones(
        _plan_target_lots(stock, _size_pick_faces(stock, face_share)), zones
    )
    return (
        stock.selectExpr(*_SLOT_KEY, "quantity AS current", "0 AS planned")
        .unionByName(planned.selectExpr(*_SLOT_KEY, "0 AS current", "size AS planned"))
        .groupBy(*_SLOT_KEY)
        .agg(
            F.sum("current").alias("current_units"),
            F.sum("planned").alias("planned_units"),
        )
    )


def _cluster_products(
    picks: DataFrame, products: DataFrame, min_notes: int, merges: int
) -> DataFrame:
    """Assign each product a ``cluster`` by merging every cluster with its nearest ``merges`` times.

    Uses affinity clustering (Bateni et al., 2017), with edge weights normalised by note count.
    """
    note_counts = products.select("product_ref", "notes")
    affinities = materialize(
        companions(picks, "dispatch_id", "product_ref")
        .where(col("meetings") >= min_notes)
        .join(note_counts.toDF("item", "own"), "item")
        .join(note_counts.toDF("companion", "theirs"), "companion")
        .selectExpr("item", "companion", "votes div (own + theirs) AS strength")
    )
    clusters = products.selectExpr("product_ref", "product_ref AS cluster")
    for _ in range(merges):
        nearest_clusters = (
            affinities.join(clusters.toDF("item", "cluster"), "item")
            .join(clusters.toDF("companion", "other"), "companion")
            .where("cluster != other")
            .groupBy("cluster", "other")
            .agg(F.sum("strength").alias("strength"))
            .groupBy("cluster")
            .agg(expr("max_by(other, (strength, other)) AS other"))
        )
        merged = with_component_id(clusters, "cluster", nearest_clusters)
        clusters = materialize(merged.selectExpr("product_ref", "group_id AS cluster"))
    return clusters


def _size_pick_faces(stock: DataFrame, face_share: Number) -> DataFrame:
    """Compute ``face``, the target pick face quantity, for each zone and product."""
    home_zones = (
        stock.where("NOT staple")
        .groupBy(*_ZONE_KEY, "cluster")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("warehouse_id", "cluster")
        .agg(
            expr(
                "max_by(physical_zone_id, (units, ~physical_zone_id)) AS physical_zone_id"
            )
        )
    )
    positions = (
        stock.groupBy(*_POSITION_KEY, "cluster", "staple", "notes")
        .agg(F.sum("quantity").alias("on_hand"))
        .withColumn("face", ceil(col("on_hand") * exact(face_share)).cast("bigint"))
    )
    home_faces = materialize(
        positions.where("NOT staple").join(home_zones, ["warehouse_id", "cluster"])
    )

    # If a staple has too few units to cover every home zone, prioritise the busiest zones.
    zone_visits = home_faces.groupBy(*_ZONE_KEY).agg(F.sum("notes").alias("visits"))
    busiest_first = [desc("visits"), "physical_zone_id"]
    ranked_zones = with_preceding_totals(
        zone_visits, ["warehouse_id"], busiest_first, {"place": lit(1)}
    )
    staples = positions.where("staple").join(
        zone_visits.groupBy("warehouse_id").count(), "warehouse_id"
    )
    staple_slots = attach(ranked_zones, staples, "warehouse_id").where(
        "place < on_hand"
    )
    return home_faces.select(*_SLOT_KEY, "cluster", "face").unionByName(
        staple_slots.selectExpr(
            *_SLOT_KEY, "cluster", "greatest(face div count, 1) AS face"
        )
    )


def _plan_target_lots(stock: DataFrame, pick_faces: DataFrame) -> DataFrame:
    """Split stock into pick face and ``reserve`` lots, filling faces from the smallest surpluses."""
    slots = materialize(
        stock.unionByName(pick_faces, allowMissingColumns=True)
        .groupBy(*_SLOT_KEY, "cluster")
        .agg(
            coalesce_zero(F.sum("quantity")).alias("held"),
            coalesce_zero(F.sum("face")).alias("face"),
        )
        .selectExpr("*", "held - face AS spare")
    )
    # Shortages sort first, so a negative preceding total is the remaining pick face shortfall.
    balances = with_preceding_totals(
        slots, _POSITION_KEY, ["spare", "physical_zone_id"], {"ahead": col("spare")}
    )
    reserve_expr = "greatest(spare + least(ahead, 0), 0)"
    lots = balances.selectExpr(
        *_SLOT_KEY,
        "cluster",
        f"stack(2, false, face, true, {reserve_expr}) AS (reserve, size)",
    )
    return lots.where("size > 0")


def _allocate_lots_to_zones(lots: DataFrame, zones: DataFrame) -> DataFrame:
    """Allocate lots to their zones, pick faces first, and move any overflow to free capacity."""
    order = ["reserve", "cluster", "product_ref"]
    allocated = materialize(
        with_preceding_totals(
            materialize(lots), _ZONE_KEY, order, {"ahead": col("size")}
        )
        .join(zones, _ZONE_KEY)
        .withColumn("fits", expr("least(size, greatest(capacity - ahead, 0))"))
    )
    zone_usage = zones.join(
        allocated.groupBy(*_ZONE_KEY).agg(F.sum("fits").alias("used")),
        _ZONE_KEY,
        "left",
    )
    relocated = allocate_to_bins(
        allocated.where("fits < size")
        .groupBy("warehouse_id", *order)
        .agg(expr("sum(size - fits) AS size")),
        zone_usage.selectExpr(*_ZONE_KEY, "capacity - coalesce(used, 0) AS size").where(
            "size > 0"
        ),
        per=["warehouse_id"],
        item_order=order,
        bin_order=[desc("size"), "physical_zone_id"],
    )
    retained = allocated.where("fits > 0").withColumn("size", col("fits"))
    return union_all(df.select(*_SLOT_KEY, "size") for df in (retained, relocated))
