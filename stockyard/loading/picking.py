"""Generate pick lists for outstanding order quantities and deduct the picks from stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockyard.functions.numbers import coalesce_zero
from stockyard.operators.packing import allocate_to_bins
from stockyard.plans import relations
from stockyard.schema import TABLES
from stockyard.sources.editions import Editions
from stockyard.sources.scratch import freeing_scratch, materialize
from stockyard.sources.tables import Source, Tables, open_tables

_LINE_KEY = ["order_id", "product_ref"]
_POSITION_KEY = ["warehouse_id", "product_ref"]


def pick_and_post_stock(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Generate pick lists for pending orders' outstanding units and deduct the picks from stock.

    Within each warehouse, stock is allocated to the oldest orders first, from zones in ascending id
    order, so a line may be split or partially filled. ``left_in_zone`` is the balance after each
    pick.

    One version under ``output`` contains the ``picks``, partitioned by warehouse, and the remaining
    ``stock``. Every run starts from the stored stock, so reruns are idempotent.
    """
    tables = open_tables(spark, source)
    stock_key = list(TABLES["stock"].key)
    with Editions(spark, output).publishing() as version_dir, freeing_scratch():
        open_lines = materialize(_open_lines(tables))
        available_stock = relations.stock_with_zones(tables).where("quantity > 0")
        available_stock = available_stock.join(
            open_lines.select(*_POSITION_KEY).distinct(), _POSITION_KEY
        )
        allocations = allocate_to_bins(
            open_lines,
            materialize(
                available_stock.selectExpr(
                    *_POSITION_KEY, "physical_zone_id", "quantity AS size"
                )
            ),
            per=_POSITION_KEY,
            item_order=["registration_date", "order_id"],
            bin_order=["physical_zone_id"],
        )
        picks = allocations.where("physical_zone_id IS NOT NULL").selectExpr(
            *(*_LINE_KEY, "physical_zone_id", "warehouse_id"),
            "size AS picked_units",
            "room AS left_in_zone",
        )
        writer = picks.hint("rebalance", "warehouse_id").write.partitionBy(
            "warehouse_id"
        )
        writer.parquet(f"{version_dir}/picks")
        picks = (
            spark.read.schema(picks.schema)
            .parquet(f"{version_dir}/picks")
            .select(*picks.columns)
        )

        balances = picks.groupBy(*stock_key).agg(
            F.min("left_in_zone").cast("int").alias("left")
        )
        joined = tables.stock.join(balances, stock_key, "left")
        stock = joined.selectExpr(*stock_key, "coalesce(left, quantity) AS quantity")
        stock.write.parquet(f"{version_dir}/stock")
    return picks


def _open_lines(tables: Tables) -> DataFrame:
    """Return pending order lines not fully dispatched, with the outstanding units as ``size``."""
    pending = relations.with_warehouse(
        tables.sales_orders.where(relations.is_pending()), tables
    )
    pending = materialize(
        pending.select("order_id", "warehouse_id", "registration_date")
    )
    dispatched = (
        tables.dispatch_note_lines.join(
            tables.dispatch_notes.join(pending, "order_id"), "dispatch_id"
        )
        .groupBy(*_LINE_KEY)
        .agg(F.sum("quantity").alias("sent"))
    )
    outstanding = (col("quantity") - coalesce_zero("sent")).alias("size")
    lines = tables.sales_order_lines.join(pending, "order_id").join(
        dispatched, _LINE_KEY, "left"
    )
    return lines.select(
        *_LINE_KEY, "warehouse_id", "registration_date", outstanding
    ).where("size > 0")
