"""Ordered bin packing of divisible items, without processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from stockyard.operators.running import with_preceding_totals
from stockyard.session import run_concurrently
from stockyard.sources.scratch import materialize


def allocate_to_bins(
    items: DataFrame,
    bins: DataFrame,
    *,
    per: Sequence[str],
    item_order: Sequence[Column | str],
    bin_order: Sequence[Column | str],
) -> DataFrame:
    """Allocate each group's items to its bins in order, splitting an item when a bin is full.

    Both inputs must have the ``per`` columns and a positive integer ``size``, and share no other
    columns. Each output row has the item's columns, the bin's columns, the allocated ``size`` and
    the bin's remaining capacity, ``room``. Unallocated overflow has null bin columns and ``room``.

    Running totals map items and bins to offsets on a shared axis. Each item or bin end offset ends
    one allocation, which belongs to the item and the bin that start where the previous ones ended.
    """

    def with_start_offsets(
        df_and_order: tuple[DataFrame, Sequence[Column | str]],
    ) -> DataFrame:
        df, order = df_and_order
        return materialize(
            with_preceding_totals(df, per, order, {"start": col("size")})
        )

    items, bins = run_concurrently(
        items.sparkSession, with_start_offsets, [(items, item_order), (bins, bin_order)]
    )
    end_offsets = (
        items.selectExpr(*per, "start + size AS point", "size AS item", "0 AS bin")
        .unionByName(
            bins.selectExpr(*per, "start + size AS point", "0 AS item", "size AS bin")
        )
        .groupBy(*per, "point")
        .agg(F.sum("item").alias("item"), F.sum("bin").alias("bin"))
    )
    start_offsets = {"item_start": col("item"), "bin_start": col("bin")}
    payload_cols = [
        name
        for name in (*items.columns, *bins.columns)
        if name not in (*per, "size", "start")
    ]
    return (
        with_preceding_totals(end_offsets, per, ["point"], start_offsets)
        .select(*per, "point", *start_offsets)
        .join(
            items.drop("size").withColumnRenamed("start", "item_start"),
            [*per, "item_start"],
        )
        .join(bins.withColumnRenamed("start", "bin_start"), [*per, "bin_start"], "left")
        .withColumn("room", expr("bin_start + size - point"))
        .select(
            *per,
            *payload_cols,
            (col("point") - greatest(*start_offsets)).alias("size"),
            "room",
        )
    )
