"""Running totals, ranks and percentiles over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
)

from stockyard.functions.numbers import coalesce_zero
from stockyard.operators.joins import attach
from stockyard.sources.scratch import materialize


def with_preceding_totals(
    df: DataFrame,
    per: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry of ``totals``, summed over preceding rows in the ``per`` group.

    ``order`` must be unique within a group, and the ``per`` columns must not be null. The first row
    of each group gets 0. If ``per`` is empty, all rows form one group.

    A plain window would sort each group in one task. Instead, rows are range-partitioned into evenly
    sized blocks, the window runs within each block, and the group's subtotals from earlier blocks
    are added as offsets. The blocks are materialized so task retries cannot change their boundaries.
    """
    partitioned = df.repartitionByRange(*per, *order)
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))
    offset_cols = {f"_carried_{name}": col(name) for name in totals}
    block_offsets = (
        blocks.groupBy(*per, "_block")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .withColumns(
            _preceding_sum_columns(per, ["_block"], offset_cols | {"_earlier": lit(1)})
        )
        .where("_earlier > 0")
        .select(*per, "_block", *offset_cols)
    )
    return (
        blocks.withColumns(_preceding_sum_columns(["_block", *per], order, totals))
        # Broadcast at most one row per block: only its first group can start in an earlier block.
        .join(broadcast(block_offsets), [*per, "_block"], "left")
        .withColumns(
            {name: col(name) + coalesce_zero(f"_carried_{name}") for name in totals}
        )
        .select(*df.columns, *totals)
    )


def _preceding_sum_columns(
    per: Sequence[str], order: Sequence[Column | str], totals: Mapping[str, Column]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*per)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: coalesce_zero(F.sum(value).over(window)) for name, value in totals.items()
    }


def with_rank(
    df: DataFrame, per: Sequence[str], measure: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the SQL ``RANK`` by descending ``measure`` within each ``per`` group."""
    tie_counts = df.groupBy(*per, measure).agg(count("*").alias("_tied"))
    preceding = with_preceding_totals(
        tie_counts, per, [desc(measure)], {"_ahead": col("_tied")}
    )
    ranks = preceding.select(*per, measure, (col("_ahead") + 1).alias(rank_col))
    return attach(df, ranks, [*per, measure])


def cumulative_histogram(
    df: DataFrame, per: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``frequency``, ``at_or_below`` and ``group_size`` counts for each group and value.

    Intended for low-cardinality values, such as days. The window processes one row per distinct
    value, regardless of group size.
    """
    group_window = Window.partitionBy(*per)
    return (
        df.groupBy(*per, value_col)
        .agg(count("*").alias("frequency"))
        .withColumn(
            "at_or_below", F.sum("frequency").over(group_window.orderBy(value_col))
        )
        .withColumn("group_size", F.sum("frequency").over(group_window))
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the lowest value that covers ``percent`` of the rows."""
    reaches_percentile = col("at_or_below") * 100 >= col("group_size") * percent
    return F.min(when(reaches_percentile, col(value_col)))
