"""Upsert raw rows into stored tables with last-write-wins semantics.

Each job publishes one version under ``output`` containing the merged table, under its own name,
and ``set_aside``, the rejected raw rows with a ``reason``. The stored table is never modified; read
the result through :class:`stockyard.sources.editions.WorkingCopy`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, date_sub, lead, least, struct, when

from stockyard.operators.joins import anti_join_large, with_exists_flag
from stockyard.operators.relational import latest_per_key, union_all
from stockyard.quality.incoming import (
    ARRIVAL_ORDER_COLUMNS,
    RAW_COLUMNS,
    drop_redeliveries,
    parse_raw_rows,
)
from stockyard.schema import TABLES, Table
from stockyard.sources.editions import Editions
from stockyard.sources.files import write_and_read
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, Tables, open_tables


class MergeResult(NamedTuple):
    """A table's merged ``rows`` (all declared columns) and rejected raw rows (``set_aside``)."""

    table: Table
    rows: DataFrame
    set_aside: DataFrame


def upsert_stock_counts(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert stock balances from the latest count for each existing zone and product.

    ``merge_action`` is 'inserted', 'updated' or, if the quantity is the same, 'unchanged'.
    """
    return publish(
        Editions(spark, output), build_stock_merge(open_tables(spark, source))
    )[0]


def build_stock_merge(tables: Tables) -> MergeResult:
    table = TABLES["stock"]
    stock_counts = _validate_raw_rows(
        tables, table, parents=["physical_zones", "products"]
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new.quantity") != col("old.quantity"), "updated")
        .otherwise("unchanged")
    )
    merged = _join_old_and_new(tables, table, stock_counts).select(
        *table.key, "kept.*", action.alias("merge_action")
    )
    return MergeResult(table, merged, _get_rejected_rows(stock_counts))


def upsert_sales_orders(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert new orders and status changes, replacing the whole row with the latest record.

    Each record must reference an existing salesperson. ``merge_action`` is 'inserted', 'replaced'
    or 'kept'.
    """
    return publish(
        Editions(spark, output), build_orders_merge(open_tables(spark, source))
    )[0]


def build_orders_merge(tables: Tables) -> MergeResult:
    table = TABLES["sales_orders"]
    order_changes = _validate_raw_rows(tables, table, parents=["employees"])
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .otherwise("replaced")
    )
    merged = _join_old_and_new(tables, table, order_changes).select(
        *table.key, "kept.*", action.alias("merge_action")
    )
    return MergeResult(table, merged, _get_rejected_rows(order_changes))


def merge_price_changes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge new prices into the price history, ending each interval before the next one starts.

    Intervals are deduplicated by product and start date, keeping the latest incoming one, or else
    the stored one with the highest id. Gaps are preserved, and adjacent intervals with equal prices
    are not combined. The published table also includes each interval's ``history_id``.
    """
    [history] = publish(
        Editions(spark, output), build_prices_merge(open_tables(spark, source))
    )
    return history.select(
        "product_ref", "start_date", "end_date", "sell_price", "is_incoming"
    )


def build_prices_merge(tables: Tables) -> MergeResult:
    table = TABLES["price_history"]
    price_changes = _validate_raw_rows(tables, table, parents=["products"])
    incoming = price_changes.where("reason IS NULL").selectExpr(
        *table.columns, *ARRIVAL_ORDER_COLUMNS, "true AS is_incoming"
    )
    stored = tables.price_history.selectExpr(*table.columns, "false AS is_incoming")
    deduplicated = latest_per_key(
        stored.unionByName(incoming, allowMissingColumns=True),
        key=["product_ref", "start_date"],
        order=["is_incoming", *ARRIVAL_ORDER_COLUMNS, "history_id"],
    )
    # Each window partition has at most one row per calendar day.
    next_start = lead("start_date").over(
        Window.partitionBy("product_ref").orderBy("start_date")
    )
    end_date = least("end_date", date_sub(next_start, 1))
    merged = deduplicated.withColumn("end_date", end_date).select(
        *table.columns, "is_incoming"
    )
    return MergeResult(table, merged, _get_rejected_rows(price_changes))


def _validate_raw_rows(
    tables: Tables, table: Table, parents: Sequence[str]
) -> DataFrame:
    """Parse a table's raw rows and add a ``reason``: a validation error, 'orphan' or null."""
    rows = materialize(
        parse_raw_rows(tables.incoming_rows, table.name).withColumnRenamed(
            "fault", "reason"
        )
    )
    for fk in table.foreign_keys:
        if fk.parent in parents:
            parent_keys = (
                tables[fk.parent].select(*TABLES[fk.parent].key).toDF(*fk.columns)
            )
            reason = coalesce("reason", when(~col("known"), "orphan"))
            rows = (
                with_exists_flag(rows, parent_keys, fk.columns, "known")
                .withColumn("reason", reason)
                .drop("known")
            )
    return materialize(rows)


def _join_old_and_new(tables: Tables, table: Table, validated: DataFrame) -> DataFrame:
    """Return each key's non-key columns as structs ``old``, ``new`` and ``kept`` (the newer one).

    A full outer join would shuffle the whole stored table. This only scans it, as long as the
    changes are small enough to broadcast.
    """
    key_columns = list(table.key)
    values = struct(*[name for name in table.columns if name not in key_columns])
    valid = validated.where("reason IS NULL").select(
        *key_columns, *ARRIVAL_ORDER_COLUMNS, values.alias("new")
    )
    new = latest_per_key(valid, key_columns, ARRIVAL_ORDER_COLUMNS).drop(
        *ARRIVAL_ORDER_COLUMNS
    )
    old = tables[table.name].select(*key_columns, values.alias("old"))
    joined = old.join(new, key_columns, "left").unionByName(
        anti_join_large(new, old, key_columns), allowMissingColumns=True
    )
    return joined.withColumn("kept", coalesce("new", "old"))


def _get_rejected_rows(validated: DataFrame) -> DataFrame:
    return drop_redeliveries(
        validated.where("reason IS NOT NULL").select(*RAW_COLUMNS, "reason")
    )


def publish(store: Editions, *merges: MergeResult) -> list[DataFrame]:
    """Publish the merged tables as a single version and read them back."""
    with store.publishing() as version_dir:
        union_all(merge.set_aside for merge in merges).write.parquet(
            f"{version_dir}/set_aside"
        )
        return [
            write_and_read(merge.rows, f"{version_dir}/{merge.table.name}")
            for merge in merges
        ]
