"""Datasets partitioned by month, so that a change rewrites only the affected partitions."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockyard.functions.dates import month_start
from stockyard.operators.joins import anti_join_large
from stockyard.operators.relational import latest_per_key
from stockyard.operators.tasks import rebalance_by_key
from stockyard.plans import relations
from stockyard.quality.incoming import get_valid_rows
from stockyard.schema import TABLES
from stockyard.sources.editions import Editions, PartitionedTable
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, Tables, open_tables

_PRICED_LINES_SCHEMA = (
    "order_id bigint, product_ref bigint, order_month string, registration_date date, "
    "customer_id bigint, salesperson_id bigint, warehouse_id bigint, status string, "
    "quantity int, line_value decimal(21,2), profit decimal(22,2)"
)
_VOLUME_SCHEMA = "month_start date, product_ref bigint, units bigint, line_count bigint, added_lines bigint"
_TOTAL_COLUMNS = ("units", "line_count", "added_lines")
_COUNTED_TABLES = ("sales_orders", "sales_order_lines")


def priced_lines_dataset(store: Editions) -> PartitionedTable:
    return PartitionedTable(store, "months", _PRICED_LINES_SCHEMA, "order_month")


def monthly_volume_dataset(store: Editions) -> PartitionedTable:
    return PartitionedTable(store, "months", _VOLUME_SCHEMA, "month_start")


def publish_priced_lines(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Publish every order line with its order, warehouse, value and profit, and return the dataset.

    If ``months`` (``yyyy-MM``) is given, only those months are read and overwritten. Amounts use
    current prices. Lines with a missing order, salesperson or product are excluded.
    """
    tables = open_tables(spark, source)
    store = Editions(spark, output)
    dataset = priced_lines_dataset(store)

    month = col("registration_date").cast("string").substr(1, 7)
    orders = tables.sales_orders.withColumn("order_month", month)
    if months:
        orders = orders.where(_in_months("registration_date", months))
    lines = (
        relations.with_line_amounts(tables)
        .where("product_name IS NOT NULL")
        .join(relations.with_warehouse(orders, tables), "order_id")
        .drop("product_name", "current_sell_price", "purchase_price")
    )
    with store.publishing() as version_dir:
        dataset.write(version_dir, lines, months or dataset.partitions())
    return dataset.read()


def _in_months(column: str, months: Sequence[str]) -> Column:
    """Build a month filter from date ranges rather than strings, for Parquet predicate pushdown."""
    starts = [date.fromisoformat(f"{month}-01") for month in months]
    ends = [
        start.replace(day=calendar.monthrange(start.year, start.month)[1])
        for start in starts
    ]
    return reduce(lambda a, b: a | b, map(col(column).between, starts, ends))


def refresh_monthly_volume(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh monthly units per product with new and back-dated orders.

    The first run aggregates the stored lines. Valid incoming orders and lines are added if their
    key is not already stored, keeping the lowest ``row_id`` per key regardless of arrival order.
    Each version records those rows and their volume delta. A run rewrites only the months whose
    delta differs from the previous version, so no line is double-counted.
    """
    store = Editions(spark, output)
    tables = open_tables(spark, source)
    dataset = monthly_volume_dataset(store)
    if store.latest() is None:
        with store.publishing() as version_dir:
            stored_volume = _to_volume_rows(
                relations.join_lines_to_orders(tables), added=False
            )
            dataset.write(
                version_dir,
                _aggregate_volume(
                    rebalance_by_key(stored_volume, "month_start", "product_ref")
                ),
            )

    counted_rows = {
        name: _first_valid_new_rows(store, tables, name) for name in _COUNTED_TABLES
    }
    additions = materialize(_compute_volume_delta(tables, *counted_rows.values()))
    retractions = store.read("additions", _VOLUME_SCHEMA).withColumns(
        {c: -col(c) for c in _TOTAL_COLUMNS}
    )
    changes = materialize(
        _aggregate_volume(additions.unionByName(retractions)).where(
            " OR ".join(f"{c} != 0" for c in _TOTAL_COLUMNS)
        )
    )
    # Safe to collect: at most one value per calendar month.
    months = [
        row.month_start for row in changes.select("month_start").distinct().collect()
    ]
    unseen_rows = (
        rows.join(store.read(f"counted_{name}", rows.schema), "row_id", "left_anti")
        for name, rows in counted_rows.items()
    )
    if months or not all(rows.isEmpty() for rows in unseen_rows):
        refreshed = _aggregate_volume(dataset.read(months).unionByName(changes)).where(
            "line_count > 0"
        )
        with store.publishing() as version_dir:
            dataset.write(version_dir, refreshed, months)
            additions.write.parquet(f"{version_dir}/additions")
            for name, rows in counted_rows.items():
                rows.write.parquet(f"{version_dir}/counted_{name}")
    return dataset.read()


def _first_valid_new_rows(store: Editions, tables: Tables, name: str) -> DataFrame:
    """Return the valid row with the lowest ``row_id`` so far per key not in the stored table."""
    table = TABLES[name]
    incoming = get_valid_rows(tables.incoming_rows, name).select(
        "row_id", *table.columns
    )
    rows = incoming.unionByName(store.read(f"counted_{name}", incoming.schema))
    deduplicated = latest_per_key(
        rows.selectExpr("*", "~row_id AS seniority"), table.key, ["seniority"]
    )
    return materialize(
        anti_join_large(
            materialize(deduplicated.drop("seniority")), tables[name], table.key
        )
    )


def _compute_volume_delta(
    tables: Tables, new_orders: DataFrame, new_lines: DataFrame
) -> DataFrame:
    orders = tables.sales_orders.unionByName(new_orders.drop("row_id"))
    added_lines = orders.join(new_lines, "order_id")
    # A stored orphan line is counted once its order arrives.
    resolved_orphans = tables.sales_order_lines.join(new_orders, "order_id")
    return _aggregate_volume(
        _to_volume_rows(added_lines, added=True).unionByName(
            _to_volume_rows(resolved_orphans, added=False)
        )
    )


def _to_volume_rows(lines: DataFrame, added: bool) -> DataFrame:
    return lines.select(
        month_start("registration_date").alias("month_start"),
        "product_ref",
        col("quantity").alias("units"),
        lit(1).alias("line_count"),
        lit(int(added)).alias("added_lines"),
    )


def _aggregate_volume(volume: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    return volume.groupBy("month_start", "product_ref").agg(*totals)
