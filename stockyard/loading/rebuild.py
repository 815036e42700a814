"""End-to-end rebuild: reset the database, load it and write the standard reports."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stockyard.loading.tables import load_dataset, row_counts
from stockyard.plans import inventory, logistics, sales, staff
from stockyard.session import run_concurrently
from stockyard.sources.database import Database
from stockyard.sources.editions import Editions
from stockyard.sources.files import write_and_read
from stockyard.sources.frames import create_small_df
from stockyard.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        inventory.best_seller_locations,
        inventory.warehouses_covering_largest,
        inventory.most_stocked_zones,
        inventory.zones_at_capacity,
        sales.backlog_above_region,
        staff.big_order_sellers,
        inventory.overstock_monthly_sales,
        staff.staff_outselling_supervisors,
        logistics.late_morning_dispatches,
        staff.largest_warehouse_workload,
        staff.largest_warehouse_profit_lines,
        logistics.dispatch_lead_time,
    )
}


def rebuild_and_report(
    spark: SparkSession,
    source: Source,
    *,
    database: str | None = None,
    output: str | None = None,
    buckets: int | None = None,
    parameters: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Drop, create and load the tables, then write the standard reports and count their rows.

    ``parameters`` maps report names to keyword arguments. Each report gets its own directory in one
    version under ``output``, which is published only once all twelve are complete. For
    ``buckets``, see :func:`stockyard.loading.tables.create_tables`.
    """
    parameters = parameters or {}
    _validate_parameters(parameters)
    source_tables = open_tables(spark, source)
    # Fail fast on a mistyped source path, before the existing tables are dropped.
    for table in source_tables.listed():
        source_tables[table.name].select(*table.columns)

    target = Database.open(spark, database)
    target.drop_tables()
    target.create_tables(buckets)
    for table in (
        load_dataset(spark, source_tables, database=target.name)
        .where("NOT accepted")
        .collect()
    ):
        log.warning(
            "%s was rejected and is empty; audit_stored_tables tells why.",
            table.table_name,
        )

    with Editions(spark, output).publishing() as version_dir:
        written_reports = write_reports(
            spark, STANDARD_REPORTS, target.tables(), version_dir, parameters
        )
    return create_small_df(
        spark, row_counts(written_reports).items(), "report string, row_count bigint"
    )


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[..., DataFrame]],
    tables: Tables,
    folder: str,
    parameters: Mapping[str, Mapping[str, Any]] | None = None,
) -> dict[str, DataFrame]:
    """Write each report to ``<folder>/<name>`` and return the written DataFrames by name."""

    def write_report(name: str) -> DataFrame:
        rows = reports[name](spark, tables, **(parameters or {}).get(name, {}))
        return write_and_read(rows, f"{folder}/{name}")

    return dict(zip(reports, run_concurrently(spark, write_report, reports)))


def _validate_parameters(parameters: Mapping[str, Mapping[str, Any]]) -> None:
    for name, kwargs in parameters.items():
        if name not in STANDARD_REPORTS:
            raise ValueError(f"{name} is not one of the standard reports.")
        inspect.signature(STANDARD_REPORTS[name]).bind_partial(**kwargs)
