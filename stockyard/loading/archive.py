"""Move closed orders and their dependent rows from the live tables to an archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, to_date, when, year

from stockyard.functions.text import matches
from stockyard.operators.relational import union_all
from stockyard.operators.tasks import rebalance_by_key
from stockyard.schema import CANCELLED, PROCESSED, TABLES
from stockyard.session import run_concurrently
from stockyard.sources import files
from stockyard.sources.editions import Editions
from stockyard.sources.frames import create_small_df
from stockyard.sources.scratch import freeing_scratch, materialize
from stockyard.sources.tables import Source, Tables, open_tables

# Tables to archive, each with the key that joins it to its order or dispatch note.
_ARCHIVE_JOIN_KEYS = {
    "sales_orders": "order_id",
    "sales_order_lines": "order_id",
    "dispatch_notes": "order_id",
    "dispatch_note_lines": "dispatch_id",
    "transports": "dispatch_id",
}


class Archive:
    """Reader for the output directory of ``archive_closed_orders``.

    Each version holds a full snapshot of the live rows plus the rows archived by that run,
    partitioned by ``order_year``.
    """

    def __init__(self, store: Editions):
        self._editions = store

    def live(self, name: str) -> DataFrame:
        return self._read(name, "live", list(self._editions.newest_first())[:1])

    def archived(self, name: str) -> DataFrame:
        return self._read(name, "archived", list(self._editions.newest_first()))

    def _read(self, name: str, place: str, version_dirs: list[str]) -> DataFrame:
        spark = self._editions.spark
        schema = f"{TABLES[name].ddl}, order_year int"
        paths = [
            f"{version_dir}/tables/{name}/place={place}" for version_dir in version_dirs
        ]
        dfs = [
            spark.read.schema(schema).parquet(p)
            for p in paths
            if files.exists(spark, p)
        ]
        return union_all([create_small_df(spark, [], schema), *dfs])


def archive_closed_orders(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2019, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Archive closed orders with their lines, dispatch notes, dispatch note lines and transports.

    An order is closed if it is processed or cancelled, and it and all its notes and transports are
    dated before ``cutoff``. Orders with an undated note stay live, as do orphaned rows. Returns
    live and archived row counts per table and order year; read the rows with :class:`Archive`.

    The first run copies the five tables from the source, which is never modified. Later runs read
    the live tables under ``output`` and publish a version only if there are orders to archive.
    """
    store = Editions(spark, output)
    t = open_tables(spark, source)
    archive = Archive(store)
    is_first_run = store.latest() is None
    live = Tables.of(
        **{
            n: (t[n] if is_first_run else archive.live(n)).select(*TABLES[n].columns)
            for n in _ARCHIVE_JOIN_KEYS
        }
    )
    with freeing_scratch():
        orders = materialize(_classify_orders(live, cutoff))
        if is_first_run or not orders.where("place = 'archived'").isEmpty():
            with store.publishing() as version_dir:
                _write_live_and_archived(live, orders, version_dir)

    written = union_all(
        read(name).selectExpr(
            f"'{name}' AS table_name", "order_year", f"{is_live} AS live"
        )
        for name in _ARCHIVE_JOIN_KEYS
        for read, is_live in ((archive.live, True), (archive.archived, False))
    )
    return written.groupBy("table_name", "order_year").agg(
        count_if("live").alias("live_rows"),
        count_if(~col("live")).alias("archived_rows"),
    )


def _write_live_and_archived(t: Tables, orders: DataFrame, version_dir: str) -> None:
    notes = t.dispatch_notes.select("dispatch_id", "order_id").join(orders, "order_id")
    partition_lookups = {
        "order_id": orders,
        "dispatch_id": materialize(notes.drop("order_id")),
    }

    def write_table(name: str) -> None:
        join_key = _ARCHIVE_JOIN_KEYS[name]
        df = (
            t[name]
            .join(partition_lookups[join_key], join_key, "left")
            .fillna("live", ["place"])
        )
        df = rebalance_by_key(df, "place", "order_year")
        df.write.partitionBy("place", "order_year").parquet(
            f"{version_dir}/tables/{name}"
        )

    run_concurrently(orders.sparkSession, write_table, _ARCHIVE_JOIN_KEYS)


def _classify_orders(t: Tables, cutoff: date) -> DataFrame:
    """Return each order's partition values: ``order_year`` and ``place`` ('archived' or 'live')."""
    notes = t.dispatch_notes
    is_before_cutoff = col("creation_date") < cutoff
    active_transports = t.transports.where(
        ~(to_date("transport_datetime") < cutoff).eqNullSafe(True)
    )
    active_notes = notes.where(~is_before_cutoff.eqNullSafe(True)).unionByName(
        notes.where(is_before_cutoff).join(
            active_transports, "dispatch_id", "left_semi"
        )
    )
    is_eligible = matches("status", PROCESSED, CANCELLED) & (
        col("registration_date") < cutoff
    )
    place = when(is_eligible & isnull("active"), "archived").otherwise("live")
    return t.sales_orders.join(
        active_notes.selectExpr("order_id", "true AS active").distinct(),
        "order_id",
        "left",
    ).select(
        "order_id", year("registration_date").alias("order_year"), place.alias("place")
    )
