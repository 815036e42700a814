"""Streaming jobs for orders, order lines and dispatch notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    row_number,
    sequence,
)

from stockyard.functions.dates import hour_of, month_start
from stockyard.operators.joins import salted_join
from stockyard.operators.relational import scalar_aggregate
from stockyard.plans import relations
from stockyard.sources.editions import Editions, PartitionedTable
from stockyard.sources.files import write_and_read
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import open_tables
from stockyard.streaming.runtime import Pace, publish_micro_batches, stream_table

_BACKLOG_SCHEMA = (
    "warehouse_id bigint, window_start date, order_count bigint, pending_count bigint"
)
_ALERTS_SCHEMA = (
    "dispatch_id bigint, order_id bigint, delay_days int, in_morning boolean"
)
_WAITING_ORDERS_SCHEMA = (
    "order_id bigint, salesperson_id bigint, due_date date, first_dispatch_date date, "
    "overdue boolean, due_month string"
)
_BEST_SELLERS_SCHEMA = "sales_rank int, product_ref bigint, product_name string, units bigint, line_count bigint"


def _stream_dated_dispatch_notes(
    spark: SparkSession, source: str, pace: Pace
) -> DataFrame:
    return stream_table(spark, source, "dispatch_notes", pace).where(
        "creation_date IS NOT NULL"
    )


def _upsert_rows(
    store: Editions, name: str, updates_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return the latest version of table ``name`` with ``updates_df`` upserted on ``key``."""
    return (
        store.read(name, updates_df.schema)
        .join(updates_df, key, "left_anti")
        .unionByName(updates_df)
    )


def stream_pending_backlog(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    weeks: int = 4,
    salts: int = 8,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain total and pending order counts per warehouse over sliding windows.

    Windows start every Monday and span ``weeks`` weeks. Counts are stored in the latest version's
    ``backlog`` table. To mitigate skew, each salesperson's orders are salted across ``salts`` tasks.
    """
    store = Editions(spark, output)
    orders_stream = salted_join(
        stream_table(spark, source, "sales_orders", pace),
        relations.get_salesperson_warehouses(open_tables(spark, source)),
        "salesperson_id",
        spread_by="order_id",
        salts=salts,
    )
    # Windows align to 1970-01-01, a Thursday. Using timestamp_ntz keeps them on day boundaries.
    registered_at = col("registration_date").cast("timestamp_ntz")
    window = F.window(registered_at, f"{7 * weeks} days", "7 days", startTime="4 days")
    counts_stream = (
        orders_stream.groupBy("warehouse_id", window)
        .agg(
            count("*").alias("order_count"),
            count_if(relations.is_pending()).alias("pending_count"),
        )
        .selectExpr(
            "warehouse_id",
            "date(window.start) AS window_start",
            "order_count",
            "pending_count",
        )
    )

    def write_batch(batch_df: DataFrame, version_path: str) -> None:
        backlog_df = _upsert_rows(
            store, "backlog", batch_df, ["warehouse_id", "window_start"]
        )
        backlog_df.write.parquet(f"{version_path}/backlog")

    publish_micro_batches(counts_stream, store, write_batch, pace)
    return store.read("backlog", _BACKLOG_SCHEMA)


def stream_delayed_dispatches(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    delay_days: int = 10,
    morning_ends: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit an alert for each dispatch note created more than ``delay_days`` after its order.

    Either record may arrive first. Each micro-batch appends a partition to ``order_dates`` and
    ``alerts``. Notes are buffered in ``unmatched`` only until their order arrives. Matching uses a
    batch join, so the notes for a skewed order key can be split across tasks.
    """
    store = Editions(spark, output)
    orders_stream = stream_table(spark, source, "sales_orders", pace).select(
        "order_id", "registration_date"
    )
    notes_stream = _stream_dated_dispatch_notes(spark, source, pace).select(
        "dispatch_id",
        "order_id",
        "creation_date",
        (hour_of("creation_time") < morning_ends).alias("in_morning"),
    )

    def write_batch(batch_df: DataFrame, version_path: str) -> None:
        new_orders_df = batch_df.where("creation_date IS NULL").select(
            *orders_stream.columns
        )
        new_notes_df = batch_df.where("creation_date IS NOT NULL").select(
            *notes_stream.columns
        )
        pending_notes_df = store.read("unmatched", notes_stream.schema).unionByName(
            new_notes_df
        )
        # Literal ID bounds allow predicate pushdown, so the scan can skip files outside the range.
        min_order_id, max_order_id = new_notes_df.agg(
            F.min("order_id"), F.max("order_id")
        ).first()
        in_id_range = col("order_id").between(min_order_id, max_order_id)
        existing_orders_df = store.read_all("order_dates", orders_stream.schema).where(
            in_id_range
        )
        joined_df = materialize(
            pending_notes_df.join(
                existing_orders_df.unionByName(new_orders_df), "order_id", "left"
            )
        )
        alerts_df = (
            joined_df.withColumn(
                "delay_days", datediff("creation_date", "registration_date")
            )
            .where(col("delay_days") > delay_days)
            .drop("creation_date", "registration_date")
        )
        store.add(version_path, "alerts", alerts_df)
        store.add(version_path, "order_dates", new_orders_df)
        unmatched_df = joined_df.where("registration_date IS NULL").select(
            *notes_stream.columns
        )
        unmatched_df.write.parquet(f"{version_path}/unmatched")

    publish_micro_batches(
        orders_stream.unionByName(notes_stream, allowMissingColumns=True),
        store,
        write_batch,
        pace,
    )
    return store.read_all("alerts", _ALERTS_SCHEMA)


def stream_overdue_orders(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    days: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track non-cancelled orders that were not dispatched within ``days`` days.

    The as-of date, stored in ``clock``, is the latest order date seen. A dispatch note dated on or
    before the due date clears its order, however late it arrives. The ``waiting`` table holds
    orders without such a note, partitioned by due month, with an ``overdue`` flag. A micro-batch
    rewrites only months with updated orders and months from the previous to the new as-of date.
    """
    store = Editions(spark, output)
    waiting_table = PartitionedTable(
        store, "waiting", _WAITING_ORDERS_SCHEMA, "due_month"
    )
    orders_stream = stream_table(spark, source, "sales_orders", pace).select(
        "order_id",
        "salesperson_id",
        "registration_date",
        relations.is_not_cancelled().alias("wanted"),
    )
    notes_stream = _stream_dated_dispatch_notes(spark, source, pace).select(
        "order_id", "creation_date"
    )
    order_status_stream = (
        orders_stream.unionByName(notes_stream, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("salesperson_id", "registration_date", "wanted")
            ],
            F.min("creation_date").alias("first_dispatch_date"),
        )
        .withColumn("due_date", date_add("registration_date", days))
        .withColumn("due_month", month_start("due_date").cast("string"))
    )
    output_columns = ["order_id", "salesperson_id", "due_date", "first_dispatch_date"]

    def write_batch(batch_df: DataFrame, version_path: str) -> None:
        previous_as_of_df = store.read("clock", "today date")
        dates_df = previous_as_of_df.union(batch_df.select("registration_date"))
        as_of_df = write_and_read(
            dates_df.agg(F.max("today").alias("today")), f"{version_path}/clock"
        )
        as_of_date = scalar_aggregate(as_of_df, F.max("today"))
        month_range_df = previous_as_of_df.select(
            sequence(month_start("today"), as_of_date, expr("INTERVAL 1 MONTH"))
        )
        months_df = month_range_df.toDF("months").select(
            explode(col("months").cast("array<string>"))
        )
        months_df = months_df.union(batch_df.select("due_month")).dropna().distinct()
        affected_months = [month for (month,) in months_df.collect()]

        new_waiting_df = batch_df.where(
            "wanted AND due_date IS NOT NULL AND coalesce(first_dispatch_date > due_date, true)"
        )
        unchanged_df = (
            waiting_table.read(affected_months)
            .drop("overdue")
            .join(batch_df, "order_id", "left_anti")
        )
        waiting_df = unchanged_df.unionByName(
            new_waiting_df.select(*output_columns, "due_month")
        )
        waiting_table.write(
            version_path,
            waiting_df.withColumn("overdue", col("due_date") < as_of_date),
            affected_months,
        )

    publish_micro_batches(order_status_stream, store, write_batch, pace)
    return waiting_table.read().where("overdue").select(*output_columns)


def stream_best_sellers(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    top: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the ``top`` products by units ordered in the latest version's ``best_sellers``.

    Quantities are positive, so totals only increase and the new top N can only come from the
    previous top N and the products updated in this batch. This avoids ranking all products.
    """
    store = Editions(spark, output)
    totals_stream = (
        stream_table(spark, source, "sales_order_lines", pace)
        .groupBy("product_ref")
        .agg(F.sum("quantity").alias("units"), count("*").alias("line_count"))
    )
    sort_order = [desc("units"), "product_ref"]

    def write_batch(batch_df: DataFrame, version_path: str) -> None:
        candidates_df = _upsert_rows(store, "best_sellers", batch_df, ["product_ref"])
        top_products_df = candidates_df.orderBy(*sort_order).limit(top)
        products_df = open_tables(spark, source).products.selectExpr(
            "product_ref", "name AS product_name"
        )
        names_df = products_df.join(top_products_df, "product_ref", "left_semi")
        # The unpartitioned window is safe because it only processes the top N rows.
        ranked_df = top_products_df.join(names_df, "product_ref", "left").select(
            row_number().over(Window.orderBy(*sort_order)).alias("sales_rank"),
            "product_ref",
            "product_name",
            "units",
            "line_count",
        )
        ranked_df.write.parquet(f"{version_path}/best_sellers")

    publish_micro_batches(totals_stream, store, write_batch, pace)
    return store.read("best_sellers", _BEST_SELLERS_SCHEMA)
