"""Tests that streaming results are independent of input order, batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stockyard import open_tables
from stockyard.jobs import JOBS
from stockyard.plain_sql import load_plain_sql
from stockyard.quality.incoming import RAW_COLUMNS, get_valid_rows, parse_raw_rows
from stockyard.sources.editions import Editions
from stockyard.streaming import inserts, orders
from stockyard.streaming.runtime import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SKEW_JOIN_CONF,
    add_file,
    assert_same_table,
    connect_duckdb,
    make_insert,
    make_dispatch_note,
    order,
    get_physical_plan,
    rows,
    make_zone,
)

STREAMED_TABLES = {
    "stream_ingest_rows": ["incoming_rows"],
    "stream_low_stock": ["incoming_rows"],
    "stream_pending_backlog": ["sales_orders"],
    "stream_delayed_dispatches": ["sales_orders", "dispatch_notes"],
    "stream_overdue_orders": ["sales_orders", "dispatch_notes"],
    "stream_best_sellers": ["sales_order_lines"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_matches_reference_sql_after_each_restart(spark, export, output, name):
    tables = generate_edge_case_tables(seed=2)
    streamed_tables = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    for table_rows in streamed_tables.values():
        random.Random(1).shuffle(table_rows)
    source = export(**tables)

    for parts, pace in (([0], Pace()), ([1, 2], Pace(bytes_per_batch=1))):
        for table, table_rows in streamed_tables.items():
            for part in parts:
                add_file(source, table, table_rows[part::3])
        actual = JOBS[name](spark, source, output=output, pace=pace).toArrow()
        assert_same_table(
            actual,
            connect_duckdb(source).sql(load_plain_sql(JOBS[name])).to_arrow_table(),
        )
    assert actual.num_rows > 0


def test_batch_replay_after_crash_is_idempotent(spark, export, output, monkeypatch):
    source = export(sales_order_lines=[(1, 1, 5), (1, 2, 4)])
    orders.stream_best_sellers(spark, source, output=output, top=1)
    add_file(source, "sales_order_lines", [(2, 2, 3)])

    def crash_after_publishing(self, keep):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Editions, "retire", crash_after_publishing)
        orders.stream_best_sellers(spark, source, output=output, top=1)
    resumed_df = orders.stream_best_sellers(spark, source, output=output, top=1)
    assert rows(resumed_df) == [(1, 2, None, 7, 2)]


def test_file_with_old_modification_time_is_processed(spark, export, output):
    source = export(sales_order_lines=[(1, 1, 5)])
    orders.stream_best_sellers(spark, source, output=output)
    os.utime(add_file(source, "sales_order_lines", [(2, 1, 3)]), (1, 1))
    assert rows(orders.stream_best_sellers(spark, source, output=output)) == [
        (1, 1, None, 8, 2)
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, export, output):
    source = export(sales_order_lines=[(1, 1, 5)])
    store = Editions(spark, output)

    def wait_for_units(units):
        deadline = time.monotonic() + 120
        while rows(store.read("best_sellers", "units bigint")) != [(units,)]:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        pace = Pace(every="1 second")
        future = pool.submit(
            orders.stream_best_sellers, spark, source, output=output, pace=pace
        )
        try:
            wait_for_units(5)
            add_file(source, "sales_order_lines", [(2, 1, 3)])
            wait_for_units(8)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_order_becomes_overdue_by_event_time_and_late_dispatch_note_clears_it(
    spark, export, output
):
    source = export(
        sales_orders=[order(1, day="2019-01-01"), order(2, day="2019-01-11")]
    )

    def get_overdue_orders():
        return rows(
            orders.stream_overdue_orders(spark, source, output=output).select(
                "order_id"
            )
        )

    assert get_overdue_orders() == []
    add_file(source, "sales_orders", [order(3, day="2019-01-12", status="Cancelada")])
    assert get_overdue_orders() == [(1,)]
    add_file(source, "dispatch_notes", [make_dispatch_note(1, 1, "2019-01-11")])
    assert get_overdue_orders() == []


def test_low_stock_alert_clears_only_on_newer_stock_count(spark, export, output):
    source = export(
        physical_zones=[make_zone(1), make_zone(2)],
        stock=[(2, 1, 3)],
        stock_definitions=[(1, 1, 10)],
    )

    def process_stock_count(row_id, minute, quantity):
        stock_count = make_insert(
            row_id,
            "stock",
            1,
            minute,
            physical_zone_id=1,
            product_ref=1,
            quantity=quantity,
        )
        add_file(source, "incoming_rows", [stock_count])
        return rows(
            inserts.stream_low_stock(spark, source, output=output).select("on_hand")
        )

    assert process_stock_count(1, minute=5, quantity=2) == [(5,)]
    assert process_stock_count(2, minute=4, quantity=50) == [(5,)]
    assert process_stock_count(3, minute=6, quantity=7) == []


def get_rewritten_partitions(spark, output, table) -> list[str]:
    """Return the names of the table partitions written by the latest micro-batch."""
    return sorted(
        partition.name
        for partition in Path(Editions(spark, output).latest(), table).glob("*=*")
    )


def test_dispatch_note_rewrites_only_affected_and_latest_event_time_partitions(
    spark, export, output
):
    source = export(
        sales_orders=[order(month, day=f"2019-{month:02}-01") for month in range(1, 13)]
    )
    assert orders.stream_overdue_orders(spark, source, output=output).count() == 11
    add_file(source, "dispatch_notes", [make_dispatch_note(1, 3, "2019-03-02")])
    assert orders.stream_overdue_orders(spark, source, output=output).count() == 10
    assert get_rewritten_partitions(spark, output, "waiting") == [
        "due_month=2019-03-01",
        "due_month=2019-12-01",
    ]


def test_stock_count_rewrites_only_affected_shard(spark, export, output):
    def make_stock_count(row_id, ref, quantity):
        return make_insert(
            row_id, "stock", physical_zone_id=1, product_ref=ref, quantity=quantity
        )

    source = export(
        physical_zones=[make_zone(1)],
        stock_definitions=[(1, ref, 10) for ref in range(20)],
        incoming_rows=[make_stock_count(ref, ref, 9) for ref in range(20)],
    )
    assert inserts.stream_low_stock(spark, source, output=output).count() == 20
    add_file(source, "incoming_rows", [make_stock_count(99, 5, 10)])
    assert inserts.stream_low_stock(spark, source, output=output).count() == 19
    shard_counts = [
        len(get_rewritten_partitions(spark, output, table))
        for table in ("stored", "counts", "low_stock")
    ]
    assert shard_counts == [0, 1, 1]


def test_dispatch_note_is_buffered_until_order_arrives_and_alerts_once(
    spark, export, output, monkeypatch
):
    source = export(
        dispatch_notes=[
            make_dispatch_note(1, 1, "2019-01-12"),
            make_dispatch_note(2, 2, "2019-01-12"),
        ]
    )
    assert orders.stream_delayed_dispatches(spark, source, output=output).isEmpty()
    add_file(source, "sales_orders", [order(1)])

    def crash_after_publishing(self, keep):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Editions, "retire", crash_after_publishing)
        orders.stream_delayed_dispatches(spark, source, output=output)
    add_file(source, "dispatch_notes", [make_dispatch_note(3, 1, "2019-01-13")])
    alerts_df = orders.stream_delayed_dispatches(spark, source, output=output)
    assert rows(alerts_df) == [(1, 1, 11, None), (3, 1, 12, None)]
    assert rows(Editions(spark, output).read("unmatched").select("dispatch_id")) == [
        (2,)
    ]


def test_dispatch_matching_uses_skew_join_for_hot_order_key(
    spark, export, settings, monkeypatch
):
    settings(SKEW_JOIN_CONF)
    source = export(sales_orders=map(order, range(999)))
    plans = []
    original_materialize = orders.materialize
    for part in range(3):
        notes = [
            make_dispatch_note(n, n % 2 and n % 999, "2019-02-01")
            for n in range(part, 30_000, 3)
        ]
        add_file(source, "dispatch_notes", notes)

    def capture_plan_and_materialize(matches_df):
        matches_df.collect()
        plans.append(get_physical_plan(matches_df))
        return original_materialize(matches_df)

    monkeypatch.setattr(orders, "materialize", capture_plan_and_materialize)
    assert orders.stream_delayed_dispatches(spark, source).count() == 30_000
    assert "skew=true" in plans[0]


def test_staged_rows_are_typed_and_quarantined_rows_unchanged(spark, awkward, output):
    inserts.stream_ingest_rows(spark, awkward, output=output)
    raw_df = open_tables(spark, awkward).incoming_rows.distinct()
    for table in ("transports", "sales_orders"):
        assert rows(inserts.staged_rows(spark, output, table)) == rows(
            get_valid_rows(raw_df, table)
        )
    invalid_df = (
        parse_raw_rows(raw_df).where("fault IS NOT NULL").select(*RAW_COLUMNS, "fault")
    )
    assert rows(inserts.quarantined_rows(spark, output)) == rows(invalid_df)


def test_stream_preserves_session_config(spark, empty):
    original_conf = spark.conf.getAll
    orders.stream_best_sellers(spark, empty)
    assert spark.conf.getAll == original_conf
