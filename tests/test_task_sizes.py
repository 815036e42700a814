"""Tests that task sizes stay bounded in stages with high-cardinality keys."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from stockyard.jobs import JOBS
from stockyard.operators import joins, tasks
from tests import support
from tests.support import get_physical_plan


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)


@pytest.fixture
def plans(spark, small_sample, monkeypatch):
    """Return a function that runs a job and concatenates the plans of its result and writes."""
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda name: "\n".join(
        [get_physical_plan(JOBS[name](spark, small_sample)), *write_plans]
    )


def get_task_counts(plan: str, key: str) -> set[int]:
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return set(map(int, partition_counts))


def is_rebalanced_by(plan: str, key: str) -> bool:
    return bool(re.search(rf"hashpartitioning\({key}#.*REBALANCE", plan))


@pytest.mark.parametrize(
    "name",
    [
        "approx_order_value_quantiles",
        "order_totals",
    ],
)
def test_lines_are_rebalanced_by_order_before_aggregation(plans, name):
    assert is_rebalanced_by(plans(name), "order_id")


def test_key_lookup_is_broadcast_or_partitioned_for_large_side(
    spark, small_tasks, settings
):
    def get_lookup_plan():
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "attach", lambda _, matched_df, *args: matched_df)
            return get_physical_plan(
                joins.with_exists_flag(small_df, large_df, ["key"], "found")
            )

    small_df, large_df = (
        spark.range(n).select(F.hex("id").alias("key")) for n in (5, 1100)
    )
    assert "BroadcastHashJoin" in get_lookup_plan()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_task_counts(get_lookup_plan(), "key") == {11}


def test_stored_lines_are_rebalanced_by_month_before_aggregation(plans):
    assert re.search(
        r"month_start#\d+, product_ref#.*REBALANCE", plans("refresh_monthly_volume")
    )


def test_lines_are_rebalanced_by_product_before_seasonal_aggregation(plans):
    assert is_rebalanced_by(plans("seasonal_units"), "product_ref")


def test_archived_rows_are_rebalanced_between_join_and_write(plans):
    assert is_rebalanced_by(plans("archive_closed_orders"), "place")


def test_row_level_load_parallelizes_existing_key_lookup(plans, small_tasks):
    assert max(get_task_counts(plans("load_with_quarantine"), "domain")) > 4


@pytest.fixture
def busy_company(export, small_tasks):
    """Export 30 salespeople, 30 products and 900 orders with two lines and one transport each."""
    transport_values = (1, "2019-01-01 08:00", 1, 2)
    return export(
        warehouses=[support.make_warehouse(1)],
        employees=[support.make_employee(n) for n in range(30)],
        products=[support.make_product(n, cost=1, price=2) for n in range(30)],
        sales_orders=[support.order(n, seller=n % 30) for n in range(900)],
        sales_order_lines=[(n, (n + k) % 30, 3) for n in range(900) for k in range(2)],
        dispatch_notes=[
            support.make_dispatch_note(n, n, None, transports=[(n, *transport_values)])
            for n in range(900)
        ],
    )


def test_order_totals_uses_shuffled_hash_join_and_bounded_tasks(spark, busy_company):
    totals_df = JOBS["order_totals"](spark, busy_company)
    plan = get_physical_plan(totals_df)
    assert "ShuffledHashJoin" in plan and get_task_counts(plan, "order_id") == {9}
    assert support.rows(totals_df) == [(n, 6, 12) for n in range(900)]


def test_unusual_order_detection_does_not_materialize_all_lines(
    spark, busy_company, monkeypatch
):
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count_rows(writer, path):
        original_parquet(writer, path)
        row_counts.append(spark.read.schema(writer._df.schema).parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    assert JOBS["unusual_order_detection"](spark, busy_company).count() == 0
    assert max(row_counts) == 900


def test_prefilter_keeps_all_unusual_orders(spark, export):
    source = export(
        products=[support.make_product(n, price=n + 1) for n in range(9)],
        sales_orders=[support.order(n, customer=n * n % 41) for n in range(200)],
        sales_order_lines=[
            (n, k, 1 + (n * 7 + k * k) % 23)
            for n in range(200)
            for k in range(1 + n % 9)
        ],
    )
    baseline_df, prefiltered_df = (
        JOBS["unusual_order_detection"](spark, source, threshold=threshold)
        .where("score > 1.5")
        .select("order_id", "reason", "product_ref")
        for threshold in (-1.0, 1.5)
    )
    assert support.rows(prefiltered_df) == support.rows(baseline_df) != []


def test_extracts_are_written_without_a_shuffle_by_warehouse(plans):
    assert not is_rebalanced_by(plans("publish_warehouse_extracts"), "extract")


def test_multi_table_key_lookup_uses_single_join(
    spark, small_tasks, as_if_large, monkeypatch
):
    def make_keys_df(domain, count):
        return spark.range(count).select(
            lit(domain).alias("domain"), F.hex("id").alias("key")
        )

    monkeypatch.setattr(joins, "attach", lambda _, matched_df, *args: matched_df)
    large_df = make_keys_df("a", 600).union(make_keys_df("b", 500))
    matched_df = joins.with_exists_flag(
        make_keys_df("b", 700), large_df, ["domain", "key"], "found"
    )
    plan = get_physical_plan(matched_df)
    assert get_task_counts(plan, "domain") == {11} and "ENSURE_REQUIREMENTS" not in plan
    assert matched_df.count() == 500


def test_write_partition_count_scales_with_loaded_rows(
    spark, export, small_tasks, monkeypatch
):
    df_class = type(spark.range(0))
    partition_counts = {}
    original_repartition = df_class.repartition
    monkeypatch.setattr(
        df_class,
        "repartition",
        lambda df, n, *cols: partition_counts.update({cols[:1]: n})
        or original_repartition(df, n, *cols),
    )
    raw_rows = [
        support.make_insert(n, "products", product_ref=n, name="P") for n in range(180)
    ]
    JOBS["load_with_quarantine"](spark, export(incoming_rows=raw_rows))
    assert partition_counts.get(("table_name",)) == 9
