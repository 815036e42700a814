"""Tests for the output written by the merge and publish jobs."""

from datetime import date
from pathlib import Path

import pytest

from stockyard import open_tables
from stockyard.loading import merges, monthly
from stockyard.sources import files, scratch
from stockyard.sources.editions import Editions, PartitionedTable
from stockyard.sources.files import ManagedFolder
from tests.support import (
    add_file,
    make_employee,
    make_insert,
    order,
    make_product,
    rows,
    make_zone,
)


def list_month_partitions(spark, output) -> list[str]:
    months_dir = Path(Editions(spark, output).latest()) / "months"
    return sorted(
        path.name.partition("=")[2] for path in months_dir.iterdir() if path.is_dir()
    )


def test_uncommitted_version_is_never_read(spark, output):
    store = Editions(spark, output)
    with store.publishing() as version_dir:
        spark.range(1).write.parquet(f"{version_dir}/numbers")
    with pytest.raises(InterruptedError), store.publishing() as version_dir:
        spark.range(2).write.parquet(f"{version_dir}/numbers")
        raise InterruptedError
    assert store.read("numbers").count() == 1
    with store.publishing() as version_dir:
        spark.range(3).write.parquet(f"{version_dir}/numbers")
    assert store.read("numbers").count() == 3


def test_retention_deletes_only_versions_from_current_run(spark, output):
    previous_run = Editions(spark, output)
    current_run = Editions(spark, output)
    for store in (previous_run, current_run, current_run):
        with store.publishing():
            pass
    current_run.retire(keep=1)
    assert [path[-1] for path in current_run.newest_first()] == ["3", "1"]


def test_retention_keeps_versions_with_live_partitions(spark, output):
    store = Editions(spark, output)
    table = PartitionedTable(store, "numbers", "id bigint, part int", "part")
    for row_id, partition in enumerate([0, 1, 1, 1]):
        with store.publishing() as version_dir:
            table.write(
                version_dir,
                spark.range(row_id, row_id + 1).selectExpr(
                    "id", f"{partition} AS part"
                ),
            )
    store.retire(keep=2)
    assert [path[-1] for path in store.newest_first()] == ["4", "3", "1"]
    assert rows(table.read()) == [(0, 0), (3, 1)]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_stock_upsert_overwrites_balances_and_quarantines_invalid_rows(
    spark, export, output
):
    def make_count(row_id, minute, zone_id, quantity):
        return make_insert(
            row_id,
            "stock",
            1,
            minute,
            physical_zone_id=zone_id,
            product_ref=1,
            quantity=quantity,
        )

    unknown_zone = make_count(5, 0, 9, 1)
    source = export(
        physical_zones=[make_zone(1), make_zone(2)],
        products=[make_product(1)],
        stock=[(1, 1, 50)],
        incoming_rows=[
            make_count(1, 5, 1, 7),
            make_count(2, 5, 1, 0),
            make_count(3, 4, 1, 9),
            make_count(4, 0, 2, 3),
        ]
        + [unknown_zone, unknown_zone, make_count(6, 9, 1, -1)],
    )
    merged = merges.upsert_stock_counts(spark, source, output=output)
    assert rows(merged) == [(1, 1, 0, "updated"), (2, 1, 3, "inserted")]
    quarantined = Editions(spark, output).read("set_aside")
    assert rows(quarantined.select("row_id", "reason")) == [(5, "orphan"), (6, "rule")]

    updated_tables = open_tables(spark, source).replacing(
        stock=Editions(spark, output).read("stock")
    )
    rerun_result = merges.upsert_stock_counts(spark, updated_tables, output=output)
    assert rows(rerun_result) == [(1, 1, 0, "unchanged"), (2, 1, 3, "unchanged")]


def test_publishing_month_overwrites_only_its_partition(spark, export, output):
    def make_source(*lines):
        order_dates = ["2019-01-31", "2019-02-28", "2019-03-01"]
        return export(
            employees=[make_employee(1)],
            products=[make_product(1)],
            sales_orders=[
                order(key, day=day) for key, day in enumerate(order_dates, start=1)
            ],
            sales_order_lines=lines,
        )

    def publish(source, *months):
        published = monthly.publish_priced_lines(
            spark, source, output=output, months=months
        )
        return rows(published.select("order_month", "quantity"))

    initial = make_source((1, 1, 1), (2, 1, 1), (3, 1, 1))
    updated = make_source((1, 1, 2), (2, 1, 2))
    assert publish(initial) == [("2019-01", 1), ("2019-02", 1), ("2019-03", 1)]
    assert publish(updated, "2019-02") == [
        ("2019-01", 1),
        ("2019-02", 2),
        ("2019-03", 1),
    ]
    assert list_month_partitions(spark, output) == ["2019-02"]
    assert publish(updated) == [("2019-01", 2), ("2019-02", 2)]


def test_refresh_rewrites_only_partitions_with_new_lines(spark, export, output):
    def make_line(row_id, order_id, product_ref, quantity):
        return make_insert(
            row_id,
            "sales_order_lines",
            order_id=order_id,
            product_ref=product_ref,
            quantity=quantity,
        )

    source = export(
        sales_orders=[order(1, day="2019-01-31"), order(2, day="2019-02-01")],
        sales_order_lines=[(1, 1, 1), (2, 1, 2), (3, 5, 7)],
        incoming_rows=[
            make_line(1, 1, 1, 99),
            make_line(2, 2, 2, 4),
            make_line(3, 2, 2, 99),
            make_line(4, 3, 1, 8),
        ],
    )
    january = date(2019, 1, 1)
    february = date(2019, 2, 1)
    february_rows = [(february, 1, 2, 1, 0), (february, 2, 4, 1, 1)]

    def refresh():
        return rows(monthly.refresh_monthly_volume(spark, source, output=output))

    assert refresh() == refresh() == [(january, 1, 1, 1, 0), *february_rows]
    assert list_month_partitions(spark, output) == ["2019-02-01"]
    assert len(list(Editions(spark, output).newest_first())) == 2

    backdated = {
        "registration_date": "2019-01-05",
        "customer_id": 1,
        "salesperson_id": 1,
    }
    add_file(
        source,
        "incoming_rows",
        [make_insert(5, "sales_orders", order_id=3, **backdated)],
    )
    assert refresh() == [(january, 1, 9, 2, 1), (january, 5, 7, 1, 0), *february_rows]
    assert list_month_partitions(spark, output) == ["2019-01-01"]


def test_lowest_row_id_takes_precedence_regardless_of_arrival_order(
    spark, export, output
):
    def refresh(row_id, day, quantity):
        order_fields = {
            "order_id": 1,
            "registration_date": day,
            "customer_id": 1,
            "salesperson_id": 1,
        }
        line = make_insert(
            row_id + 1,
            "sales_order_lines",
            order_id=1,
            product_ref=1,
            quantity=quantity,
        )
        source = export(
            incoming_rows=[make_insert(row_id, "sales_orders", **order_fields), line]
        )
        return rows(monthly.refresh_monthly_volume(spark, source, output=output))

    assert refresh(9, "2019-01-05", 99) == [(date(2019, 1, 1), 1, 99, 1, 1)]
    assert refresh(3, "2019-02-05", 4) == [(date(2019, 2, 1), 1, 4, 1, 1)]


def test_operator_cleans_up_only_its_own_scratch_tables(spark):
    input_df = scratch.materialize(spark.range(3))
    intermediates = []

    @scratch.materialized
    def double_ids(df):
        intermediates.append(scratch.materialize(df.selectExpr("2 * id AS id")))
        return intermediates[0]

    def exists_on_disk(df):
        return files.exists(spark, df.inputFiles()[0])

    assert rows(double_ids(input_df)) == [(0,), (2,), (4,)]
    assert exists_on_disk(input_df) and not exists_on_disk(intermediates[0])


def test_checkpointer_keeps_only_latest_state(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    intermediates = []

    def double_ids(df):
        intermediates.append(scratch.materialize(df.selectExpr("2 * id AS id")))
        return intermediates[-1]

    first_state = checkpointer.take(double_ids, spark.range(3))
    assert rows(checkpointer.take(double_ids, first_state)) == [(0,), (4,), (8,)]
    assert not any(
        files.exists(spark, df.inputFiles()[0]) for df in [first_state, *intermediates]
    )
