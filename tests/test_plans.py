"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from stockyard import Tables
from stockyard.jobs import JOBS
from stockyard.loading.rebuild import STANDARD_REPORTS
from stockyard.operators import joins
from stockyard.plans import relations
from stockyard.sources import scratch
from tests.support import SKEW_JOIN_CONF, get_physical_plan


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_reports_avoid_python_udfs_and_forced_broadcasts(
    spark, sample, as_if_large, name
):
    plan = get_physical_plan(JOBS[name](spark, sample))
    assert not re.search("Python|Cartesian|NestedLoop|BroadcastExchange|Window", plan)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_reports_are_lazily_evaluated(
    spark, sample, settings, monkeypatch, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(
        scratch, "_session_folder", lambda _: pytest.fail("Scratch space was used.")
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    for report in STANDARD_REPORTS.values():
        report(spark, sample)
    assert scheduler.numTotalJobs() == jobs_before


@pytest.mark.parametrize("name", ["overstock_monthly_sales"])
def test_date_filter_adds_runtime_bloom_filter_to_join(
    spark, sample, as_if_large, settings, name
):
    settings(
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
        }
    )
    assert "might_contain" in get_physical_plan(JOBS[name](spark, sample))


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("overstock_monthly_sales", "GreaterThanOrEqual(registration_date,2019-01-01)"),
        ("apply_defaults", "In(table_name"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample, name, pushed):
    assert pushed in get_physical_plan(JOBS[name](spark, sample))


@pytest.mark.parametrize(
    "name, unread",
    [
        ("best_seller_locations", "order_id"),
        ("check_not_null", "received_at"),
    ],
)
def test_unused_columns_are_pruned(spark, sample, name, unread):
    schemas = re.findall("ReadSchema: .*", get_physical_plan(JOBS[name](spark, sample)))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["conform_types", "check_type_bounds", "check_not_null"]
)
def test_codegen_methods_stay_under_jit_size_limit(spark, sample, settings, name):
    settings({"spark.sql.adaptive.enabled": "false"})
    execution = JOBS[name](spark, sample)._jdf.queryExecution()
    code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("attach", [joins.attach, joins.attach_lazily])
def test_joining_aggregate_on_hot_key_uses_skew_join(spark, settings, attach):
    settings(SKEW_JOIN_CONF)
    facts = spark.range(0, 90_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "hash(id) AS v"
    )
    joined = attach(facts, facts.groupBy("key").count(), "key").agg(
        F.max("count"), F.max("v")
    )
    assert joined.collect()[0][0] == 30_000
    assert "skew=true" in get_physical_plan(joined)


@pytest.fixture
def giant_order(spark, settings) -> Tables:
    """Return skewed tables in which order 0 has a third of all order lines."""
    settings(SKEW_JOIN_CONF)
    ids = spark.range(0, 90_000, 1, 4)
    return Tables.of(
        sales_orders=ids.selectExpr(
            "id AS order_id",
            "id % 7 AS salesperson_id",
            "DATE'2015-01-01' AS registration_date",
        ),
        sales_order_lines=ids.selectExpr(
            "if(id % 3 = 0, 0, id) AS order_id", "id AS product_ref", "1 AS quantity"
        ),
        products=broadcast(
            ids.selectExpr(
                "id AS product_ref",
                "'' AS name",
                "2 AS current_sell_price",
                "1 AS purchase_price",
            )
        ),
    )


def test_high_value_orders_use_skew_join_for_large_order(giant_order):
    orders = relations.get_high_value_orders(giant_order, 2015, 2)
    assert orders.collect() == [(0, 0, 60_000)]
    assert "skew=true" in get_physical_plan(orders)
