"""Tests that compare sketches with exact counts and evaluate models on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from stockyard import open_tables
from stockyard.jobs import JOBS
from stockyard.models import anomalies, demand, outcomes, segments
from stockyard.plans import sketches
from tests.support import (
    connect_duckdb,
    order,
    make_product,
    rows,
    run_jobs_concurrently,
)

ESTIMATION_JOBS = {
    name: job
    for name, job in JOBS.items()
    if ".models." in job.__module__ or name.startswith("approx_")
}
ORDER_LINES_JOIN_SQL = "sales_order_lines JOIN sales_orders USING (order_id)"
CUTOFF = date(2019, 1, 1)


def connect_with_result(source, result):
    """Open a DuckDB connection to an export and register a job's output as ``result``."""
    connection = connect_duckdb(source)
    connection.register("result", result.toArrow())
    return connection


@pytest.mark.parametrize("export_name", ["awkward", "empty", "single_order"])
def test_estimates_are_finite_on_degenerate_input(spark, request, export, export_name):
    if export_name == "single_order":
        source = export(
            sales_orders=[order(1, day="2018-01-01"), order(2, day="2019-06-01")],
            sales_order_lines=[(1, 1, 1)],
        )
    else:
        source = request.getfixturevalue(export_name)
    for name, future in run_jobs_concurrently(spark, ESTIMATION_JOBS, source).items():
        result = future.result()
        assert result.num_rows == 0 or export_name != "empty", name
        if name == "transport_billing_audit":
            assert (
                result["amount_at_stake"].is_null() == result["cost_per_hour"].is_null()
            )
            result = result.filter(result["cost_per_hour"].is_valid())
        for column in result.columns:
            if column.type == "double":
                assert np.isfinite(column.to_numpy()).all(), name


def test_distinct_customer_estimates_are_within_error_bounds(spark, sample):
    comparison = (
        connect_with_result(sample, sketches.approx_distinct_customers(spark, sample))
        .sql(f"""
        FROM result FULL JOIN (
            SELECT product_ref, period, count(*) AS lines, count(DISTINCT customer_id) AS exact
            FROM (SELECT *, unnest([year(registration_date)::TEXT, 'all']) AS period FROM {ORDER_LINES_JOIN_SQL})
            GROUP BY ALL) USING (product_ref, period)""")
        .df()
    )
    error = (comparison.customer_estimate - comparison.exact).abs()
    assert (
        comparison.line_count == comparison.lines
    ).all() and comparison.customer_estimate.min() >= 1
    assert (error <= np.maximum(0.05 * comparison.exact, 1)).mean() >= 0.95
    assert (error <= np.maximum(0.20 * comparison.exact, 5)).all()


@pytest.mark.parametrize("export_name", ["sample", "extreme"])
def test_order_value_quantiles_are_observed_values_within_rank_error(
    spark, request, export_name
):
    source = request.getfixturevalue(export_name)
    values = dict(connect_duckdb(source).sql(f"""
        SELECT warehouse_id, list(total ORDER BY total) FROM (
            SELECT salesperson_id, sum(quantity::BIGINT * current_sell_price) AS total
            FROM {ORDER_LINES_JOIN_SQL} JOIN products USING (product_ref) GROUP BY order_id, salesperson_id)
        JOIN employees ON employee_id = salesperson_id
        WHERE total IS NOT NULL GROUP BY warehouse_id""").fetchall())
    result = rows(sketches.approx_order_value_quantiles(spark, source))
    assert len(result) == 3 * len(values)
    for warehouse_id, percentile, count, estimate in result:
        ranks = [
            rank
            for rank, value in enumerate(values[warehouse_id], 1)
            if value == estimate
        ]
        assert count == len(values[warehouse_id])
        assert any(
            abs(rank - percentile / 100 * count) <= 0.001 * count + 1 for rank in ranks
        )


@pytest.mark.parametrize("share, error", [(0.002, 0.001), (0.05, 0.04)])
def test_frequent_products_respect_share_threshold_and_error_bound(
    spark, sample, share, error
):
    result = sketches.approx_frequent_products(spark, sample, share=share, error=error)
    comparison = (
        connect_with_result(sample, result)
        .sql(
            f"""
        FROM result FULL JOIN (
            SELECT year(registration_date) AS order_year, product_ref, count(*) AS exact,
                   sum(count(*)) OVER (PARTITION BY order_year) AS lines
            FROM {ORDER_LINES_JOIN_SQL} GROUP BY order_year, product_ref) USING (order_year, product_ref)"""
        )
        .df()
    )
    reported = comparison[comparison.line_estimate.notna()]
    omitted = comparison[comparison.line_estimate.isna()]
    assert len(reported) and (reported.year_lines == reported.lines).all()
    assert (omitted.exact < share * omitted.lines).all()
    assert (reported.exact >= (share - error) * reported.lines).all()
    assert (
        (reported.line_estimate - reported.exact).abs() <= error * reported.lines
    ).all()


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample):
    connection = connect_with_result(sample, demand.demand_forecast(spark, sample))
    monthly_units_sql = f"""coalesce((SELECT sum(quantity) FROM {ORDER_LINES_JOIN_SQL}
        WHERE product_ref = r.product_ref AND date_trunc('month', registration_date) = {{}}), 0)"""
    result = connection.sql(f"""
        SELECT *, {monthly_units_sql.format("month_start")} AS sold,
               {monthly_units_sql.format("month_start - INTERVAL 1 YEAR")} AS sold_before
        FROM result r""").df()
    known_products_sql = f"SELECT DISTINCT product_ref FROM {ORDER_LINES_JOIN_SQL} WHERE registration_date < '2020-01-01'"
    assert len(result) == 3 * len(connection.sql(known_products_sql).fetchall())
    assert (result.actual_units == result.sold).all()
    assert (result.last_year_units == result.sold_before).all()
    error = (result.forecast_units - result.sold).abs().sum()
    assert error < 0.85 * (result.sold_before - result.sold).abs().sum()


def test_high_quantile_demand_forecast_covers_most_months(spark, sample):
    result = demand.demand_forecast(spark, sample, quantile=0.95).toPandas()
    assert 0.90 <= (result.actual_units <= result.forecast_units).mean() <= 0.99


def test_cancellation_risk_meets_minimum_auc(spark, sample):
    result = outcomes.cancellation_risk(spark, sample).toPandas()
    assert result.risk.between(0, 1).all() and result.order_id.is_unique
    labeled = result.dropna()
    cancelled = labeled.cancelled.astype(bool)
    u_statistic = (
        labeled.risk.rank()[cancelled].sum()
        - cancelled.sum() * (cancelled.sum() + 1) / 2
    )
    assert u_statistic / (cancelled.sum() * (~cancelled).sum()) >= 0.65


def test_delay_forecast_beats_median_baseline(spark, sample):
    connection = connect_with_result(
        sample, outcomes.dispatch_delay_forecast(spark, sample)
    )
    mae, baseline_mae = connection.sql(f"""
        WITH training AS (
            SELECT min(creation_date) - registration_date AS days
            FROM sales_orders JOIN dispatch_notes USING (order_id)
            GROUP BY order_id, registration_date
            HAVING greatest(min(creation_date), registration_date) < '{CUTOFF}')
        SELECT avg(abs(actual_days - predicted_days)),
               avg(abs(actual_days - (SELECT median(days) FROM training)))
        FROM result""").fetchall()[0]
    assert mae <= 0.85 * baseline_mae


def test_hours_estimate_beats_median_baseline(spark, sample):
    connection = connect_with_result(
        sample, outcomes.transport_hours_estimate(spark, sample)
    )
    mae, baseline_mae, min_estimate = connection.sql(f"""
        WITH training AS (
            FROM (SELECT unnest(transports, recursive := true) FROM dispatch_notes)
            WHERE transport_datetime < '{CUTOFF}')
        SELECT avg(abs(hours_used - estimated_hours)),
               avg(abs(hours_used - (SELECT median(hours_used) FROM training))),
               min(estimated_hours) FROM result""").fetchall()[0]
    assert mae <= 0.7 * baseline_mae and min_estimate >= 0


def test_segments_are_compact(spark, sample):
    result = segments.customer_segments(spark, sample)
    expected = connect_duckdb(sample).sql(
        """
        SELECT customer_id, (max(max(registration_date)) OVER () - max(registration_date))::INT,
               count(DISTINCT order_id), coalesce(sum(quantity), 0)::BIGINT
        FROM sales_orders LEFT JOIN sales_order_lines USING (order_id) GROUP BY customer_id"""
    )
    assert rows(result.drop("segment")) == sorted(expected.fetchall())

    customers = result.toPandas()
    features = np.log1p(customers[["recency_days", "order_count", "units"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = pd.DataFrame(
        {
            key: ((features - centroid) ** 2).sum(axis=1)
            for key, centroid in centroids.iterrows()
        }
    )
    assigned_distances = distances.to_numpy()[
        np.arange(len(customers)), customers.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.idxmin(axis=1) == customers.segment).mean() >= 0.95
    assert assigned_distances.sum() <= 0.4 * (features**2).to_numpy().sum()


def test_injected_quantity_errors_are_flagged(spark, sample):
    tables = open_tables(spark, sample)
    # Inject data entry errors: multiply the quantity by 100 on about 1 in 500 lines.
    is_corrupted = pmod(xxhash64("order_id", "product_ref"), lit(500)) == 0
    quantity = col("quantity") * when(is_corrupted, 100).otherwise(1)
    corrupted_tables = tables.replacing(
        sales_order_lines=tables.sales_order_lines.withColumn("quantity", quantity)
    )
    injected = set(
        rows(tables.sales_order_lines.where(is_corrupted).select("order_id"))
    )
    flagged = rows(
        anomalies.unusual_order_detection(spark, corrupted_tables).select("order_id")
    )
    assert len(set(flagged)) == len(flagged)
    assert len(injected & set(flagged)) >= 0.9 * len(injected) > 0
    assert len(set(flagged) - injected) <= 0.01 * tables.sales_orders.count()


def test_line_count_and_order_value_outliers_are_flagged(spark, export):
    # Synthetic data entry errors: order 0 has 30 cheap products, order 1 a very expensive one.
    normal_lines = [(key, 1 + key % 2, 1) for key in range(2, 60)]
    source = export(
        products=[
            make_product(ref, price={1: 30, 2: 30, 3: 90_000}.get(ref, 1))
            for ref in range(1, 40)
        ],
        sales_orders=[order(key) for key in range(60)],
        sales_order_lines=[
            *[(0, ref, 1) for ref in range(10, 40)],
            (1, 3, 1),
            *normal_lines,
        ],
    )
    flagged = anomalies.unusual_order_detection(spark, source)
    assert rows(flagged.select("order_id", "reason", "observed")) == [
        (0, "line_count", 30),
        (1, "order_value", 90_000),
    ]
