"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    map_from_arrays,
    percentile_approx,
    year,
)

from stockyard.functions.numbers import to_money
from stockyard.operators.joins import attach
from stockyard.plans import relations
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, open_tables


def approx_distinct_customers(
    spark: SparkSession, source: Source, *, precision: int = 13
) -> DataFrame:
    """Estimate the distinct customer count for each product, per year and over 'all' years.

    Uses HyperLogLog sketches of 2 ** ``precision`` registers; 13 gives a standard error of about
    1.2%. The sketch for all years is the union of the yearly ones, so lines are read only once.
    """
    yearly_sketches = (
        relations.join_lines_to_orders(open_tables(spark, source))
        .groupBy("product_ref", year("registration_date").alias("year"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
    )
    periods = array(lpad(col("year").cast("string"), 4, "0"), lit("all"))
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .groupBy("product_ref", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of order value for each warehouse.

    Each estimate is the value of an actual order, whose rank is off by at most ``rank_error``
    times the warehouse's order count. Orders without a priced line are excluded.
    """
    t = open_tables(spark, source)
    priced_orders = relations.with_order_totals(t.sales_orders, t).where(
        "revenue IS NOT NULL"
    )
    orders = materialize(
        relations.with_warehouse(priced_orders, t).select("warehouse_id", "revenue")
    ).withColumn("level", col("revenue").cast("double"))

    probabilities = [percent / 100 for percent in percents]
    quantiles = percentile_approx("level", probabilities, math.ceil(1 / rank_error))
    quantile_map = map_from_arrays(lit(list(percents)), "levels")
    estimates = (
        orders.groupBy("warehouse_id")
        .agg(count("*").alias("order_count"), quantiles.alias("levels"))
        .select(
            "warehouse_id", "order_count", explode(quantile_map).alias("pct", "level")
        )
    )
    # The sketch uses floating point, so join back to the orders to recover the exact amount.
    return (
        attach(orders, estimates, ["warehouse_id", "level"])
        .groupBy("warehouse_id", "pct", "order_count")
        .agg(to_money(F.min("revenue")).alias("order_value"))
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, *, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return products on at least ``share`` of a year's order lines, with estimated counts.

    There are no false negatives, and false positives are at most ``error`` below ``share``.
    A frequent-items sketch with *m* counters is off by at most 3.5 / *m* of the line count, so the
    sketch is sized for ``error / 2`` and the threshold is set to ``share - error / 2``.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share.")
    max_items = math.ceil(1 / (share - error))
    num_counters = max(math.ceil(3.5 / (error / 2)), max_items)
    top_products = expr(f"approx_top_k(product_ref, {max_items}, {num_counters})")
    return (
        relations.join_lines_to_orders(open_tables(spark, source))
        .groupBy(year("registration_date").alias("order_year"))
        .agg(count("*").alias("year_lines"), top_products.alias("leaders"))
        .select("*", inline("leaders").alias("product_ref", "line_estimate"))
        .where(col("line_estimate") >= col("year_lines") * (share - error / 2))
        .select("order_year", "product_ref", "year_lines", "line_estimate")
    )
