"""Detect anomalous orders that may be data entry errors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
)

from stockyard.operators.joins import attach
from stockyard.operators.relational import union_all
from stockyard.operators.tasks import with_hash_join_hint, repartition_by_workload
from stockyard.plans import relations
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, open_tables

# Pseudo-counts that shrink each key's mean and variance toward the company-wide values.
_PRIOR_ROWS_FOR_MEAN = 1.0
_PRIOR_ROWS_FOR_VARIANCE = 20.0
# Log-scale variance floor, so that small changes are not flagged for a key with constant history.
_MIN_VARIANCE = 0.05
# Floating-point tolerance for comparing a score with its upper bound.
_ROUNDING_TOLERANCE = 1e-6


def unusual_order_detection(
    spark: SparkSession, source: Source, *, threshold: float = 4.0
) -> DataFrame:
    """Flag orders more than ``threshold`` standard deviations from their baseline.

    Three metrics are checked, each on a log scale and reported as the order's ``reason``:

    - 'quantity': a line's quantity is far above or below its product's baseline, after adjusting
      for the customer's typical purchase size. ``product_ref`` identifies the line.
    - 'line_count': the order has far more lines than its customer's other orders.
    - 'order_value': the order is worth far more than its customer's other orders.

    Returns one row per flagged order, for its highest ``score``, with the ``observed`` and
    ``expected`` values.
    """
    tables = open_tables(spark, source)
    tables = tables.replacing(
        sales_order_lines=tables.sales_order_lines.where("quantity > 0")
    )
    log_quantity = log("quantity")
    product_baseline = _LeaveOneOutBaseline(
        relations.join_lines_to_orders(tables), "product_ref", _sums(log_quantity)
    )
    lines = product_baseline.compare(tables.sales_order_lines, log_quantity)
    priced_lines = relations.with_line_amounts(
        tables.replacing(products=with_hash_join_hint(tables.products)), lines
    )

    num_lines = tables.sales_order_lines.count()
    priced_lines = priced_lines.select(
        "order_id", "deviation", col("line_value").cast("double")
    )
    orders = materialize(
        repartition_by_workload(priced_lines, ["order_id"], num_lines)
        .join(
            repartition_by_workload(tables.sales_orders, ["order_id"], num_lines),
            "order_id",
        )
        .groupBy("order_id", "customer_id")
        .agg(
            *_sums(col("deviation")),
            F.min("deviation").alias("lowest"),
            F.max("deviation").alias("highest"),
            F.sum("line_value").alias("order_value"),
        )
        .withColumnRenamed("count", "line_count")
    )
    customer_baseline = _LeaveOneOutBaseline(
        orders, "customer_id", map(F.sum, ["line_count", "total", "squares"])
    )

    # Score lines against the customer baseline only for orders that could exceed the threshold.
    order_bounds = customer_baseline.bound(
        orders.drop("total", "squares"), col("lowest"), col("highest")
    )
    candidate_orders = order_bounds.where(
        col("bound") > threshold - _ROUNDING_TOLERANCE
    )
    candidate_lines = attach(
        tables.sales_order_lines,
        candidate_orders.select("order_id", "customer_id"),
        "order_id",
    )
    scored_lines = customer_baseline.compare(
        product_baseline.compare(candidate_lines, log_quantity), col("deviation")
    )
    findings = [_build_findings(scored_lines, "quantity", F.abs("score"))]
    orders = orders.drop("total", "squares").withColumn(
        "product_ref", lit(None).cast("bigint")
    )
    for metric in ("line_count", "order_value"):
        eligible_orders = orders.where(col(metric) > 0)
        log_value = log(metric)
        scored_orders = _LeaveOneOutBaseline(
            eligible_orders, "customer_id", _sums(log_value)
        ).compare(eligible_orders, log_value)
        findings.append(_build_findings(scored_orders, metric, col("score")))
    return (
        union_all(findings)
        .where(col("finding.score") > threshold)
        .groupBy("order_id")
        .agg(
            F.max("customer_id").alias("customer_id"), F.max("finding").alias("finding")
        )
        .select("order_id", "customer_id", "finding.*")
    )


def _build_findings(deviations: DataFrame, metric: str, score: Column) -> DataFrame:
    finding = struct(
        score.alias("score"),
        lit(metric).alias("reason"),
        "product_ref",
        col(metric).cast("double").alias("observed"),
        (col(metric) / exp("deviation")).alias("expected"),
    )
    return deviations.select("order_id", "customer_id", finding.alias("finding"))


def _sums(value: Column) -> list[Column]:
    sum_squares = F.sum(value * value).alias("squares")
    return [F.count("*").alias("count"), F.sum(value).alias("total"), sum_squares]


class _LeaveOneOutBaseline:
    """Per-key mean and variance, computed from ``aggregates``: count, sum and sum of squares.

    Each row is excluded from its key's statistics before it is scored, so an outlier cannot mask
    itself by shifting the baseline.
    """

    def __init__(self, rows: DataFrame, key: str, aggregates: Iterable[Column]):
        self._key = key
        self._names = ["count", "total", "squares"]
        key_stats = materialize(
            rows.groupBy(key).agg(*aggregates).toDF(key, *self._names)
        )
        count, total, sum_squares = map(col, self._names)
        self._level, self._variance = key_stats.agg(
            coalesce(try_divide(F.sum(total), F.sum(count)), lit(0.0)),
            coalesce(
                try_divide(
                    F.sum(sum_squares - total * total / count), F.sum(count - 1)
                ),
                lit(1.0),
            ),
        ).first()
        self._sums = with_hash_join_hint(key_stats)

    def compare(self, rows: DataFrame, value: Column) -> DataFrame:
        """Set each row's ``deviation`` from its leave-one-out mean and its z-score (``score``)."""
        deviation, stddev = self._deviation_and_spread(col("value"))
        joined = rows.withColumn("value", value).join(self._sums, self._key)
        scored = joined.withColumns(
            {"deviation": deviation, "score": deviation / stddev}
        )
        return scored.drop("value", *self._names)

    def bound(self, rows: DataFrame, min_value: Column, max_value: Column) -> DataFrame:
        """Add an upper ``bound`` on the absolute score from ``min_value`` to ``max_value``.

        The deviation is linear in the value and the variance is concave, so the maximum absolute
        deviation and the minimum standard deviation each occur at an endpoint.
        """
        deviations, stddevs = zip(
            *map(self._deviation_and_spread, (min_value, max_value))
        )
        bound = greatest(*map(F.abs, deviations)) / least(*stddevs)
        return (
            rows.join(self._sums, self._key)
            .withColumn("bound", bound)
            .drop(*self._names)
        )

    def _deviation_and_spread(self, x: Column) -> tuple[Column, Column]:
        count, total, sum_squares = map(col, self._names)
        other_count = count - 1
        mean = (total - x + _PRIOR_ROWS_FOR_MEAN * self._level) / (
            other_count + _PRIOR_ROWS_FOR_MEAN
        )
        centered_sum_squares = (
            sum_squares - x * x - F.pow(total - x, 2) / greatest(other_count, lit(1))
        )
        variance = (
            centered_sum_squares + _PRIOR_ROWS_FOR_VARIANCE * self._variance
        ) / (greatest(other_count - 1, lit(0)) + _PRIOR_ROWS_FOR_VARIANCE)
        # Account for uncertainty in the estimated mean, which is high for keys with few rows.
        inflation_factor = 1 + 1 / (other_count + _PRIOR_ROWS_FOR_MEAN)
        return x - mean, sqrt(greatest(variance, lit(_MIN_VARIANCE)) * inflation_factor)
