"""Forecast monthly demand per product."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from stockyard.functions.dates import calendar_months_between
from stockyard.functions.numbers import coalesce_zero
from stockyard.operators.relational import scalar_aggregate
from stockyard.plans import relations
from stockyard.sources.scratch import materialize
from stockyard.sources.tables import Source, open_tables


def demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2020, 1, 1),
    months: int = 3,
    quantile: float = 0.5,
    half_life: float = 12.0,
) -> DataFrame:
    """Forecast units over the next ``months`` months for each product ordered before ``cutoff``.

    Most products sell only a line or two a month, too sparse to estimate per-product seasonality.
    Each gets an exponentially weighted monthly rate with a half-life of ``half_life`` months,
    scaled by company-wide seasonal factors from the same months of earlier years.

    The forecast is the ``quantile`` of monthly demand. The median minimizes absolute error, while
    0.95 gives a minimum stock level that covers demand in 95% of months.
    """
    if cutoff.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "The cutoff must be the first of a month, and months between 1 and 12."
        )
    # Months are offsets from the cutoff, so historical months are negative.
    monthly_sales = materialize(
        relations.join_lines_to_orders(open_tables(spark, source))
        .groupBy(
            "product_ref",
            calendar_months_between("registration_date", lit(cutoff)).alias("month"),
        )
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(F.pow("quantity", 2)).alias("squares"),
        )
    )
    history = monthly_sales.where("month < 0")
    decay = 0.5 ** (1 / half_life)

    actuals = monthly_sales.selectExpr("product_ref", "month", "units AS actual_units")
    last_year = history.selectExpr(
        "product_ref", "month + 12 AS month", "units AS last_year_units"
    )
    in_horizon = col("month").between(0, months - 1)
    seasonal_factor = coalesce("season", lit(1.0))
    forecast = _gamma_quantile(
        col("mean") * seasonal_factor, col("variance") * seasonal_factor, quantile
    )
    return (
        _estimate_demand_rates(history, decay)
        .withColumn("month", explode(lit(list(range(months)))))
        .join(_estimate_seasonal_factors(history, decay), "month", "left")
        .join(actuals.where(in_horizon), ["product_ref", "month"], "left")
        .join(last_year.where(in_horizon), ["product_ref", "month"], "left")
        .select(
            "product_ref",
            add_months(lit(cutoff), col("month")).alias("month_start"),
            coalesce_zero("actual_units").alias("actual_units"),
            coalesce_zero("last_year_units").alias("last_year_units"),
            forecast.alias("forecast_units"),
        )
    )


def _exponential_mean(column: str, decay: float) -> Column:
    """Return the exponentially weighted mean since the first month, with a monthly ``decay``.

    Missing months count as 0.
    """
    weight = (1 - decay) * F.pow(decay, -col("month") - 1)
    return F.sum(weight * col(column)) / (1 - F.pow(decay, -F.min("month")))


def _estimate_demand_rates(history: DataFrame, decay: float) -> DataFrame:
    """Estimate each product's ``mean`` and ``variance`` of monthly units since its first sale.

    Lines are assumed to arrive independently, so the variance is the sum of squared quantities.
    """
    return history.groupBy("product_ref").agg(
        _exponential_mean("units", decay).alias("mean"),
        _exponential_mean("squares", decay).alias("variance"),
    )


def _estimate_seasonal_factors(
    history: DataFrame, decay: float, years: int = 3
) -> DataFrame:
    """Estimate ``season`` per forecast month: company volume relative to its rate at the cutoff.

    The factor is measured at the same cutoff in up to ``years`` earlier years with at least a year
    of prior history, so it captures trend as well as seasonality.
    """
    company_volume = (
        history.groupBy("month")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "origin",
            explode(lit([-12 * years_ago for years_ago in range(1, years + 1)])),
        )
        .where(col("origin") - 12 >= scalar_aggregate(history, F.min("month")))
        .withColumn("month", col("month") - col("origin"))
    )
    rate = _exponential_mean("units", decay).alias("rate")
    baseline_rates = company_volume.where("month < 0").groupBy("origin").agg(rate)
    return (
        company_volume.where("month BETWEEN 0 AND 11")
        .join(baseline_rates, "origin")
        .groupBy("month")
        .agg(try_divide(F.sum("units"), F.sum("rate")).alias("season"))
    )


def _gamma_quantile(mean: Column, variance: Column, quantile: float) -> Column:
    """Approximate a gamma quantile from the mean and variance with the Wilson-Hilferty formula."""
    cube_root_variance = try_divide(variance, 9 * mean * mean)
    cube_root = (
        1
        - cube_root_variance
        + NormalDist().inv_cdf(quantile) * sqrt(cube_root_variance)
    )
    return greatest(mean * F.pow(greatest(cube_root, lit(0.0)), 3), lit(0.0))
