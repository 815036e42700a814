"""Models that predict order and transport outcomes from features known at entry time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expm1,
    log1p,
    to_date,
    weekday,
    when,
)

from stockyard.functions.text import matches
from stockyard.models.learning import fit_linear, fit_logistic, with_target_encoding
from stockyard.operators.joins import attach
from stockyard.plans import relations
from stockyard.schema import CANCELLED, PROCESSED
from stockyard.sources.tables import Source, Tables, open_tables


def _order_features(tables: Tables) -> DataFrame:
    """Return all orders with their size and, if the salesperson is known, their warehouse."""
    return relations.with_order_size(tables.sales_orders, tables).join(
        relations.get_salesperson_warehouses(tables), "salesperson_id", "left"
    )


def _log_duration(duration: Column) -> Column:
    """Log-transform a duration to model multiplicative effects and dampen outliers."""
    return log1p(when(duration < 0, 0).otherwise(duration))


def cancellation_risk(
    spark: SparkSession, source: Source, *, cutoff: date = date(2019, 1, 1)
) -> DataFrame:
    """Predict the cancellation probability of each order registered on or after ``cutoff``.

    Fits a logistic regression on order size and the target-encoded customer, salesperson and
    warehouse. The training set is the earlier orders that were cancelled or processed.
    """
    cancelled = when(matches("status", CANCELLED), True).when(
        matches("status", PROCESSED), False
    )
    before_cutoff = col("registration_date") < cutoff
    orders = with_target_encoding(
        _order_features(open_tables(spark, source)).withColumns(
            {
                "cancelled": cancelled,
                "label": when(before_cutoff, cancelled.cast("double")),
            }
        ),
        keys=["customer_id", "salesperson_id", "warehouse_id"],
        fold_by="order_id",
    )
    log_lines = log1p("line_count")
    encodings = [col(name) for name in orders.columns if name.endswith("_effect")]
    risk = fit_logistic(
        orders, [log_lines, log_lines * log_lines, log1p("units"), *encodings]
    )
    return orders.where(~before_cutoff).select(
        "order_id", "cancelled", risk.alias("risk")
    )


def dispatch_delay_forecast(
    spark: SparkSession, source: Source, *, cutoff: date = date(2019, 1, 1)
) -> DataFrame:
    """Predict the days to first dispatch for each order registered on or after ``cutoff``.

    Fits a linear regression on the target-encoded warehouse, order size and weekday. The training
    set is the orders that were both registered and dispatched before the cutoff.
    """
    tables = open_tables(spark, source)
    delay = datediff("first_dispatch_date", "registration_date")
    before_cutoff = col("registration_date") < cutoff
    label = when(
        before_cutoff & (col("first_dispatch_date") < cutoff), _log_duration(delay)
    )
    orders = with_target_encoding(
        relations.with_first_dispatch(_order_features(tables), tables).withColumns(
            {"actual_days": delay, "label": label}
        ),
        keys=["warehouse_id"],
        fold_by="order_id",
        prior_rows=3.0,
    )
    warehouse_effect = col("warehouse_id_effect")
    log_lines = log1p("line_count")
    weekday_flags = [
        (weekday("registration_date") == day).cast("int") for day in range(1, 7)
    ]
    # Include interaction terms: a weekend adds a fixed delay, which matters more at fast warehouses.
    features = [
        warehouse_effect,
        log_lines,
        log_lines * log_lines,
        log1p("units"),
        *weekday_flags,
        *[warehouse_effect * flag for flag in weekday_flags],
    ]
    predicted_days = expm1(fit_linear(orders, features))
    return orders.where(~before_cutoff).select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )


def transport_hours_estimate(
    spark: SparkSession, source: Source, *, cutoff: date = date(2019, 1, 1)
) -> DataFrame:
    """Estimate hours for transports that have none recorded or are dated on or after ``cutoff``.

    Fits a linear regression on the target-encoded carrier and dispatch note size, trained on the
    earlier transports. Billed hours that are far from the estimate should be reviewed.
    """
    tables = open_tables(spark, source)
    dispatch_sizes = tables.dispatch_note_lines.groupBy("dispatch_id").agg(
        count("*").alias("picks"), F.sum("quantity").alias("units")
    )
    before_cutoff = to_date("transport_datetime") < cutoff
    transports = with_target_encoding(
        attach(tables.transports, dispatch_sizes, "dispatch_id", "left")
        .fillna(0, ["picks", "units"])
        .withColumn("label", when(before_cutoff, _log_duration(col("hours_used")))),
        keys=["carrier_id"],
        fold_by="transport_id",
        prior_rows=3.0,
    )
    carrier_effect = col("carrier_id_effect")
    log_units = log1p("units")
    features = [
        carrier_effect,
        log_units,
        log_units * log_units,
        carrier_effect * log_units,
        log1p("picks"),
    ]
    estimated_hours = expm1(fit_linear(transports, features))
    return transports.where(~before_cutoff | col("hours_used").isNull()).select(
        "dispatch_id",
        "transport_id",
        "hours_used",
        estimated_hours.alias("estimated_hours"),
    )
