"""Product and pricing reports: ABC classification, historic order values and price history audit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from stockyard.functions.numbers import Number, exact, to_money, coalesce_zero
from stockyard.operators.intervals import join_period, build_timeline
from stockyard.operators.joins import force_shuffle
from stockyard.operators.relational import scalar_aggregate
from stockyard.operators.running import with_preceding_totals
from stockyard.operators.tasks import repartition_by_workload
from stockyard.plans import relations
from stockyard.sources.tables import Source, open_tables


def product_abc_classes(
    spark: SparkSession,
    source: Source,
    *,
    a_share: Number = Decimal("0.80"),
    b_share: Number = Decimal("0.95"),
) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C.

    A product's class is determined by the cumulative revenue share of higher-ranked products.
    """
    t = open_tables(spark, source)
    product_sales = t.sales_order_lines.groupBy("product_ref").agg(
        F.sum("quantity").alias("units")
    )
    revenue = to_money(coalesce_zero(col("units") * col("current_sell_price")))
    ranked_products = with_preceding_totals(
        t.products.join(product_sales, "product_ref", "left").select(
            "product_ref", revenue.alias("revenue")
        ),
        per=[],
        order=[desc("revenue"), "product_ref"],
        totals={"products_ahead": lit(1), "revenue_ahead": col("revenue")},
    )
    total_revenue = scalar_aggregate(ranked_products, F.sum("revenue"))
    preceding_revenue = col("revenue_ahead")
    abc_class = (
        when(preceding_revenue < total_revenue * exact(a_share), "A")
        .when(preceding_revenue < total_revenue * exact(b_share), "B")
        .otherwise("C")
    )
    return ranked_products.select(
        "product_ref",
        "revenue",
        (col("products_ahead") + 1).alias("revenue_rank"),
        "revenue_ahead",
        abc_class.alias("abc_class"),
    )


def order_values_at_historic_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's value at the prices effective on its order date and at current prices.

    When price intervals overlap, the one with the latest start date applies. A line with no
    matching interval is counted as unpriced and excluded from the historic value.
    """
    t = open_tables(spark, source)
    price_timeline = build_timeline(
        t.price_history, "product_ref", "sell_price", ["start_date", "history_id"]
    )
    lines = join_period(
        force_shuffle(relations.join_lines_to_orders(t), "order_id"),
        t.products.select("product_ref", "current_sell_price").join(
            price_timeline, "product_ref", "left"
        ),
        key="product_ref",
        day="registration_date",
        span=(relations.first_order_date(t), relations.latest_order_date(t)),
    )
    total_lines = t.sales_order_lines.count()
    order_values = (
        repartition_by_workload(lines, ["order_id"], total_lines)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_if(col("sell_price").isNull()).alias("unpriced_lines"),
            to_money(F.sum(col("quantity") * col("sell_price"))).alias(
                "historic_value"
            ),
            to_money(F.sum(col("quantity") * col("current_sell_price"))).alias(
                "current_value"
            ),
        )
    )
    orders = repartition_by_workload(
        t.sales_orders.select("order_id"), ["order_id"], total_lines
    )
    return orders.join(order_values, "order_id", "left").fillna(
        0, ["line_count", "unpriced_lines"]
    )


def price_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Flag price intervals that 'overlap' an earlier one, follow a 'gap' or are 'not_current'.

    'not_current' applies to a product's latest interval if it is closed or its price differs from
    the product's current price. An interval can have up to two findings.
    """
    t = open_tables(spark, source)
    key_columns = ["product_ref", "start_date"]
    last_day = coalesce(unix_date("end_date").cast("bigint"), lit(2**31))
    history = t.price_history.withColumn("last_day", last_day)
    # One window orders a product's distinct start dates, the other its intervals within each date.
    start_date_window = Window.partitionBy("product_ref").orderBy("start_date")
    same_start_window = Window.partitionBy(*key_columns).orderBy("history_id")

    def max_preceding_end(window: WindowSpec) -> Column:
        return F.max("last_day").over(window.rowsBetween(Window.unboundedPreceding, -1))

    start_dates = (
        history.groupBy(*key_columns)
        .agg(F.max("last_day").alias("last_day"))
        .select(
            *key_columns,
            max_preceding_end(start_date_window).alias("reach"),
            lead("start_date").over(start_date_window).alias("next"),
        )
    )
    intervals = (
        history.join(start_dates, key_columns)
        .withColumn(
            "uncovered",
            unix_date("start_date")
            - greatest("reach", max_preceding_end(same_start_window))
            - 1,
        )
        .withColumn(
            "is_last",
            isnull("next") & lead("history_id").over(same_start_window).isNull(),
        )
        .join(t.products.select("product_ref", "current_sell_price"), "product_ref")
    )

    gap_days = col("uncovered")
    is_outdated = expr(
        "is_last AND (end_date IS NOT NULL OR sell_price != current_sell_price)"
    )
    findings = array(
        _finding_when(gap_days < 0, "overlap"),
        _finding_when(gap_days > 0, "gap", gap_days),
        _finding_when(is_outdated, "not_current"),
    )
    return intervals.select("product_ref", "history_id", inline(findings)).dropna(
        subset="finding"
    )


def _finding_when(
    condition: Column, name: str, gap_days: Column | None = None
) -> Column:
    gap_days_col = lit(gap_days).cast("int").alias("gap_days")
    return when(condition, struct(lit(name).alias("finding"), gap_days_col))
