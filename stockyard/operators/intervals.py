"""Point-in-time lookups over date intervals that may overlap or have gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    least,
    length,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    year,
)

from stockyard.sources.scratch import materialize


def build_timeline(
    intervals: DataFrame, key: str, value_col: str, precedence: Sequence[str]
) -> DataFrame:
    """Split each key's entire timeline into disjoint periods from ``first_day`` to ``last_day``.

    Intervals run from ``start_date`` to ``end_date``. All bounds are inclusive, and null means
    unbounded. Each period takes ``value_col`` from the covering interval that ranks highest by the
    ``precedence`` columns, or null if no interval covers it.

    As in a segment tree, each key's periods are numbered and each interval is decomposed into a few
    aligned ranges with power-of-two lengths. The highest-precedence interval of each range is then
    expanded to that range's periods, which avoids a range join between intervals and periods.
    """
    intervals = intervals.withColumn("day_after", date_add("end_date", 1))
    # These windows process at most one boundary per day, however many intervals a key has.
    period_window = Window.partitionBy(key).orderBy("first_day")
    periods = materialize(
        intervals.select(key, explode(array(lit(None), "start_date", "day_after")))
        .toDF(key, "first_day")
        .distinct()
        .withColumn("last_day", date_sub(lead("first_day").over(period_window), 1))
        .withColumn("number", row_number().over(period_window) - 1)
        .withColumn("total", count("*").over(Window.partitionBy(key)))
    )
    start_indexes = periods.selectExpr(
        key, "first_day AS start_date", "number AS low", "total"
    )
    end_indexes = periods.selectExpr(key, "first_day AS day_after", "number AS high")
    best_per_range = (
        intervals.join(start_indexes, [key, "start_date"])
        .join(end_indexes, [key, "day_after"], "left")
        .withColumn("high", coalesce("high", "total"))
        .where("low < high")
        .withColumn("length", _powers_of_two(col("high") - col("low")))
        .selectExpr(
            "*",
            "explode(array((low + length - 1) div length, high div length - 1)) AS run",
        )
        .where("run * length >= low AND (run + 1) * length <= high")
        .groupBy(key, "length", "run")
        .agg(F.max(struct(*precedence, value_col)).alias("winner"))
    )
    candidates = best_per_range.selectExpr(
        key,
        "explode(sequence(run * length, (run + 1) * length - 1)) AS number",
        "winner",
    )
    return (
        periods.drop("total")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(key, "number")
        .agg(
            F.max("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("winner")[value_col].alias(value_col),
        )
        .drop("number")
    )


def _powers_of_two(limit: Column) -> Column:
    """Generate one row for each power of two up to ``limit``."""
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return explode(transform(exponents, lambda n: F.pow(2, n).cast("bigint")))


def join_period(
    df: DataFrame,
    periods: DataFrame,
    *,
    key: str,
    day: str,
    span: tuple[Column, Column],
) -> DataFrame:
    """Left-join each row to the single period that matches its key and contains its ``day``.

    ``span`` is the earliest and latest date that any row can have. Joining on key and year spreads
    a hot key's rows across years and compares each row with only one year's periods.
    """
    yearly_periods = (
        periods.withColumnRenamed(key, "_key")
        .withColumn("first_day", greatest("first_day", span[0]))
        .withColumn("last_day", least("last_day", span[1]))
        .where("first_day <= last_day")
        .withColumn("_year", explode(sequence(year("first_day"), year("last_day"))))
    )
    join_condition = expr(
        f"{key} = _key AND year({day}) = _year AND {day} BETWEEN first_day AND last_day"
    )
    joined = df.join(materialize(yearly_periods), join_condition, "left")
    return joined.drop("_key", "_year", "first_day", "last_day")
