"""Top-row selection and relational division, using partial aggregation instead of group sorts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from stockyard.operators.joins import attach
from stockyard.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery usable in any other DataFrame."""
    return df.agg(aggregate).scalar()


def top_group(df: DataFrame, key: str, measure: Column) -> DataFrame:
    """Return the ``key`` with the highest ``measure`` (as ``total``), breaking ties by lowest key."""
    return (
        df.groupBy(key).agg(measure.alias("total")).orderBy(desc("total"), key).limit(1)
    )


def max_rows_per_group(
    df: DataFrame, measure: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the maximum ``measure`` in each ``per`` group, including ties."""
    df = materialize(df)
    max_values = df.groupBy(*per).agg(F.max(measure).alias(measure))
    return attach(df, max_values, [*per, measure], "left_semi").select(*df.columns)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that ranks highest by the ``order`` columns.

    Each task keeps one candidate per key before the shuffle, regardless of the number of versions.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    latest = df.groupBy(*key).agg(F.max(struct(*order, *other_cols)).alias("_latest"))
    return latest.select(*key, "_latest.*").select(*df.columns)


def groups_containing_all(
    df: DataFrame, group_col: str, required: DataFrame
) -> DataFrame:
    """Return the groups that contain every row of ``required`` (relational division).

    ``required`` must have distinct rows, and its columns must exist in ``df``. If it is empty, no
    groups are returned.
    """
    matched = df.select(group_col, *required.columns).join(
        required, required.columns, "left_semi"
    )
    match_counts = matched.distinct().groupBy(group_col).count()
    return match_counts.where(
        col("count") == scalar_aggregate(required, count("*"))
    ).select(group_col)
