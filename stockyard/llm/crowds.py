"""Skew handling: number the rows of hot keys of any size without shuffling the other rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from stockyard.operators.running import with_preceding_totals
from stockyard.sources.scratch import materialize


def find_hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, materialised so the table size is known.

    Wrap a nullable key in a struct to make joins on it null-safe.
    """
    return materialize(
        df.groupBy(key).count().where(col("count") > threshold).select(key)
    )


def with_hot_key_index(
    df: DataFrame, hot_keys: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a zero-based row index within each hot key; null for all other keys.

    Rows that tie on ``order_by`` get distinct indices. The tiebreaker is generated once and
    materialised, so task retries cannot produce duplicate indices.
    """
    key_cols = hot_keys.columns
    other_rows = df.join(hot_keys, key_cols, "left_anti").withColumn(
        index_col, lit(None).cast("long")
    )
    hot_rows = df.join(hot_keys, key_cols, "left_semi")
    with_tiebreaker = materialize(
        hot_rows.withColumn("_tie", monotonically_increasing_id())
    )
    indexed = with_preceding_totals(
        with_tiebreaker, key_cols, [*order_by, "_tie"], {index_col: lit(1)}
    )
    return other_rows.unionByName(indexed.drop("_tie"))
