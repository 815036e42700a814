"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, shiftleft

from stockyard.operators.tasks import (
    with_hash_join_hint,
    is_too_large_to_broadcast,
    repartition_by_workload,
)
from stockyard.sources.scratch import materialize


def attach(
    rows: DataFrame,
    summary: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    unsorted: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a derived table of unknown size, such as an aggregate.

    A direct join would shuffle ``rows`` before Spark finds that ``summary`` is small. If it is
    large, a hot key would stay in one task, because adaptive execution splits a skewed partition
    only when both sides come directly from a shuffle. Materializing ``summary`` first lets Spark
    broadcast it if its measured size allows, and otherwise shuffle it and split skewed partitions.
    With ``unsorted``, a large summary uses a shuffle hash join and must have about one row per key.
    """
    summary = (
        with_hash_join_hint(materialize(summary)) if unsorted else materialize(summary)
    )
    return rows.join(summary, [on] if isinstance(on, str) else list(on), how)


def attach_lazily(rows: DataFrame, summary: DataFrame, on: str) -> DataFrame:
    """Inner-join on an integer key like ``attach``, for plans that must not write any data.

    Joining on a computed key forces a separate shuffle of ``summary``, so hot keys can be split.
    """
    return rows.join(force_shuffle(summary, on), on)


def force_shuffle(rows: DataFrame, key: str) -> DataFrame:
    """Apply a no-op to the integer ``key`` so the next operation cannot reuse its partitioning.

    Adaptive execution does not split a skewed join partition if a later aggregation relies on it.
    """
    return rows.withColumn(key, shiftleft(key, 0))


def with_exists_flag(
    df: DataFrame, large_df: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each row's key exists in ``large_df``.

    An outer or anti join from ``df`` would always shuffle ``large_df``, so it is first filtered to
    the keys in ``df``. If there are too many to broadcast, its row count sets the number of tasks.
    """
    lookup_keys = materialize(df.select(*on).distinct())
    row_count = large_df.count()
    large_keys = (
        repartition_by_workload(large_df.select(*on), on, row_count)
        if is_too_large_to_broadcast(lookup_keys)
        else large_df.select(*on)
    )
    # Use an inner join: Spark would push a semi join below the repartition and into union branches.
    matched_keys = large_keys.join(
        repartition_by_workload(lookup_keys, on, row_count), list(on)
    ).distinct()
    return attach(df, matched_keys.withColumn(name, lit(True)), on, "left").fillna(
        False, [name]
    )


def anti_join_large(df: DataFrame, large_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``large_df``, which may be much larger."""
    return (
        with_exists_flag(df, large_df, on, "_present")
        .where("NOT _present")
        .select(*df.columns)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str, *, spread_by: str, salts: int
) -> DataFrame:
    """Inner-join with salting to spread each key of ``rows`` across ``salts`` tasks.

    Intended for streaming, where adaptive execution is disabled. ``lookup`` is replicated once per
    salt. The salt is a hash of the ``spread_by`` column, so a replayed row gets the same salt.
    """
    salted_rows = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(salts)))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_rows.join(salted_lookup, [on, "_salt"]).drop("_salt")
