"""Partition sizing and query hints that limit per-task memory as tables grow."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Number of narrow rows that a task can sort or count in about 100 MB.
ROWS_PER_TASK = 1_000_000
# Maximum number of splits of one task's workload when scaling out to use idle cores.
_MAX_PARTS = 50


def repartition_by_workload(
    df: DataFrame, key: Sequence[str], work: int, per_task: int | None = None
) -> DataFrame:
    """Repartition by ``key`` so that each task gets about ``per_task`` of the downstream ``work``.

    Spark sizes tasks by compressed size, which may be only two or three bytes per key, and never
    creates more tasks than the session has shuffle partitions. A join with the result reuses its
    partitioning, or still broadcasts it if it is small. A key is never split across partitions.
    """
    return df.repartition(task_count(df.sparkSession, work, per_task), *key)


def task_count(spark: SparkSession, work: int, per_task: int | None = None) -> int:
    """Return a task count that caps each task's ``work`` at ``per_task`` and avoids idle cores."""
    min_tasks = work / (per_task or ROWS_PER_TASK)
    parallelism = min(spark.sparkContext.defaultParallelism, min_tasks * _MAX_PARTS)
    return math.ceil(max(min_tasks, parallelism, 1))


def is_too_large_to_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized table has too many rows to broadcast."""
    return stored.count() > ROWS_PER_TASK // 4


def with_hash_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a large materialized table with about one row per key.

    Once the table is too large to broadcast, Spark would sort the other side of the join, with all
    rows of a hot key in one task. With the hint, each task holds only its partition of ``lookup``.
    """
    return lookup.hint("shuffle_hash") if is_too_large_to_broadcast(lookup) else lookup


def rebalance_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Rebalance rows by ``key`` into evenly sized partitions, splitting hot keys.

    Use between a join on other keys and a high-cardinality aggregation. Aggregating the join output
    directly would keep a buffer for nearly every row, in addition to the join's own sorted rows.
    """
    return df.hint("rebalance", *key)
