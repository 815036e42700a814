"""Traversal of parent-child hierarchies of any depth, including cycles, by pointer doubling.

Each node has one pointer, whose distance doubles on every iteration. A hierarchy of depth *d* takes
about log2(*d*) iterations over one row per node; the transitive closure is never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
    when,
)

from stockyard.functions.numbers import coalesce_zero
from stockyard.operators.joins import attach
from stockyard.sources.scratch import IterationCheckpointer


def resolve_hierarchy(nodes: DataFrame, weight_cols: Sequence[str] = ()) -> DataFrame:
    """Follow ``parent`` from each ``node`` to a root (a node with no known parent) or a cycle.

    Returns one row per node:

    - ``chain_end``: the root, or the smallest node in the cycle.
    - ``depth``: the distance to the root; null if the path ends in a cycle.
    - ``in_loop``: whether the node is part of a cycle.
    - each of the non-null ``weight_cols``: its sum over the node's descendants, excluding itself.
    """
    state = _jump_until_converged(_init_pointers(nodes, weight_cols), weight_cols)

    terminals = state.where("pointed_at").select(
        col("node").alias("target"),
        col("lowest").alias("chain_end"),
        col("is_top").alias("rooted"),
    )
    resolved = state.join(terminals, "target")
    if weight_cols:
        # A root or cycle member is reachable from every node with the same chain_end.
        totals = resolved.groupBy("chain_end").agg(
            *[F.sum(w).alias(f"whole_{w}") for w in weight_cols]
        )
        resolved = attach(resolved, totals, "chain_end")
    return resolved.select(
        "node",
        "chain_end",
        when(col("rooted"), col("steps")).alias("depth"),
        (col("pointed_at") & ~col("is_top")).alias("in_loop"),
        *[
            expr(f"if(pointed_at, whole_{w}, gathered_{w}) - {w}").alias(w)
            for w in weight_cols
        ],
    )


def _init_pointers(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Point each node at its parent. A root points at itself, with a distance of zero."""
    known_parents = nodes.select(
        col("node").alias("parent"), col("node").alias("known_parent")
    )
    return nodes.join(known_parents, "parent", "left").select(
        "node",
        coalesce("known_parent", "node").alias("target"),
        col("known_parent").isNull().alias("is_top"),
        col("known_parent").isNotNull().cast("bigint").alias("steps"),
        col("node").alias("lowest"),
        *weight_cols,
        *[col(w).alias(f"gathered_{w}") for w in weight_cols],
    )


def _jump_until_converged(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Iterate until all targets are roots or cycle members and each cycle's minimum has propagated.

    The set of pointer targets shrinks on every iteration until only those nodes remain.
    """
    checkpointer = IterationCheckpointer(state.sparkSession)
    state = checkpointer.save(state)
    prev_target_count = None
    while True:
        state = checkpointer.save(_jump_pointers(state, weight_cols))
        target_count, relabelled_count = (
            state.where("pointed_at").agg(count("*"), count_if("lowered")).first()
        )
        if target_count == prev_target_count and not relabelled_count:
            return state
        prev_target_count = target_count


def _jump_pointers(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Advance each pointer to its target's target and add accumulated weights to the old target."""
    target_state = state.select(
        col("node").alias("target"),
        struct("target", "steps", "lowest").alias("ahead"),
    )
    incoming_totals = state.groupBy(col("target").alias("node")).agg(
        count("*").alias("pointers"),
        *[F.sum(f"gathered_{w}").alias(f"handed_{w}") for w in weight_cols],
    )
    return (
        state.join(target_state, "target")
        .join(incoming_totals, "node", "left")
        .select(
            "node",
            col("ahead.target").alias("target"),
            "is_top",
            (col("steps") + col("ahead.steps")).alias("steps"),
            least("lowest", "ahead.lowest").alias("lowest"),
            (col("ahead.lowest") < col("lowest")).alias("lowered"),
            col("pointers").isNotNull().alias("pointed_at"),
            *weight_cols,
            *[
                (col(f"gathered_{w}") + coalesce_zero(f"handed_{w}")).alias(
                    f"gathered_{w}"
                )
                for w in weight_cols
            ],
        )
    )


def propagate_to_descendants(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that is ``marked`` or has a marked ancestor via ``parent``.

    Stops when an iteration marks no new nodes. This is safe because a more distant marked ancestor
    would be exactly that iteration's jump distance from some intermediate node.
    """
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    state = checkpointer.save(nodes.select("node", "parent", "marked"))
    while True:
        parent_state = state.select(
            col("node").alias("parent"), struct("parent", "marked").alias("up")
        )
        inherits_mark = ~col("marked") & coalesce("up.marked", lit(False))
        state = checkpointer.save(
            state.join(parent_state, "parent", "left").select(
                "node",
                col("up.parent").alias("parent"),
                (col("marked") | inherits_mark).alias("marked"),
                inherits_mark.alias("newly_marked"),
            )
        )
        if state.where("newly_marked").isEmpty():
            return state.where("marked").select("node")
