"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count, including the document, divided by the source's target. Sorting
all queues by finish time interleaves them so that every segment of the mix has the target
proportions. The mix ends when the budget is exhausted.

Running totals are computed over range-sorted blocks, so neither a skewed source nor a large number
of sources ends up in a single task. Texts are not shuffled until the mix has been planned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from stockyard.llm.columns import make_struct, split_words
from stockyard.llm.crowds import find_hot_keys, with_hot_key_index
from stockyard.operators.relational import scalar_aggregate
from stockyard.operators.running import with_preceding_totals
from stockyard.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for a mix.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The total word
    budget is ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` times
    its own word count, and any shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0


@materialized
def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute how often and where each ``(doc_id, text, source)`` row appears in the mix.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    and ``positions``, the word offset of each occurrence in the mix. Documents are never split,
    and each source is within one document of its target. The plan depends on the seed but not on
    partitioning; ties in finish time are broken by source.

    Null sources and ids are treated as ordinary values. Null or empty texts have size 0 and are
    never sampled. Duplicate rows are queued individually, like any other document; ``entry`` is a
    unique row key whose ``copy`` field distinguishes duplicates. Empty input returns no rows.
    """
    word_count = size(split_words("text")).cast("long").alias("size")
    doc_sizes = materialize(docs.select(_content_key().alias("content"), word_count))
    entries = _with_entry_key(doc_sizes, find_hot_keys(doc_sizes, "content", 1), [])
    source_sizes = materialize(
        doc_sizes.groupBy("content.source").agg(F.sum("size").alias("source_size"))
    )
    budget = (source_sizes.agg(F.sum("source_size")).first()[0] or 0) * float(
        recipe.budget
    )
    source_targets = _compute_source_targets(source_sizes, budget, recipe)
    entries = entries.join(
        source_targets, col("entry.source").eqNullSafe(col("source"))
    )

    scheduled_df = with_preceding_totals(
        _schedule_entries(entries, recipe),
        [],
        ["finish", "queue", "ahead"],
        {"position": col("size")},
    )
    entry_positions = (
        scheduled_df.where(col("position") < budget)
        .groupBy("entry")
        .agg(sort_array(collect_list("position")).alias("positions"))
    )
    return entries.join(entry_positions, "entry", "left").select(
        *("entry.doc_id", "source", "size", "source_size", "target", "entry"),
        coalesce("positions", array()).alias("positions"),
    )


def mix_sources(
    docs: DataFrame, recipe: MixConfig, *, position: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan_mix`` samples it.

    If ``position`` is given, that column is added or replaced; sorting by it gives the mix order.
    Duplicates that differ only in non-key columns are numbered in order of their full-row hash.
    """
    plan = plan_mix(docs, recipe)
    duplicate_entries = plan.where("entry.copy = 1").select(
        col("entry").dropFields("copy")
    )
    duplicate_keys = materialize(duplicate_entries.toDF("content"))
    keyed_df = docs.select(_content_key().alias("content"), struct("*").alias("row"))
    mixed_df = (
        _with_entry_key(keyed_df, duplicate_keys, [xxhash64(col("row").cast("string"))])
        .join(plan.where(size("positions") > 0).select("entry", "positions"), "entry")
        .select("row", explode("positions").alias("position"))
    )
    if position:
        mixed_df = mixed_df.withColumn(
            "row", col("row").withField(position, col("position"))
        )
    return mixed_df.select("row.*")


def _content_key() -> Column:
    return make_struct(
        doc_id=col("doc_id"), source=col("source"), text_hash=xxhash64("text")
    )


def _with_entry_key(
    df: DataFrame, duplicate_keys: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    entry = col("content").withField("copy", coalesce("copy", lit(0)))
    return with_hot_key_index(df, duplicate_keys, order_by, "copy").withColumn(
        "entry", entry
    )


def _compute_source_targets(
    source_sizes: DataFrame, budget: float, recipe: MixConfig
) -> DataFrame:
    """Return each source's ``queue`` number, and its ``source_size`` and ``target`` in words.

    Uses water-filling: each source gets ``level`` words per unit of weight, capped at its limit.
    Sources saturate in order of limit / weight. Each gives a candidate level by assuming that only
    the preceding sources are saturated. No candidate overestimates, so the maximum is correct.
    """
    numbered_df = with_preceding_totals(
        source_sizes, [], [asc_nulls_last("source")], {"queue": lit(1)}
    )
    weight = col("weight")
    limit = col("source_size") * recipe.max_epochs
    sources = materialize(
        with_preceding_totals(
            numbered_df.withColumn("weight", _source_weight(recipe.weights)),
            [],
            [try_divide(limit, weight).asc_nulls_last(), "queue"],
            {"limits_ahead": limit, "weight_ahead": weight},
        )
    )
    remaining_weight = scalar_aggregate(sources, F.sum(weight)) - col("weight_ahead")
    candidate_levels = sources.select(
        try_divide(budget - col("limits_ahead"), remaining_weight).alias("level")
    )
    level = candidate_levels.agg(F.max("level")).first()[0] or 0.0
    target = least(limit.cast("double"), weight * level)
    return sources.select("source", "queue", "source_size", target.alias("target"))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    """Return the source's weight as a decimal, so that totals do not depend on summation order."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "Give at least one weight, and only finite weights of 0 or more."
        )
    if isinstance(weights, Mapping):
        source_matches = [col("source").eqNullSafe(name) for name in weights]
        index = array_position(array(*source_matches), True) - 1
    else:
        index = col("queue") % len(values)
    weight = get(lit([float(value) for value in values]), index.cast("int"))
    return coalesce(weight, lit(0.0)).cast("decimal(26,12)")


def _schedule_entries(entries: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the occurrences that start before their source's target, with ``finish`` times."""
    num_epochs = ceil(col("target") / col("source_size"))
    occurrences = entries.where("size > 0 AND target > 0").select(
        "entry",
        "size",
        "queue",
        "target",
        explode(sequence(lit(1), num_epochs)).alias("epoch"),
    )
    hashed_df = occurrences.withColumn(
        "lot", xxhash64(lit(recipe.seed), "epoch", "entry")
    )
    queued_df = with_preceding_totals(
        hashed_df, ["queue"], ["epoch", "lot", "entry"], {"ahead": col("size")}
    )
    finish_time = (col("ahead") + col("size")) / col("target")
    return queued_df.where("ahead < target").select(
        "entry", "size", "queue", "ahead", finish_time.alias("finish")
    )
