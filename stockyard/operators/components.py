"""Connected components by alternating star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size, not with its diameter, and the edge count never
grows. Neighbourhoods are aggregated with ``min`` and never collected, so high-degree nodes do not
become a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from stockyard.operators.joins import attach
from stockyard.sources.scratch import IterationCheckpointer, materialized


def with_component_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``group_id``, the smallest node in the connected component of each row's ``node_col``.

    The two columns of ``edges`` are the endpoints of undirected edges.
    """
    return _join_component_labels(df, node_col, _contract_to_stars(edges))


def with_component_id_and_size(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Like ``with_component_id``, but also add ``group_size``, the component's node count."""
    stars = _contract_to_stars(edges)
    sizes = stars.groupBy(col("low").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return attach(
        _join_component_labels(df, node_col, stars), sizes, "group_id", "left"
    ).select(
        *df.columns, "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def _join_component_labels(df: DataFrame, node_col: str, stars: DataFrame) -> DataFrame:
    labels = stars.select(col("high").alias(node_col), col("low").alias("group_id"))
    return df.join(labels, node_col, "left").withColumn(
        "group_id", coalesce("group_id", node_col)
    )


@materialized
def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return an edge to each component's smallest node (``low``) from its other nodes (``high``)."""
    endpoints = edges.columns
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = checkpointer.save(
        edges.select(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
        .where("high != low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.save(_large_star(edges))
        edges = checkpointer.save(_small_star(edges))
    return edges


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if it has a smaller one."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = attach(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = attach(edges, _lowest_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.where("leaf = 1 AND degree > 1").isEmpty()
