"""Near-duplicate embedding detection with p-stable LSH (Datar et al., 2004) and exact cosine checks.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table quantises
several random Gaussian projections, so nearby vectors tend to share a bucket. The number of
projections is derived from the vector count, which keeps random collisions per vector constant, and
the number of tables is derived from the target recall.

A large cluster of duplicates would create a hot bucket in every table. To avoid this, one
fine-grained table first groups vectors into small balls whose members all match each other, and
only the ball centres are hashed again. When two centres collide, the triangle inequality on angles
usually shows that either all members match or none do; only ambiguous cases need pairwise member
comparisons. Buckets that are still oversized are split into tiles and spread across tasks. Tasks
emit match counts and a spanning forest, never the full list of pairs.

Each table needs its own shuffle, but not of the full vectors. Compact signatures (the sign bits of
additional projections) are shuffled first, and a vector is only sent to the tiles in which its
signature indicates a candidate match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnull,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockyard.llm.columns import array_sum, let
from stockyard.llm.crowds import find_hot_keys
from stockyard.operators.components import with_component_id
from stockyard.operators.joins import attach
from stockyard.sources.scratch import materialize, materialized

# Quantisation step as a multiple of the match radius; about optimal for separating near from far.
_STEP_PER_RADIUS = 3.5
_BALL_PROJECTIONS = 48
# Angles within this many radians of the limit fall back to the exact check.
_ANGLE_MARGIN = 1e-6
# Signature bits, and how many standard deviations a match's Hamming distance may be above the mean.
_SIGNS, _SIGN_DEVIATIONS = 256, 5
_ROWS_PER_CALL = 1024


@dataclass(frozen=True)
class LshTables:
    """A set of LSH tables, each keyed on ``projections`` projections quantised by ``step``."""

    tables: int
    projections: int
    step: float
    seed: int

    @classmethod
    def sized(
        cls,
        vectors: int,
        radius: float,
        far: float,
        recall: float,
        bucket_size: int,
        seed: int,
    ) -> LshTables:
        """Size the tables for ``recall`` at ``radius`` and ``bucket_size`` at distance ``far``."""
        step = _STEP_PER_RADIUS * radius
        decay_rate = -math.log(collision_probability(far, step))
        projections = max(
            1, math.ceil(math.log(max(vectors, 1) / bucket_size) / decay_rate)
        )
        miss_probability = 1 - collision_probability(radius, step) ** projections
        return cls(
            math.ceil(math.log(1 - recall, miss_probability)), projections, step, seed
        )

    def keys(self, vector: Column) -> Column:
        """Return one bucket key per table, or null for a null vector.

        Vectors of different dimensions do not share buckets.
        """

        def compute_keys(matrix: np.ndarray) -> np.ndarray:
            rng = np.random.default_rng([self.seed, self.projections, matrix.shape[1]])
            count = self.tables * self.projections
            directions = rng.normal(size=(matrix.shape[1], count)) / self.step
            cells = np.floor(
                _l2_normalise(matrix) @ directions + rng.random(count)
            ).astype(np.int64)
            mixed = (cells * 2 + 1) * rng.integers(-(2**63), 2**63, count)
            return mixed.reshape(len(matrix), self.tables, -1).sum(axis=2)

        return _hash_vectors(vector, compute_keys, self.tables)

    def signs(self, vector: Column) -> Column:
        """Return a signature of packed random-projection sign bits.

        The fraction of bits that differ between two signatures estimates the vectors' angle / pi.
        """

        def compute_signatures(matrix: np.ndarray) -> np.ndarray:
            rng = np.random.default_rng([self.seed, 0, matrix.shape[1]])
            is_positive = (
                _l2_normalise(matrix) @ rng.normal(size=(matrix.shape[1], _SIGNS)) > 0
            )
            return np.packbits(is_positive, axis=1).view(np.int64)

        return _hash_vectors(vector, compute_signatures, _SIGNS // 64)


def _hash_vectors(
    vector: Column, hash_fn: Callable[[np.ndarray], np.ndarray], n_hashes: int
) -> Column:
    """Compute ``n_hashes`` values per vector, batching vectors of the same dimension."""

    @arrow_udf("array<long>")
    def hash_udf(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().fill_null(0).to_numpy()
        hashes = np.zeros((len(vectors), n_hashes), np.int64)
        for dimension in np.unique(dimensions[dimensions > 0]):
            indices = np.flatnonzero(dimensions == dimension)
            for rows in np.array_split(
                indices, math.ceil(len(indices) / _ROWS_PER_CALL)
            ):
                hashes[rows] = hash_fn(_to_matrix(vectors.take(rows)))
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_hashes
        return pa.ListArray.from_arrays(
            offsets, hashes.ravel(), mask=pa.array(dimensions == 0)
        )

    return hash_udf(vector)


def collision_probability(distance: float, step: float) -> float:
    """Return the probability that two points ``distance`` apart collide in one projection."""
    ratio = step / distance
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute cosine similarity in double precision; null if the dimensions differ."""

    def dot(a: Column, b: Column) -> Column:
        return array_sum(zip_with(a, b, lambda x, y: x * y), "double")

    def rescale(vector: Column) -> Column:
        """Divide by a power of two to keep squares in range without adding rounding error."""
        max_abs = array_max(transform(vector, lambda x: F.abs(x)))
        scale = F.pow(2, least(floor(log2(max_abs)), lit(1023)))
        return let(
            scale,
            lambda divisor: transform(vector, lambda x: x.cast("double") / divisor),
        )

    return let(
        array(rescale(left), rescale(right)),
        lambda v: dot(v[0], v[1]) / sqrt(dot(v[0], v[0]) * dot(v[1], v[1])),
    )


@materialized
def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    usual_cosine: float = 0.0,
    bucket_size: int = 512,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows into connected components of near duplicates.

    Returns ``vec_id``, ``n_links`` (the match count), ``component_id`` and ``kept`` for each row.
    Pairs with cosine similarity below ``threshold`` never match. A pair exactly at the threshold is
    found with probability ``recall``, and closer pairs with higher probability. ``component_id`` is
    the minimum id in the component, and ``kept`` flags rows with that id. ``bucket_size`` and
    ``tile_size`` control how the work is partitioned. The bucket size target assumes that unrelated
    vectors have a similarity of about ``usual_cosine``, which depends on the embedding model.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Duplicate rows match each other. A null id is the
    component id only if the component has no other id. Empty input returns no rows.
    """
    if not (0 <= usual_cosine < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "Expected 0 <= usual_cosine < threshold < 1 and 0 < recall < 1."
        )
    radius = math.sqrt(2 - 2 * threshold)
    far = math.sqrt(2 - 2 * usual_cosine)
    limit = math.acos(threshold)
    fine = LshTables(1, _BALL_PROJECTIONS, _STEP_PER_RADIUS * radius, seed)
    assigned = _assign_balls(vectors, fine, limit / 4)
    members = assigned.where("ball IS NOT NULL")

    centres = _ball_centres(members)
    vector = col("vector")
    lsh = LshTables.sized(centres.count(), radius, far, recall, bucket_size, seed)
    balls = materialize(
        centres.withColumns({"keys": lsh.keys(vector), "signs": lsh.signs(vector)})
    )
    ball_pairs = materialize(_compare_balls(balls, lsh, limit, tile_size))
    definite = ball_pairs.where("links IS NOT NULL")
    ambiguous = ball_pairs.where("links IS NULL").select("ball", "other")
    verified = materialize(
        _compare_members(ambiguous, balls, members, threshold, tile_size)
    )

    edges = definite.select("ball", "other").union(verified.select("ball", "other"))
    clustered = with_component_id(
        balls.select("ball", "weight", "lowest_id"), "ball", edges
    )
    components = clustered.groupBy("group_id").agg(
        F.min("lowest_id").alias("component_id")
    )
    ball_stats = attach(clustered, components, "group_id").join(
        definite.groupBy("ball").agg(F.sum("links").alias("sure")), "ball", "left"
    )
    verified_counts = verified.groupBy("row").agg(F.sum("links").alias("checked"))
    valid_rows = (
        attach(members.drop("vector"), ball_stats, "ball")
        .join(verified_counts, "row", "left")
        .selectExpr(
            "vec_id",
            "weight - 1 + nvl(sure, 0) + nvl(checked, 0) AS n_links",
            "component_id",
        )
    )
    invalid_rows = assigned.where("ball IS NULL").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    return valid_rows.union(invalid_rows).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


@materialized
def _assign_balls(vectors: DataFrame, fine: LshTables, max_radius: float) -> DataFrame:
    """Assign each row a ``ball`` (null for invalid vectors) and its ``angle`` to the ball's centre.

    The first vector in each cell is the centre. A vector more than ``max_radius`` from the centre
    forms a separate ball with its exact duplicates.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vector = when(
        is_finite & exists("embedding", lambda x: x != 0), col("embedding")
    )
    hashed = materialize(
        vectors.select("vec_id", valid_vector.alias("vector")).withColumns(
            {"row": monotonically_increasing_id(), "cell": fine.keys(col("vector"))[0]}
        )
    )
    cell_centres = (
        hashed.join(find_hot_keys(hashed, "cell", 1), "cell", "left_semi")
        .groupBy("cell")
        .agg(min_by("vector", struct("vec_id", "row")).alias("centre"))
    )
    angle = acos(least(cosine_similarity(col("vector"), col("centre")), lit(1.0)))
    is_singleton = isnull("centre")
    is_near = col("angle") <= max_radius
    return (
        attach(hashed, cell_centres, "cell", "left")
        .withColumn("angle", when(is_singleton, 0.0).otherwise(angle))
        .select(
            *("row", "vec_id", "vector"),
            is_singleton.alias("alone"),
            when(is_near, col("cell")).otherwise(xxhash64("vector")).alias("ball"),
            when(is_near, col("angle")).otherwise(0.0).alias("angle"),
        )
    )


def _ball_centres(members: DataFrame) -> DataFrame:
    """Return each ball's centre ``vector``, ``radius`` and ``weight``; singletons skip the shuffle."""
    singletons = members.where("alone").selectExpr(
        "ball", "vector", "angle", "1L", "vec_id"
    )
    grouped = members.where("NOT alone").groupBy("ball")
    return grouped.agg(
        min_by("vector", "angle").alias("vector"),
        F.max("angle").alias("radius"),
        F.count("*").alias("weight"),
        F.min("vec_id").alias("lowest_id"),
    ).union(singletons)


def _compare_balls(
    balls: DataFrame, lsh: LshTables, limit: float, tile_size: int
) -> DataFrame:
    """Compare balls that share an LSH bucket and return ``(ball, other, links)`` rows.

    Each member of ``ball`` gains ``links`` matches and is in the same component as ``other``. A
    null ``links`` marks an ambiguous pair whose members still need to be compared.
    """
    entries = balls.select(
        "ball", "radius", "signs", posexplode("keys").alias("table", "bucket")
    )
    block_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_size).alias("blocks")
    )
    n_blocks = coalesce("blocks", lit(1))
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    tiled = (
        attach(entries, block_counts.where("blocks > 1"), "bucket", "left")
        .withColumn("block", pmod(xxhash64("ball"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns({"tile": tile, "side": expr("bigint(signum(block - partner))")})
        .select("tile", "side", "table", "ball", "radius", "signs")
    )
    n_calls = balls.count() * lsh.tables // _ROWS_PER_CALL + 1
    candidates = materialize(
        _map_tiles(
            tiled, n_calls, _prefilter_tile, limit, ["tile", "side", "table", "ball"]
        )
    )
    with_vectors = candidates.join(balls, "ball").selectExpr(
        "tile",
        "side",
        "ball",
        "vector",
        "radius",
        "weight",
        "slice(keys, 1, table) AS earlier",
    )
    n_calls = candidates.count() // _ROWS_PER_CALL + 1
    ball_pairs = _map_tiles(
        with_vectors, n_calls, _compare_tile, limit, ["ball", "other", "links"]
    )
    return ball_pairs.withColumn("links", nullif("links", lit(0)))


def _map_tiles(
    df: DataFrame,
    n_calls: int,
    kernel: Callable[[pa.RecordBatch, float], Iterator[np.ndarray]],
    limit: float,
    columns: list[str],
) -> DataFrame:
    """Apply ``kernel`` to each tile with at least two rows.

    The kernel must yield arrays with one row per output column.
    """

    def apply_kernel(tiles: pa.Table) -> pa.Table:
        batch = tiles.sort_by("tile").combine_chunks().to_batches()[0]
        _, starts, sizes = np.unique(
            batch["tile"], return_index=True, return_counts=True
        )
        results = [np.empty((len(columns), 0), np.int64)]
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            results.extend(kernel(batch.slice(start, size), limit))
        return pa.table(list(np.hstack(results)), columns)

    # Most tiles are tiny, so batch several into each UDF call.
    grouped = df.withColumn("call", pmod("tile", lit(n_calls))).groupBy("call")
    return grouped.applyInArrow(
        apply_kernel, ", ".join(f"{name} long" for name in columns)
    )


def _prefilter_tile(tile: pa.RecordBatch, limit: float) -> Iterator[np.ndarray]:
    """Yield entries whose signature is close enough to another's that their balls may match."""
    entries = np.stack(
        [tile[name].to_numpy() for name in ("tile", "side", "table", "ball")]
    )
    left = np.flatnonzero(entries[1] <= 0)
    right = np.flatnonzero(entries[1] >= 0)
    hamming_dist = np.zeros((len(left), len(right)), np.uint16)
    for word in _to_matrix(tile["signs"]).view(np.uint64).T:
        hamming_dist += np.bitwise_count(word[left, None] ^ word[right])
    if not entries[1].any():
        np.fill_diagonal(hamming_dist, _SIGNS)
    min_dist = np.empty(len(tile))
    min_dist[left] = hamming_dist.min(axis=1, initial=_SIGNS)
    min_dist[right] = hamming_dist.min(axis=0, initial=_SIGNS)

    radius = tile["radius"].to_numpy()
    mean = _SIGNS * (limit + radius + radius.max()) / math.pi
    yield entries[
        :, min_dist <= mean + _SIGN_DEVIATIONS * np.sqrt(mean * (1 - mean / _SIGNS) + 1)
    ]


def _compare_tile(tile: pa.RecordBatch, limit: float) -> Iterator[np.ndarray]:
    """Compare a block with itself (side 0) or with another block (sides -1 and 1)."""
    ball, radius, weight, side = (
        tile[n].to_numpy() for n in ("ball", "radius", "weight", "side")
    )
    centres = _l2_normalise(_to_matrix(tile["vector"]))
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    cosines = centres[left] @ centres[right].T
    hits = np.flatnonzero(cosines >= math.cos(limit + 2 * radius.max() + _ANGLE_MARGIN))
    a = left[hits // max(len(right), 1)]
    b = right[hits % max(len(right), 1)]

    # Deduplicate pairs: keep one ordering, and only in the first table where the pair collides.
    unique = np.flatnonzero((a < b) | (side[a] != side[b]))
    for keys in _to_matrix(tile["earlier"]).T:
        unique = unique[keys[a[unique]] != keys[b[unique]]]
    a = a[unique]
    b = b[unique]
    angle = np.arccos(np.minimum(cosines.ravel()[hits[unique]], 1))
    margin = radius[a] + radius[b] + _ANGLE_MARGIN
    definite = angle + margin <= limit
    ambiguous = ~definite & (angle - margin <= limit)
    yield np.stack(
        [ball[a[ambiguous]], ball[b[ambiguous]], np.zeros(ambiguous.sum(), np.int64)]
    )

    src = np.r_[a[definite], b[definite]]
    dst = np.r_[b[definite], a[definite]]
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(match_counts, src, weight[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    yield np.stack([ball, ball[roots], match_counts])[:, match_counts > 0]


def _compare_members(
    ball_pairs: DataFrame,
    balls: DataFrame,
    members: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """For each ``row`` of a ``ball``, count its matches in the ``other`` ball, block by block."""
    symmetric_pairs = ball_pairs.union(ball_pairs.select("other", "ball"))
    block_counts = balls.select("ball", ceil(col("weight") / tile_size).alias("blocks"))
    block_counts = materialize(block_counts.join(symmetric_pairs, "ball", "left_semi"))
    blocks = block_counts.select(
        "ball", explode(expr("sequence(0, blocks - 1)")).alias("block")
    )
    salted = members.join(block_counts, "ball").selectExpr(
        "ball", "pmod(xxhash64(row), blocks) AS block", "vector", "row"
    )
    return (
        symmetric_pairs.join(blocks, "ball")
        .join(blocks.toDF("other", "other_block"), "other")
        .join(salted, ["ball", "block"])
        .join(
            salted.drop("row").toDF("other", "other_block", "partner"),
            ["other", "other_block"],
        )
        .where(cosine_similarity(col("vector"), col("partner")) >= threshold)
        .groupBy("row", "ball", "other")
        .agg(F.count("*").alias("links"))
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
