"""Near-duplicate text detection using SimHash and a grid join on per-segment bit counts.

Each fingerprint is split into segments, and each segment's bit count is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

Points within distance ``d`` differ on at most ``d`` axes. If the axes are split into ``d + 2``
groups, such points must share a cell in the grid spanned by some pair of groups. Only points in the
same cell are compared: first by Manhattan distance, then by Hamming distance. Oversized cells are
instead subdivided the same way along their remaining axes, so no match is lost and the work per
point stays bounded as the corpus or a near-duplicate cluster grows. Identical fingerprints are
deduplicated into a single point.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    col,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stockyard.llm.columns import make_struct
from stockyard.operators.components import with_component_id
from stockyard.operators.joins import attach
from stockyard.sources.scratch import materialize, materialized

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    including duplicates, after ASCII lowercasing. A text with fewer than ``shingle_words`` words
    is a single shingle. Null texts and texts with no words hash to 0.
    """

    def compute_fingerprint(utf8: bytes) -> bytes:
        words = utf8.lower().split()
        shifted = [
            islice(words, skip, None) for skip in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(compute_fingerprint(value.as_py() or b"") for value in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash_udf(text.cast("binary"))


@materialized
def near_duplicate_texts(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows into connected components of near duplicates.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``identity`` for each row.
    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the minimum id in the component, and ``kept`` flags the row with that id. ``identity``
    distinguishes rows that share an id.

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not
    truncated. Duplicate rows get identical results. A null id is the component id only if the
    component has no other id. Empty input returns no rows.
    """
    fingerprint = simhash_fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed = materialize(docs.select(_document_key().alias("identity"), fingerprint))
    points = materialize(
        hashed.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    edges = close_fingerprints(points, max_distance=max_distance)
    clustered = with_component_id(points, "fingerprint", edges)
    representatives = clustered.groupBy("group_id").agg(F.min("first").alias("leader"))
    assignments = attach(clustered, representatives, "group_id").select(
        "fingerprint", "leader"
    )
    return attach(hashed, assignments, "fingerprint").select(
        "identity.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("identity") == col("leader")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unchanged row per ``near_duplicate_texts`` component, dropping exact copies too."""
    clusters = near_duplicate_texts(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    keyed_docs = docs.select(
        _document_key().alias("identity"), struct("*").alias("row")
    )
    kept_counts = materialize(
        clusters.groupBy("identity").agg(count_if("kept").alias("kept"))
    )
    unique_docs = attach(
        keyed_docs, kept_counts.where("kept != 1"), "identity", "left_anti"
    )
    duplicate_docs = attach(
        keyed_docs, kept_counts.where("kept > 1"), "identity", "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["identity"])).select(
        "row.*"
    )


def _document_key() -> Column:
    doc_id = col("doc_id")
    return make_struct(
        unnamed=doc_id.isNull(), doc_id=doc_id, text_hash=xxhash64("text")
    )


def segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded bit count.

    With this encoding, the Manhattan distance between two points is the bit count of their XOR.
    """
    coordinates = []
    for pos in range(0, _BITS, segment_bits):
        count = bit_count(
            shiftrightunsigned(fingerprint, pos).bitwiseAND(2**segment_bits - 1)
        )
        unary = call_function("shiftleft", lit(1).cast("long"), count) - 1
        coordinates.append(shiftleft(unary, pos))
    return functools.reduce(lambda a, b: a.bitwiseOR(b), coordinates)


@materialized
def close_fingerprints(
    points: DataFrame,
    *,
    max_distance: int = 3,
    segment_bits: int = 2,
    cell_size: int = 256,
) -> DataFrame:
    """Find all ``(low, high)`` pairs of distinct fingerprints within ``max_distance`` bits.

    ``segment_bits`` and ``cell_size`` only affect how the work is partitioned. Prefer short
    segments: the bit counts of long ones concentrate around the mean, so few cells are populated.
    """
    axes = [
        (2**segment_bits - 1 << pos) % 2**_BITS for pos in range(0, _BITS, segment_bits)
    ]
    if len(axes) < max_distance + 2:
        raise ValueError(
            "That distance needs more segments; choose a lower segment_bits."
        )
    point = segment_counts(col("fingerprint"), segment_bits).alias("point")
    pending = points.select("fingerprint", point, lit(0).cast("long").alias("grid"))
    grids, pair_dfs = [0], []
    while grids:
        subgrids = _finer_grids(grids, axes, max_distance)[col("grid").cast("string")]
        bucketed = pending.select("fingerprint", "point", inline(subgrids))
        bucketed = bucketed.withColumn("cell", expr("point & grid"))
        cell_counts = bucketed.where("NOT last").groupBy("grid", "cell").count()
        hot_cells = materialize(cell_counts.where(col("count") > cell_size))
        pair_dfs.append(
            _find_near_duplicate_pairs(
                bucketed.join(hot_cells, ["grid", "cell"], "left_anti"), max_distance
            )
        )
        pending = bucketed.join(hot_cells, ["grid", "cell"], "left_semi")
        pending = pending.select("fingerprint", "point", "grid").distinct()
        grids = [row.grid for row in hot_cells.select("grid").distinct().collect()]
    return functools.reduce(DataFrame.union, pair_dfs).distinct()


def _finer_grids(
    grids: Sequence[int], axes: Sequence[int], max_distance: int
) -> Column:
    """Build a map from each grid (a bitmask of its axes) to its ``(grid, last)`` subgrids."""
    n_groups = max_distance + 2
    subgrids_by_grid = {grid: [] for grid in grids}
    for grid, subgrids in subgrids_by_grid.items():
        free_axes = [axis for axis in axes if not axis & grid]
        for left, right in combinations(
            [free_axes[n::n_groups] for n in range(n_groups)], 2
        ):
            signed = (
                (grid | sum(left + right)) + 2 ** (_BITS - 1)
            ) % 2**_BITS - 2 ** (_BITS - 1)
            subgrids.append(
                {"grid": signed, "last": len(free_axes) - len(left + right) < n_groups}
            )
    return from_json(
        lit(json.dumps(subgrids_by_grid)),
        "map<string, array<struct<grid long, last boolean>>>",
    )


def _find_near_duplicate_pairs(bucketed: DataFrame, max_distance: int) -> DataFrame:
    def is_within_distance(column: str) -> Column:
        return expr(f"bit_count(a.{column} ^ b.{column})") <= max_distance

    low = col("a.fingerprint")
    high = col("b.fingerprint")
    return (
        bucketed.alias("a")
        .join(bucketed.alias("b"), ["grid", "cell"])
        .where(
            (low < high)
            & is_within_distance("point")
            & is_within_distance("fingerprint")
        )
        .select(low.alias("low"), high.alias("high"))
    )
