import math

import numpy as np
import pyarrow as pa
import pytest

from stockyard.llm.queries import embedding_duplicates, read_table
from stockyard.llm.vectors import (
    LshTables,
    collision_probability,
    near_duplicate_vectors,
)
from tests.llm.support import write_table
from tests.support import rows

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def deduplicate_brute_force(matrix):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency, labels = unit @ unit.T >= 0.9, np.arange(len(matrix))
    while (
        (new_labels := np.where(adjacency, labels, len(matrix)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return [
        (n, adjacency[n].sum() - 1, labels[n], n == labels[n])
        for n in range(len(matrix))
    ]


def rotate_vectors(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the input vectors."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= unit * (orthogonal * unit).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("tile_size", [1024, 16])
def test_clusters_of_varying_density_match_brute_force(spark, tmp_path, tile_size):
    rng = np.random.default_rng(0)
    centers = rotate_vectors(rng.normal(size=(4, 16)), 1, rng)
    clusters = [
        c + rng.normal(0, s, (60, 16)) for c, s in zip(centers, (0, 0.004, 0.02, 0.09))
    ]
    near_threshold = rotate_vectors(centers[1:2], 0.9, rng) + rng.normal(
        0, 0.004, (60, 16)
    )
    matrix = rng.permutation(
        np.vstack([*clusters, near_threshold, rng.normal(size=(100, 16))])
    )
    matrix *= rng.uniform(0.1, 50, (len(matrix), 1))
    folder = write_table(
        tmp_path, "embeddings", EMBEDDINGS_SCHEMA, enumerate(matrix.tolist())
    )
    vectors = read_table(spark, folder, "embeddings")
    result = near_duplicate_vectors(
        vectors, recall=1 - 1e-9, bucket_size=64, tile_size=tile_size
    )
    assert rows(result) == deduplicate_brute_force(matrix)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark, tmp_path):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(3000, 64))
    matrix = np.vstack(
        [
            base,
            rotate_vectors(base[:2000], 0.9000001, rng),
            rotate_vectors(base[2000:], 0.8999999, rng),
        ]
    )
    folder = write_table(
        tmp_path, "embeddings", EMBEDDINGS_SCHEMA, enumerate(matrix.tolist())
    )
    degrees = np.array(rows(embedding_duplicates(spark, folder)))[:, 1]
    assert (
        degrees[:2000].mean() > 0.99
        and degrees.max() == 1
        and not degrees[2000:3000].any()
    )


def test_handles_invalid_and_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    valid_rows = [
        (20, [1, 1]),
        (20, [1, 1]),
        (None, [1e-320, 1e-320]),
        (21, [1e308, 1e308]),
    ]
    data = [*enumerate(invalid_vectors), *valid_rows, (22, [1, 1, 0]), (23, [-1, -1])]
    result = embedding_duplicates(
        spark, write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, data)
    )
    assert rows(result) == [
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)],
        *[(22, 0, 22, True), (23, 0, 23, True), (None, 3, 20, False)],
    ]


@pytest.mark.parametrize("vectors", [0, 10**4, 10**9])
def test_lsh_sizing_meets_recall_and_bucket_size_targets(vectors):
    lsh = LshTables.sized(
        vectors, radius=0.45, far=1.2, recall=0.99, bucket_size=100, seed=0
    )
    p_near, p_far = (
        collision_probability(d, lsh.step) ** lsh.projections for d in (0.45, 1.2)
    )
    assert 1 - (1 - p_near) ** lsh.tables >= 0.99 and vectors * p_far <= 100


@pytest.mark.parametrize("given", [0, 1])
def test_handles_input_without_valid_vectors(spark, tmp_path, given):
    folder = write_table(
        tmp_path, "embeddings", EMBEDDINGS_SCHEMA, [(None, None)] * given
    )
    assert rows(embedding_duplicates(spark, folder)) == [(None, 0, None, True)] * given
