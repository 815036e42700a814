import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from stockyard.llm import simhash
from stockyard.llm.queries import text_duplicates
from stockyard.sources.frames import create_small_df
from tests.llm.support import (
    tokenize_lowercase,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support import rows


def reference_simhash(text):
    tokens = tokenize_lowercase(text)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_connected_components_match_brute_force(spark, corpus):
    near_duplicate_chain = [
        (100 + n, generate_text(7, 1500 + 12 * n)) for n in range(20)
    ]
    data = make_edge_case_rows() + near_duplicate_chain + [(50, "TWO\n words")]
    fingerprints = [reference_simhash(text) for _, text in data]
    groups = [{i} for i in range(len(data))]
    for a, b in combinations(range(len(data)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 3
        for g in groups
        for a in g
        for b in g
    )

    expected = [
        (doc_id, f"{fingerprint:016x}", min(data[member][0] for member in group))
        for (doc_id, _), fingerprint, group in zip(data, fingerprints, groups)
    ]
    assert rows(text_duplicates(spark, corpus(data).folder).drop("kept")) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "max_distance, segment_bits, cell_size",
    [(3, 2, 256), (3, 2, 60), (2, 8, 4), (5, 4, 100)],
)
def test_close_fingerprints_finds_all_pairs_for_any_grid_partitioning(
    spark, max_distance, segment_bits, cell_size
):
    rng = random.Random(1)
    centers = [rng.getrandbits(64)] * 4 + [0, 2**64 - 1]
    values = sorted(
        {
            to_signed_int64(
                rng.choice(centers)
                ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            )
            for _ in range(400)
        }
    )
    fingerprints = create_small_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    pairs = simhash.close_fingerprints(
        fingerprints,
        max_distance=max_distance,
        segment_bits=segment_bits,
        cell_size=cell_size,
    )
    assert rows(pairs) == [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_segment_counts_are_unary_encoded(spark):
    counts = simhash.segment_counts(lit(to_signed_int64(0x8000_0000_0000_FA50)), 4)
    assert rows(spark.range(1).select(counts)) == [(0x1000_0000_0000_F330,)]


def test_drop_near_duplicates_keeps_one_row_per_group(corpus, as_if_large):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    docs = corpus(
        [
            (5, text_a),
            (5, text_a),
            (6, text_a),
            (None, text_a),
            (5, text_b),
            (None, text_c),
        ]
    ).docs
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id", "text")) == sort_rows(
        [(5, text_a), (5, text_b), (None, text_c)]
    )
