import random
from collections import Counter, defaultdict

import pytest

from stockyard.llm.mixing import MixConfig, mix_sources, plan_mix
from stockyard.llm.queries import source_mix
from tests.llm.support import make_edge_case_rows, sort_rows, words
from tests.support import collect_in_order, rows


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute targets by iteratively redistributing the excess budget of capped sources."""
    capped = set()
    while True:
        remaining_budget = budget - sum(max_epochs * sizes[source] for source in capped)
        remaining_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / remaining_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def make_skewed_rows():
    rng = random.Random(1)
    sources = ["big"] * 12 + ["Z", "a", "a", "é", "😀", "￿", None, None]
    return [
        (100 + n, "w " * rng.randint(1, 60), None, rng.choice(sources))
        for n in range(600)
    ]


def test_sampled_sizes_are_within_one_document_of_targets(spark, corpus, as_if_large):
    data = (
        make_skewed_rows()
        + [(*row, None, "big") for row in make_edge_case_rows()]
        + [(99, "", None, "blank")]
    )
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in data:
        sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)

    result = source_mix(spark, corpus(data).folder).collect()
    assert sort_rows(r[:2] for r in result) == sort_rows(
        (r[0], len(words(r[1]))) for r in data
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_every_prefix_of_mix_matches_source_weights(corpus):
    docs_df = corpus(
        [(n, "w " * (5 + n % 7), None, "abc"[n % 3]) for n in range(900)]
    ).docs
    config = MixConfig({"a": 3, "b": 1}, budget=0.6, max_epochs=2)
    mixed_df = mix_sources(docs_df, config, position="position")
    assert mixed_df.columns == docs_df.columns

    word_counts = Counter()
    ids_by_source = defaultdict(list)
    for row in mixed_df.orderBy("position").collect():
        assert row.position == word_counts.total()
        word_counts[row.source] += len(words(row.text))
        ids_by_source[row.source].append(row.doc_id)
        assert abs(word_counts["a"] - 3 * word_counts["b"]) <= 3 * 11
    assert 0 <= word_counts.total() - round(0.6 * 7194) < 11 and "c" not in word_counts
    first_epoch = ids_by_source["a"][:300]
    assert sorted(first_epoch) == list(range(0, 900, 3)) != first_epoch


def test_plan_depends_on_seed_but_not_partitioning(corpus):
    docs_df = corpus(make_skewed_rows()).docs

    def collect_plan(df, seed):
        return rows(
            plan_mix(df, MixConfig([1], 0.5, seed=seed)).select("doc_id", "positions")
        )

    assert (
        collect_plan(docs_df, 0)
        == collect_plan(docs_df.repartition(5), 0)
        != collect_plan(docs_df, 1)
    )


def test_oversized_budget_repeats_rows_for_max_epochs(corpus):
    data = [(1, "a b"), (1, "a b"), (None, "c"), (2, None)]
    mixed_df = mix_sources(corpus(data).docs, MixConfig([1], budget=9, max_epochs=2))
    assert Counter(collect_in_order(mixed_df.select("doc_id"))) == {(1,): 4, (None,): 2}


def test_duplicate_documents_do_not_exceed_source_target(corpus, as_if_large):
    duplicates = [(None, "a b c", f"label {n}", "hot") for n in range(300)]
    docs_df = corpus(duplicates + [(n, "d e f", None, "rest") for n in range(600)]).docs
    config = MixConfig({"hot": 1, "rest": 8}, budget=0.5)
    mixed_rows = rows(mix_sources(docs_df, config).select("source", "doc_id", "lang"))
    assert Counter(source for source, *_ in mixed_rows) == {"hot": 50, "rest": 400}
    assert len(set(mixed_rows)) == len(mixed_rows)
    assert mixed_rows == rows(
        mix_sources(docs_df.repartition(5), config)["source", "doc_id", "lang"]
    )


def test_rejects_negative_weight(corpus):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(corpus([]).docs, MixConfig([1, -1]))
