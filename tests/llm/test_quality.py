from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from stockyard.llm import quality
from stockyard.llm.queries import quality_verdicts, read_table
from stockyard.sources.frames import create_small_df
from tests.llm.support import (
    assert_native_plan,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    words,
)
from tests.support import get_physical_plan, rows


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_quality_metrics_match_reference(spark, corpus):
    distinct_words = " ".join(f"w{n}" for n in range(25))
    repetition_cases = [
        (20, distinct_words + " z" * 25),
        (21, distinct_words + " z" * 26),
        (22, "z z z z"),
    ]
    data = make_edge_case_rows() + repetition_cases
    result = rows(quality_verdicts(spark, corpus(data).folder))
    assert [row[:7] for row in result] == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in data
    )
    assert not any(base_failed and is_kept for *_, base_failed, is_kept, _ in result)
    assert all(0 <= row[-1] <= 1 for row in result)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.99, 0.6, 0.85])
    accuracy_on_bad = np.array([0.8, 0.6, 0.5, 0.55, 0.9])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    votes_df = create_small_df(
        spark, [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = quality.fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_posterior_follows_bayes_rule(spark):
    model = quality.LabelModel(
        0.5, accuracy_on_good=[0.9, 0.8, 0.7], accuracy_on_bad=[0.6, 0.5, 0.9]
    )
    [(posterior,)] = rows(spark.range(1).select(model.probability(lit([1, -1, 0]))))
    assert posterior == pytest.approx(0.9 * 0.2 / (0.9 * 0.2 + 0.4 * 0.5))


def test_single_failed_rule_does_not_reject_document(corpus):
    def make_text(seed):
        return f"It is the best of all and that is why {generate_text(seed, 200)}"

    clean_docs = [(n, make_text(n)) for n in range(60)]
    unpunctuated_docs = [(100, make_text(100).replace(".", ""))]
    spam_docs = [
        (200 + n, "$$$ ".join(make_text(n).upper().split())) for n in range(10)
    ]
    scored_df = quality.score_quality(
        corpus(clean_docs + unpunctuated_docs + spam_docs).docs
    )
    assert quality.BAD in scored_df.where("doc_id = 100").first().votes
    assert rows(scored_df.where("NOT is_good").select("doc_id")) == [
        (doc_id,) for doc_id, _ in spam_docs
    ]


def test_predictions_match_unseen_ground_truth_labels(spark, sample):
    labels_df = read_table(spark, sample, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    scored_df = (
        quality_verdicts(spark, sample)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    retention_rates = dict(
        rows(scored_df.groupBy("good").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[True] > 0.99 and retention_rates[False] < 0.05


def test_text_signals_use_no_python_udfs_or_shuffles(corpus):
    signals_df = quality.text_signals(corpus([]).docs)
    assert_native_plan(signals_df)
    assert "Exchange" not in get_physical_plan(signals_df)
