import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from stockyard.llm import language
from stockyard.llm.queries import language_predictions, read_table
from tests.llm.support import SYLLABLES, make_edge_case_rows, generate_text
from tests.support import rows

LABELLED_DOCS = [
    (100 + n, generate_text(n, 80, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def models(corpus):
    return language.fit_languages(
        corpus(LABELLED_DOCS + [(1, None, "xx"), (2, "123", "yy")]).docs
    )


def extract_ngrams(text, order=4):
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
    padded = " " * (order - 1) + "".join(word + " " for word in words)
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_cross_entropy(train_texts, text):
    counts = {
        4: Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def kneser_ney_probability(ngram):
        if not ngram:
            return 1 / 65_536
        ngram_counts = counts[len(ngram)]
        singletons, doubletons = (
            1 + sum(n == freq for n in ngram_counts.values()) for freq in (1, 2)
        )
        discount = singletons / (singletons + 2 * doubletons)
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return kneser_ney_probability(ngram[1:])
        backoff_mass = (
            discount * len(successor_counts) * kneser_ney_probability(ngram[1:])
        )
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return np.mean(
        [-math.log2(kneser_ney_probability(ngram)) for ngram in extract_ngrams(text)]
    )


def test_cross_entropy_matches_kneser_ney_reference(corpus, models):
    texts = ["Thing, 42 WHERE!", "a", "schung ción 漢字"]
    docs_df = corpus(list(enumerate(texts))).docs
    assert [model.language for model in models] == ["de", "en", "es"]
    for doc_id, entropies in rows(
        docs_df.select("doc_id", language.cross_entropies(col("text"), models))
    ):
        train_sets = [
            [text for _, text, lang in LABELLED_DOCS if lang == m.language]
            for m in models
        ]
        assert entropies == pytest.approx(
            [
                reference_cross_entropy(train_texts, texts[doc_id])
                for train_texts in train_sets
            ]
        )


def test_pruned_model_respects_size_limit_and_stays_normalised(corpus):
    model = language.fit_languages(corpus(LABELLED_DOCS).docs, max_grams=200)[0]
    assert all(0 < len(ngram_probs.hashes) <= 200 for ngram_probs, _ in model.levels)
    for context in ("sch", "qqq"):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(65_536)],
            np.uint32,
        )
        assert (2 ** -model.bits(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("excess", [0, 5])
def test_prunes_only_least_frequent_ngrams_over_limit(corpus, excess):
    text = "the usual words " * 200 + "quick brown fox"
    counts = Counter(extract_ngrams(text))
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[
        : len(counts) - excess
    ]
    [model] = language.fit_languages(
        corpus([(1, text, "en")]).docs, max_grams=len(top_ngrams)
    )
    code_points = np.array([[*map(ord, ngram)] for ngram in top_ngrams], np.uint32)
    ngram_probs, _ = model.levels[-1]
    assert list(ngram_probs.hashes) == sorted(language._hashes(code_points))


def test_rejects_unknown_languages_and_gibberish(corpus, models):
    known_rows = [
        (n, generate_text(1000 + n, 5 + n, lang))
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    unknown_rows = [
        (50, "это совсем другой язык"),
        (51, "xqv jjkx vvxq mxmx kjvq"),
        (52, None),
    ]
    docs_df = corpus(known_rows + unknown_rows).docs
    assert rows(language.drop_rejected(docs_df, models)) == rows(
        docs_df.where("doc_id < 50")
    )


def test_prediction_does_not_truncate_long_text(corpus, models):
    text = generate_text(1, 170_000, "en") + generate_text(2, 300_000, "de")
    assert (
        language.identify_languages(corpus([(1, text)]).docs, models).first().lang_pred
        == "de"
    )


def test_handles_edge_cases_without_leaking_held_out_labels(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    relabelled = [
        (doc_id, text, "leak" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    data = relabelled + make_edge_case_rows()
    texts = {row[0]: row[1] or "" for row in data}
    result = language_predictions(spark, corpus(data).folder).collect()
    assert len(result) == len(data)
    for row in result:
        assert row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, texts[row.doc_id])) else ["und"]
        )


def test_breaks_language_ties_alphabetically(corpus):
    docs_df = corpus([(1, "same text", "b"), (2, "same text", "a")]).docs
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df)
    )
    assert rows(predictions_df.select("lang_pred")) == [("a",), ("a",)]


def test_held_out_accuracy(spark, sample):
    predictions_df = language_predictions(spark, sample).join(
        read_table(spark, sample), "doc_id"
    )
    accuracy, rejection_rate = (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy > 0.98 and rejection_rate < 0.02


def test_rejects_language_unseen_in_training(spark, sample):
    docs_df = read_table(spark, sample)
    predictions_df = language.identify_languages(
        docs_df.where("lang = 'de'"),
        language.fit_languages(docs_df.where("lang != 'de'")),
    )
    assert predictions_df.selectExpr("avg(int(rejected))").first()[0] > 0.9


def test_predicts_undetermined_without_training_labels(spark, corpus):
    predictions_df = language_predictions(spark, corpus([(0, "text")]).folder)
    assert rows(predictions_df.select("lang_pred", "score", "rejected")) == [
        ("und", 0.0, True)
    ]
