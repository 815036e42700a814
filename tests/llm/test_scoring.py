import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stockyard.llm.attention import Architecture, AttentionModel, Windows, _fast_exp
from stockyard.llm.queries import in_fold
from stockyard.llm.scoring import score_documents
from tests.llm.support import tokenize_lowercase, make_edge_case_rows, generate_text
from tests.support import rows

ARCHITECTURE = Architecture(
    window=6, stride=4, width=4, classes=3, embeddings=8, batch_windows=3
)


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    network = AttentionModel(
        ARCHITECTURE, rng.integers(0, 50, 12), rng.random(12) < 0.5, seed=0
    )
    network.weights = rng.normal(0, 0.5, len(network.weights))
    return network


def make_batch(ids):
    ids = np.array(ids)
    return Windows(
        np.arange(len(ids)), ids, np.ones((len(ids), ARCHITECTURE.stride), bool)
    )


def test_overlapping_windows_score_each_token_once(model):
    texts = [[11], [1, 2, 3, 11], [*range(10), 11], [5, 11]]
    offsets = np.cumsum([0, *map(len, texts)])
    scored = [[] for _ in texts]
    for batch in model.windows(np.concatenate(texts), offsets):
        for row, ids, mask in zip(*batch):
            assert ids[:3].tolist() == ([11] * 3 + scored[row])[-3:]
            scored[row] += ids[3:][mask].tolist()
    assert scored == texts


def test_predictions_are_normalized_and_causal(model):
    log_probs = model.log_probabilities(
        make_batch([[1, 2, 3, 4, token, 6, 7] for token in range(12)])
    )
    assert np.exp(log_probs[:, 1]).sum() == pytest.approx(1)
    assert (
        np.ptp(log_probs[:, 0]) == pytest.approx(0, abs=1e-12)
        and np.ptp(log_probs[:, 3]) > 1e-3
    )


def test_gradient_matches_finite_differences(model):
    batch = make_batch(np.random.default_rng(1).integers(0, 12, (5, 7)))
    batch.scored[0, 2:] = False
    gradient = model.gradient(batch)
    weights = model.weights
    numerical_gradient = []
    for step in np.eye(len(weights)) * 1e-6:
        model.weights = weights - step
        log_prob_minus = model.log_probabilities(batch).sum()
        model.weights = weights + step
        numerical_gradient.append(
            (log_prob_minus - model.log_probabilities(batch).sum()) / 2e-6
        )
    assert gradient == pytest.approx(numerical_gradient, rel=0.01, abs=0.01)


@pytest.mark.parametrize("frequent_words", [1, 200, 10**6])
def test_word_counts_match_reference(corpus, frequent_words):
    def is_training_doc(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2

    data = make_edge_case_rows() + [
        (100 + n, generate_text(n, 40, "de") + " a<|endoftext|>b") for n in range(40)
    ]
    data += [
        (200, "a \xa0 \xa0 \xa0 \xa0 b"),
        (201, "\xa0 \xa0"),
        (202, "a\u2003 \xa0 \u3000b"),
    ]
    tokens = {doc_id: [*tokenize_lowercase(text), None] for doc_id, text in data}
    counts = Counter(
        token
        for doc_id, _ in data
        if is_training_doc(doc_id)
        for token in tokens[doc_id]
    )
    denominator = counts.total() + len(counts) + 1

    result = score_documents(
        corpus(data).docs, ~in_fold(2, 7), frequent_words=frequent_words
    )
    assert result.count() == len(data)
    for row in result.collect():
        freqs = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            is_training_doc(row.doc_id),
            len(freqs),
            np.count_nonzero(freqs),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / denominator) for n in freqs)
        )
        assert -math.inf < row.score < 0


def test_model_learns_word_order_unlike_unigram_baseline(corpus):
    sentence = "the cat sat on a mat and looked at some birds "
    training = [(n, sentence * (20 + n)) for n in range(60)]
    held_out = [(-1, sentence * 5), (-2, " ".join(reversed((sentence * 5).split())))]
    result = score_documents(
        corpus(training + held_out).docs,
        col("doc_id") >= 0,
        shape=Architecture(batch_windows=8),
    )
    reversed_doc, original_doc = result.where("NOT learnt").orderBy("doc_id").collect()
    assert original_doc.base_score == pytest.approx(reversed_doc.base_score)
    assert reversed_doc.score < original_doc.base_score < 4 * original_doc.score


def test_untrained_model_predicts_uniform_distribution(corpus):
    untrained = score_documents(corpus([(1, "a")]).docs, lit(None).cast("boolean"))
    assert rows(untrained) == [
        (1, False, 2, 0, 0, 0.0, pytest.approx(-2 * math.log10(50_258)), 2)
    ]


def test_model_distinguishes_rare_and_same_class_tokens():
    architecture = Architecture(classes=1, batch_windows=8)
    network = AttentionModel(architecture, np.ones(5000), np.ones(5000, bool), seed=0)
    # All four tokens are equally frequent, so the model must use the previous token to predict the next.
    ids = np.tile([3000, 4024, 1976, 7], 4000)
    squared_grads = np.ones_like(network.weights)
    batches = list(network.windows(ids, np.array([0, len(ids)])))
    for batch in batches:
        network.learn(batch, squared_grads, 0.1)
    assert np.exp(network.log_probabilities(batches[1])).min() > 0.8
    probes = [
        batches[1]._replace(ids=np.full_like(batches[1].ids, 7)) for _ in range(2)
    ]
    probes[0].ids[:, -2], probes[1].ids[:, -2] = 1976, 3000
    assert (
        network.log_probabilities(probes[0])[0, -1]
        > network.log_probabilities(probes[1])[0, -1]
    )


def test_fast_exp_is_accurate_without_numpy_exp(monkeypatch):
    logits = np.linspace(-30, 30, 10_001, dtype=np.float32)
    expected = np.exp(logits.astype(np.float64))
    monkeypatch.setattr(np, "exp", None)
    assert np.abs(_fast_exp(logits) / expected - 1).max() < 3e-5
