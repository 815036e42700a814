"""Document quality scoring with weak supervision.

Each rule is a labelling function that votes good, votes bad or abstains. No ground-truth labels are
needed: expectation-maximisation (EM) estimates each rule's per-class accuracy from the agreement
between rules (Dawid and Skene, 1979), and each document is scored by its posterior probability of
being good. A single outlier signal therefore does not reject a document that passes other rules.

Signals are computed in one scan, with built-in functions and no shuffle. Fitting needs only the
document count per vote pattern, at most ``3 ** len(rules)`` rows regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from stockyard.llm.columns import (
    WORD_PATTERN,
    let,
    coalesce_empty,
    make_struct,
    split_words,
)
from stockyard.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common stop words in English, German, French, Spanish and Portuguese.
STOP_WORDS = (
    "the of and to in is that with for a "
    "der die das und ist den von zu mit nicht "
    "le la les de des et un une du que "
    "el los las y en por con para se del "
    "o os e do da em um uma com não"
).split()


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates over the ``text_signals`` columns. Abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


def _ratio_rule(
    name: str, numerator: str, denominator: str, good: str, bad: str
) -> QualityRule:
    ratio = f"try_divide({numerator}, {denominator})"
    return QualityRule(name, f"{ratio} {good}", f"{ratio} {bad}")


RULES = (
    QualityRule("length", "n_words >= 100", "n_words < 20"),
    QualityRule(
        "stop_words", "n_stop_words >= 4", "n_stop_words < 2 AND n_words >= 50"
    ),
    _ratio_rule(
        "word_length",
        "word_chars",
        "n_words",
        "BETWEEN 4 AND 7",
        "NOT BETWEEN 3 AND 10",
    ),
    _ratio_rule("symbols", "n_symbols", "n_words", "<= 0.02", "> 0.1"),
    _ratio_rule("non_letters", "n_non_letters", "word_chars", "<= 0.1", "> 0.25"),
    _ratio_rule(
        "letterless_words", "n_letterless_words", "n_words", "<= 0.05", "> 0.2"
    ),
    _ratio_rule("capitals", "n_capitals", "word_chars", "<= 0.1", "> 0.4"),
    _ratio_rule("closed_lines", "n_closed_lines", "n_lines", ">= 0.9", "< 0.2"),
    _ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", "<= 0.1", "> 0.4"),
    _ratio_rule("repeated_phrases", "n_repeat_words", "n_words", "<= 0.15", "> 0.4"),
    _ratio_rule("vocabulary", "n_distinct_words", "sqrt(n_words)", ">= 6", "< 3"),
)

# Priors and their weight as a pseudo-count of documents. Each rule detects a single type of
# defect, so it is expected to miss most bad documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_DOCUMENTS = 20
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for i, (acc_good, acc_bad) in enumerate(
            zip(self.accuracy_on_good, self.accuracy_on_bad)
        ):
            log_odds += (
                when(votes[i] == GOOD, math.log(acc_good / (1 - acc_bad)))
                .when(votes[i] == BAD, math.log((1 - acc_good) / acc_bad))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame, *, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return signals, ``votes``, ``quality`` and ``is_good`` for each ``(doc_id, text)`` row.

    ``votes`` holds 1, 0 or -1 for each rule, ``quality`` is the posterior probability, and
    ``is_good`` is ``quality >= threshold``. Null text is treated as empty, and ratio rules abstain
    on it. Text is never truncated. Duplicate rows and null ids are scored and counted like any
    other row. Empty input returns no rows.
    """
    votes = array(*[rule.vote() for rule in rules])
    votes_df = materialize(text_signals(docs)).withColumn("votes", votes)
    model = fit_label_model(votes_df, len(rules))
    scored_df = votes_df.withColumn("quality", model.probability(col("votes")))
    return scored_df.withColumn("is_good", col("quality") >= threshold)


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate the class balance and rule accuracies from the ``votes`` column using EM."""
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, n_rules)
    doc_counts = np.array([count for _, count in pattern_counts], dtype=float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD

    def smooth_rate(successes, trials, prior: float):
        return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

    p_good = _PRIOR_GOOD_SHARE
    acc_good = np.full(n_rules, _PRIOR_ON_GOOD)
    acc_bad = np.full(n_rules, _PRIOR_ON_BAD)
    for _ in range(_MAX_ITERATIONS):
        log_good = (
            np.log(p_good)
            + voted_good @ np.log(acc_good)
            + voted_bad @ np.log1p(-acc_good)
        )
        log_bad = (
            np.log1p(-p_good)
            + voted_bad @ np.log(acc_bad)
            + voted_good @ np.log1p(-acc_bad)
        )
        n_good = doc_counts * np.exp(log_good - np.logaddexp(log_good, log_bad))
        n_bad = doc_counts - n_good

        prev_params = np.r_[p_good, acc_good, acc_bad]
        p_good = smooth_rate(n_good.sum(), doc_counts.sum(), _PRIOR_GOOD_SHARE)
        acc_good = smooth_rate(
            n_good @ voted_good, n_good @ (votes != ABSTAIN), _PRIOR_ON_GOOD
        )
        acc_bad = smooth_rate(
            n_bad @ voted_bad, n_bad @ (votes != ABSTAIN), _PRIOR_ON_BAD
        )
        if np.abs(np.r_[p_good, acc_good, acc_bad] - prev_params).max() < _TOLERANCE:
            break
    return LabelModel(float(p_good), acc_good.tolist(), acc_bad.tolist())


def text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts available to rules. Line counts skip lines with no words."""

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized_df = (
        docs.select("doc_id", coalesce_empty("text").alias("text"))
        .withColumns({"words": split_words("text"), "lines": lines})
        .withColumn("vocabulary", array_distinct("words"))
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_phrase_words(col("words"), 3),
        "n_lines": size("lines"),
        "n_closed_lines": count_matches(r"""[.!?。"”][\x20\t\r]*+(?:\n|\z)"""),
        "n_distinct_words": size("vocabulary"),
        "n_stop_words": size(
            F.filter("vocabulary", lambda word: word.isin(STOP_WORDS))
        ),
        "n_letterless_words": size(
            F.filter("words", lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
    }
    return tokenized_df.select(
        "doc_id", *[c.cast("long").alias(name) for name, c in signals.items()]
    )


def _count_repeated_phrase_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Duplicates are found by sorting. Integers sort much faster than strings, so a first pass over
    hashes narrows the candidates for exact string comparison.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + i] for i in range(n)]

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return make_struct(text=concat_ws(" ", *get_ngram(pos)), at=pos)

    starts = sequence(lit(0), size(words) - n)
    hashes = transform(
        starts, lambda pos: shiftleft(xxhash64(*get_ngram(pos)), 31) + pos
    )
    candidates = transform(
        _filter_to_duplicates(hashes, lambda packed: shiftright(packed, 31)),
        unpack_ngram,
    )
    duplicates = _filter_to_duplicates(candidates, lambda ngram: ngram.text)
    positions = transform(
        duplicates, lambda ngram: sequence(ngram.at, ngram.at + n - 1)
    )
    count = size(array_distinct(flatten(positions)))
    return when(size(words) > n, count).otherwise(0)


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the array and keep the elements whose ``key`` matches that of an adjacent element."""

    def keep_adjacent_duplicates(sorted_arr: Column) -> Column:
        return F.filter(
            sorted_arr,
            lambda x, i: key(x).isin(
                key(get(sorted_arr, i - 1)), key(get(sorted_arr, i + 1))
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
