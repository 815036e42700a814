"""Secret detection using three known patterns and statistical randomness tests on long tokens.

A token's encoding is the smallest alphabet that covers it, provided that the token contains that
alphabet's required character classes; plain words and numbers therefore have none. Three tests then
check whether its characters could be independent uniform draws from the alphabet: a chi-squared
frequency test, a runs test around the alphabet's midpoint, and a serial correlation test.

A tested token is reported unless the null hypothesis of randomness is rejected. The
Benjamini-Hochberg procedure, applied across the corpus, controls the false discovery rate (FDR):
the fraction of tokens classified as non-random that are actually random. The tests gain power with
token length, so each length bucket has its own cutoff.

A key may have a prefix or be embedded in a path, so the substrings between separators are tested as
well as the full token. Overlapping detections are merged.

The cutoffs are computed from a fixed-size histogram of p-values. Given the cutoffs, a scan is a
projection of built-in functions with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    cbrt,
    coalesce,
    col,
    concat,
    desc,
    exp,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log10,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from stockyard.llm.columns import (
    array_sum,
    extract_spans,
    let,
    regex_match_spans,
    coalesce_empty,
    make_struct,
)


class SecretPattern(NamedTuple):
    """A regex rule whose capture ``group`` is a secret if it has ``min_length`` or more characters.

    ``is_possible`` is a cheap prefilter with no false negatives and few false positives.
    """

    kind: str
    pattern: str
    group: int
    min_length: int
    is_possible: Callable[[Column], Column]


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        is_possible=lambda text: (text.contains(":") | text.contains("="))
        & text.rlike(r"""[:=](?i)(?<=(?:[\x20"']|word|sswd|cret|oken|key).)"""),
    ),
    SecretPattern(
        "access",
        r"AKIA[A-Z0-9]{16,}",
        group=0,
        min_length=20,
        is_possible=lambda text: text.contains("AKIA"),
    ),
    SecretPattern(
        "hex",
        r"[0-9a-f]{24,}",
        group=0,
        min_length=24,
        # A run of 24 hex characters always covers at least one aligned 12-character block.
        is_possible=lambda text: text.rlike(r"(?s)\A(?:.{12})*?[0-9a-f]{12}"),
    ),
)
RANDOM_KIND = "random"

# Alphabets from smallest to largest, each with the character classes a token must contain.
ENCODINGS = {
    "hex": (digits + "abcdef", ["[0-9]", "[a-f]"]),
    "upper hex": (digits + "ABCDEF", ["[0-9]", "[A-F]"]),
    "base32": (ascii_uppercase + "234567", ["[2-7]", "[A-Z]"]),
    "base36": (digits + ascii_lowercase, ["[0-9]", "[a-z]"]),
    "upper base36": (digits + ascii_uppercase, ["[0-9]", "[A-Z]"]),
    "base62": (digits + ascii_uppercase + ascii_lowercase, ["[0-9]", "[A-Z]", "[a-z]"]),
    "base64": (
        ascii_uppercase + ascii_lowercase + digits + "+/",
        ["[0-9]", "[A-Z]", "[a-z]"],
    ),
    "base64url": (
        ascii_uppercase + ascii_lowercase + digits + "-_",
        ["[0-9]", "[A-Z]", "[a-z]"],
    ),
}
# On shorter tokens, the tests are less able to distinguish keys from identifiers with digits.
MIN_LENGTH = 16
# Non-alphanumeric symbols allowed per encoding; symbols outside a set act as separators for it.
_SYMBOL_SETS = ("", "+/", "-_")
# P-values are rounded up on a log scale with this many steps per decade, down to a lower bound.
_STEPS_PER_DECADE, _SMALLEST_P = 100, 1e-30


def scan_secrets(
    docs: DataFrame, *, false_discovery_rate: float = 0.01, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``secret_spans`` for each ``(doc_id, text)`` row.

    Null text is treated as empty and has no spans. Text is never truncated. Duplicate rows and null
    ids are scanned like any other row. Empty input returns no rows.
    """
    cutoffs = compute_fdr_cutoffs(docs, false_discovery_rate, min_length)
    return docs.select(
        "doc_id", secret_spans(col("text"), cutoffs, min_length).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    *,
    mask: str = "[SECRET]",
    false_discovery_rate: float = 0.01,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``; overlapping spans share one mask.

    For assignments, only the value is masked. All rows are returned. Null text, text without
    secrets and all other columns are unchanged.
    """
    text = col("text")

    def apply_mask(spans: Column) -> Column:
        # With starts and ends sorted separately, there is a gap where an end precedes the next start.
        starts = array_append(sort_array(spans.start), length(text) + 1)
        ends = array_prepend(sort_array(spans.end), -1)
        gaps = F.filter(arrays_zip(ends, starts), lambda gap: gap["0"] < gap["1"])
        unmasked = transform(
            gaps, lambda g: make_struct(start=greatest(g["0"], lit(0)), end=g["1"])
        )
        return when(
            size(spans) > 0, array_join(extract_spans(text, unmasked), mask)
        ).otherwise(text)

    cutoffs = compute_fdr_cutoffs(docs, false_discovery_rate, min_length)
    spans = secret_spans(text, cutoffs, min_length, values_only=True)
    return docs.withColumn("text", let(spans, apply_mask))


def secret_spans(
    text: Column,
    cutoffs: Mapping[int, int],
    min_length: int = MIN_LENGTH,
    *,
    values_only: bool = False,
) -> Column:
    """Return the ``(kind, start, end)`` span of every secret, sorted by start offset.

    Ties follow ``SECRET_PATTERNS`` order, with random tokens last. Spans of the same kind do not
    overlap, but one secret may be reported under several kinds. Tokens and their separator-delimited
    substrings are tested for randomness if they have at least ``min_length`` characters.

    A known pattern's span covers the full match, so an assignment starts at its key name. With
    ``values_only``, the span starts at the secret value.
    """
    text = coalesce_empty(text)
    cutoff_by_bucket = lit([cutoffs.get(bucket, 0) for bucket in range(32)])

    def is_random(token: Column) -> Column:
        cutoff = cutoff_by_bucket[_length_bucket(token.value)]
        return let(
            _non_randomness_score(token.value),
            lambda s: s.isNotNull() & ((cutoff == 0) | (s < cutoff)),
        )

    def find_random_spans(token: Column) -> Column:
        candidates = [
            regex_match_spans(token.value, _token_pattern(symbols, min_length))
            for symbols in _SYMBOL_SETS
        ]
        spans = let(
            F.filter(array_distinct(concat(*candidates)), is_random), _merge_spans
        )
        return transform(
            spans,
            lambda s: make_struct(start=token.start + s.start, end=token.start + s.end),
        )

    def find_pattern_spans(rule: SecretPattern) -> Column:
        def secret_length(match: Column) -> Column:
            return length(regexp_extract(match.value, rule.pattern, rule.group))

        def to_span(match: Column) -> Column:
            start = match.end - secret_length(match) if values_only else match.start
            return make_struct(start=start, end=match.end)

        matches = regex_match_spans(
            _text_or_empty(rule.is_possible(text), text), rule.pattern
        )
        return transform(
            F.filter(matches, lambda m: secret_length(m) >= rule.min_length), to_span
        )

    def tag_spans(rank: int, kind: str, matches: Column) -> Column:
        return transform(
            matches,
            lambda m: make_struct(
                start=m.start, rank=lit(rank), kind=lit(kind), end=m.end
            ),
        )

    spans_by_kind = {rule.kind: find_pattern_spans(rule) for rule in SECRET_PATTERNS}
    tokens = regex_match_spans(
        _prefilter_encoded(text, min_length),
        _token_pattern("".join(_SYMBOL_SETS), min_length),
    )
    spans_by_kind[RANDOM_KIND] = flatten(transform(tokens, find_random_spans))
    spans = concat(
        *[tag_spans(rank, *entry) for rank, entry in enumerate(spans_by_kind.items())]
    )
    return transform(
        sort_array(spans), lambda s: make_struct(kind=s.kind, start=s.start, end=s.end)
    )


def compute_fdr_cutoffs(
    docs: DataFrame, false_discovery_rate: float, min_length: int = MIN_LENGTH
) -> dict[int, int]:
    """Return the minimum score that rejects randomness for each length bucket.

    Buckets with no rejections are omitted. Tokens are deduplicated first, since repeated
    occurrences are not independent tests.
    """

    def extract_tokens(column: Column | str, symbols: str) -> Column:
        return regexp_extract_all(column, lit(_token_pattern(symbols, min_length)), 0)

    token = col("token")
    text = _prefilter_encoded(col("text"), min_length)
    tokens_df = docs.select(extract_tokens(text, "".join(_SYMBOL_SETS)).alias("tokens"))
    histogram_df = (
        tokens_df.select(explode_outer("tokens").alias("token"))
        .select(
            explode_outer(
                concat(*[extract_tokens("token", s) for s in _SYMBOL_SETS])
            ).alias("token")
        )
        .where(detect_alphabet(token).isNotNull())
        .distinct()
        .groupBy(
            _length_bucket(token).alias("band"),
            _non_randomness_score(token).alias("evidence"),
        )
        .count()
    )
    window = Window.partitionBy("band")
    rank_fraction = F.sum("count").over(window.orderBy(desc("evidence"))) / F.sum(
        "count"
    ).over(window)
    p_value = F.pow(10, -col("evidence") / _STEPS_PER_DECADE)
    tested_df = histogram_df.withColumn(
        "clears", p_value <= rank_fraction * false_discovery_rate
    )
    return dict(
        tested_df.where("clears").groupBy("band").agg(F.min("evidence")).collect()
    )


def detect_alphabet(token: Column) -> Column:
    """Return the alphabet of the token's encoding, or null if no encoding matches."""
    cases = []
    for alphabet, required_classes in ENCODINGS.values():
        lookaheads = "".join(f"(?=.*{char_class})" for char_class in required_classes)
        cases.append(
            when(token.rlike(rf"^{lookaheads}[{re.escape(alphabet)}]+\z"), alphabet)
        )
    return coalesce(*cases)


def randomness_p_value(token: Column) -> Column:
    """Return the three tests' Bonferroni-corrected minimum p-value; null if no encoding matches."""

    def run_tests(alphabet: Column) -> Column:
        n = length(token).cast("double")
        k = length(alphabet).cast("double")

        def count_char(char: Column) -> Column:
            return n - length(replace(token, char))

        def run_independence_tests(centred: Column) -> Column:
            n_pairs = size(centred) - 1
            products = zip_with(
                F.slice(centred, 1, n_pairs),
                F.slice(centred, 2, n_pairs),
                lambda a, b: a * b,
            )
            sign_changes = size(F.filter(products, lambda product: product < 0))
            runs_z = (2.0 * sign_changes - n_pairs) / sqrt(n_pairs)
            serial_z = (
                array_sum(products, "double") / ((k * k - 1) / 12) / sqrt(n_pairs)
            )
            return 2 * _normal_tail(greatest(F.abs(runs_z), F.abs(serial_z)))

        squared_counts = transform(
            split(alphabet, ""), lambda char: F.pow(count_char(char), 2)
        )
        chi_squared = k / n * array_sum(squared_counts, "double") - n
        # The cube root of a chi-squared variable is nearly normal (Wilson and Hilferty, 1931).
        variance = 2 / (9 * (k - 1))
        chi2_p = _normal_tail(
            (cbrt(chi_squared / (k - 1)) - 1 + variance) / sqrt(variance)
        )

        codes = transform(split(token, ""), lambda c: instr(alphabet, c) - (k + 1) / 2)
        adjusted_p = least(3 * chi2_p, 3 * let(codes, run_independence_tests), lit(1.0))
        return when(alphabet.isNotNull(), adjusted_p)

    return let(detect_alphabet(token), run_tests)


def _token_pattern(symbols: str, min_length: int) -> str:
    """Build a regex for a maximal run of ``min_length`` or more letters, digits and ``symbols``."""
    char_class = f"[A-Za-z0-9{re.escape(symbols)}]"
    return f"(?<!{char_class}){char_class}{{{min_length},}}"


def _text_or_empty(condition: Column, text: Column) -> Column:
    return when(condition, text).otherwise("")


def _prefilter_encoded(text: Column, min_length: int) -> Column:
    """Return the text, or an empty string if it cannot contain an encoded token.

    Every encoding requires a digit, and at least half of the token lies on one side of that digit.
    Matching around digits is several times faster than checking the length of every word.
    """
    half_token = f"[A-Za-z0-9{re.escape(''.join(_SYMBOL_SETS))}]{{{min_length // 2}}}"
    return _text_or_empty(text.rlike(f"[0-9](?:{half_token}|(?<={half_token}.))"), text)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans into disjoint ``(start, end)`` intervals."""

    def merge_sorted(bounds: Column) -> Column:
        # With starts and ends sorted separately, a start before the previous end extends the interval.
        def is_boundary(i: Column) -> Column:
            return coalesce(get(bounds, i - 1).end <= get(bounds, i).start, lit(True))

        first_spans = F.filter(bounds, lambda _, i: is_boundary(i))
        last_spans = F.filter(bounds, lambda _, i: is_boundary(i + 1))
        return zip_spans(first_spans.start, last_spans.end)

    def zip_spans(starts: Column, ends: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: make_struct(start=start, end=end)
        )

    return let(zip_spans(sort_array(spans.start), sort_array(spans.end)), merge_sorted)


def _normal_tail(z: Column) -> Column:
    """Approximate standard normal ``P(Z > z)`` to within 0.3% (Börjesson and Sundberg, 1979)."""

    def approximate_tail(z_score: Column) -> Column:
        abs_z = F.abs(z_score)
        density = exp(-abs_z * abs_z / 2) / math.sqrt(2 * math.pi)
        upper_tail = density / (0.661 * abs_z + 0.339 * sqrt(abs_z * abs_z + 5.51))
        return when(z_score >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, approximate_tail)


def _non_randomness_score(token: Column) -> Column:
    """Return the evidence against randomness as -log10(p-value), quantised to integer steps."""
    steps = -log10(randomness_p_value(token) + _SMALLEST_P) * _STEPS_PER_DECADE
    return floor(steps).cast("int")


def _length_bucket(token: Column) -> Column:
    """Return floor(log2(length)): lengths 16 to 31 map to bucket 4, 32 to 63 to bucket 5, etc."""
    return length(F.bin(length(token))) - 1
