"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language whose model has the lowest cross-entropy (bits per character).
Texts are lowercased and every run of non-letters is collapsed to one space, so digits and markup
do not affect the prediction.

Spark counts the n-grams of all labelled texts and derives the Kneser-Ney weights. Each model is
then stored as sorted arrays of n-gram hashes, bounded in size regardless of the corpus, and
prediction is a scan without a shuffle.

Rejection is calibrated on labelled texts held out from a preliminary fit. For each model, its own
language is the positive class and the closest other language is a proxy for unknown ones. Two
equal-variance Gaussians, fitted to their cross-entropies, give the probability of a true match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    left,
    lit,
    pmod,
    posexplode,
    right,
    row_number,
    substring,
    var_pop,
    when,
    xxhash64,
)

from stockyard.llm.columns import let, make_struct
from stockyard.sources.scratch import materialize

UNDETERMINED = "und"

_SPACE = ord(" ")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Characters processed at once. Longer texts are split into chunks, each starting a new context.
_CHUNK_LENGTH = 1_000_000
# Alphabet size of the uniform base distribution, which covers unseen characters.
_ALPHABET_SIZE = 65_536
_CALIBRATION_FOLDS = 10
# Number of n-gram costs a task caches before the cache is cleared.
_COST_CACHE_SIZE = 2_000_000
# Default bits per character when there is no holdout data, and floors for the gap and variance.
_DEFAULT_OWN_BITS = 4.0
_MIN_GAP_BITS = 2.0
_MIN_VARIANCE = 0.25


class _HashTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Model of one language, with discounted probabilities and back-off weights per n-gram order.

    The log-odds that a text is a true match are ``slope * (limit - bits per character)``.
    """

    language: str
    levels: Sequence[tuple[_HashTable, _HashTable]]
    limit: float = math.inf
    slope: float = 1.0

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ``-log2 P(last character | context)`` for each row of code points."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for length, (discounted_probs, backoffs) in enumerate(self.levels, start=1):
            probability *= backoffs.get(_hashes(ngrams[:, -length:-1]), 1.0)
            probability += discounted_probs.get(_hashes(ngrams[:, -length:]), 0.0)
        return -np.log2(probability)


def fit_languages(
    labelled_df: DataFrame,
    *,
    order: int = 4,
    unknown_share: float = 0.02,
    max_grams: int = 250_000,
    max_languages: int = 256,
) -> list[CharacterModel]:
    """Fit calibrated models on all ``(text, lang)`` rows with a label and at least one letter.

    ``unknown_share`` is the expected fraction of texts in none of these languages. Lower values
    make rejection less likely.

    A model keeps at most the ``max_grams`` most frequent n-grams of each order. The probability
    mass of pruned n-grams backs off to the shorter context. Duplicate rows are counted each time.
    Raises ``ValueError`` if there are more than ``max_languages`` labels, since every task holds
    all models in memory.
    """
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    texts = labelled_df.select("text", "lang", is_holdout.alias("left_out")).dropna()
    counts = materialize(_count_ngrams(texts, order))
    if counts.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")

    calibration_models = _fit_kneser_ney(counts.where("NOT left_out"), order, max_grams)
    cost_stats = _cost_stats_by_language(texts.where("left_out"), calibration_models)
    models = _fit_kneser_ney(counts, order, max_grams)
    return [_calibrate_model(model, cost_stats, unknown_share) for model in models]


def predict_language(
    text: Column, models: Sequence[CharacterModel], min_score: float = 0.5
) -> Column:
    """Return a struct of ``lang_pred``, ``bits_per_char``, ``score`` and ``rejected``.

    ``score`` is the probability that the text really is in the best-fitting language, and the text
    is rejected if that is below ``min_score``. Ties go to the first language by name. If the text
    has no letters (including null or empty text) or there are no models, it is labelled ``und``,
    scores 0 and is rejected. Long texts are not truncated.
    """

    def build_prediction(bits: Column) -> Column:
        min_bits = array_min(bits)
        best_index = array_position(bits, min_bits).cast("int") - 1

        def get_best_field(field: str, dtype: str) -> Column:
            return F.get(
                lit([getattr(m, field) for m in models]).cast(f"array<{dtype}>"),
                best_index,
            )

        log_odds = get_best_field("slope", "double") * (
            get_best_field("limit", "double") - min_bits
        )
        score = coalesce(1 / (1 + exp(-log_odds)), lit(0.0))
        return make_struct(
            lang_pred=coalesce(get_best_field("language", "string"), lit(UNDETERMINED)),
            bits_per_char=min_bits,
            score=score,
            rejected=min_bits.isNull() | (score < min_score),
        )

    return let(cross_entropies(text, models), build_prediction)


def identify_languages(docs: DataFrame, models: Sequence[CharacterModel]) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for each row, keeping duplicates."""
    return docs.select("doc_id", inline(array(predict_language(col("text"), models))))


def drop_rejected(docs: DataFrame, models: Sequence[CharacterModel]) -> DataFrame:
    """Filter out rows whose ``text`` is rejected by ``predict_language``."""
    return docs.where(~predict_language(col("text"), models).rejected)


def cross_entropies(text: Column, models: Sequence[CharacterModel]) -> Column:
    """Return the bits per character under each model, or null for a text without letters."""
    if not models:
        return lit(None).cast("array<double>")

    @arrow_udf("array<double>")
    def bits_per_character(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), len(models)))
        lengths = np.zeros(len(texts))
        cost_cache = _NgramCostCache(models)
        for batch in _iter_ngram_batches(texts, len(models[0].levels)):
            np.add.at(
                lengths, batch.rows, np.diff(batch.starts, append=len(batch.sequence))
            )
            for model_bits, ngram_costs in zip(bits.T, cost_cache.of(batch.grams)):
                costs = ngram_costs.take(batch.sequence)
                np.add.at(model_bits, batch.rows, np.add.reduceat(costs, batch.starts))
        means = bits / np.maximum(lengths, 1)[:, None]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(
            offsets, means.ravel(), mask=pa.array(lengths == 0)
        )

    return bits_per_character(text)


class _NgramCostCache:
    """Cache of n-gram costs in bits under each model, since most n-grams recur across texts."""

    def __init__(self, models: Sequence[CharacterModel]):
        self._models = models
        self._hashes = np.empty(0, np.uint64)
        self._bits = np.empty((len(models), 0))

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        if self._bits.size > _COST_CACHE_SIZE:
            self._hashes, self._bits = self._hashes[:0], self._bits[:, :0]
        hashes = _hashes(ngrams)
        indices = np.array(pc.index_in(hashes, pa.array(self._hashes)).fill_null(-1))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._hashes) + np.arange(len(misses))
        self._hashes = np.append(self._hashes, hashes[misses])
        self._bits = np.hstack(
            [self._bits, [model.bits(ngrams[misses]) for model in self._models]]
        )
        return self._bits.take(indices, axis=1)


class _NgramBatch(NamedTuple):
    """A batch of texts, dictionary-encoded as a ``sequence`` of indices into distinct ``grams``.

    The slice of ``sequence`` beginning at ``starts[i]`` belongs to input row ``rows[i]``.
    """

    grams: np.ndarray
    sequence: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def _iter_ngram_batches(texts: pa.Array, order: int) -> Iterator[_NgramBatch]:
    row_indices, chunks, length = [], [], 0
    for row_index, value in enumerate(texts):
        text = value.as_py() or ""
        for start in range(0, len(text), _CHUNK_LENGTH):
            row_indices.append(row_index)
            chunks.append(" " * order + text[start : start + _CHUNK_LENGTH] + " ")
            length += len(chunks[-1])
            if length >= _CHUNK_LENGTH:
                yield _build_ngram_batch(row_indices, chunks, order)
                row_indices, chunks, length = [], [], 0
    if chunks:
        yield _build_ngram_batch(row_indices, chunks, order)


def _build_ngram_batch(
    row_indices: list[int], chunks: list[str], order: int
) -> _NgramBatch:
    """Encode chunks as n-grams. Each chunk starts with ``order`` spaces used only as context."""
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
    lowercase_table = np.full(code_points.max() + 1, _SPACE, np.uint32)
    for character in filter(
        str.isalpha, map(chr, np.flatnonzero(np.bincount(code_points)))
    ):
        lowercase_table[ord(character)] = ord(character.lower()[0])
    symbols = lowercase_table.take(code_points)

    is_letter = symbols != _SPACE
    is_target = is_letter | np.roll(is_letter, 1)
    chunk_offsets = np.cumsum([0, *map(len, chunks[:-1])])
    keep_mask = is_target.copy()
    keep_mask[chunk_offsets[:, None] + np.arange(order)] = True
    windows = np.lib.stride_tricks.sliding_window_view(symbols[keep_mask], order)
    window_indices = np.flatnonzero(is_target[keep_mask][order - 1 :])

    encoded = pa.array(_hashes(windows).take(window_indices)).dictionary_encode()
    sequence = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[sequence] = window_indices
    sizes = np.add.reduceat(is_target, chunk_offsets, dtype=np.intp)
    starts = np.cumsum(sizes) - sizes
    return _NgramBatch(
        windows[unique_indices],
        sequence,
        np.array(row_indices)[sizes > 0],
        starts[sizes > 0],
    )


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= _HASH_BASE
    return hashes


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    keys = ["lang", "left_out"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            for group in labels.group_by(keys).aggregate([("row", "list")]).to_pylist():
                for ngram_batch in _iter_ngram_batches(
                    batch["text"].take(group["row_list"]), order
                ):
                    ngrams = (
                        np.ascontiguousarray(ngram_batch.grams)
                        .view(f"U{order}")
                        .ravel()
                    )
                    yield pa.record_batch(
                        {key: pa.repeat(group[key], len(ngrams)) for key in keys}
                        | {
                            "gram": pa.array(ngrams, pa.string()),
                            "n": np.bincount(ngram_batch.sequence),
                        }
                    )

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, left_out boolean, gram string, n long"
    )
    return partial_counts.groupBy(*keys, "gram").agg(F.sum("n").alias("n"))


def _fit_kneser_ney(
    counts: DataFrame, order: int, max_grams: int
) -> list[CharacterModel]:
    """Fit one Kneser-Ney model per language, using continuation counts for lower orders."""
    n = col("n")
    length = F.length("gram").alias("length")
    highest_order_counts = counts.groupBy("lang", "gram").agg(F.sum(n).alias("n"))
    suffixes = array(*[right("gram", lit(size)) for size in range(2, order + 1)])
    continuation_counts = (
        highest_order_counts.select(
            "lang", explode(suffixes.cast("array<string>")).alias("extended")
        )
        .distinct()
        .groupBy("lang", substring("extended", 2, order).alias("gram"))
        .agg(count("*").alias("n"))
    )
    ngrams = highest_order_counts.unionByName(continuation_counts).select("*", length)

    n1 = count_if(n == 1) + 1
    n2 = count_if(n == 2) + 1
    level_stats = ngrams.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), count("*").alias("entries")
    )
    context_window = Window.partitionBy("lang", left("gram", col("length") - 1))
    # Rank a level in one partition only if it needs pruning; the others stay spread across tasks.
    salt = when(col("entries") <= max_grams, col("gram"))
    frequency_window = Window.partitionBy("lang", "length", salt).orderBy(
        n.desc(), "gram"
    )
    table = (
        ngrams.join(broadcast(level_stats), ["lang", "length"])
        .withColumn("share", (n - col("discount")) / F.sum(n).over(context_window))
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") <= max_grams)
        .select("lang", "length", "gram", "share")
        .toArrow()
    )

    def build_level(language: str, size: int) -> tuple[_HashTable, _HashTable]:
        rows = table.filter(
            (pc.field("lang") == language) & (pc.field("length") == size)
        )
        code_points = (
            np.array(rows["gram"].to_pylist(), f"U{size}")
            .view(np.uint32)
            .reshape(-1, size)
        )
        hashes, sort_indices = np.unique(_hashes(code_points), return_index=True)
        probs = rows["share"].to_numpy()[sort_indices]
        contexts, context_indices = np.unique(
            _hashes(code_points[sort_indices, :-1]), return_inverse=True
        )
        return _HashTable(hashes, probs), _HashTable(
            contexts, 1 - np.bincount(context_indices, probs)
        )

    return [
        CharacterModel(
            language, [build_level(language, size) for size in range(1, order + 1)]
        )
        for language in sorted(table["lang"].unique().to_pylist())
    ]


_CostStats = dict[tuple[str, str], tuple[float, float]]


def _cost_stats_by_language(
    texts: DataFrame, models: Sequence[CharacterModel]
) -> _CostStats:
    """Return the cross-entropy mean and variance, keyed by (model language, text language)."""
    languages = lit([model.language for model in models]).cast("array<string>")
    costs = texts.select(
        "lang", posexplode(cross_entropies(col("text"), models)).alias("at", "bits")
    ).withColumn("model", F.get(languages, "at"))
    moments = costs.groupBy("model", "lang").agg(
        F.round(avg("bits"), 6), F.round(var_pop("bits"), 6)
    )
    return {
        (model, lang): (mean, variance)
        for model, lang, mean, variance in moments.collect()
    }


def _calibrate_model(
    model: CharacterModel, cost_stats: _CostStats, unknown_share: float
) -> CharacterModel:
    stats_by_language = {
        lang: stats
        for (name, lang), stats in cost_stats.items()
        if name == model.language
    }
    own_mean, own_variance = stats_by_language.pop(
        model.language, (_DEFAULT_OWN_BITS, 0.0)
    )
    nearest_mean, nearest_variance = min(stats_by_language.values(), default=(0.0, 0.0))
    gap = max(nearest_mean - own_mean, _MIN_GAP_BITS)
    slope = gap / max((own_variance + nearest_variance) / 2, _MIN_VARIANCE)
    prior_log_odds = math.log((1 - unknown_share) / unknown_share)
    return replace(
        model, limit=own_mean + gap / 2 + prior_log_odds / slope, slope=slope
    )
