"""Document scoring with a self-attention language model trained on the corpus itself.

Each text is ASCII-lowercased, split into words and terminated with an end-of-sequence (EOS) token.
It is encoded to subword ids once and materialized in a scratch table that all later steps read.

Training runs for one epoch, split into a few passes. In each pass, every task updates a local copy
of the weights on its partition of that pass's documents, and Spark averages the results. Training
collects only the averaged weights and the per-id counts to the driver; both have a fixed size.

A unigram model with add-one smoothing provides a baseline score. Counts for frequent words are
shipped in the task closure; all other words are looked up with a join.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from stockyard.llm.attention import Architecture, AttentionModel
from stockyard.llm.subwords import (
    SubwordTokenizer,
    pack_binary_array,
    unpack_binary_array,
    split_batches,
)
from stockyard.sources.scratch import materialize, materialized

Batches = Iterator[pa.RecordBatch]

# Number of shards the weights are split into for averaging across tasks.
_WEIGHT_PARTS = 256


@materialized
def score_documents(
    docs: DataFrame,
    learn_from: Column,
    *,
    tokenizer: str | os.PathLike | None = None,
    shape: Architecture = Architecture(),
    passes: int = 3,
    learning_rate: float = 0.1,
    frequent_words: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Train on the ``(doc_id, text)`` rows that match ``learn_from``, then score all rows.

    Returns one row per input row, with ``doc_id`` and:

    - ``learnt``: whether the row is in the training set.
    - ``score``: the model's log10 probability of the text.
    - ``n_subwords``: the number of subword ids.
    - ``n_tokens``: the number of words, plus one for EOS.
    - ``n_known``: how many of those tokens were seen in training.
    - ``train_tokens``: the total number of training tokens, N.
    - ``base_score``: the sum over tokens of
      log10((count + 1) / (N + distinct training tokens + 1)).

    Null text is treated as empty, so only its EOS token is scored. Long texts are scored in full
    using overlapping windows. Duplicate rows are each trained on and scored, and null ids are
    preserved. Rows where ``learn_from`` is null are excluded from training; with no training rows,
    the model stays untrained. Empty input returns no rows. ``frequent_words`` affects performance
    only. ``score`` varies slightly with input partitioning, as each task trains on its own rows.
    """
    vocabulary = _Vocabulary(subword_tokenizer := SubwordTokenizer(tokenizer))
    encoded_df = materialize(
        _encode(docs, learn_from, subword_tokenizer, vocabulary.dtype)
    )
    train_df = encoded_df.where("learnt")
    counts_df = materialize(_count_words(train_df, vocabulary))
    n_train, n_distinct = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    model = AttentionModel(
        shape, _count_ids(counts_df, vocabulary), vocabulary.begins_word, seed
    )
    for pass_idx in range(passes):
        pass_df = train_df.where(pmod(xxhash64("ids"), lit(passes)) == pass_idx)
        _train(model, pass_df, learning_rate / (pass_idx + 1), seed)

    scored_df = materialize(
        _score(encoded_df, model, vocabulary, _most_frequent(counts_df, frequent_words))
    )
    rare_stats_df = (
        scored_df.select("row", explode("rare_words").alias("word"))
        .join(counts_df, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    log_sum = col("logs") + coalesce("rare_logs", lit(0.0))
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "learnt",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(n_train).cast("long").alias("train_tokens"),
        (log_sum - col("n_tokens") * log10(lit(n_train + n_distinct + 1))).alias(
            "base_score"
        ),
        "score",
        "n_subwords",
    )


class _Vocabulary:
    """The tokenizer's ids plus an EOS id. Words are keyed by their sequence of subword ids."""

    def __init__(self, tokenizer: SubwordTokenizer):
        self.begins_word = np.append(tokenizer.begins_with_space(), True)
        self.dtype = np.min_scalar_type(tokenizer.size)

    def words(self, encoded_texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened words and EOS tokens, and the offsets of the text boundaries."""
        ids, offsets = unpack_binary_array(encoded_texts, self.dtype)
        bounds = np.append(np.flatnonzero(self.begins_word.take(ids)), len(ids))
        return pack_binary_array(ids, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and normalise whitespace to a single space before each word."""
    data, offsets = unpack_binary_array(pc.ascii_lower(texts.fill_null("")), np.uint8)
    data = np.insert(data, offsets, ord(" "))
    is_whitespace = (data == ord(" ")) | ((data >= 0x09) & (data <= 0x0D))
    data[np.flatnonzero(is_whitespace & (data != ord(" ")))] = ord(" ")
    drop_idx = np.flatnonzero(is_whitespace & np.append(is_whitespace[1:], True))
    offsets = offsets + np.arange(len(offsets))
    normalised = pack_binary_array(
        np.delete(data, drop_idx), offsets - np.searchsorted(drop_idx, offsets)
    )
    return normalised.view(pa.string())


def _encode(
    docs: DataFrame, learn_from: Column, tokenizer: SubwordTokenizer, dtype: np.dtype
) -> DataFrame:
    def encode_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            ids, offsets = tokenizer.encode_words(
                _normalise_texts(batch["text"]), tokenizer.size
            )
            packed = pack_binary_array(ids.astype(dtype), offsets)
            yield batch.drop_columns("text").append_column("ids", packed)

    texts_df = docs.select(
        "doc_id", coalesce(learn_from, lit(False)).alias("learnt"), "text"
    )
    schema = f"doc_id {texts_df.schema[0].dataType.simpleString()}, learnt boolean, ids binary"
    return texts_df.mapInArrow(encode_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _count_words(encoded_df: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            words, _ = vocabulary.words(batch["ids"])
            yield pa.record_batch(
                {"word": words.dictionary, "count": np.bincount(words.indices)}
            )

    partial_df = encoded_df.select("ids").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_df.groupBy("word").agg(F.sum("count").alias("count"))


def _most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent words, with their counts."""
    bucket = floor(4 * log2("count"))
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    excluded_buckets = [
        b for (b, _), total in zip(histogram, running_totals) if total > limit
    ]
    return counts_df.where(bucket > max(excluded_buckets, default=-1)).toArrow()


def _count_ids(word_counts_df: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    vocab_size = len(vocabulary.begins_word)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size)
        for batch in filter(len, batches):
            ids, offsets = unpack_binary_array(batch["word"], vocabulary.dtype)
            counts += np.bincount(
                ids, np.repeat(batch["count"], np.diff(offsets)), vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})

    partial_df = word_counts_df.mapInArrow(count_partition, "id long, count double")
    totals = partial_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), vocab_size)


def _train(
    model: AttentionModel, encoded_df: DataFrame, learning_rate: float, seed: int
) -> None:
    """Run AdaGrad per partition, then apply the mean update in place, weighted by subword count."""
    dtype = np.min_scalar_type(model.end_id)

    def train_partition(batches: Batches) -> Batches:
        rng = np.random.default_rng(seed)
        grad_sq_sum = np.ones_like(model.weights)
        n_subwords = 0
        local_model = copy.copy(model)
        local_model.weights = model.weights.copy()
        for batch in split_batches(batches, "ids"):
            ids, offsets = unpack_binary_array(batch["ids"], dtype)
            n_subwords += len(ids)
            for windows in local_model.windows(ids, offsets, rng):
                local_model.learn(windows, grad_sq_sum, learning_rate)
        if n_subwords:
            bounds = (
                np.arange(_WEIGHT_PARTS + 1) * len(local_model.weights) // _WEIGHT_PARTS
            )
            deltas = pack_binary_array(local_model.weights - model.weights, bounds)
            shards = np.arange(_WEIGHT_PARTS)
            yield pa.record_batch(
                {"part": shards, "change": deltas, "seen": [n_subwords] * len(shards)}
            )

    def average_deltas(updates: pa.Table) -> pa.Table:
        deltas, _ = unpack_binary_array(updates["change"].combine_chunks(), np.float32)
        mean = np.average(
            deltas.reshape(len(updates), -1), 0, updates["seen"].to_numpy()
        )
        return pa.table(
            {"part": updates["part"][:1], "change": [mean.astype(np.float32).tobytes()]}
        )

    mean_deltas = (
        encoded_df.select("ids")
        .mapInArrow(train_partition, "part long, change binary, seen long")
        .groupBy("part")
        .applyInArrow(average_deltas, "part long, change binary")
        .toArrow()
        .sort_by("part")
    )
    if len(mean_deltas):
        model.weights += unpack_binary_array(
            mean_deltas["change"].combine_chunks(), np.float32
        )[0]


def _score(
    encoded_df: DataFrame,
    model: AttentionModel,
    vocabulary: _Vocabulary,
    frequent_counts: pa.Table,
) -> DataFrame:
    frequent_words = frequent_counts["word"].combine_chunks()
    log_counts = np.append(np.log10(frequent_counts["count"].to_numpy() + 1), 0.0)

    def score_model(encoded_texts: pa.Array) -> dict[str, np.ndarray]:
        ids, offsets = unpack_binary_array(encoded_texts, vocabulary.dtype)
        log_probs = np.zeros(len(encoded_texts))
        for windows in model.windows(ids, offsets):
            np.add.at(
                log_probs, windows.rows, model.log_probabilities(windows).sum(axis=1)
            )
        return {"score": log_probs / np.log(10), "n_subwords": np.diff(offsets)}

    def score_baseline(encoded_texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words, offsets = vocabulary.words(encoded_texts)
        lookup = pc.index_in(words.dictionary, frequent_words).fill_null(-1)
        frequent_idx = lookup.take(words.indices).to_numpy()
        rare_positions = np.flatnonzero(frequent_idx < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        rare_words = words.take(rare_positions).dictionary_decode()
        return {
            "n_tokens": np.diff(offsets),
            "known": np.diff(offsets - rare_offsets),
            "logs": np.add.reduceat(log_counts[frequent_idx], offsets[:-1]),
            "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
        }

    def score_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            metadata = {name: batch[name] for name in ("doc_id", "learnt", "row")}
            yield pa.record_batch(
                metadata | score_model(batch["ids"]) | score_baseline(batch["ids"])
            )

    return encoded_df.mapInArrow(
        score_partition,
        f"doc_id {encoded_df.schema[0].dataType.simpleString()}, learnt boolean, row long, "
        "score double, n_subwords long, n_tokens long, known long, logs double, "
        "rare_words array<binary>",
    )
