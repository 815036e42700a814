"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A chunk longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``,
and a sequence of that class holds exactly ``k`` chunks. No search for a fitting bin is needed, so
chunks are hash-partitioned into shards that are packed independently.

Two steps reduce padding. A document that would leave much of its slot empty is split so that its
first chunk exactly fills a slot of the next class. Each shard's remaining chunks (very short ones
and those in incomplete bins) are concatenated and split at the capacity.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stockyard.llm.columns import make_struct
from stockyard.llm.crowds import find_hot_keys, with_hot_key_index
from stockyard.llm.subwords import (
    SubwordTokenizer,
    pack_binary_array,
    unpack_binary_array,
    split_batches,
)
from stockyard.operators.tasks import repartition_by_workload

_ID_BYTES = 4
_SHARD_SHIFT = 32
# Each task sorts its shards' token data three times, which is only fast if it does not spill.
_SHARDS_PER_TASK = 32


@dataclass(frozen=True)
class BinConfig:
    """Sequence ``capacity``, number of size ``classes`` and allowed padding per slot (``slack``)."""

    capacity: int = 2048
    classes: int = 16
    slack: int = 32

    def cut(self, length: int) -> list[int]:
        """Return the chunk lengths for a document of ``length`` tokens."""
        chunk_lengths = [self.capacity] * (length // self.capacity)
        remaining = length % self.capacity
        while remaining:
            slots = self.capacity // remaining
            fits = (
                slots > self.classes or self.capacity // slots - remaining <= self.slack
            )
            chunk_lengths.append(remaining if fits else self.capacity // (slots + 1))
            remaining -= chunk_lengths[-1]
        return chunk_lengths


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer: str | os.PathLike | None = None,
    end_id: int = 1,
    bins: BinConfig = BinConfig(),
    documents_per_shard: int = 512,
) -> DataFrame:
    """Split each ``(doc_id, text)`` row into token chunks and assign each chunk to a sequence.

    Documents are tokenised and terminated with ``end_id``. Returns one row per chunk with
    ``doc_id``, ``doc_tokens``, its ``start`` and ``length`` in the document, its ``ids`` as
    little-endian unsigned 32-bit integers, its ``sequence_id`` and its ``offset`` in that sequence.
    Chunks within a sequence are contiguous.

    Null text is treated as empty and packed as just ``end_id``. Long texts span multiple shards.
    Duplicate rows are all packed, separately where possible, and null ids are treated as ordinary
    values. Ids with more than ``documents_per_shard`` rows are salted across all shards. Chunks of
    equal length are ordered by a hash of their origin, so the result does not depend on
    partitioning. Empty input returns no rows.
    """
    num_shards = docs.count() // documents_per_shard + 1
    keyed_df = docs.select(struct("doc_id").alias("key"), "text")
    hot_keys = find_hot_keys(keyed_df, "key", documents_per_shard)
    salted_df = with_hot_key_index(keyed_df, hot_keys, [xxhash64("text")], "salt")
    chunk_hash = xxhash64("doc_id", "doc_tokens", "start", "salt")
    duplicate_window = Window.partitionBy("shard", "lot").orderBy(
        "doc_id", "doc_tokens", "start", "ids"
    )
    split_df = _split_documents(
        salted_df["key.doc_id", "salt", "text"],
        SubwordTokenizer(tokenizer),
        end_id,
        bins,
    )
    chunks = split_df.withColumns(
        {"lot": chunk_hash, "shard": pmod(chunk_hash, lit(num_shards))}
    )
    chunks = repartition_by_workload(chunks, ["shard"], num_shards, _SHARDS_PER_TASK)
    chunks = chunks.withColumn("copy", row_number().over(duplicate_window))
    return _split_at_capacity(_assign_bins(chunks, bins), bins)


def assemble_sequences(
    chunks: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Group ``pack_documents`` output into rows of ``sequence_id``, ``input_ids`` and ``pieces``.

    ``pieces`` lists each chunk's ``(offset, length, doc_id, start)``, from which attention masks
    can be derived. A sequence is padded to ``capacity`` unless its length is a power of two.
    """

    @arrow_udf("array<int>")
    def concat_and_pad(chunk_lists: pa.Array) -> pa.Array:
        token_ids, chunk_offsets = unpack_binary_array(chunk_lists.flatten(), np.int32)
        bounds = chunk_offsets[np.r_[0, np.cumsum(chunk_lists.value_lengths())]]
        lengths = np.diff(bounds)
        pad_lengths = np.where(np.bitwise_count(lengths) == 1, 0, capacity - lengths)
        padded_ids = np.insert(token_ids, np.repeat(bounds[1:], pad_lengths), pad_id)
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(lengths + pad_lengths)], padded_ids
        )

    origin = struct("offset", "length", "doc_id", "start")
    sorted_chunks = sort_array(
        collect_list(make_struct(origin=origin, ids=col("ids")))
    ).alias("parts")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concat_and_pad("parts.ids").alias("input_ids"),
            col("parts.origin").alias("pieces"),
        )
    )


def _split_documents(
    docs: DataFrame, tokenizer: SubwordTokenizer, end_id: int, bins: BinConfig
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids, offsets = tokenizer.encode(batch["text"], end_id)
            doc_tokens = np.diff(offsets)
            chunk_lengths = [bins.cut(length) for length in doc_tokens.tolist()]
            row_indices = np.repeat(
                np.arange(len(chunk_lengths)),
                [len(lengths) for lengths in chunk_lengths],
            )
            bounds = np.r_[0, np.cumsum(np.concatenate(chunk_lengths))]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "salt": batch["salt"].take(row_indices),
                    "doc_tokens": doc_tokens[row_indices],
                    "start": bounds[:-1] - offsets[row_indices],
                    "length": np.diff(bounds),
                    "ids": pack_binary_array(token_ids, bounds),
                }
            )

    id_type = docs.schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, salt long, doc_tokens long, start long, length long, ids binary"
    return docs.mapInArrow(tokenize_and_split, schema)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _assign_bins(chunks: DataFrame, bins: BinConfig) -> DataFrame:
    """Add each chunk's ``lane`` (size class, or 0 if left over), ``bin`` and ``position`` in it."""
    slots = col("slots")
    rank = col("rank")
    chunk_count = col("members")
    class_window = Window.partitionBy("shard", "slots").orderBy("copy", "lot")
    full_class_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_full_bin = (slots <= bins.classes) & (rank < chunk_count - chunk_count % slots)
    bin_window = Window.partitionBy("shard", "lane", "bin").orderBy("copy", "lot")
    return (
        chunks.withColumn("slots", _int_div(lit(bins.capacity), col("length")))
        .select(
            "*",
            (row_number().over(class_window) - 1).alias("rank"),
            count("*").over(full_class_window).alias("members"),
        )
        .withColumn("lane", when(in_full_bin, slots).otherwise(0))
        .withColumn("bin", when(in_full_bin, _int_div(rank, slots)).otherwise(0))
        .withColumn("position", F.sum("length").over(bin_window) - col("length"))
    )


def _split_at_capacity(binned_df: DataFrame, bins: BinConfig) -> DataFrame:
    """Assign sequence ids, splitting chunks that cross a sequence boundary (only in lane 0)."""
    position = col("position")
    end = col("position") + col("length")
    sequence_indices = sequence(
        _int_div(position, bins.capacity), _int_div(end - 1, bins.capacity)
    )
    sequence_start = col("lap") * bins.capacity
    slice_start = greatest(position, sequence_start)
    length = least(end, sequence_start + bins.capacity) - slice_start
    local_sequence_id = (col("bin") + col("lap")) * (bins.classes + 1) + col("lane")
    return binned_df.withColumn("lap", explode(sequence_indices)).select(
        "doc_id",
        "doc_tokens",
        (col("start") + slice_start - position).alias("start"),
        length.alias("length"),
        substring(
            "ids", (slice_start - position) * _ID_BYTES + 1, length * _ID_BYTES
        ).alias("ids"),
        (shiftleft("shard", _SHARD_SHIFT) + local_sequence_id).alias("sequence_id"),
        (slice_start - sequence_start).alias("offset"),
    )
