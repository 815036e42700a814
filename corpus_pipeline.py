"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. All but the last preserve
the input columns, regardless of their names. Texts are never truncated, and empty input produces
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stockyard.llm.columns import coalesce_empty
from stockyard.llm.language import drop_rejected
from stockyard.llm.mixing import mix_sources
from stockyard.llm.packing import pack_documents
from stockyard.llm.queries import (
    MIX_CONFIG,
    train_language_models,
    read_table,
    with_checksums,
)
from stockyard.llm.secret_scan import redact_secrets
from stockyard.llm.simhash import drop_near_duplicates
from stockyard.sources.scratch import IterationCheckpointer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages.

    Texts that are null, empty or have no letters are dropped. Null labels, null ids and ties
    between languages do not cause a drop. Duplicate rows are all kept or all dropped.
    """
    return drop_rejected(docs, train_language_models(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Null ids sort last, and duplicate rows collapse to one. All texts with no words, including
    nulls, form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in text length.

    No rows are dropped or merged. Rows with no secrets or a null text are unchanged.
    """
    n_chars = col("n_chars")
    text_length = length(coalesce_empty("text"))
    redacted = redact_secrets(docs.withColumn("n_chars", n_chars - text_length))
    return redacted.withColumn("n_chars", n_chars + text_length)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; a document appears 0 to 2 times with the same id.

    Null sources and ids are treated as regular values. Texts with no words are dropped, and
    duplicate rows count as separate documents.
    """
    return mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack each row, returning its pieces with token ids and sequence positions.

    Duplicate rows are packed separately. A null or empty text yields only the end-of-text token.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in the ``sf_dir`` directory.

    Each stage's output is checkpointed to Parquet, so losing an executor reruns at most a few
    tasks of one stage. Intermediate files are deleted once they are no longer needed.
    """
    docs = read_table(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.take(stage, spark, docs, sf_dir)
    return docs
