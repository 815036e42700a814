"""Queries that run each operator with production settings over the full tables in a folder.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``embeddings.parquet``
(vec_id, embedding) and ``conversations.parquet`` (conv_id, turn, role, text). The results are flat
reports that can be compared across runs, with large values replaced by digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    expr,
    flatten,
    format_string,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from stockyard.llm import chat
from stockyard.llm.columns import make_struct
from stockyard.llm.language import CharacterModel, fit_languages, identify_languages
from stockyard.llm.licences import scan_licences
from stockyard.llm.mixing import MixConfig, plan_mix
from stockyard.llm.packing import pack_documents
from stockyard.llm.quality import score_quality
from stockyard.llm.scoring import score_documents
from stockyard.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, scan_secrets
from stockyard.llm.simhash import near_duplicate_texts
from stockyard.llm.vectors import near_duplicate_vectors
from stockyard.sources.tables import export_path

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(export_path(folder, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the quality filter.

    ``base_failed`` flags documents with under 50 words or over half their words in repeated
    phrases. The remaining documents are ``kept`` if the label model classifies them as good.
    """
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return score_quality(read_table(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("is_good")).alias("kept"),
        "quality",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the word count ``taken`` per document under ``MIX_CONFIG``, including repeats."""
    repeats = size("positions").cast("long")
    return plan_mix(read_table(spark, folder), MIX_CONFIG).select(
        *("doc_id", "size", "source_size", "target"),
        (col("size") * repeats).alias("taken"),
        "source",
        repeats.alias("repeats"),
        get("positions", 0).alias("first_position"),
    )


def train_language_models(docs: DataFrame) -> list[CharacterModel]:
    """Train on two thirds of the documents, holding out the rest for evaluation."""
    return fit_languages(docs.where(~in_fold(1, 3)))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted language and whether it was ``held_out`` from training."""
    docs = read_table(spark, folder)
    return identify_languages(docs, train_language_models(docs)).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "bits_per_char",
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash in hex and its connected component of near-duplicates.

    Uses 3-word shingles and a maximum Hamming distance of 3.
    """
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    components_df = near_duplicate_texts(
        read_table(spark, folder), shingle_words=3, max_distance=3
    )
    return components_df.select("doc_id", fingerprint, "component_id", "kept")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document chunk within packed 2048-token sequences."""
    return with_checksums(pack_documents(read_table(spark, folder))).drop("ids")


def with_checksums(chunks_df: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each chunk from ``pack_documents``."""
    return chunks_df.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability, with one seventh ``held_out`` from training."""
    return score_documents(read_table(spark, folder), ~in_fold(2, 7)).select(
        "doc_id",
        (~col("learnt")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's edge count and connected component at cosine similarity >= 0.9."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip plain-text turns through the chat formatter and parser, and hash the result.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline, and
    ``loss_sha256`` covers all text under the loss mask. SHA-256 cannot be partially aggregated, so
    unlike the formatting itself, this check must collect multi-segment conversations into one row.
    """
    formatted = col("formatted")
    segment = make_struct(at=col("segment"), text=formatted, spans=col("loss_spans"))
    segments_df = chat.format_conversations(chat.as_text_parts(turns))
    single_segment_df = segments_df.where("NOT divided").select(
        "conv_id", array(segment)
    )
    multi_segment_df = (
        segments_df.where("divided")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(segment)).alias("segments"))
    )
    loss_texts = transform(
        "segments", lambda seg: chat.extract_loss_text(seg.text, seg.spans)
    )
    parsed_df = (
        multi_segment_df.union(single_segment_df)
        .withColumn("formatted", array_join("segments.text", ""))
        .withColumns(
            {"turns": chat.parse_turns(formatted), "loss": array_join(loss_texts, "")}
        )
    )
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``.

    Includes per-kind counts and a digest of the known-pattern matches.
    """

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM_KIND)
    return scan_secrets(read_table(spark, folder)).select(
        "doc_id",
        *[count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in SECRET_PATTERNS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licences, their most restrictive terms and the matching sentences."""
    return scan_licences(read_table(spark, folder)).select(
        "doc_id",
        size("findings").cast("long").alias("n_findings"),
        array_join("licences", ",").alias("licences"),
        "terms",
        array_join(flatten("findings.sentences"), ",").alias("sentences"),
    )
