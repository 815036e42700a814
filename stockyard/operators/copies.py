"""Duplicate detection for records that consist of a header and lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from stockyard.operators.joins import attach
from stockyard.operators.relational import union_all
from stockyard.sources.scratch import materialize


def find_duplicate_records(
    headers: DataFrame,
    lines: DataFrame,
    key: str,
    line_hash: Callable[..., Column] = xxhash64,
) -> DataFrame:
    """Return each duplicate's ``key``, ``original`` (the lowest matching key) and ``line_count``.

    Neither input may contain nulls, and a record's lines must be distinct. Records without lines
    are never reported as duplicates.

    Lines are aggregated into a fingerprint instead of a list, and each record is compared only with
    the lowest key that shares its fingerprint, so neither a large record nor a large duplicate group
    overloads one task. Matches are verified line by line, and hash collisions are regrouped.
    """
    header_cols = [name for name in headers.columns if name != key]
    line_cols = [name for name in lines.columns if name != key]

    duplicate_headers = headers.groupBy(*header_cols).count().where("count > 1")
    candidates = attach(headers, duplicate_headers, header_cols, "left_semi")
    lines = materialize(lines.join(candidates, key))
    unmatched = lines.groupBy(key, *header_cols).agg(
        count("*").alias("line_count"),
        bit_xor(line_hash(*line_cols)).alias("fingerprint"),
    )

    match_cols = [*header_cols, "line_count", "fingerprint"]
    duplicate_dfs = []
    while True:
        originals = unmatched.groupBy(*match_cols).agg(F.min(key).alias("original"))
        pairs = attach(unmatched, originals, match_cols).where(
            col(key) != col("original")
        )
        collisions = (
            lines.join(pairs.select(key, "original"), key)
            .join(
                lines.withColumnRenamed(key, "original"),
                ["original", *line_cols],
                "left_anti",
            )
            .select(key, lit(True).alias("differs"))
            .distinct()
        )
        compared = materialize(pairs.join(collisions, key, "left"))
        duplicate_dfs.append(
            compared.where("differs IS NULL").select(key, "original", "line_count")
        )
        unmatched = compared.where("differs").select(key, *match_cols)
        if unmatched.isEmpty():
            return union_all(duplicate_dfs)
