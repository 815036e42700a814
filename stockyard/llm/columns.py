"""String and array column expressions that run in near-linear time on very long values."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def make_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a per-element lambda uses it."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(initial: Column) -> Column:
        last_step = log2(greatest(size(initial), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), initial, scan_step)

    return let(values, scan)


def regex_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as ``(value, start, end)`` structs.

    All three fields refer to capture group ``group``, which must extend to the end of the match.
    """

    def compute_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        matches = regexp_extract_all(text, lit(pattern), 0) if group else values
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            values,
            prefix_sums(lengths),
            lambda value, end: make_struct(
                value=value, start=end - length(value), end=end
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), group), compute_spans)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``(start, end)`` span.

    ``substring`` would rescan the string for every span; fixed-width UTF-32 allows direct slicing.
    """
    # Decoding strips one byte order mark, so prepend one in case the span itself starts with a BOM.
    bom = lit(codecs.BOM_UTF32_BE)

    def slice_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
        return decode(concat(bom, span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: slice_span(utf32, s)),
    )
