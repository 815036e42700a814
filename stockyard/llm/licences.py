"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

A text is split into sentences. Each is normalised and mapped to the ids of the known licence
sentences it contains, and ordered rules are matched against the resulting sequence. Line
wrapping, comment markers, case and punctuation therefore do not matter, while the order of clauses
does, and a licence that is merely mentioned is not reported.

The scan is a projection of built-in functions without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from stockyard.llm.columns import let, coalesce_empty, make_struct
from stockyard.llm.licence_rules import (
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenceRule,
)

# Sentences end at ".", "!" or "?" before whitespace (except in "v." or "Inc."), or at a blank line.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)(?<!\bInc\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_OTHER_SENTENCE = "-"


def scan_licences(
    docs: DataFrame,
    *,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, ``findings``, ``licences`` and ``terms`` for each ``(doc_id, text)`` row.

    ``findings`` lists the ``(licence, terms, sentences)`` of each matched rule, in text order. If
    several rules match at the same sentence, the first wins. ``licences`` holds the sorted distinct
    names, and ``terms`` is the most restrictive category found, or null. This applies even when a
    notice offers a choice of licences.

    Null or empty texts have no findings, and long texts are not truncated. Duplicate rows and null
    ids are scanned like any other row. Empty input returns no rows.
    """
    findings = _match_rules(sentence_sequence(col("text"), sentences, keywords), rules)
    findings_df = docs.select("doc_id", findings.alias("findings"))
    strictest_terms = try_element_at(
        array_intersect(lit(list(TERMS)), "findings.terms"), lit(-1)
    )
    return findings_df.withColumns(
        {
            "licences": sort_array(array_distinct("findings.licence")),
            "terms": strictest_terms,
        }
    )


def normalise_sentence(sentence: Column) -> Column:
    cleaned = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return replace(cleaned, lit("licenc"), lit("licens"))


def sentence_sequence(
    text: Column, sentences: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return the ids of a text's sentences in order, with ``-`` for unrecognised sentences.

    If full stops are missing, one segment can yield several ids. When two patterns match at the
    same position, the one listed first wins. Segments without a word, such as clause numbers, are
    skipped.
    """
    sentence_ids = lit(list(sentences))
    combined_pattern = "|".join(f"(?:{pattern})" for pattern in sentences.values())
    keyword_pattern = "(?i)" + "|".join(map(re.escape, keywords))

    def find_sentence_ids(sentence: Column) -> Column:
        positions = array(
            *[regexp_instr(sentence, lit(rf"\b(?:{p})\b")) for p in sentences.values()]
        )
        return let(positions, get_first_id_per_position)

    def get_first_id_per_position(positions: Column) -> Column:
        sorted_positions = sort_array(array_distinct(array_remove(positions, 0)))
        return transform(
            sorted_positions,
            lambda pos: sentence_ids[array_position(positions, pos) - 1],
        )

    def classify_sentence(sentence: Column) -> Column:
        unmatched = array(lit(_OTHER_SENTENCE))
        matched_ids = let(
            normalise_sentence(sentence),
            lambda s: when(
                s.rlike(rf"\b(?:{combined_pattern})\b"), find_sentence_ids(s)
            ).otherwise(unmatched),
        )
        return (
            when(sentence.rlike(keyword_pattern), matched_ids)
            .when(sentence.rlike(r"\p{L}{2}"), unmatched)
            .otherwise(array())
        )

    return flatten(
        transform(split(coalesce_empty(text), _SENTENCE_END), classify_sentence)
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Serialise each sentence id as ``<name>`` and match the rules as regular expressions."""

    def build_pattern(rule: LicenceRule) -> str:
        return "".join(
            f"(?:<{re.escape(name.removesuffix('?'))}>){'?' if name.endswith('?') else ''}"
            for name in rule.sentences
        )

    def build_finding(match: Column) -> Column:
        matched_ids = regexp_extract_all(match, lit("<(.*?)>"), 1)
        rule_matches = array(
            *[match.rlike(f"^{build_pattern(rule)}$") for rule in rules]
        )
        return let(
            array_position(rule_matches, True) - 1,
            lambda rule_index: make_struct(
                licence=lit([rule.licence for rule in rules])[rule_index],
                terms=lit([rule.terms for rule in rules])[rule_index],
                sentences=matched_ids,
            ),
        )

    serialised = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    return transform(
        regexp_extract_all(serialised, lit("|".join(map(build_pattern, rules))), 0),
        build_finding,
    )
