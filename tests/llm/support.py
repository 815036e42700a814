"""Helpers for building small test corpora. All test texts, names and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockyard.llm.queries import read_table
from tests.support import get_physical_plan

SYLLABLES = {
    "en": "th er an ing ed ou wh sh ly ea".split(),
    "de": "sch ung ein ch tz ü keit ber pf ge".split(),
    "es": "ción ado ll rr ñ os ue que ez ci".split(),
}

# Column names the operators use internally, added to inputs with a dummy value to catch collisions.
CONFLICTING_COLUMNS = (
    "words lines votes quality size entry row position positions target queue score rejected "
    "left_out fingerprint identity kept count ids start length shard lot learnt vector cell ball "
    "segment parts items spans token findings terms n_words copy"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\ufeffmarked \ufffe",
    "Two WORDS",
    "Ünï cödé İ 😀 漢字 \x00 \x1c x\u0085y",
    "a b c a b c a b c",
    "same line\nsame line\n\n\nsame line \n",
    "12345 !!! #$%",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate text from synthetic words, with one sentence per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, empty and very long texts, and duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        generate_text(2, 90),
        generate_text(2, 90),
        "x" * 30_000,
    ]
    return [
        *enumerate(texts),
        (3, "one"),
        (None, generate_text(3, 70)),
        (-(2**63), generate_text(4, 60)),
    ]


def write_table(
    folder: Path, name: str, schema: pa.Schema, table_rows: Iterable[Sequence]
) -> str:
    """Write null-padded rows to three Parquet files, adding all ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in table_rows], schema
    )
    for column_name in CONFLICTING_COLUMNS:
        table = table.append_column(column_name, pa.repeat("clash", len(table)))
    (folder / f"{name}.parquet").mkdir(parents=True)
    rows_per_file = len(table) // 3 + 1
    for part in range(3):
        pq.write_table(
            table.slice(part * rows_per_file, rows_per_file),
            folder / f"{name}.parquet/{part}.parquet",
        )
    return str(folder)


DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


class Corpus:
    """Test documents ``(doc_id, text, lang, source)``, written to ``folder`` and read as ``docs``."""

    def __init__(
        self, spark: SparkSession, folder: Path, table_rows: Iterable[Sequence]
    ):
        self.folder = write_table(folder, "documents", DOCUMENTS_SCHEMA, table_rows)
        self.docs = read_table(spark, self.folder)


def sort_rows(table_rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples with nulls last, matching ``tests.support.rows``."""
    return sorted(
        map(tuple, table_rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InPandas|InArrow|ExistingRDD", get_physical_plan(df)
    )
