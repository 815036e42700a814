from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stockyard.llm.subwords import default_tokenizer_path
from stockyard.sources.scratch import materialize
from tests.llm.support import SYLLABLES, generate_text
from tests.support import rows

CLEAN_DOCS = [
    (n, generate_text(n, 100, lang), lang, ("web", "books", "news", None)[n % 4])
    for n, lang in enumerate([*SYLLABLES] * 20)
]
UNLABELLED_DOCS = [(None, generate_text(70, 3000), None, "web")]
# The password is a dummy test value.
DOCS_WITH_SECRETS = [
    (80, generate_text(80, 100) + " password: hunter2-made-up", "en", "books")
]
DUPLICATE_DOCS = [CLEAN_DOCS[1], (90, CLEAN_DOCS[0][1].upper(), "en", "web")]
UNREADABLE_DOCS = [
    (91, None),
    (92, ""),
    (93, "1234 5678"),
    (94, "это совсем другой язык"),
]


@pytest.fixture(scope="module")
def source(corpus):
    return corpus(
        CLEAN_DOCS
        + UNLABELLED_DOCS
        + DOCS_WITH_SECRETS
        + DUPLICATE_DOCS
        + UNREADABLE_DOCS
    )


@pytest.fixture(scope="module")
def results(spark, source):
    docs_df, stage_outputs = source.docs, {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = materialize(
            stage(spark, docs_df, source.folder)
        )
    return stage_outputs


def count_ids(table_rows):
    return Counter(row[0] for row in table_rows)


def test_filters_drop_only_unreadable_and_duplicate_documents(results):
    valid_docs = CLEAN_DOCS + UNLABELLED_DOCS + DOCS_WITH_SECRETS
    assert count_ids(results["language_id"].collect()) == count_ids(
        valid_docs + DUPLICATE_DOCS
    )
    assert count_ids(results["simhash_near_dedup"].collect()) == count_ids(valid_docs)


def test_redacts_only_secrets(results):
    before, after = (
        set(rows(results[name]["doc_id", "text"])) for name in list(results)[1:3]
    )
    assert after - before == {(80, generate_text(80, 100) + " password: [SECRET]")}
    assert results["secret_scan"].where("n_chars != length(text)").isEmpty()


def test_stages_before_packing_preserve_schema(source, results):
    assert all(df.dtypes == source.docs.dtypes for df in list(results.values())[:-1])


def test_packed_token_ids_match_mixed_documents(results):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    mixed_rows = results["source_mixing"].collect()
    assert set(count_ids(mixed_rows).values()) == {1, 2}
    expected = Counter(
        (row.doc_id, *indexed_token)
        for row in mixed_rows
        for indexed_token in enumerate(tokenizer.encode(row.text).ids + [1])
    )
    assert expected == Counter(
        (chunk.doc_id, *indexed_token)
        for chunk in results["packing"].collect()
        for indexed_token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )


def test_run_applies_all_stages(spark, source, results):
    assert rows(corpus_pipeline.run(spark, source.folder)) == rows(results["packing"])
