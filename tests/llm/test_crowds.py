from pyspark.sql.functions import struct

from stockyard.llm.crowds import find_hot_keys, with_hot_key_index
from tests.support import rows


def test_indexes_only_hot_keys_with_unique_indices_for_ties(corpus, as_if_large):
    data = [(None, "ba"[n % 2]) for n in range(100)] + [(1, "x"), (1, "x"), (2, None)]
    keyed_df = corpus(data).docs.select(struct("doc_id").alias("key"), "text")
    indexed_df = with_hot_key_index(
        keyed_df, find_hot_keys(keyed_df, "key", 2), ["text"], "place"
    )
    assert rows(indexed_df.select("key.doc_id", "text", "place")) == [
        *[(1, "x", None), (1, "x", None), (2, None, None)],
        *[(None, "ab"[n // 50], n) for n in range(100)],
    ]
