import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockyard.llm.packing import BinConfig, assemble_sequences, pack_documents
from stockyard.llm.queries import packed_pieces
from stockyard.llm.subwords import SubwordTokenizer, default_tokenizer_path
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import rows

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x7f\x85\xa0\xad 　",
    *(
        "  ",
        " ",
        "\n",
        "a",
        "the",
        "'s",
        "'",
        "7",
        ".",
        "é",
        "à",
        "ж",
        "漢",
        "😀",
        "<|endoftext|>",
    ),
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.fixture(scope="module")
def subwords():
    return SubwordTokenizer()


@hypothesis_settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encode, subwords, texts):
    token_ids, offsets = subwords.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=1
    )
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_encoding_matches_reference_tokenizer_across_code_points(encode, subwords):
    text = " ".join(f"a{c}s 1{c}2 .{c}'s {c}{c}" for c in map(chr, range(0x21, 0x800)))
    assert subwords.encode(pa.array([text]), end_id=1)[0].tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer(default_tokenizer_path().with_name("word_bpe_49k.json"))


def test_chunk_sizes_limit_padding_per_slot():
    bin_config = BinConfig()
    assert bin_config.cut(2048 + 1400) == [2048, 1024, 341, 35]
    for length in range(1, 4200):
        assert sum(chunk_sizes := bin_config.cut(length)) == length
        assert all(
            size <= 120 or 2048 // (2048 // size) - size <= 32 for size in chunk_sizes
        )


def test_every_token_is_packed_exactly_once(spark, corpus, encode):
    data = make_edge_case_rows() + [
        (100 + n, generate_text(n, 7 * n)) for n in range(150)
    ]
    tokens_by_doc = {doc_id: encode(text) for doc_id, text in data}
    doc_counts = Counter(doc_id for doc_id, _ in data)
    coverage = {
        doc_id: np.zeros(len(token_ids), int)
        for doc_id, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = defaultdict(int)
    for chunk in packed_pieces(spark, corpus(data).folder).orderBy("offset").collect():
        token_ids, span = tokens_by_doc[chunk.doc_id], slice(
            chunk.start, chunk.start + chunk.length
        )
        assert chunk.length > 0 and chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(np.array(token_ids[span], "<u4"))
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        coverage[chunk.doc_id][span] += 1
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert all(
        (counts == doc_counts[doc_id]).all() for doc_id, counts in coverage.items()
    )
    assert max(sequence_lengths.values()) == 2048


def test_class_k_bin_holds_k_chunks_regardless_of_partitioning(corpus):
    docs_df = corpus([(n, " a" * (29 if n < 6 else 18)) for n in range(15)]).docs

    def pack(df):
        return pack_documents(df, bins=BinConfig(capacity=64, classes=4, slack=2))

    chunks_df = pack(docs_df)
    counts_df = chunks_df.groupBy("sequence_id", "length").count().drop("sequence_id")
    assert rows(counts_df) == [(19, 3)] * 3 + [(30, 2)] * 3
    assert rows(chunks_df) == rows(pack(docs_df.repartition(7)))


def test_distributes_hot_key_rows_across_shards(corpus, as_if_large):
    chunks_df = pack_documents(
        corpus([(None, " a" * 9)] * 400).docs, documents_per_shard=50
    )
    shards = chunks_df.selectExpr(
        "shiftright(sequence_id, 32) AS shard", "length"
    ).groupBy("shard")
    tokens_per_shard = [num_tokens for _, num_tokens in rows(shards.sum("length"))]
    assert sum(tokens_per_shard) == 4000 and max(tokens_per_shard) < 800


@pytest.mark.parametrize("length, padding", [(3, 0), (4, 11)])
def test_pads_sequences_unless_length_is_power_of_two(corpus, encode, length, padding):
    text = " a" * (16 + length)
    chunks_df = pack_documents(corpus([(1, text)]).docs, bins=BinConfig(capacity=16))
    sequences = sorted(
        assemble_sequences(chunks_df, capacity=16).collect(),
        key=lambda s: s[2][0].start,
    )
    assert [s.input_ids for s in sequences] == [
        encode(text)[:16],
        encode(text)[16:] + [0] * padding,
    ]


def test_packing_efficiency_is_high(spark, sample):
    chunks_df = packed_pieces(spark, sample)
    assert (
        chunks_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 2048"
        ).first()[0]
        > 0.97
    )


def test_partition_count_scales_with_shards_beyond_session_default(corpus):
    docs_df = corpus([(n, " a" * 9) for n in range(400)]).docs
    assert pack_documents(docs_df, documents_per_shard=1).rdd.getNumPartitions() == 13
