"""Test byte-level BPE encoding against tiktoken and check that decoding is lossless."""

import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from caretally.llm import byte_bpe, queries
from caretally.llm.arrays import RaggedArray
from caretally.llm.subwords import PieceCache, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.test_texts import to_ragged, thorough_settings, edge_case_texts

RANKS = "byte_bpe_50k.tiktoken"


def load_reference_encoder(name):
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    ranks = byte_bpe.MergeRanks(Path(tokenizer_path(name)).read_bytes())
    encode = load_reference_encoder(name)
    cached_encode = PieceCache(ranks.encode, np.int32)

    def assert_same_ids(strings):
        ids = cached_encode(to_ragged(strings))
        assert ids.to_lists().to_pylist() == list(map(encode, strings))
        assert ranks.decode(ids).to_binary().to_pylist() == [
            text.encode() for text in strings
        ]

    assert_same_ids(corpus.EDGE_CASE_TEXTS[1:])
    assert_same_ids(
        [unit * repeats for unit in ("a", "ab", ".", "0", "é") for repeats in range(70)]
    )
    assert_same_ids(
        [f"a{chr(code)} 1{chr(code)}'s {chr(code)}" for code in range(0x500)]
    )
    thorough_settings(
        given(edge_case_texts | st.lists(st.text("-=a 0"), max_size=4))(assert_same_ids)
    )()


def test_rejects_invalid_merge_order_and_unknown_ids():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc", b"ab"]
    lines = [
        b"%b %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    ranks = byte_bpe.MergeRanks(b"\n".join(lines))
    assert ranks.encode(["abc"]).values.tolist() == [256]
    with pytest.raises(ValueError, match="ranks before"):
        ranks.encode(["abcd"])
    with pytest.raises(ValueError, match="not in the vocabulary"):
        ranks.decode(RaggedArray(np.array([258]), np.array([0, 1])))


def test_query_hashes_token_ids_and_decoded_text(spark, small_dir):
    encode = load_reference_encoder(RANKS)
    expected = []
    for row in corpus.read_pandas_table(small_dir, "documents").itertuples():
        ids = np.array(encode(row.text), "<u4")
        digests = [sha256(content).hexdigest() for content in (ids, row.text.encode())]
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_pair_digests(spark, small_dir).collect(), expected)


def test_edge_case_rows_round_trip_and_preserve_other_columns(spark):
    codec = byte_bpe.BytePairCodec.load(spark, tokenizer_path(RANKS))
    df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    actual = (
        codec.encode(df)
        .select("doc_id", "ids", codec.decoded("ids"), "shard")
        .collect()
    )
    encode = load_reference_encoder(RANKS)
    assert actual == [
        (doc_id, encode(text or ""), (text or "").encode(), "extra")
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    assert codec.encode(corpus.documents(spark, [])).collect() == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids")
    assert null_ids_df.select(codec.decoded("ids")).first()[0] == b""
