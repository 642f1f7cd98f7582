"""Test array helpers and piecewise tokenizers against plain Python and reference libraries."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from caretally.llm import texts
from caretally.llm.arrays import RaggedArray
from caretally.llm.frames import rebatch_by_weight
from caretally.llm.subwords import PieceCache, SubwordTokenizer, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_reference_encoder,
    split_lowercase_words,
)

EDGE_CASE_FRAGMENTS = list("aesltJZéß'.,!#=7 \t\n\r\x1c\x85\xa0̸́̌ 　Σ漢👩") + [
    "  ",
    " the",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join), max_size=6
)
thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def to_ragged(strings):
    return RaggedArray.from_binary(pa.array(["skipped", *strings], pa.string())[1:])


def make_subwords(tokenizer, job_id):
    return SubwordTokenizer(
        SimpleNamespace(value=tokenizer.to_str()), tokenizer.get_vocab_size(), job_id
    )


@thorough_settings
@given(edge_case_texts)
def test_batched_words_and_characters_match_per_text_results(strings):
    words = texts.split_words(texts.ascii_lower(to_ragged(strings)))
    word_bytes = words.contents(np.arange(len(words.starts))).to_binary().to_pylist()
    assert word_bytes == [
        word for text in strings for word in split_lowercase_words(text)
    ]
    assert words.hashes().lengths.tolist() == [
        len(split_lowercase_words(text)) for text in strings
    ]
    hashes = words.hashes().values.tolist()
    assert len(set(zip(word_bytes, hashes))) == len(set(word_bytes)) == len(set(hashes))
    code_points = (
        texts.map_characters(to_ragged(strings), ord, np.uint32).to_lists().to_pylist()
    )
    assert code_points == [list(map(ord, text)) for text in strings]


@thorough_settings
@given(st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=6))
def test_ragged_rows_behave_like_lists(lists):
    ragged = RaggedArray.from_lists(pa.array(lists, pa.list_(pa.int64())))
    assert ragged.padded(9, 2, 1).to_lists().to_pylist() == [
        [9, 9, *row, 9] for row in lists
    ]
    assert ragged.sums().tolist() == list(map(sum, lists))
    distinct, counts = ragged.tally()
    assert list(zip(distinct.values, counts)) == [
        item for row in lists for item in sorted(Counter(row).items())
    ]
    assert texts.window_hashes(ragged, 3).lengths.tolist() == [
        max(len(row) - 2, 0) for row in lists
    ]


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_rebatching_is_independent_of_input_batch_boundaries(batch_rows):
    batches = pa.table({"weight": [4, 4, 30, 1, 1, 9, 2]}).to_batches(batch_rows)
    groups = [
        table["weight"].to_pylist()
        for table in rebatch_by_weight(batches, "weight", 10)
    ]
    assert groups == [[4, 4, 30], [1, 1], [9, 2]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    subword_tokenizer = make_subwords(Tokenizer.from_file(tokenizer_path(name)), name)
    reference_encode = load_reference_encoder(name)

    def assert_same_ids(strings):
        actual = subword_tokenizer.encode(pa.array(strings, pa.string()), end_id=2)
        assert actual.to_lists().to_pylist() == list(map(reference_encode, strings))

    assert_same_ids(EDGE_CASE_TEXTS[1:])
    thorough_settings(
        given(edge_case_texts | st.lists(st.text(), max_size=3))(assert_same_ids)
    )()


def test_falls_back_to_full_text_when_piecewise_encoding_is_unsupported():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    actual = make_subwords(tokenizer, "prefixed").encode(
        pa.array(["Stop.Go on"]), end_id=2
    )
    assert actual.values.tolist() == [*tokenizer.encode("Stop.Go on").ids, 2]


def test_piece_is_encoded_once_until_cache_is_full():
    encode_calls = []

    def spy_encode(pieces):
        encode_calls.append(sorted(pieces))
        return to_ragged(pieces)

    cache = PieceCache(spy_encode, np.uint8, capacity=8)
    for text in ("a b b", "a c b", "a longer", "a b"):
        assert cache(to_ragged([text])).values.tobytes() == text.encode()
    assert encode_calls == [[" b", "a"], [" c"], [" longer"], [" b", "a"]]
