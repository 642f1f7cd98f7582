"""Tests for the perfect hash function and for reading token stores by key and as raw bytes."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest

from caretally.llm import queries
from caretally.llm.perfect_hash import PerfectHash
from caretally.llm.subwords import tokenizer_path
from caretally.llm.token_store import TokenStore, write_token_store
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encode():
    return corpus.load_reference_encoder(TOKENIZER)


def write(df, output_dir, **options):
    return write_token_store(
        df, str(output_dir), tokenizer_path(TOKENIZER), end_id=2, **options
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 2 - 7, np.arange(count) % 2])
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.array([[1], [1]]))


def test_stored_token_ids_match_reference_tokenizer(spark, small_dir, encode):
    documents_pdf = corpus.read_pandas_table(small_dir, "documents").sort_values(
        "doc_id"
    )
    token_ids = list(map(encode, documents_pdf.text))
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        documents_pdf.doc_id,
        offsets,
        map(len, token_ids),
        map(corpus.crc32_of, token_ids),
    )
    assert_same_rows(queries.stored_token_ids(spark, small_dir).collect(), expected)


def test_edge_case_rows_are_stored_in_order_and_retrievable_by_key(
    spark, tmp_path, encode
):
    rng = Random(1)
    skewed_rows = [
        (key, corpus.prose(rng, 40)) for key in [*range(100, 160), *[130] * 60]
    ]
    input_rows = corpus.make_edge_case_rows(long_words=3000) + skewed_rows
    df = corpus.with_conflicting_columns(
        documents(spark, input_rows), "repeat", "offset"
    )
    write(df, tmp_path, shard_bytes=5000, keys_per_index=30)
    store = TokenStore.open(str(tmp_path))
    assert len(store.shards) > 4 and len(store.indexes) == 5

    actual = sorted(store.fetch_all(spark).collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row)) for row in actual],
        [(key, encode(text)) for key, text in input_rows],
    )
    keys = [row.doc_id for row in actual]
    assert keys == sorted(keys, key=lambda key: (key is None, key or 0))
    raw_tokens = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("*.bin"))]
    )
    assert len(raw_tokens) == sum(row.n_tokens for row in actual)
    assert all(
        raw_tokens[row.start :][: row.n_tokens].tolist() == unpack_token_ids(row)
        for row in actual
    )

    first_by_key = {
        row.doc_id: unpack_token_ids(row)
        for row in reversed(actual)
        if row.doc_id is not None
    }
    assert {key: store.get(key).tolist() for key in first_by_key} == first_by_key
    assert all(store.get(key) is None for key in range(1000, 1300))
    keys_df = documents(spark, [(130,), (3,), (3,), (None,), (999,)])
    fetched = [
        (row.doc_id, unpack_token_ids(row)) for row in store.fetch(keys_df).collect()
    ]
    assert_same_rows(fetched, [(key, first_by_key[key]) for key in (130, 3, 3)])


def test_empty_store_returns_no_documents_and_rejects_overwrite(spark, tmp_path):
    store = write(documents(spark, []), tmp_path)
    assert store.get(1) is None and store.fetch_all(spark).collect() == []
    assert store.fetch(documents(spark, [(1,)])).collect() == []
    with pytest.raises(FileExistsError):
        write(documents(spark, [(1, "late")]), tmp_path)
