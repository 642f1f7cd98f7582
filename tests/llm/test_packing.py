"""Test that sequence packing emits each token once, fills windows and groups documents by BM25."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from caretally.llm import packing, queries
from caretally.llm.arrays import RaggedArray
from caretally.llm.bm25 import Bm25, InvertedIndex
from caretally.llm.subwords import tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents

TOKENIZER = "word_bpe_49k.json"
TOPICS = [
    "ship sail harbour anchor wave",
    "bread flour oven yeast crust",
    "goal team coach match",
]


def pack(df, **options):
    return packing.pack_documents(df, tokenizer_path(TOKENIZER), end_id=2, **options)


def get_sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_index_scores_match_bm25_formula():
    random = Random(1)
    docs = [random.choices(range(30), k=random.randint(1, 25)) for _ in range(20)]
    doc_freqs = np.array([sum(term in ids for ids in docs) for term in range(30)])
    total_tokens = sum(map(len, docs))
    index = InvertedIndex(
        RaggedArray.from_lists(pa.array(docs)),
        Bm25.from_counts(doc_freqs, 20, total_tokens),
    )

    def score_term(term, ids):
        idf = math.log(1 + (20 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * len(ids) * 20 / total_tokens)
        return idf * ids.count(term) * 2.2 / (ids.count(term) + length_norm)

    expected = [sum(score_term(term, ids) for term in set(docs[3])) for ids in docs]
    assert index.scores_like(3, query_terms=30) == pytest.approx(expected, rel=1e-5)


def test_query_packs_each_token_once_with_minimal_padding(spark, small_dir):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    encode = corpus.load_reference_encoder(TOKENIZER)
    source = corpus.read_pandas_table(small_dir, "documents")
    ids_by_doc = dict(zip(source.doc_id, map(encode, source.text)))
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == corpus.crc32_of(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert set(sorted(get_sequence_lengths(pieces).values())[1:]) == {4096}


def test_packing_groups_by_topic_regardless_of_row_order_and_partitioning(spark):
    random = Random(1)
    rows = [
        (n, " ".join(random.choices(TOPICS[n % 3].split(), k=15))) for n in range(300)
    ]
    pieces, rerun_pieces = (
        pack(
            documents(spark, input_rows, num_partitions), window=64, shard_tokens=4000
        ).collect()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 3))
    )
    assert_same_rows(pieces, rerun_pieces)
    topics_by_sequence = defaultdict(set)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert len({sequence_id >> 32 for sequence_id in topics_by_sequence}) > 1
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) >= 0.8 * len(
        topics_by_sequence
    )


def test_edge_case_rows_are_all_packed_and_assembled(spark):
    df = corpus.with_conflicting_columns(
        documents(spark, corpus.make_edge_case_rows()), "start", "offset"
    )
    packed_df = pack(df, window=512, shard_tokens=1000)
    encode = corpus.load_reference_encoder(TOKENIZER)
    pieces = packed_df.collect()
    actual = [
        (row.doc_id, *token)
        for row in pieces
        for token in enumerate(row.ids, row.start)
    ]
    input_rows = corpus.make_edge_case_rows()
    expected = [
        (doc_id, *token)
        for doc_id, text in input_rows
        for token in enumerate(encode(text))
    ]
    assert Counter(actual) == Counter(expected)

    lengths = get_sequence_lengths(pieces)
    assembled = packing.assemble_sequences(packed_df, pad_id=-1, window=512).collect()
    sequences = {row.sequence_id: row.ids for row in assembled}
    assert {row.sequence_id: sum(row.piece_lengths) for row in assembled} == lengths
    assert all(
        ids[lengths[key] :] == [-1] * (512 - lengths[key])
        for key, ids in sequences.items()
    )
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in pieces
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack(documents(spark, [])).collect() == []
