"""End-to-end pipeline tests. The low-quality and duplicate documents are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from caretally.sources.scratch import materialize
from tests.builders import settings
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents, prose
from tests.test_lost_executors import MANY_PARTITIONS_CONF, losing_shuffles


def test_each_stage_drops_only_expected_rows(spark):
    random = Random(1)
    clean_rows = [
        (n, prose(random, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 40, 100)
    ]
    clean_rows += [(None, prose(random, 150), "aa"), (90, prose(random, 20_000), None)]
    dropped_by_stage = {
        "quality_rules": [
            (1, None, None),
            (2, "", "aa"),
            (3, prose(random, 150).upper(), "aa"),
        ],
        "language_id": [(n, prose(random, 150, "cc"), None) for n in range(10, 30)],
        "near_duplicates": [
            clean_rows[0],
            (500, clean_rows[1][1] + " ein", "bb"),
            (None, *clean_rows[2][1:]),
        ],
    }
    expected = clean_rows + [row for rows in dropped_by_stage.values() for row in rows]
    df = corpus.with_conflicting_columns(
        documents(spark, expected), "kept", "rejected", "component_id"
    )
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, "unused"))
        for row in dropped_by_stage[name]:
            expected.remove(row)
        assert df.dtypes == input_dtypes
        assert_same_rows(df.select("doc_id", "text", "lang").collect(), expected)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, df, "unused")
    packed_doc_ids = pieces_df.where("start = 0").select("doc_id").collect()
    assert_same_rows(packed_doc_ids, [row[:1] for row in clean_rows])


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_empty_or_fully_filtered_corpus_returns_no_pieces(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, corpus.write_documents(tmp_path, texts)).collect()
        == []
    )


def test_output_is_unchanged_by_repeated_shuffle_data_loss(spark, small_dir):
    baseline = corpus_pipeline.run(spark, small_dir).collect()
    with settings(spark, MANY_PARTITIONS_CONF), losing_shuffles(spark):
        assert_same_rows(corpus_pipeline.run(spark, small_dir).collect(), baseline)
    assert 130 < len({piece.doc_id for piece in baseline}) < 190
