"""Tests for compression-based toxicity scoring on held-out text. The insults are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from caretally.llm import queries, toxicity
from tests.llm import corpus
from tests.llm.corpus import documents, prose

INSULTS = ["grobnik", "zyx", "blarghface", "wumpf", "quibbolt"]


def insulting(random, words):
    tokens = prose(random, words).split()
    for _ in range(max(words // 40, 2)):
        tokens.insert(random.randrange(len(tokens)), random.choice(INSULTS))
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    generators = [insulting, prose, prose, prose] * 100
    rows = [
        (doc_id, generate(random, random.randint(5, 300)))
        for doc_id, generate in enumerate(generators, 100)
    ]
    labels = [
        (doc_id, int(generate is insulting))
        for doc_id, generate in enumerate(generators, 100)
    ]
    labels += [(None, 1), (101, None), (100, 0), (100, 1), (0, 1), (9999, 1)]
    train_df = corpus.with_conflicting_columns(
        documents(spark, rows + corpus.make_edge_case_rows()), "toxic"
    )
    return toxicity.fit_toxicity(
        train_df, corpus.with_conflicting_columns(make_labels_df(spark, labels), "text")
    )


def test_classifies_unseen_texts(spark, model):
    random = Random(2)
    word_counts = [3, 8, 30, 100, 1000] * 10
    generators = [prose, insulting]
    rows = [
        (label, generate(random, n))
        for label, generate in enumerate(generators)
        for n in word_counts
    ]
    scored = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert sum(row.predicted == row.doc_id for row in scored) >= 97
    assert all(row.predicted == (row.score >= 0.7) for row in scored)


def test_detects_toxic_passage_in_long_non_toxic_text(spark, model):
    non_toxic_text = prose(Random(3), 50_000)
    df = documents(
        spark,
        [(0, non_toxic_text), (1, f"{non_toxic_text} {insulting(Random(4), 160)}")],
    )
    non_toxic_row, toxic_row = toxicity.score_toxicity(df, model).collect()
    assert non_toxic_row.score < 0.3 and toxic_row.score >= 0.7
    assert toxic_row.worst_offset > len(non_toxic_text) - toxicity.LETTER_WINDOW


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    scores_pdf = queries.toxicity_scores(spark, large_dir).toPandas()
    held_out_pdf = scores_pdf.merge(
        corpus.read_pandas_table(large_dir, "labels")
    ).query("held_out")
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.01


def test_edge_case_rows_get_low_scores(spark, model):
    df = corpus.with_conflicting_columns(
        documents(spark, corpus.make_edge_case_rows()), "score", "predicted"
    )
    scored = toxicity.score_toxicity(df, model).collect()
    assert [(row.doc_id, row.text) for row in scored] == corpus.make_edge_case_rows()
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in scored)
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_sampling_respects_limits_and_deduplicates(spark):
    rows = [(n % 2, "x" * 100 + str(n % 40)) for n in range(400)] + [(1, "y" * 5000)]
    keyed_df = documents(spark, rows).withColumnRenamed("doc_id", "key")
    labels_df = spark.range(2).select(
        F.col("id").alias("key"), (F.col("id") == 1).alias("toxic")
    )
    assert len(toxicity._sample_by_label(keyed_df, labels_df, 5, 10**4)) == 10
    assert len(toxicity._sample_by_label(keyed_df, labels_df, 99, 10**4)) == 40
    assert len(toxicity._sample_by_label(keyed_df, labels_df, 99, 1700)) == 32


@pytest.mark.parametrize(("marks", "highest"), [([], 0.5), ([(1, 0)], 0.4)])
def test_model_fitted_without_toxic_examples_flags_nothing(spark, marks, highest):
    df = documents(spark, [(1, "some words")])
    fitted_model = toxicity.fit_toxicity(df, make_labels_df(spark, marks))
    assert 0 < toxicity.score_toxicity(df, fitted_model).first().score <= highest
