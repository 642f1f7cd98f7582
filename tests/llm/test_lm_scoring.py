"""Test the attention model against a reference, and corpus scores against SQL and held-out text."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caretally.llm import attention, lm_scoring, queries
from caretally.llm.arrays import RaggedArray
from caretally.llm.attention import (
    AttentionModel,
    ModelConfig,
    Trainer,
    iter_window_batches,
)
from caretally.llm.subwords import tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents

TINY = ModelConfig(width=4, window=5, overlap=2, classes=4, embeddings=8)
VOCABULARY = 12
END = 0


def closed(sequences):
    return RaggedArray.from_lists(pa.array([[*ids, END] for ids in sequences]))


def score(df, held_out, **options):
    tokenizer = tokenizer_path("word_bpe_49k.json")
    end_id = queries.WORD_BPE_END_OF_TEXT
    return lm_scoring.score_documents(
        df, tokenizer, end_id=end_id, held_out=held_out, **options
    )


@pytest.fixture
def model():
    untrained = AttentionModel.untrained(np.arange(VOCABULARY), TINY)
    weights = np.random.default_rng(1).normal(0, 0.7, len(untrained.weights))
    return replace(untrained, weights=weights.astype(np.float32))


@pytest.fixture
def exact_model(model, monkeypatch):
    def exponentiate(bits):
        return np.exp((bits - attention._BITS_OF_ONE) / attention._BITS_PER_NAT)

    monkeypatch.setattr(attention, "_exponentiate", exponentiate)
    return replace(model, weights=model.weights.astype(np.float64))


def compute_next_token_log_prob(model, context, token):
    weights = model.shape.split(model.weights)
    embeddings = (
        weights["token"][model.embedding_of[context]]
        + weights["position"][: len(context)]
    )
    attn_weights = np.exp(embeddings @ (embeddings[-1] @ weights["match"]))
    hidden = (
        embeddings[-1]
        + attn_weights / attn_weights.sum() @ embeddings @ weights["value"]
    )
    exp_logits = np.exp(hidden @ weights["output"] + weights["bias"][0])
    return (
        np.log(exp_logits[model.class_of[token]] / exp_logits.sum())
        + model.log_share[token]
    )


def test_windows_score_each_token_once_from_earlier_tokens_only(exact_model):
    random = Random(1)
    sequences = [random.choices(range(1, VOCABULARY), k=length) for length in range(20)]
    expected = []
    for ids in sequences:
        tokens, total = [END, *ids, END], 0
        for pos in range(len(ids) + 1):
            window_start = max(pos - TINY.overlap, 0) // 3 * 3
            context = tokens[window_start : pos + 1]
            total += compute_next_token_log_prob(exact_model, context, tokens[pos + 1])
        expected.append(total / np.log(10))
    assert exact_model.log10_probabilities(closed(sequences)) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    (windows,) = iter_window_batches(
        closed([[5, 7, token] for token in range(VOCABULARY)]), 5, 2
    )
    assert np.exp(model.log_probabilities(windows)[:, 2]).sum() == pytest.approx(
        1, rel=1e-5
    )


def test_scores_and_gradients_are_finite_with_large_weights(model):
    scaled_model = replace(model, weights=100 * model.weights)
    sequences = closed([[3, 9, 9, 1, 11, 4, 2]])
    assert np.isfinite(scaled_model.log10_probabilities(sequences)).all()
    assert np.isfinite(
        scaled_model.gradient(*iter_window_batches(sequences, TINY.window, 0))
    ).all()


def test_gradient_matches_finite_differences(exact_model):
    (windows,) = iter_window_batches(
        closed([[3, 9, 9, 1, 11, 4, 2], [8]]), TINY.window, 0
    )

    def loss(delta):
        perturbed_model = replace(exact_model, weights=exact_model.weights + delta)
        return -perturbed_model.log_probabilities(windows).sum() / windows.counted.sum()

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(exact_model.weights))
    ]
    assert exact_model.gradient(windows) == pytest.approx(expected, abs=1e-7)


def test_attention_learns_dependencies_beyond_previous_token():
    random = Random(1)
    sequences = closed(
        [[first, 5, first] for first in random.choices(range(1, 5), k=100_000)]
    )
    trainer = Trainer(
        AttentionModel.untrained(np.bincount(sequences.values)), 0.04, 2_000_000
    )
    trainer.learn(sequences)
    match_score, mismatch_score = trainer.model.log10_probabilities(
        closed([[2, 5, 2], [2, 5, 3]])
    )
    assert match_score > np.log10(0.2) and mismatch_score < match_score - 2


def test_query_matches_unigram_sql(spark, small_dir):
    scored_df = queries.language_model_scores(spark, small_dir)
    corpus.assert_has_sql_columns(scored_df, "unigram_scores", small_dir)


def test_rare_word_join_matches_unigram_sql(spark, tmp_path):
    random = Random(1)
    texts = [
        *corpus.EDGE_CASE_TEXTS * 3,
        *[corpus.prose(random, 200) for _ in range(30)],
    ]
    data_dir = corpus.write_documents(tmp_path, texts)
    df = queries.read_corpus_table(spark, data_dir, "documents")
    scored_df = score(
        df, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, frequent_one_in=99
    )
    corpus.assert_has_sql_columns(scored_df, "unigram_scores", data_dir)


def test_sharded_training_prefers_fluent_text_and_excludes_held_out_rows(spark):
    random = Random(1)

    def make_fluent_words():
        word_choices = (
            ["the", "a"],
            ["cat", "dog", "fox"],
            ["sees", "likes"],
            ["milk", "rain"],
            ["."],
        )
        return [random.choice(words) for _ in range(200) for words in word_choices]

    train_rows = [(doc_id, " ".join(make_fluent_words())) for doc_id in range(300)]
    fluent_words = make_fluent_words()
    test_rows = [
        (-1, " ".join(fluent_words)),
        (-2, " ".join(random.sample(fluent_words, len(fluent_words)))),
    ]
    first_run, second_run = (
        score(
            documents(spark, rows, num_partitions),
            F.col("doc_id") < 0,
            shard_tokens=100_000,
        )
        .where("doc_id IN (-1, -2)")
        .collect()
        for rows, num_partitions in (
            (train_rows + test_rows, 1),
            ([*test_rows, (-3, "other"), *train_rows[::-1]], 3),
        )
    )
    assert_same_rows(first_run, second_run)
    shuffled, ordered = sorted(first_run)
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 1.5 * ordered.score


def test_edge_case_rows_have_finite_scores(spark):
    df = corpus.with_conflicting_columns(
        documents(spark, corpus.make_edge_case_rows()), "score", "held_out", "words"
    )
    scored = score(df, F.col("doc_id") == 3).collect()
    expected = [
        (doc_id, doc_id == 3, len(corpus.split_lowercase_words(text)) + 1)
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(-np.inf < row.score < 0 for row in scored)


@pytest.mark.parametrize("rows", [[], [(1, "held out")]])
def test_scores_without_any_training_text(spark, rows):
    scored = score(documents(spark, rows), F.lit(True)).collect()
    assert [row[:6] for row in scored] == [(1, True, 3, 0, 0, 0.0)] * len(rows)
    assert all(-np.inf < row.score < 0 for row in scored)
