"""Test character language models against the reference recursion and on held-out text."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from caretally.llm import language_id, queries
from caretally.llm.kneser_ney import CODE_POINTS, KneserNey
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def compute_reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / CODE_POINTS
    lower_order_prob = compute_reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def get_char_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + text + " "
    return [padded[start : start + order] for start in range(len(text) + 1)]


def to_code_point_matrix(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


@pytest.fixture(scope="module")
def models(spark):
    random = Random(1)
    rows = [
        (1, prose(random, 60, lang), lang) for lang in ("aa", "bb") for _ in range(60)
    ]
    return language_id.fit_languages(
        documents(spark, [*rows, (2, prose(random, 90, "cc"), None)])
    )


def test_probabilities_match_interpolated_kneser_ney_and_sum_to_one():
    counts = Counter(get_char_ngrams(prose(Random(1), 80), 3))
    model = KneserNey.estimate(
        to_code_point_matrix(counts), np.array(list(counts.values()))
    )
    query_ngrams = get_char_ngrams(prose(Random(2), 20) + " zzé", 3)
    expected = [compute_reference_probability(counts, ngram) for ngram in query_ngrams]
    assert model.probabilities(to_code_point_matrix(query_ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    for context in (" k", "zz"):
        all_ngrams = np.column_stack(
            [to_code_point_matrix([context]).repeat(CODE_POINTS, 0), range(CODE_POINTS)]
        )
        assert model.probabilities(all_ngrams).sum() == pytest.approx(1)


def test_cross_entropy_covers_full_normalized_text(spark):
    fitted = language_id.fit_languages(
        documents(spark, [(1, "Kari, to 9 KA!", "aa")] * 2)
    )
    row = language_id.identify_language(
        documents(spark, [(1, " ri-Ka\nÉ")]), fitted
    ).first()
    counts = Counter(get_char_ngrams("kari to ka", 4) * 2)
    bits = [
        -np.log2(compute_reference_probability(counts, ngram))
        for ngram in get_char_ngrams("ri ka é", 4)
    ]
    assert row.cross_entropy == pytest.approx(np.mean(bits))


def test_identifies_known_languages_and_rejects_unknown_language(spark, models):
    random = Random(3)
    rows = [
        (1, prose(random, 30, lang), lang)
        for lang in corpus.SYLLABLES
        for _ in range(20)
    ]
    rows.append((1, prose(random, 200, "aa") + " " + prose(random, 5000, "bb"), "bb"))
    for row in language_id.identify_language(documents(spark, rows), models).collect():
        assert row.rejected == (row.lang == "cc") and row.lang_pred in ("aa", "bb")
        assert row.rejected or (row.lang_pred == row.lang and row.score > 0.9)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).toPandas()
    held_out = predictions.merge(
        corpus.read_pandas_table(medium_dir, "documents")
    ).query("held_out")
    assert 150 < len(held_out) < 250 and predictions.score.between(0, 1).all()
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and predictions.rejected.mean() <= 0.005


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, models):
    rows = [*corpus.make_edge_case_rows(), (60, "́")]
    df = corpus.with_conflicting_columns(documents(spark, rows), "score", "rejected")
    predictions = language_id.identify_language(df, models).collect()
    assert [(row.doc_id, row.text) for row in predictions] == rows
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred != "und" and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert language_id.identify_language(documents(spark, []), models).collect() == []


def test_ties_resolve_to_first_language_and_model_size_is_bounded(spark):
    text = prose(Random(1), 200)
    df = documents(spark, [(1, text, "bb"), (2, text, "aa"), (3, "ka", "cc")])
    fitted = language_id.fit_languages(
        corpus.with_conflicting_columns(df), max_grams=40, max_languages=2
    )
    assert [15 <= len(model.levels[-1].grams) <= 20 for model in fitted.models] == [
        True,
        True,
    ]
    predictions_df = language_id.identify_language(df, fitted).select(
        "lang_pred", "score"
    )
    assert set(predictions_df.collect()) == {("aa", 0.5)}


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled", None), (2, None, "aa")]])
def test_language_is_undetermined_but_not_rejected_without_labelled_text(spark, rows):
    fitted = language_id.fit_languages(documents(spark, rows))
    row = language_id.identify_language(
        documents(spark, [(1, "words")]), fitted
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, False)
