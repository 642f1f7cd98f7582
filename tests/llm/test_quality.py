"""Test document quality rules. The low-quality texts are synthetic."""

import math
from collections import Counter
from random import Random

import pytest

from caretally.llm import quality, queries
from caretally.llm.quality import LanguageProfile, QualityRules
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def make_low_quality_text(random):
    words = prose(random, 300).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words * 2 if len(word) > 5 and random.random() < 0.6),
        " ".join(str(random.randrange(10**6)) for _ in words),
    ]


def distance(p: dict, q: dict) -> float:
    def kl_to_mixture(probs):
        mixture = {key: (p.get(key, 0) + q.get(key, 0)) / 2 for key in probs}
        return sum(
            prob * math.log2(prob / mixture[key]) for key, prob in probs.items() if prob
        )

    return math.sqrt((kl_to_mixture(p) + kl_to_mixture(q)) / 2)


def test_metrics_match_reference_sql(spark, small_dir, tmp_path):
    for data_dir in (small_dir, corpus.write_documents(tmp_path, EDGE_CASE_TEXTS * 2)):
        metrics_df = queries.document_quality(spark, data_dir)
        corpus.assert_has_sql_columns(metrics_df, "word_measures", data_dir)


def test_distances_match_jensen_shannon_definition(spark):
    class_freqs = {"space": 0.2, "capital": 0.1, "letter": 0.7}
    class_vector = tuple(
        class_freqs.get(name, 0.0) for name in quality.CHARACTER_CLASSES
    )
    tied_profiles = [
        LanguageProfile(name, class_vector, {"ka": 0.3, "é": 0.1})
        for name in ("first", "second")
    ]
    text = "Ka é KA 12, $ other"
    row = quality.evaluate_quality(
        documents(spark, [(1, text)]), tied_profiles, QualityRules(3)
    ).first()
    class_counts = Counter(
        space=5, capital=3, letter=7, digit=2, punctuation=1, symbol=1
    )
    observed = {name: count / len(text) for name, count in class_counts.items()}
    assert row.character_distance == pytest.approx(distance(observed, class_freqs))
    observed = {"ka": 2 / 6, "é": 1 / 6, "rest": 3 / 6}
    assert row.word_distance == pytest.approx(
        distance(observed, {"ka": 0.3, "é": 0.1, "rest": 0.6})
    )
    observed = {"common": 3 / 6, "rest": 3 / 6}
    assert row.pooled_distance == pytest.approx(
        distance(observed, {"common": 0.4, "rest": 0.6})
    )
    assert row.nearest_lang == "first"


def test_rejects_short_keyword_lists_and_keeps_prose_of_same_length(spark):
    random = Random(1)
    clean_rows = [
        (1, prose(random, length), "aa") for length in range(50, 80) for _ in range(10)
    ]
    keywords = [word for word in prose(random, 3000).split() if len(word) > 5]
    keyword_rows = [
        (0, " ".join(random.sample(keywords, length)), "aa") for length in range(50, 80)
    ]
    df = documents(spark, clean_rows + keyword_rows)
    results = quality.evaluate_quality(df, quality.fit_profiles(df)).collect()
    assert {(row.doc_id, row.base_failed, row.kept) for row in results} == {
        (1, 0, 1),
        (0, 0, 0),
    }


def test_rejects_spam_even_when_its_duplicates_dominate_the_corpus(spark):
    random = Random(1)
    languages = random.choices(list(corpus.SYLLABLES), k=150)
    clean_rows = [
        (1, prose(random, random.randint(50, 400), lang), lang) for lang in languages
    ]
    spam = make_low_quality_text(random)
    df = documents(
        spark, clean_rows + [(0, text, "aa") for text in spam + spam[:1] * 200]
    )
    results = quality.evaluate_quality(df, quality.fit_profiles(df)).collect()
    assert {(row.doc_id, row.base_failed, row.kept) for row in results} == {
        (1, 0, 1),
        (0, 0, 0),
    }
    assert all(row.nearest_lang == row.lang for row in results if row.kept)


def test_filter_results_agree_with_quality_labels(spark, medium_dir):
    results = (
        queries.document_quality(spark, medium_dir).where("NOT base_failed").toPandas()
    )
    labelled = results.merge(corpus.read_pandas_table(medium_dir, "labels"))
    assert labelled.query("quality == 1").kept.mean() >= 0.995
    # Thresholds are looser for short texts, so some low-quality documents pass.
    assert labelled.query("quality == 0").kept.mean() <= 0.2
    assert labelled.query("quality == 0 and n_words >= 150").kept.mean() <= 0.05


def test_evaluates_edge_case_rows_and_preserves_other_columns(spark):
    df = corpus.with_conflicting_columns(
        documents(spark, corpus.make_edge_case_rows()), "KEPT", "n_words"
    )
    (profile,) = quality.fit_profiles(df)
    results = quality.evaluate_quality(df, [profile]).collect()
    assert profile.language is None
    assert [(row.doc_id, row.text) for row in results] == corpus.make_edge_case_rows()
    for row in results:
        assert (
            row.kept
            == (len(corpus.split_lowercase_words(row.text)) >= 50)
            == (row.word_distance is not None)
        )
        assert row["a.b`c"] == "extra" and "KEPT" not in row


def test_only_base_rules_apply_without_profiles(spark):
    assert quality.fit_profiles(documents(spark, [])) == []
    assert quality.fit_profiles(documents(spark, [(1, None), (2, " ")])) == []
    assert quality.evaluate_quality(documents(spark, []), []).collect() == []
    result_df = quality.evaluate_quality(
        documents(spark, [(1, make_low_quality_text(Random(1))[0]), (2, "x")]), []
    )
    assert [row.kept for row in result_df.collect()] == [True, False]


def test_invalid_utf8_byte_counts_as_one_character(spark):
    df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    assert quality.evaluate_quality(df, []).select("n_words", "word_chars").first() == (
        2,
        3,
    )
