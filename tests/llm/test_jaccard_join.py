"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from hashlib import md5
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from caretally.llm import jaccard_join, queries
from caretally.llm.parity_sketch import JaccardSimilarity, build_folded_sketches
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def get_shingles(text, width):
    words = corpus.split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def all_links(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= similarity.threshold * len(left | right):
            yield i, j, len(left & right) / len(left | right)


def compute_component_ids(texts, similarity):
    labels = list(range(len(texts)))
    for i, j, _ in all_links(texts, similarity):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(random, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = random.choice([0, len(words), random.randrange(len(words) + 1)])
        words[pos : pos + random.randrange(2)] = [
            f"w{random.random()}"
        ] * random.randrange(2)
    return " ".join(words)


def make_near_duplicate_texts(seed):
    """Generate chains and clusters of edited texts on both sides of the similarity threshold.

    Also include many texts that share a boilerplate passage.
    """
    random, texts = Random(seed), []
    boilerplate = prose(random, 40)
    for size in (1, 3, 5, 9, 14, 22, 35, 50, 70, 100, 150, 230, 400):
        variants = [prose(random, size)]
        for _ in range(40 if size == 100 else 9):
            variants.append(
                apply_random_edits(
                    random, random.choice(variants), random.randint(0, size // 30 + 1)
                )
            )
        texts += [
            *variants,
            variants[0].upper(),
            *[f"{boilerplate} {prose(random, size)}" for _ in "abc"],
        ]
    random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent"), [(1, 50), (2, 70), (4, 85), (5, 80), (3, 100)]
)
def test_similar_sets_share_a_blocking_key_after_dropping_spare_keys(width, percent):
    similarity = JaccardSimilarity(width, percent / 100)
    texts = make_near_duplicate_texts(width)
    shingle_sets = similarity.shingle_sets(pa.array(texts))
    assert shingle_sets.lengths.tolist() == [
        len(get_shingles(text, width)) for text in texts
    ]
    rows, bands = similarity.bands(shingle_sets.lengths)
    keys, spare_counts = similarity.block_keys(shingle_sets.take(rows), bands)
    keys_by_text = [set() for _ in texts]
    for entry, row in enumerate(rows):
        keys_by_text[row] |= set(np.sort(keys.row(entry))[spare_counts[entry] :])
    links = list(all_links(texts, similarity))
    assert links and all(keys_by_text[i] & keys_by_text[j] for i, j, _ in links)


def test_hamming_distance_never_exceeds_the_symmetric_difference():
    texts = make_near_duplicate_texts(1)[:60]
    sketches = build_folded_sketches(JaccardSimilarity().shingle_sets(pa.array(texts)))
    for i, j in combinations(range(len(texts)), 2):
        difference = len(get_shingles(texts[i], 5) ^ get_shingles(texts[j], 5))
        distance = np.bitwise_count(sketches[i] ^ sketches[j]).sum()
        assert 0.6 * difference - 2 <= distance <= difference


@pytest.mark.parametrize("tile_shingles", [1 << 20, 1200])
def test_groups_and_pairs_match_brute_force(spark, tile_shingles):
    similarity = JaccardSimilarity(4, Fraction(85, 100))
    texts = make_near_duplicate_texts(2)
    df = documents(spark, enumerate(texts), tasks=3)
    groups_df = jaccard_join.group_near_duplicates(
        df, similarity, tile_shingles=tile_shingles
    )
    actual = [row.component_id for row in sorted(groups_df.collect())]
    assert actual == compute_component_ids(texts, similarity)

    distinct_texts = sorted(set(texts), key=lambda text: md5(text.encode()).hexdigest())
    digests = [md5(text.encode()).hexdigest() for text in distinct_texts]
    pairs_df, members_df = jaccard_join.find_similar_pairs(
        df, similarity, tile_shingles=tile_shingles
    )
    expected = [
        (digests[i], digests[j], score)
        for i, j, score in all_links(distinct_texts, similarity)
    ]
    assert_same_rows(pairs_df.collect(), expected)
    assert members_df.count() == len(texts)


def test_query_matches_reference_sql(spark, small_dir, tmp_path):
    words = [f"w{number}" for number in range(23)]
    boundary_texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    edge_case_dir = corpus.write_documents(
        tmp_path, [*corpus.EDGE_CASE_TEXTS * 2, *boundary_texts]
    )
    for data_dir in (small_dir, edge_case_dir):
        groups_df = queries.near_duplicate_groups(spark, data_dir)
        corpus.assert_has_sql_columns(groups_df, "near_duplicate_groups", data_dir)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base = prose(Random(1), 120)
    assignment_counts = []
    original_compare = jaccard_join._SimilarityJoin._compare

    def spy_compare(join, assignments_df, candidates):
        assignment_counts.append(assignments_df.count())
        return original_compare(join, assignments_df, candidates)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_compare", spy_compare)
    df = documents(spark, [(doc_id, f"{base} copy{doc_id}") for doc_id in range(2000)])
    groups_df = jaccard_join.group_near_duplicates(df, tile_shingles=10_000)
    assert groups_df.select("component_id", "component_size").distinct().collect() == [
        (0, 2000)
    ]
    assert len(assignment_counts) == 2 and sum(assignment_counts) < 5 * 2000


def test_deduplicates_edge_case_rows_to_one_per_group(spark, no_broadcast):
    rows = corpus.make_edge_case_rows()
    null_id_text = next(text for doc_id, text in rows if doc_id is None)
    extra_rows = [(1, ""), (70, null_id_text + " more"), (71, "X")]
    df = corpus.with_conflicting_columns(
        documents(spark, rows + extra_rows), "identity", "kept"
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(df)
    for duplicate in [(None, null_id_text), (50, rows[-1][1]), rows[-1]]:
        rows.remove(duplicate)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), rows + extra_rows[:2]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_drops_no_rows_when_input_has_no_words(spark, rows):
    assert jaccard_join.drop_near_duplicates(documents(spark, rows)).count() == len(
        rows
    )
