"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from caretally.operators import joins, source_order
from caretally.operators.components import find_connected_components
from caretally.operators.grouping import aggregate_grouping_sets
from caretally.operators.ranking import number_rows, top_per_group
from caretally.operators.requests import flag_top_n_candidates
from tests.builders import settings
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def positions():
    rng = Random(3)
    lines = {
        -(2**63),
        2**63 - 1,
        *range(-130, 300),
        *[rng.getrandbits(bits) for bits in range(9, 63)],
    }
    return sorted(
        (file_id, line)
        for file_id in (-1, 7, 2**50)
        for line in lines
        if rng.random() < 0.9
    )


def make_shuffled_df(spark, positions):
    rows = Random(4).sample(positions, len(positions))
    return spark.createDataFrame(rows, "arquivo_id bigint, linha bigint")


def test_ordinals_follow_source_order_across_gaps_of_any_size(spark, positions):
    df = make_shuffled_df(spark, positions)
    numbered_df = source_order.with_ordinal(
        df, source_order.build_line_index(df), "ordinal"
    )
    assert_same_rows(
        numbered_df.collect(), [(*row, i) for i, row in enumerate(positions, 1)]
    )


def test_with_ordinal_drops_rows_missing_from_index(spark, no_broadcast, positions):
    index = source_order.build_line_index(make_shuffled_df(spark, positions[::3]))
    numbered_df = source_order.with_ordinal(
        make_shuffled_df(spark, positions), index, "ordinal"
    )
    expected = [(*row, i) for i, row in enumerate(positions[::3], 1)]
    assert_same_rows(numbered_df.collect(), expected)


def test_grouping_sets_distinguish_null_keys_from_omitted_keys(spark):
    values = [None, "a", "b"]
    df = spark.createDataFrame(
        list(product(values, values, [1, 2])), "x string, y string, n int"
    )
    grouping_sets = [["x"], ["y", "x"], ["y"]]
    total = F.sum("n").alias("total")
    for keys, actual_df in zip(
        grouping_sets, aggregate_grouping_sets(df, grouping_sets, [total])
    ):
        expected_df = df.groupBy(keys).agg(total)
        assert_same_rows(
            actual_df.select(expected_df.columns).collect(), expected_df.collect()
        )


@pytest.mark.parametrize("block_rows", [1, 7, 64, 150, 10_000])
def test_blocks_are_split_by_row_count_not_line_number(spark, positions, block_rows):
    index = source_order.build_line_index(
        make_shuffled_df(spark, positions),
        per_file=True,
        marked=F.col("linha") % 3 == 0,
    )
    expected = []
    for file_id in {file_id for file_id, _ in positions}:
        lines = [line for row_file_id, line in positions if row_file_id == file_id]
        for block_number, start in enumerate(range(0, len(lines), block_rows), 1):
            block = lines[start : start + block_rows]
            marked_count = sum(line % 3 == 0 for line in block)
            expected.append(
                (file_id, block_number, block[0], block[-1], len(block), marked_count)
            )
    assert_same_rows(
        source_order.split_into_blocks(index, block_rows).collect(), expected
    )


def test_deduplication_keeps_entire_first_row_including_nulls(spark):
    df = spark.createDataFrame(
        [
            (2, 1, "k", "a", "a"),
            (1, 9, "k", "z", None),
            (1, 10, "k", "b", "b"),
            (3, 1, "other", None, "c"),
        ],
        "arquivo_id bigint, linha bigint, key string, x string, y string",
    )
    actual_df = source_order.get_first_rows(df, "key", ["x", "y"])
    assert_same_rows(
        actual_df.collect(), [("k", 1, 9, "z", None), ("other", 3, 1, None, "c")]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(spark.range(3000), [F.desc("id")], "place")
    assert len(numbered_df.inputFiles()) > 3
    assert_same_rows(numbered_df.collect(), [(i, 3000 - i) for i in range(3000)])


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("group", F.col("id") % 2), ["group"], ["id"], 3
    )
    assert ", Partial" in top_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def skewed(spark):
    join_key = F.when(F.col("id") % 3 == 0, 1).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    df = spark.range(30_000).select(join_key.alias("key"), "id")
    dim_df = spark.range(400).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("member")
    )
    return df, dim_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(no_broadcast, skewed, how):
    df, dim_df = skewed
    salted_df = joins.lookup(df, dim_df, "key", how, spread_by="id")
    assert_same_rows(salted_df.collect(), df.join(dim_df, "key", how).collect())


def test_salted_lookup_distributes_hot_and_null_keys(spark, no_broadcast, skewed):
    df, dim_df = skewed
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = joins.lookup(
            df, dim_df.dropDuplicates(["key"]), "key", "left", spread_by="id"
        )
        sizes = Counter(
            partition
            for (partition,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(sizes.values()) < 30_000 / 10


def test_salted_lookup_distributes_duplicate_rows(spark, no_broadcast):
    duplicates_df = spark.range(30_000, numPartitions=30).selectExpr(
        "1L AS key", "7 AS id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup(
            duplicates_df, spark.range(3).toDF("key"), "key", "left", spread_by="id"
        )
        sizes = Counter(
            partition
            for (partition,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert sizes.total() == 30_000 and max(sizes.values()) < 30_000 / 3


def test_broadcast_check_uses_uncompressed_size(spark, tmp_path):
    spark.range(200).select(F.repeat(F.lit("x"), 5000).alias("text")).write.parquet(
        str(tmp_path / "t")
    )
    dim_df = spark.read.parquet(str(tmp_path / "t"))
    assert joins.fits_broadcast(dim_df)
    with settings(spark, {joins.BROADCAST_SETTING: "100000"}):
        assert not joins.fits_broadcast(dim_df)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(5)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(node, node + 1) for node in range(2000, 2100)],
        *[(node, 3999) for node in range(3000, 3300)],
        *[(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    actual_df = find_connected_components(
        spark.createDataFrame(edges * 2, "left bigint, right bigint")
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (node, min(nodes))
            for node, nodes in components.items()
            if node != min(nodes)
        ],
    )


@pytest.mark.parametrize("loss_share", [0, 0.3])
def test_pruning_keeps_every_possible_top_n_facility(spark, loss_share):
    rng, specialties = Random(6), "abcde"
    rows = [
        (
            f"f{name}",
            specialty,
            int(rng.paretovariate(1) * 3**scale)
            * (-1 if rng.random() < loss_share else 1),
        )
        for name in range(400)
        for scale, specialty in enumerate(specialties)
        if rng.random() < (0.005 if specialty == "c" else 0.6)
    ]
    df = spark.createDataFrame(
        rows, "estabelecimento string, especialidade string, total bigint"
    )
    candidates = {
        row.estabelecimento
        for row in flag_top_n_candidates(df, 5).collect()
        if row.contends
    }
    for specialty_mask in range(1, 2 ** len(specialties)):
        totals = Counter()
        for name, specialty, total in rows:
            if specialty_mask >> specialties.index(specialty) & 1:
                totals[name] += total
        assert (
            set(sorted(totals, key=lambda name: (-totals[name], name))[:5])
            <= candidates
        )
    assert len(candidates) < 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("colliding", [False, True])
def test_string_key_lookup_matches_plain_join(spark, monkeypatch, how, colliding):
    if colliding:
        monkeypatch.setattr(
            F, "xxhash64", lambda key: F.zeroifnull(F.length(key)).cast("bigint")
        )
    codes = ["01", "02", "1", "1 ", "a", "A", "é", "", None]
    df = spark.createDataFrame(list(enumerate(codes * 2)), "line int, code string")
    dim_codes = ["01", "01", "1", "a", "", None, "unused"]
    dim_df = spark.createDataFrame(
        list(enumerate(dim_codes)), "member int, code string"
    )
    actual_df = joins.lookup_all(df, {"code": dim_df}, how, spread_by="line")
    expected_df = df.join(dim_df, "code", how)
    assert actual_df.schema == expected_df.schema
    assert_same_rows(actual_df.collect(), expected_df.collect())
