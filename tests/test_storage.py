"""Tests for table commits, the catalog, fact table layout, repairs and JDBC storage."""

import shutil
from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caretally.model import EXTRACT, FACT, STAR_TABLES, VIEW_COLUMNS, VIEW_NAME, Table
from caretally.operators.joins import BROADCAST_SETTING
from caretally.plans.dashboard.summary import write_summary
from caretally.plans.loading.tolerant import load
from caretally.plans.quality import checks
from caretally.plans.quality.publishing import publish
from caretally.plans.quality.repair import deduplicate_members, repair
from caretally.plans.storage.layout import write_clustered
from caretally.plans.storage.reset import reset, count_rows
from caretally.sources import catalog, commits, scratch
from caretally.sources.database import Database
from caretally.sources.tables import read_star
from caretally.sources.warehouse import Warehouse
from tests.builders import make_extract_row, make_df, settings, make_star
from tests.comparison import assert_same_rows

NUMBERS = Table("numbers", {"id": "bigint"})


@pytest.fixture(scope="module")
def star(spark, awkward_dir):
    return read_star(spark, awkward_dir)


def test_uncommitted_write_is_not_read(spark, tmp_path):
    table = commits.AppendTable(spark, str(tmp_path), NUMBERS)
    committed_dir = table.folder(table.write(spark.range(3)))
    shutil.copytree(
        committed_dir,
        table.folder(table.new_commit()),
        ignore=shutil.ignore_patterns("*SUCCESS*"),
    )
    assert table.read().count() == 3
    for _ in range(2):
        table.append_once(spark.range(2), 1)
    assert table.read().count() == 5


def test_overwrite_table_prunes_only_own_versions_past_grace_period(
    spark, tmp_path, monkeypatch
):
    clock = iter([0, 0, 1, 2, commits.GRACE_SECONDS + 2])
    monkeypatch.setattr(commits, "time", SimpleNamespace(monotonic=lambda: next(clock)))
    other_writer_commit = commits.OverwriteTable(spark, str(tmp_path), NUMBERS).replace(
        spark.range(9)
    )
    table = commits.OverwriteTable(spark, str(tmp_path), NUMBERS)
    own_commits = [table.replace(spark.range(size)) for size in range(4)]
    assert table.commits() == [other_writer_commit, *own_commits[1:]]
    assert table.read().count() == 3


def test_summary_overwrite_does_not_affect_existing_readers(spark, tmp_path):
    old = write_summary(spark, make_star(spark, [{"quantity": 1}]), str(tmp_path))
    new = write_summary(spark, make_star(spark, [{"quantity": 2}]), str(tmp_path))
    assert [[row.total for row in summary.collect()] for summary in (old, new)] == [
        [1],
        [2],
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=sc), "table")


def test_catalog_exposes_star_data_until_reset(spark, star, tmp_path, caplog):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    reset(warehouse, "saude")
    assert "will not outlive" in caplog.text
    warehouse.import_star(star)
    with pytest.raises(ValueError, match="another warehouse"):
        catalog.register(Warehouse.temporary(spark), "saude")
    assert_same_rows(spark.table(f"saude.{VIEW_NAME}").collect(), star.view().collect())
    with pytest.raises(ValueError, match="not empty"):
        warehouse.import_star(star)
    for _ in range(2):
        reset(warehouse, "saude")
        assert [row.rows for row in count_rows(spark, "saude").collect()] == [0] * 5
    assert warehouse.facts().isEmpty() and warehouse.receipts().isEmpty()
    assert spark.table(f"saude.{VIEW_NAME}").columns == list(VIEW_COLUMNS)
    for table in STAR_TABLES:
        assert spark.table(f"saude.{table.name}").dtypes == list(table.types.items())


def test_clustered_facts_are_sorted_across_files_and_pruned_by_month(
    spark, star, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        facts = write_clustered(star[FACT], str(tmp_path))
    assert_same_rows(facts.collect(), star[FACT].collect())
    for partition_dir in tmp_path.glob("*/competencia=*"):
        rows = [
            row
            for file in sorted(partition_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [
            [
                (row[key] is not None, row[key])
                for key in ("estabelecimento_id", "carater_id")
            ]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
    month_df = facts.where("competencia = DATE '2020-03-01'")
    plan = month_df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(competencia" in plan


def test_published_star_passes_all_checks_that_source_fails(spark, star):
    target = Warehouse.temporary(spark)
    publish(star, target)
    assert not any(
        violations.isEmpty() for violations in checks.run_checks(star).values()
    )
    assert all(
        violations.isEmpty() for violations in checks.run_checks(target.star()).values()
    )
    assert not target.facts().isEmpty()


def test_repair_preserves_totals_and_is_idempotent(spark, star):
    target = Warehouse.temporary(spark)
    assert not repair(star, target).isEmpty()
    aggregates = F.count("*"), F.sum("quantidade")
    assert (
        target.facts().agg(*aggregates).first() == star[FACT].agg(*aggregates).first()
    )
    assert deduplicate_members(target.star())[FACT].where("changed_ids > 0").isEmpty()
    assert {
        row.table_name for row in checks.find_duplicate_keys(target.star()).collect()
    } == {FACT.name}


def test_jdbc_read_partitions_are_balanced_despite_id_gaps(spark):
    ids = [None, -(2**63), *range(600), *range(2**40, 2**40 + 200), 2**63 - 1]
    database = Database.embedded(spark)
    database.append(
        spark.createDataFrame([(row_id,) for row_id in ids], NUMBERS.ddl), NUMBERS.name
    )
    rows = (
        database.read(NUMBERS.name, split_by="id")
        .select("id", F.spark_partition_id())
        .collect()
    )
    assert Counter(row_id for row_id, _ in rows) == Counter(ids)
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(ids) / 2
    )


def test_append_once_removes_duplicates_from_retried_task(spark, monkeypatch):
    database = Database.embedded(spark)
    append = Database.append
    retries = []
    database.append_once(spark.range(3), "numbers")

    def append_with_one_task_retry(self, df, *args):
        append(self, df, *args)
        if not retries and not df.isEmpty():
            retries.append(append(self, df.limit(100), *args))

    monkeypatch.setattr(Database, "append", append_with_one_task_retry)
    database.append_once(spark.range(450), "numbers")
    assert retries
    assert sorted(row.id for row in database.read("numbers").collect()) == sorted(
        [*range(3), *range(450)]
    )


def test_jdbc_options_come_from_session_and_repr_hides_password(spark):
    # The URL and password are dummy test values.
    options = {"url": "jdbc:example://db.invalid/care", "password": "made-up"}
    assert Database.from_settings(spark) is None
    with settings(
        spark, {f"spark.caretally.jdbc.{key}": value for key, value in options.items()}
    ):
        database = Database.from_settings(spark)
    assert database.options == options and "made-up" not in repr(database)


def test_view_avoids_sort_merge_join_and_stops_broadcasting_large_dimension(
    spark, capsys
):
    warehouse = Warehouse.temporary(spark)
    reader_session = spark.newSession()
    rows = [
        make_extract_row(n, 1, estabelecimento_cnes=f"{n:07d} Posto") for n in range(50)
    ]

    def load_and_count_joins_and_rows(batch):
        load(warehouse, make_df(spark, EXTRACT, batch))
        view = reader_session.table(catalog.quote_identifier("growing", VIEW_NAME))
        view.explain()
        plan = capsys.readouterr().out
        join_strategies = "BroadcastHashJoin", "ShuffledHashJoin", "SortMergeJoin"
        return [plan.count(strategy) for strategy in join_strategies], view.count()

    with settings(spark, {BROADCAST_SETTING: "3000"}):
        catalog.register(warehouse, "growing")
        assert load_and_count_joins_and_rows(rows[:2]) == ([3, 0, 0], 2)
        assert load_and_count_joins_and_rows(rows[2:]) == ([2, 1, 0], 50)
    catalog.unregister(spark, "growing")
