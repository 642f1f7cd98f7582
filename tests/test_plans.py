"""Tests for query plan properties that matter at scale but are not visible in results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caretally import reports, session
from caretally.model import EXTRACT, FACT
from caretally.operators import cleaning, dashboard, grouping
from caretally.operators.joins import fits_broadcast
from caretally.plans.dashboard.direct import series_from_extract
from caretally.plans.loading.strict import load_files
from caretally.plans.loading.tolerant import load
from caretally.sources import csv_extracts
from caretally.sources.csv_extracts import ExtractFile
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star, read_table
from caretally.sources.warehouse import Warehouse
from tests.builders import (
    make_extract_row,
    make_df,
    make_record,
    settings,
    make_star,
    write_csv,
)

# Methods with more bytecode than this are interpreted by the JVM and never JIT-compiled.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def longest_method(spark, explain):
    def get_max_method_size(df):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            code = explain(df, "codegen")
        sizes = list(map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", code)))
        assert min(sizes) > 0, "Some code does not compile at all"
        return max(sizes)

    return get_max_method_size


def find_fact_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and FACT.name in node
    ]


def test_refresh_scans_five_fact_columns_once(spark, small_dir, explain):
    totals = dashboard.compute_panel_totals(read_star(spark, small_dir))
    (scan,) = find_fact_scans(explain(dashboard.panels(totals)))
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == [*FACT.columns[1:5], "quantidade"]


def test_facility_filter_is_pushed_down_to_fact_scan(spark, awkward_dir, explain):
    star = read_star(spark, awkward_dir).restrict(facilities=["Posto Aurora"])
    (scan,) = find_fact_scans(explain(dashboard.series(star)))
    assert "GreaterThanOrEqual(estabelecimento_id" in scan


def test_facility_filter_excludes_unselected_ids_within_range(spark):
    visits = [{"code": f"{n:07d}", "name": ["Posto", "Outro"][n % 2]} for n in range(9)]
    star = make_star(spark, visits)
    assert dashboard.get_top_facilities(
        star.restrict(facilities=["Posto"])
    ).collect() == [("Posto", 5)]
    assert (
        dashboard.get_top_facilities(star.restrict(facilities=["Nenhum"])).collect()
        == []
    )


def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path):
    def append_and_read(num_rows):
        spark.range(0, num_rows, 1, 1).select(F.lit("x" * 200)).write.parquet(
            str(tmp_path), "append"
        )
        return spark.read.parquet(str(tmp_path))

    assert fits_broadcast(append_and_read(1000))
    large_df = append_and_read(3_000_000)
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 200_000
    assert not fits_broadcast(large_df)


@pytest.mark.parametrize(
    "name",
    [
        "clean_extract",
        "late_rows_by_lag",
        "rejected_rows",
        "union_extracts",
        "validate_extract",
    ],
)
def test_raw_extract_codegen_is_within_jit_limit(
    spark, small_dir, longest_method, name
):
    assert (
        longest_method(reports.get_available_reports()[name](spark, small_dir))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_csv_cleaning_codegen_is_within_jit_limit(spark, tmp_path, longest_method):
    write_csv(tmp_path / "a.csv", [make_record()])
    records = csv_extracts.records(csv_extracts.read_folder(spark, str(tmp_path)))
    assert longest_method(cleaning.sound_rows(records)) < MAX_COMPILED_METHOD_BYTES


def test_csv_load_codegen_is_within_jit_limit(
    spark, tmp_path, monkeypatch, longest_method
):
    sizes = []

    def record_method_size(df):
        sizes.append(longest_method(df.select("*")))
        return df

    monkeypatch.setattr(
        grouping, "materialize", lambda df: materialize(record_method_size(df))
    )
    monkeypatch.setattr(
        Warehouse, "commit_facts", lambda _, facts, __: record_method_size(facts)
    )
    load_files(
        Warehouse.temporary(spark),
        [ExtractFile(1, write_csv(tmp_path / "a", [make_record()]))],
    )
    assert len(sizes) == 2 and max(sizes) < MAX_COMPILED_METHOD_BYTES


@pytest.fixture
def shared(tmp_path, monkeypatch):
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "caretally.sources.scratch._shared_root", lambda _: str(scratch_dir)
    )
    return scratch_dir


@pytest.mark.parametrize("source", ["table", "csv"])
def test_load_does_not_materialize_input(spark, tmp_path, monkeypatch, shared, source):
    scratch_row_counts = []
    commit_facts = Warehouse.commit_facts

    def count_scratch_rows(*args):
        scratch_row_counts.extend(
            pq.read_metadata(file).num_rows for file in shared.rglob("*.parquet")
        )
        commit_facts(*args)

    monkeypatch.setattr(Warehouse, "commit_facts", count_scratch_rows)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    if source == "csv":
        load_files(
            warehouse,
            [ExtractFile.at(write_csv(tmp_path / "a.csv", [make_record()] * 20_000))],
        )
    else:
        line_numbers = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(20_000)))
        load(
            warehouse,
            make_df(spark, EXTRACT, [make_extract_row(1, 1)]).withColumn(
                "linha", line_numbers
            ),
        )
    assert 0 < sum(scratch_row_counts) < 1000 and warehouse.facts().count() == 20_000


def test_small_csv_load_stays_within_spark_job_budget(spark, tmp_path):
    sc = spark.sparkContext
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    sc.setLocalProperty("spark.jobGroup.id", "small load")
    try:
        result = load_files(
            warehouse, [ExtractFile(1, write_csv(tmp_path / "a", [make_record()] * 9))]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result.rows_loaded == {1: 9}
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("small load")) <= 32


def test_facts_are_shuffled_once_and_index_is_not_broadcast(
    spark, small_dir, monkeypatch, explain
):
    plans = []
    monkeypatch.setattr(
        Warehouse, "commit_facts", lambda _, facts, __: plans.append(explain(facts))
    )
    load(Warehouse.temporary(spark), read_table(spark, small_dir, EXTRACT))
    exchanges = [
        node
        for node in plans[0].split("\n\n")
        if re.match(r"\(\d+\) \w*Exchange", node)
    ]
    assert sum("quantidade" in node for node in exchanges) == 1
    assert not any("Broadcast" in node and "_lines" in node for node in exchanges)


def test_repeated_refreshes_clean_up_scratch_tables(spark, small_dir, shared):
    for _ in range(2):
        with reports.fresh(
            reports.get_available_reports()["dashboard_refresh"], spark, small_dir
        ) as result:
            assert result.collect() and list(shared.iterdir())
        assert list(shared.iterdir()) == []


def test_tune_session_preserves_user_settings(spark):
    key = "spark.sql.files.openCostInBytes"
    with settings(spark, {key: "8m"}):
        assert session.tune_session(spark).conf.get(key) == "8m"
        spark.conf.unset(key)
        assert session.tune_session(spark).conf.get(key) == session.TUNING_SETTINGS[key]


def test_preview_does_not_materialize_totals_per_facility_procedure_pair(spark, shared):
    rows = [
        make_extract_row(
            1,
            n,
            estabelecimento_cnes=f"{n % 40:07d} Posto",
            cod_procedimento=str(n // 40),
        )
        for n in range(40 * 40)
    ]
    (series,) = series_from_extract(make_df(spark, EXTRACT, rows)).collect()
    assert series.total == 5 * len(rows)
    assert (
        sum(pq.read_metadata(file).num_rows for file in shared.rglob("*.parquet"))
        <= 4 * 40
    )
