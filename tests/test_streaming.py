"""Streaming tests over multiple deliveries, with one failure injected per run after its batch."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from caretally import reports
from caretally.model import EXTRACT, FACILITY, FACT, REQUESTS
from caretally.plans.dashboard.overview import dashboard_snapshot
from caretally.plans.dashboard.summary import write_summary
from caretally.plans.loading.tolerant import load, load_star_quarantine
from caretally.sources import csv_extracts
from caretally.sources.tables import read_star, stream_table
from caretally.sources.warehouse import Warehouse
from caretally.streaming import dashboard, facility_months, quality, requests
from caretally.streaming.csv_cleaning import CsvCleaningJob
from caretally.streaming.ingest import CsvIngestJob, IngestJob
from caretally.streaming.new_facilities import NewFacilityDetector
from tests.builders import (
    make_extract_row,
    make_df,
    read_rows,
    make_record,
    write_csv,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_same_rows


def drain_with_injected_failure(make_job, stream):
    """Fail just before the checkpoint commit, then replay the same batch in a new job."""
    job = make_job()
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("power cut")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(stream)
    make_job().drain(stream)


def run_deliveries(spark, landing_dir: Path, table, deliveries, make_job):
    for index, rows in enumerate(deliveries):
        write_table(
            landing_dir / f"{table.name}.parquet" / f"{index}.parquet", table, rows
        )
        drain_with_injected_failure(
            make_job, stream_table(spark, str(landing_dir), table)
        )
    return make_job()


def split_table_in_half(data_dir, table):
    rows = read_rows(data_dir, table)
    return [rows[::2], rows[1::2]]


def test_streaming_ingest_matches_batch_load(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, EXTRACT)
    warehouse = Warehouse.temporary(spark)
    deliveries = [
        [row for row in rows if (row["arquivo_id"] > 2) == is_second]
        for is_second in (False, True)
    ]
    run_deliveries(
        spark,
        tmp_path,
        EXTRACT,
        deliveries,
        lambda: IngestJob(spark, str(tmp_path / "job"), warehouse),
    )
    assert len(warehouse.loads()) == 2
    assert warehouse.facts().count() + warehouse.quarantine().count() == len(rows)
    assert_matches_sql(
        warehouse.facts(), reports.get_report_sql(load_star_quarantine), awkward_dir
    )


def test_requests_are_answered_exactly_once_from_summary_table(
    spark, awkward_dir, tmp_path
):
    summary = write_summary(
        spark, read_star(spark, awkward_dir), str(tmp_path / "summary")
    )

    def make_job():
        return requests.RequestAnsweringJob(
            spark, str(tmp_path / "job"), lambda: summary
        )

    job = run_deliveries(
        spark, tmp_path, REQUESTS, split_table_in_half(awkward_dir, REQUESTS), make_job
    )
    assert_matches_sql(
        job.answers(),
        reports.get_report_sql(requests.stream_filter_requests),
        awkward_dir,
    )


def test_facility_month_totals_are_upserted(spark, awkward_dir, tmp_path):
    def make_job():
        return facility_months.FacilityMonthTotals(spark, str(tmp_path / "job"))

    rows = read_rows(awkward_dir, EXTRACT)
    job = run_deliveries(
        spark, tmp_path, EXTRACT, [rows[700:], rows[5:700], rows[:5]], make_job
    )
    sql = reports.get_report_sql(facility_months.stream_facility_month_totals)
    assert_matches_sql(job.totals(), sql, awkward_dir)


def test_quality_counts_accumulate_when_files_span_batches(
    spark, awkward_dir, tmp_path
):
    def make_job():
        return quality.QualityMonitor(spark, str(tmp_path / "job"))

    job = run_deliveries(
        spark, tmp_path, EXTRACT, split_table_in_half(awkward_dir, EXTRACT), make_job
    )
    assert_matches_sql(
        job.counts(),
        reports.get_report_sql(quality.stream_quality_monitor),
        awkward_dir,
    )


def test_new_facility_is_emitted_once_with_its_first_row(spark, tmp_path):
    def make_job():
        return NewFacilityDetector(
            spark,
            str(tmp_path / "job"),
            lambda: make_df(spark, FACILITY, [(1, "0000001", "Um")]),
        )

    files = {
        1: {
            9: "0000002 Depois",
            4: "0000002 Primeiro ",
            5: "0000001 Conhecido",
            6: "ilegível",
        },
        2: {1: "0000002 De novo", 2: "0000003 "},
    }
    deliveries = [
        [
            make_extract_row(
                file_id, line, estabelecimento_cnes=facility, quantidade=None
            )
            for line, facility in lines.items()
        ]
        for file_id, lines in files.items()
    ]
    job = run_deliveries(spark, tmp_path, EXTRACT, deliveries, make_job)
    assert sorted(job.announcements().collect()) == [
        ("0000002", "Primeiro ", 1, 4),
        ("0000003", "", 2, 2),
    ]


def deliver_csv_files(spark, landing_dir: Path, make_job):
    for file_id in (2, 1):
        # The last two lines are synthetic bad input: an invalid record and a malformed CSV line.
        lines = [
            make_record(procedimento=' Ação, tipo "B" '),
            "",
            make_record(ano_mes="?"),
            '"cortada',
        ]
        write_csv(landing_dir / f"arquivo_id={file_id}" / "extract.csv", lines)
        drain_with_injected_failure(
            make_job, csv_extracts.stream_folder(spark, str(landing_dir))
        )
    return make_job()


def test_csv_files_are_cleaned_once_and_bad_lines_quarantined(spark, tmp_path):
    job = deliver_csv_files(
        spark,
        tmp_path / "landing",
        lambda: CsvCleaningJob(spark, str(tmp_path / "job")),
    )
    cleaned = job.cleaned().select("arquivo_id", "procedimento", "quantidade")
    assert sorted(cleaned.collect()) == [
        (1, 'Ação, tipo "B"', 5),
        (2, 'Ação, tipo "B"', 5),
    ]
    quarantined = (
        job.quarantine()
        .orderBy("arquivo_id", "linha")
        .select("linha", "defects", "broken_line")
    )
    assert (
        quarantined.collect()
        == [(4, ["month"], None), (5, ["broken_line"], '"cortada')] * 2
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    job = deliver_csv_files(
        spark,
        tmp_path / "landing",
        lambda: CsvIngestJob(spark, str(tmp_path / "job"), warehouse),
    )
    assert sorted(
        warehouse.facts().select("atendimento_id", "arquivo_id").collect()
    ) == [
        (1, 2),
        (2, 1),
    ]
    assert warehouse.quarantine().count() == job.broken_lines().count() == 2


def test_csv_files_in_same_batch_are_loaded_in_mtime_order(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    names = ["102023", "112023", "122023", "012024"]
    for index, name in enumerate(names, 1):
        line = make_record(
            estabelecimento_cnes=f"0000001 Nome de {name}", quantidade=str(index)
        )
        mtime = 1_700_000_000 + index
        os.utime(
            write_csv(tmp_path / "landing" / f"{name}.csv", [line]), (mtime, mtime)
        )
    job = CsvIngestJob(spark, str(tmp_path / "job"), warehouse)
    job.drain(csv_extracts.stream_folder(spark, str(tmp_path / "landing")))
    facts = (
        warehouse.star()
        .rows("atendimento_id", "quantidade", "estabelecimento")
        .collect()
    )
    assert sorted(facts) == [(index, index, "Nome de 102023") for index in (1, 2, 3, 4)]


def test_same_name_files_are_distinct_and_modified_file_does_not_block_others(
    spark, tmp_path
):
    warehouse = Warehouse.temporary(spark)
    landing_dir = tmp_path / "landing"

    def write_and_ingest(job, quantities):
        for name, quantity in quantities.items():
            write_csv(landing_dir / name, [make_record(quantidade=str(quantity))])
        job.drain(csv_extracts.stream_folder(spark, str(landing_dir)))
        return sorted(row.quantidade for row in warehouse.facts().collect())

    job = CsvIngestJob(spark, str(tmp_path / "job"), warehouse)
    assert write_and_ingest(job, {"2023/jan.csv": 1}) == [1]
    assert write_and_ingest(job, {"2024/jan.csv": 2, "2024/feb.csv": 3}) == [1, 2, 3]
    job_without_checkpoint = CsvIngestJob(
        spark, str(tmp_path / "another job"), warehouse
    )
    assert write_and_ingest(
        job_without_checkpoint, {"2023/jan.csv": 9, "2024/mar.csv": 4}
    ) == [1, 2, 3, 4]
    (rejected_file,) = job_without_checkpoint.refused_files().collect()
    assert (
        rejected_file.path.endswith("2023/jan.csv")
        and "differs" in rejected_file.reason
    )


def test_dashboard_reflects_only_committed_loads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def assert_dashboard_up_to_date(expected_total, **options):
        results_dir = str(tmp_path / "results")
        panels = dashboard.stream_dashboard_refresh(
            spark, warehouse.root, results_dir, **options
        )
        assert_same_rows(
            panels.collect(), dashboard_snapshot(spark, warehouse.root).collect()
        )
        assert panels.where("label = 'Total'").first().total == expected_total

    load(warehouse, make_df(spark, EXTRACT, [make_extract_row(1, 1)]))
    facts = warehouse.table(FACT)
    committed_dir = facts.folder(warehouse.loads()[0])
    uncommitted_dir = facts.folder(facts.new_commit())
    shutil.copytree(
        committed_dir, uncommitted_dir, ignore=shutil.ignore_patterns("*SUCCESS*")
    )
    assert_dashboard_up_to_date(5)
    load(
        warehouse,
        make_df(
            spark,
            EXTRACT,
            [make_extract_row(2, 1, estabelecimento_cnes="0000002 Novo")],
        ),
    )
    assert_dashboard_up_to_date(10, period="100 milliseconds", follow_seconds=1)
    assert_dashboard_up_to_date(10)
    warehouse.start_over()
    assert_dashboard_up_to_date(0)


def test_running_filtered_dashboard_includes_newly_loaded_facility(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    job = dashboard.WarehouseDashboard(warehouse, str(tmp_path), ["Novo"], ["Clínicos"])
    new_facility = {"estabelecimento_cnes": "0000002 Novo"}
    rows = [make_extract_row(1, 1), make_extract_row(1, 2, **new_facility)]
    rows.append(
        make_extract_row(1, 3, cod_procedimento="2", grupo="Outro", **new_facility)
    )
    query = job.start(warehouse.finished_loads(), period="200 milliseconds")
    try:
        load(warehouse, make_df(spark, EXTRACT, rows))
        query.processAllAvailable()
    finally:
        query.stop()
    (top,) = job.panels().where("panel = 'top'").collect()
    assert (top.label, top.total) == ("Novo", 5) and top.consultado_text


def test_streaming_directory_without_facts_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        dashboard.stream_dashboard_refresh(spark, str(tmp_path))
