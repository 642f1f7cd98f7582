import pytest

from caretally import reports
from caretally.cli import main
from caretally.model import EXTRACT
from caretally.sources.database import Database
from caretally.sources.warehouse import Warehouse
from tests.builders import (
    make_extract_row,
    make_record,
    settings,
    write_csv,
    write_table,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_warehouse_commands_end_to_end(run, spark, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    january_csv = write_csv(tmp_path / "jan.csv", [make_record(quantidade="1500")])
    invalid_csv = write_csv(tmp_path / "faulty.csv", [make_record(quantidade="-1")])
    emergency_record = make_record(
        ano_mes="202402", quantidade="500", cod_carater_atendimento="02", grupo="Outro"
    )
    write_csv(tmp_path / "landing" / "feb.csv", [emergency_record, "not a record"])

    run("reset", warehouse_dir)
    assert "quantity_range: 1" in run(
        "load", warehouse_dir, january_csv, invalid_csv, status=1
    )
    assert "1 rows loaded" in run("load", warehouse_dir, january_csv)
    assert "0 rows loaded" in run("load", warehouse_dir, january_csv)
    assert run("rollup", warehouse_dir) == "1 loads rolled up\n"
    run("watch", warehouse_dir, tmp_path / "landing", tmp_path / "progress", "--once")
    run("check", warehouse_dir)

    assert (
        run("options", warehouse_dir)
        == "especialidade\tClínicos\nestabelecimento\tPosto Aurora\n"
    )
    output = run(
        "dashboard", warehouse_dir, "--facility", "POSTO AURORA", "--ignore-case"
    )
    assert output.splitlines()[:-1] == [
        "kpi\t\tTotal\t2.000",
        "kpi\t\tAmbulatorial\t75.0%",
        "kpi\t\tEmergencia\t25.0%",
        "series\t2024-01-01\tAmbulatorial\t1.500",
        "series\t2024-02-01\tEmergencia\t500",
        "top\t\tPosto Aurora\t2.000",
    ]

    assert "|Posto Aurora   |2000 |" in run("report", "facility_totals", warehouse_dir)
    with settings(
        spark, {"spark.caretally.jdbc.url": Database.embedded(spark).options["url"]}
    ):
        assert "fato_atendimento: 2 rows exported" in run("export", warehouse_dir)

    run("follow", warehouse_dir, tmp_path / "results", "--once", "--period", "1 second")
    dashboard_df = spark.read.parquet(
        str(next((tmp_path / "results").glob("*/painel/*")))
    )
    assert dashboard_df.where("label = 'Total'").first().total == 2000

    assert spark.table("caretally.vw_atendimentos_dashboard").count() == 2
    run("register", warehouse_dir)
    run("reset", warehouse_dir)
    assert "Total\t0\n" in run("dashboard", warehouse_dir)


def test_block_load_reports_progress_and_keeps_committed_blocks_on_failure(
    run, spark, tmp_path
):
    def load(care_code, status):
        february_records = [make_record()] * 3 + [
            make_record(cod_carater_atendimento=care_code),
            make_record(),
        ]
        files = [
            tmp_path / "jan.csv",
            write_csv(tmp_path / "feb.csv", february_records),
        ]
        output = run(
            "load", tmp_path / "warehouse", *files, "--in-blocks", 2, status=status
        )
        fact_count = Warehouse(spark, str(tmp_path / "warehouse")).facts().count()
        return output.replace(f"{tmp_path}/", "").splitlines(), fact_count

    assert load("01", status=1) == (["jan.csv: missing"], 0)
    write_csv(
        tmp_path / "jan.csv",
        [make_record(), make_record(estabelecimento_cnes="?"), "", make_record()],
    )
    expected_progress = [
        "jan.csv: block 1, 1 rows, 1 in all",
        "jan.csv: block 2, 1 rows, 2 in all",
        "feb.csv: block 1, 2 rows, 2 in all",
    ]
    assert load("07", status=1) == (
        [*expected_progress, "feb.csv: block 2 failed, care_type on line 5"],
        4,
    )
    output_lines, fact_count = load("02", status=0)
    assert (output_lines[-1], fact_count) == ("feb.csv: block 3, 1 rows, 5 in all", 7)


def test_load_and_watch_accept_csv_dialect_options(run, spark, tmp_path):
    records = [
        make_record(procedimento="Consulta\nlonga"),
        make_record(estabelecimento_cnes="0000009 ?"),
    ]
    path = write_csv(tmp_path / "landing" / "jan.csv", records)
    dialect_args = ["--multi-line", "--null", "0000009 ?"]
    run("load", tmp_path / "listed", path, *dialect_args)
    run(
        "watch",
        tmp_path / "found",
        tmp_path / "landing",
        tmp_path / "state",
        "--once",
        *dialect_args,
    )
    for name in ("listed", "found"):
        star = Warehouse(spark, str(tmp_path / name)).star()
        assert star.rows("procedimento").collect() == [("Consulta\nlonga",)]


def test_reports_are_listed_printed_and_written(run, spark, small_dir, tmp_path):
    assert len(run("reports").splitlines()) == len(reports.get_available_reports())
    assert "Empty text is not null" in run("reports", "check_not_null")
    assert "dim_procedimento" in run("report", "check_not_null", small_dir)
    run("report", "check_not_null", small_dir, "--output", tmp_path / "nulls")
    assert spark.read.parquet(str(tmp_path / "nulls")).count() == 21


def test_report_with_target_loads_incrementally(run, spark, tmp_path):
    tables_dir = tmp_path / "tables"
    target_dir = tmp_path / "warehouse"
    for file_id in (1, 2):
        part_file = tables_dir / f"{EXTRACT.name}.parquet" / f"{file_id}.parquet"
        write_table(part_file, EXTRACT, [make_extract_row(file_id, 2)])
        run("report", "load_star_quarantine", tables_dir, "--target", target_dir)
    warehouse = Warehouse(spark, str(target_dir))
    assert len(warehouse.loads()) == warehouse.facts().count() == 2
    with pytest.raises(SystemExit, match="stores nothing"):
        run("report", "clean_extract", tables_dir, "--target", target_dir)
