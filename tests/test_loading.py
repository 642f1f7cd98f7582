"""Test load rejection, failure recovery, idempotency and read isolation."""

from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from caretally.model import CARE_TYPE, DIMENSIONS, EXTRACT, FACILITY
from caretally.plans.loading.lineage import (
    compare_fact_snapshots,
    compute_file_contributions,
)
from caretally.plans.loading.monthly_totals import MonthlyTotals
from caretally.plans.loading.receipts import ChangedFileError
from caretally.plans.loading.strict import load_files, load_lists
from caretally.plans.loading.tolerant import load
from caretally.sources.commits import AppendTable, MonthlyOverwriteTable
from caretally.sources.csv_extracts import ExtractFile
from caretally.sources.tables import read_table
from caretally.sources.warehouse import Warehouse
from tests.builders import (
    make_extract_row,
    make_df,
    month,
    make_record,
    make_star,
    write_csv,
)
from tests.comparison import assert_same_rows, query

LONG_NAME = "x" * 201


class SimulatedCrash(Exception):
    pass


def power_cut(*_):
    raise SimulatedCrash


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def extract(spark, awkward_dir):
    return read_table(spark, awkward_dir, EXTRACT)


@pytest.fixture(scope="module")
def loaded_at_once(spark, extract):
    warehouse = Warehouse.temporary(spark)
    load(warehouse, extract)
    return warehouse


def assert_same_contents(actual: Warehouse, expected: Warehouse):
    assert_same_rows(actual.facts().collect(), expected.facts().collect())
    assert_same_rows(actual.quarantine().collect(), expected.quarantine().collect())
    for dimension in DIMENSIONS:
        assert_same_rows(
            actual.members(dimension).collect(), expected.members(dimension).collect()
        )


def test_every_row_is_loaded_or_quarantined_unmodified(loaded_at_once, extract):
    rejected_df = extract.join(
        loaded_at_once.facts(), ["arquivo_id", "linha"], "left_anti"
    )
    assert_same_rows(
        loaded_at_once.quarantine().drop("defects").collect(), rejected_df.collect()
    )
    totals = (
        compute_file_contributions(loaded_at_once)
        .groupBy()
        .sum("facts", "new_facilities")
        .first()
    )
    assert totals == (
        loaded_at_once.facts().count(),
        loaded_at_once.members(FACILITY).count(),
    )


def test_task_retries_do_not_change_load_result(warehouse, extract, loaded_at_once):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    load(
        warehouse,
        extract.repartition(3, "linha").mapInArrow(fail_on_first_attempt, EXTRACT.ddl),
    )
    assert_same_contents(warehouse, loaded_at_once)


def test_executor_scaling_does_not_lose_facts(
    warehouse, extract, loaded_at_once, monkeypatch
):
    cores = count(3)
    monkeypatch.setattr("caretally.operators.partitioning._MIN_TASK_ROWS", 1)
    monkeypatch.setattr(
        "caretally.operators.partitioning.task_count", lambda _: next(cores)
    )
    load(warehouse, extract)
    assert_same_contents(warehouse, loaded_at_once)


def test_load_receipt_counts_all_rows_per_file(spark, warehouse):
    rows = [
        make_extract_row(1, 2),
        make_extract_row(1, 9, quantidade="?"),
        make_extract_row(4, 3, ano_mes=None),
    ]
    receipt_df = load(warehouse, make_df(spark, EXTRACT, rows)).drop("checksum")
    assert sorted(receipt_df.collect()) == [(1, 9, 2, 1, 1), (4, 3, 1, 0, 1)]


def test_reloading_same_extract_is_idempotent(loaded_at_once, extract):
    def list_files():
        return sorted(Path(loaded_at_once.root.removeprefix("file:")).rglob("*"))

    files_before = list_files()
    facts_df = loaded_at_once.facts()
    assert load(loaded_at_once, extract).isEmpty()
    assert list_files() == files_before
    comparison = compare_fact_snapshots(facts_df, loaded_at_once.facts()).collect()
    assert comparison and all(row[2:4] == row[4:6] for row in comparison)


def test_load_accepts_appended_rows_and_rejects_inserted_or_modified_rows(
    spark, warehouse
):
    def load_lines(*lines, **overrides):
        load(
            warehouse,
            make_df(
                spark,
                EXTRACT,
                [make_extract_row(1, line, **overrides) for line in lines],
            ),
        )

    load_lines(2, 4)
    load_lines(2, 4, 6, 8)
    load_lines(6, 8)
    for lines, overrides in [
        ((3,), {}),
        ((1, 2, 4, 9), {}),
        ((2, 4), {"quantidade": "6"}),
    ]:
        with pytest.raises(ChangedFileError):
            load_lines(*lines, **overrides)
    facts_df = warehouse.facts().select("atendimento_id", "linha")
    assert sorted(facts_df.collect()) == [(1, 2), (2, 4), (3, 6), (4, 8)]


def test_file_name_collision_rejects_its_batch(warehouse, tmp_path):
    def make_batch(path, **overrides):
        return [ExtractFile.at(write_csv(tmp_path / path, [make_record(**overrides)]))]

    load_files(warehouse, make_batch("2023/jan.csv", ano_mes="202301"))
    results = load_lists(
        warehouse, {1: make_batch("2024/jan.csv"), 2: make_batch("2024/feb.csv")}
    )
    assert results[1].refusals == [f"changed: {tmp_path}/2024/jan.csv"]
    assert results[2].accepted and warehouse.facts().count() == 2


def test_load_cleans_up_scratch_tables(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "caretally.sources.scratch._shared_root", lambda _: str(tmp_path / "shared")
    )
    load(warehouse, make_df(spark, EXTRACT, [make_extract_row(1, 1)]))
    assert list((tmp_path / "shared").iterdir()) == []
    assert warehouse.facts().count() == 1


# Synthetic bad values for one record, and the rule that rejects its batch (None if accepted).
REJECTION_CASES = [
    ({"ano_mes": "202413"}, "month_format"),
    ({"ano_mes": "ano_mes", "estabelecimento_cnes": "?"}, "month_format"),
    ({"ano_mes": ""}, "month_null"),
    ({"quantidade": "18.0"}, "quantity_format"),
    ({"quantidade": "", "estabelecimento_cnes": "?"}, "quantity_format"),
    ({"quantidade": "-1"}, "quantity_range"),
    ({"quantidade": "2147483648"}, "quantity_range"),
    ({"cod_carater_atendimento": "07"}, "care_type"),
    ({"complexidade": "NA"}, "fact_text"),
    ({"complexidade": "x" * 31}, "fact_text"),
    ({"estabelecimento_cnes": f"0000050 {LONG_NAME}"}, "name"),
    ({"cod_procedimento": "new", "grupo": ""}, "procedure"),
    ({"cod_procedimento": ""}, "procedure"),
    ({"estabelecimento_cnes": "?", "quantidade": "-1", "ano_mes": ""}, None),
    ({"estabelecimento_cnes": f"0000001 {LONG_NAME}"}, None),
    ({"grupo": ""}, None),
    ({"quantidade": "+5", "complexidade": "  "}, None),
]


def test_fatal_row_rejects_only_its_own_batch(warehouse, tmp_path):
    batches = {
        batch_id: [
            ExtractFile(
                batch_id,
                write_csv(
                    tmp_path / f"{batch_id}.csv",
                    [make_record(), make_record(**overrides)],
                ),
            )
        ]
        for batch_id, (overrides, _) in enumerate(REJECTION_CASES)
    }
    results = load_lists(warehouse, batches)
    for batch_id, (_, rule) in enumerate(REJECTION_CASES):
        expected = (
            [f"{rule}: 1 in {batches[batch_id][0].path}, first on line 3"]
            if rule
            else []
        )
        assert results[batch_id].refusals == expected
    assert warehouse.facts().count() == 7


def test_rejected_batch_does_not_affect_later_batches(warehouse, tmp_path):
    names_per_file = [
        ["0000001 Um", f"0000002 {LONG_NAME}"],
        [f"0000001 {LONG_NAME}"],
        ["0000002 Dois"],
        [f"0000002 {LONG_NAME}"],
    ]
    batches = {
        batch_id: [
            ExtractFile(
                -batch_id,
                write_csv(
                    tmp_path / f"{batch_id}.csv",
                    [make_record(estabelecimento_cnes=name) for name in names],
                ),
            )
        ]
        for batch_id, names in enumerate(names_per_file)
    }
    assert [result.accepted for result in load_lists(warehouse, batches).values()] == [
        False,
        False,
        True,
        True,
    ]
    assert warehouse.members(FACILITY).collect() == [(1, "0000002", "Dois")]
    assert sorted(
        warehouse.facts().select("atendimento_id", "arquivo_id").collect()
    ) == [
        (1, -2),
        (2, -3),
    ]


@pytest.mark.parametrize(
    ("lines", "reason"), [(None, "missing"), (['"cut off'], "broken_line")]
)
def test_missing_or_malformed_file_rejects_entire_batch(
    warehouse, tmp_path, lines, reason
):
    bad_path = (
        write_csv(tmp_path / "bad.csv", lines) if lines else str(tmp_path / "bad.csv")
    )
    paths = [write_csv(tmp_path / "good.csv", [make_record()]), bad_path]
    (rejection,) = load_files(
        warehouse, [ExtractFile.at(path) for path in paths]
    ).refusals
    assert rejection.startswith(reason)
    assert warehouse.facts().isEmpty() and warehouse.members(FACILITY).isEmpty()
    assert warehouse.members(CARE_TYPE).count() == 7


def test_monthly_totals_merge_each_file_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    totals = MonthlyTotals(spark, str(tmp_path))
    totals.start_from(
        make_star(spark, [{"month": 0, "quantity": 10}, {"month": 1, "quantity": 20}])
    )
    extract_df = make_df(
        spark,
        EXTRACT,
        [
            make_extract_row(1, 1, ano_mes="202001"),
            make_extract_row(2, 1, ano_mes="202003"),
        ],
    )
    totals.merge(extract_df.where(F.col("arquivo_id") == 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(MonthlyOverwriteTable, "replace_months", power_cut)
        totals.merge(extract_df)
    totals.merge(extract_df)
    replay_df = totals.effect_of(totals.merge(extract_df)).select(
        "competencia", "total", "merge_action"
    )
    expected = [(month(i), total, "unchanged") for i, total in enumerate([15, 20, 5])]
    assert sorted(replay_df.collect()) == expected
    assert len(list(tmp_path.glob("*/*/competencia=2020-02-01"))) == 1


def test_monthly_totals_accept_appended_rows_and_reject_modified_rows(spark, tmp_path):
    totals = MonthlyTotals(spark, str(tmp_path))
    for row_count in (1, 3):
        totals.merge(
            make_df(
                spark, EXTRACT, [make_extract_row(1, line) for line in range(row_count)]
            )
        )
    with pytest.raises(ChangedFileError):
        totals.merge(make_df(spark, EXTRACT, [make_extract_row(1, 0, quantidade="6")]))
    assert [row.total for row in totals.read().collect()] == [15]
