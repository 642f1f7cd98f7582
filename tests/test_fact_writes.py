"""Test surrogate key lookups, sort order and writer settings for fact table writes."""

import re

import pyarrow.parquet as pq
import pytest

from caretally.model import CARE_TYPE, DIMENSIONS, EXTRACT, FACILITY, FACT
from caretally.plans.loading.tolerant import load
from caretally.session import OPEN_FILES_SETTING, with_concurrent_writers
from caretally.sources.commits import CommittedTable
from caretally.sources.warehouse import Warehouse
from tests.builders import make_extract_row, make_df, settings


@pytest.fixture(scope="module")
def fact_plan(spark):
    original_write, plans = CommittedTable.write, []

    def spy_write(table, df, commit=None, partition_by=()):
        if partition_by:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(table, df, commit, partition_by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommittedTable, "write", spy_write)
        load(
            Warehouse.temporary(spark),
            make_df(spark, EXTRACT, [make_extract_row(1, 1)]),
        )
    return plans[0]


def test_dimension_lookups_use_bigint_join_keys(fact_plan):
    key_types = re.findall(
        r"HashedRelationBroadcastMode\(List\(input\[\d+, (\w+)", fact_plan
    )
    assert len(key_types) >= len(DIMENSIONS) and set(key_types) == {"bigint"}


def test_leading_sort_key_is_facility_not_month(fact_plan):
    assert re.search(r"Sort \[(\w+)", fact_plan)[1] == FACILITY.id


@pytest.mark.parametrize("months", [3, 50])
def test_each_file_is_sorted_by_facility_and_care_type(spark, tmp_path, months):
    rows = [
        make_extract_row(
            1,
            line,
            ano_mes=f"{1970 + line % months}01",
            estabelecimento_cnes=f"{line % 7:07d} Posto",
            cod_carater_atendimento=f"0{line % 11 % 6 + 1}",
        )
        for line in range(2000)
    ]
    load(Warehouse(spark, str(tmp_path)), make_df(spark, EXTRACT, rows))
    files = list(tmp_path.glob(f"*/{FACT.name}/*/*/*.parquet"))
    contents = [pq.ParquetFile(file).read().to_pylist() for file in files]
    assert len({file.parent for file in files}) == months and sum(
        map(len, contents)
    ) == len(rows)
    for facts in contents:
        keys = [(fact[FACILITY.id], fact[CARE_TYPE.id]) for fact in facts]
        assert keys == sorted(keys)


def test_concurrent_writers_inherit_session_config_without_modifying_it(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        original_conf = spark.conf.getAll
        df = with_concurrent_writers(spark.range(3))
        assert spark.conf.getAll == original_conf
    assert int(df.sparkSession.conf.get(OPEN_FILES_SETTING)) > 1
    assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "5"
    assert (
        df.count() == 3 and spark.catalog.listTables("global_temp", "caretally_*") == []
    )


def test_concurrent_writers_respect_configured_open_file_limit(spark):
    with settings(spark, {OPEN_FILES_SETTING: "3"}):
        assert (
            with_concurrent_writers(spark.range(3)).sparkSession.conf.get(
                OPEN_FILES_SETTING
            )
            == "3"
        )
