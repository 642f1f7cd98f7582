"""Tests for how reissued files appear to warehouse readers."""

import pytest

from caretally.model import EXTRACT, FILE_LISTS
from caretally.plans.loading.reissues import replace_reissued
from caretally.plans.loading.tolerant import load
from caretally.sources import catalog
from caretally.sources.warehouse import Warehouse
from caretally.streaming.dashboard import WarehouseDashboard
from tests.builders import make_extract_row, make_df, month

FILE_LISTINGS = [
    (1, 1, "jan", month(48)),
    (2, 1, "fev", month(49)),
    (3, 2, "jan de novo", month(48)),
]
ROWS = [
    make_extract_row(1, 1, quantidade="1"),
    make_extract_row(1, 2, quantidade="2", ano_mes="202311"),
    make_extract_row(2, 1, quantidade="10"),
    make_extract_row(3, 1, quantidade="100", estabelecimento_cnes="0000002 Novo"),
]


def test_already_loaded_reissue_only_removes_original_file(spark):
    warehouse = Warehouse.temporary(spark)
    extract = make_df(spark, EXTRACT, ROWS)
    load(warehouse, extract)
    assert replace_reissued(
        warehouse, extract.limit(0), make_df(spark, FILE_LISTS, FILE_LISTINGS)
    ) == [1]
    load(warehouse, make_df(spark, EXTRACT, [make_extract_row(4, 1)]))
    assert sorted(row.atendimento_id for row in warehouse.facts().collect()) == [
        3,
        4,
        5,
    ]
