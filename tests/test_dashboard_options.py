"""Tests for dashboard report timestamps and filters."""

from datetime import datetime

import pytest

from caretally.model import EXTRACT
from caretally.plans.dashboard.direct import extract_to_dashboard
from caretally.plans.dashboard.overview import dashboard_snapshot
from tests.builders import make_extract_row, write_folder


def test_snapshot_metadata_contains_query_timestamp(spark, empty_dir):
    start_time = datetime.now().replace(microsecond=0)
    timestamp = (
        dashboard_snapshot(spark, empty_dir).schema["panel"].metadata["consultado_text"]
    )
    assert (
        start_time
        <= datetime.strptime(timestamp, "%d/%m/%Y %H:%M:%S")
        <= datetime.now()
    )


@pytest.mark.parametrize(
    ("facilities", "specialties", "total"),
    [
        (["Um"], None, 19),
        ([], ["Outro"], 26),
        (["Um", "Nenhum"], ["Outro"], 18),
        (["Novo"], [], 0),
    ],
)
def test_preview_filters_on_first_seen_dimension_member_names(
    spark, tmp_path, facilities, specialties, total
):
    visits = [
        ("0000001 Um", "1", "Clínicos"),
        ("0000001 Um", "2", "Outro"),
        ("0000002 Dois", "1", "Clínicos"),
        ("0000002 Dois", "2", "Outro"),
        ("0000001 Novo", "2", "Clínicos"),
    ]
    fields = ("estabelecimento_cnes", "cod_procedimento", "grupo")
    rows = [
        make_extract_row(1, line, quantidade=str(2**line), **dict(zip(fields, visit)))
        for line, visit in enumerate(visits)
    ]
    input_dir = write_folder(tmp_path, {EXTRACT: rows})
    actual = extract_to_dashboard(spark, input_dir, facilities, specialties).collect()
    assert sum(row.total for row in actual) == total
