"""End-to-end tests from raw CSV to formatted KPIs, using ten synthetic rows in three files."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from caretally.model import CARE_TYPE, FACILITY, PROCEDURE, STANDARD_CARE_TYPES
from caretally.operators import dashboard
from caretally.plans.loading.strict import load_files
from caretally.sources.csv_extracts import ExtractFile
from caretally.sources.warehouse import Warehouse
from tests.builders import make_record, write_csv

VISIT = {
    "cod_procedimento": "1",
    "procedimento": "Consulta, longa ",
    "grupo": " Clínicos",
}
ON_CALL_SHIFT = {
    "cod_procedimento": "2",
    "procedimento": 'Plantão "24h"',
    "grupo": "Clínicos",
}
DRESSING = {"cod_procedimento": "3", "procedimento": "Curativo", "grupo": "Cirúrgicos"}
GLUCOSE = {"cod_procedimento": "4", "procedimento": "Glicose", "grupo": "Diagnósticos"}

FILES = {
    "112023": [
        ("0000009 Hospital Serra Azul", VISIT, "         18", "01"),
        ("0000002 Unidade Ipê", ON_CALL_SHIFT, "   30", " 02 "),
        ("123 Código curto", DRESSING, "500", "01"),
        ("0000003 Centro de Saúde", GLUCOSE, "1000", "99"),
    ],
    "122023": [
        ("0000009 Hospital Renomeado", {**VISIT, "grupo": "Outro"}, "7", "01"),
        ("0000004 Centro de Saúde", GLUCOSE, "200", "03"),
        ("0000004 Centro de Saúde", GLUCOSE, "200", "03"),
    ],
    "012024": [
        ("0000002 Unidade Ipê", GLUCOSE, "70", "02"),
        ("0000009 Hospital Serra Azul", VISIT, "75", "01"),
        ("0000005   Águas Mansas", ON_CALL_SHIFT, "0", "06"),
    ],
}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    files = []
    for name, rows in FILES.items():
        records = [
            make_record(
                ano_mes=name[2:] + name[:2],
                estabelecimento_cnes=facility,
                quantidade=quantity,
                cod_carater_atendimento=care_type_code,
                **procedure,
            )
            for facility, procedure, quantity, care_type_code in rows
        ]
        files.append(ExtractFile.at(write_csv(data_dir / f"{name}.csv", records)))
    warehouse = Warehouse(spark, str(data_dir / "warehouse"))
    result = load_files(warehouse, files)
    assert result.accepted and list(result.rows_loaded.values()) == [3, 3, 3]
    return warehouse.star()


def test_fact_ids_follow_file_list_order(star):
    facts = sorted(star.rows("atendimento_id", "quantidade").collect())
    assert facts == list(enumerate([18, 30, 1000, 7, 200, 200, 70, 75, 0], 1))


def test_dimension_members_keep_first_seen_attributes(star):
    assert sorted(star[FACILITY].collect()) == [
        (1, "0000009", "Hospital Serra Azul"),
        (2, "0000002", "Unidade Ipê"),
        (3, "0000003", "Centro de Saúde"),
        (4, "0000004", "Centro de Saúde"),
        (5, "0000005", "Águas Mansas"),
    ]
    assert sorted(
        star[PROCEDURE].select("procedimento_id", "procedimento", "grupo").collect()
    ) == [
        (1, "Consulta, longa", "Clínicos"),
        (2, 'Plantão "24h"', "Clínicos"),
        (3, "Glicose", "Diagnósticos"),
    ]
    care_types = [
        (care_type_id, *entry)
        for care_type_id, entry in enumerate(STANDARD_CARE_TYPES, 1)
    ]
    assert sorted(star[CARE_TYPE].collect()) == care_types


def test_series_returns_monthly_totals_by_care_category(star):
    assert dashboard.series(star).collect() == [
        (date(2023, 11, 1), "Ambulatorial", 18),
        (date(2023, 11, 1), "Emergencia", 1030),
        (date(2023, 12, 1), "Ambulatorial", 7),
        (date(2023, 12, 1), "Emergencia", 400),
        (date(2024, 1, 1), "Ambulatorial", 75),
        (date(2024, 1, 1), "Emergencia", 70),
    ]


def test_top_facilities_groups_by_name_and_breaks_ties_by_ascending_name(star):
    assert dashboard.get_top_facilities(star, 2).collect() == [
        ("Centro de Saúde", 1400),
        ("Hospital Serra Azul", 100),
    ]


def test_filter_options_sort_by_code_point(star):
    assert [
        row.option_value for row in sorted(dashboard.get_filter_options(star).collect())
    ] == [
        "Clínicos",
        "Diagnósticos",
        "Centro de Saúde",
        "Hospital Serra Azul",
        "Unidade Ipê",
        "Águas Mansas",
    ]


@pytest.mark.parametrize(
    ("facilities", "specialties", "points", "printed"),
    [
        (None, [], 6, ("1.600", "6.2%", "93.8%")),
        ([], ["Clínicos"], 5, ("130", "76.9%", "23.1%")),
        (["Unidade Ipê", None], ["Diagnósticos"], 1, ("70", "0.0%", "100.0%")),
        (["Águas Mansas"], None, 1, ("0", "0.0%", "0.0%")),
        (["x' OR '1'='1"], None, 0, ("0", "0.0%", "0.0%")),
        ([None], None, 0, ("0", "0.0%", "0.0%")),
    ],
)
def test_formatted_kpis_reflect_filters(star, facilities, specialties, points, printed):
    series = dashboard.series(star.restrict(facilities, specialties))
    assert series.count() == points
    formatted_columns = dashboard.format_kpis().values()
    assert dashboard.compute_kpis(series).select(*formatted_columns).first() == printed


def test_case_insensitive_filters_remain_accent_sensitive(star):
    def get_facility_total(name):
        series = dashboard.series(star.restrict([name], ignore_case=True))
        return dashboard.compute_kpis(series).first().total

    assert (get_facility_total("UNIDADE IPÊ  "), get_facility_total("unidade ipe")) == (
        100,
        0,
    )


def test_filtered_panels_include_query_timestamp(star):
    totals = dashboard.compute_panel_totals(star.restrict(specialties=["Clínicos"]))
    timestamp = F.lit("2024-02-03 04:05:06.7").cast("timestamp_ntz")
    rows = sorted(
        dashboard.with_query_timestamp(
            dashboard.panels(totals, count=2), timestamp
        ).collect()
    )
    assert [(row.label, row.total) for row in rows if row.panel != "series"] == [
        ("Total", 130),
        ("Ambulatorial", 100),
        ("Emergencia", 30),
        ("Unidade Ipê", 30),
        ("Hospital Serra Azul", 100),
    ]
    assert {row.consultado_text for row in rows} == {"03/02/2024 04:05:06"}
