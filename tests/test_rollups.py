"""Tests comparing dashboards computed from rollups and from the full fact table."""

import pytest

from caretally.model import EXTRACT, FACT
from caretally.operators import dashboard
from caretally.plans.dashboard.rollups import read_dashboard_star, write_missing_rollups
from caretally.plans.loading.tolerant import load
from caretally.sources.warehouse import Warehouse
from tests.builders import make_extract_row, make_df, month, make_star
from tests.comparison import assert_same_rows

MAX_QUANTITY = 2**31 - 1


@pytest.fixture(scope="module")
def warehouse(spark):
    """Create a load with a rollup, then one without whose new procedure resolves an orphan fact."""
    visits = [
        {
            "code": code,
            "subgroup": subgroup,
            "specialty": specialty,
            "quantity": MAX_QUANTITY,
        }
        for code in ("0000001", "0000002")
        for subgroup, specialty in [
            ("0301", "Clínicos"),
            ("0302", "Clínicos"),
            ("0401", None),
        ]
    ]
    star = make_star(spark, visits)
    orphan_fact = make_df(spark, FACT, [(99, month(1), 1, 4, 2, "Básica", "030100", 7)])
    warehouse = Warehouse.temporary(spark)
    warehouse.import_star(star.replace(FACT, star[FACT].union(orphan_fact)))
    assert (
        write_missing_rollups(warehouse) == 1 and write_missing_rollups(warehouse) == 0
    )
    load(warehouse, make_df(spark, EXTRACT, [make_extract_row(1, 1, grupo="Novos")]))
    return warehouse


@pytest.mark.parametrize(
    "filters", [(None, None), (["Posto 0000002"], ["Clínicos"]), (None, ["Novos"])]
)
def test_rollup_panels_match_fact_panels_for_each_filter(warehouse, filters):
    actual, expected = (
        dashboard.panels(
            dashboard.compute_panel_totals(star.restrict(*filters))
        ).collect()
        for star in (read_dashboard_star(warehouse), warehouse.star())
    )
    assert any(row.panel == "top" for row in expected)
    assert_same_rows(actual, expected)


def test_skips_fact_files_of_loads_with_rollups(warehouse):
    load_with_rollup, load_without_rollup = warehouse.loads()
    facts = read_dashboard_star(warehouse)[FACT]
    input_files = " ".join(facts.inputFiles())
    assert load_without_rollup in input_files and load_with_rollup not in input_files
    assert facts.count() == 6 < warehouse.facts().count()
