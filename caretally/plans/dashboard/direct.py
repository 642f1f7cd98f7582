"""Dashboard metrics computed directly from raw extracts, without a stored warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import (
    CARE_TYPE,
    EXTRACT,
    FACILITY,
    FILE_ID,
    LINE_NUMBER,
    PROCEDURE,
)
from caretally.operators import cleaning
from caretally.operators.dashboard import FACILITY_NAME, SERIES_KEYS, SPECIALTY
from caretally.operators.grouping import aggregate_grouping_sets
from caretally.operators.joins import lookup, lookup_all
from caretally.operators.source_order import get_first_rows
from caretally.operators.star import build_in_filter
from caretally.parallel import run_concurrently
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_table


def _get_member_labels(
    spellings: DataFrame, code: str, label: str, chosen: Sequence[str] | None
) -> DataFrame:
    """Return the selected dimension members, each labelled from its first row as in a load."""
    members = get_first_rows(cleaning.clean_extract(spellings), code, [label]).select(
        code, label
    )
    return materialize(members.where(build_in_filter(label, chosen)))


def series_from_extract(
    extract: DataFrame,
    facilities: Sequence[str] | None = None,
    specialties: Sequence[str] | None = None,
) -> DataFrame:
    """Sum attendances from valid rows by facility name, specialty, month and category.

    Results match loading the extract and then querying it. The first scan finds the dimension
    members. The second aggregates by facility code and specialty, so no task holds a sum per
    facility and procedure, which would mean nearly as many groups as rows. Dimensions are joined
    on natural keys because surrogate keys are not part of the output.
    """
    by_facility, by_procedure = aggregate_grouping_sets(
        extract.where(cleaning.is_sound()),
        groupings=[
            [FILE_ID, "estabelecimento_cnes"],
            [FILE_ID, PROCEDURE.code, "grupo"],
        ],
        aggregates=[F.min(LINE_NUMBER).alias(LINE_NUMBER)],
    )
    facility_names, procedure_groups = run_concurrently(
        extract.sparkSession,
        partial(_get_member_labels, by_facility, FACILITY.code, "nome", facilities),
        partial(_get_member_labels, by_procedure, PROCEDURE.code, "grupo", specialties),
    )
    valid_rows = cleaning.with_category(cleaning.sound_rows(extract)).drop(
        "nome", "grupo"
    )
    totals = (
        lookup_all(
            valid_rows, {PROCEDURE.code: procedure_groups}, spread_by=LINE_NUMBER
        )
        .groupBy(FACILITY.code, "grupo", *SERIES_KEYS)
        .agg(F.sum("quantidade").alias("total"))
    )
    # Aggregation removes the facility skew, so a third scan to detect hot keys is unnecessary.
    named_totals = lookup(
        totals,
        facility_names,
        FACILITY.code,
        spread_by=SERIES_KEYS,
        keys_like=facility_names,
    )
    grouped = named_totals.groupBy(
        F.col("nome").alias(FACILITY_NAME),
        F.col("grupo").alias(SPECIALTY),
        *SERIES_KEYS,
    )
    return grouped.agg(F.sum("total").alias("total"))


@report
def extract_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    facilities: Sequence[str] | None = None,
    specialties: Sequence[str] | None = None,
) -> DataFrame:
    """Compute monthly outpatient and emergency totals by facility and specialty from raw rows.

    Use this to preview extracts without loading them. Invalid rows are excluded, and
    ``facilities`` and ``specialties`` behave like the dashboard filters.
    """
    return series_from_extract(
        read_table(spark, data_dir, EXTRACT), facilities, specialties
    )
