"""Insert-only dimensions: detect new members, assign surrogate keys and resolve codes to IDs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.model import (
    CARE_TYPE,
    FILE_ID,
    LINE_NUMBER,
    STANDARD_CARE_TYPES,
    CareType,
    Dimension,
)
from caretally.operators.joins import (
    coalesce_if_small,
    is_empty_by_plan,
    lookup,
    lookup_all,
    anti_join_after_aggregate,
)
from caretally.operators.ranking import number_rows
from caretally.operators.source_order import get_first_rows
from caretally.parallel import run_concurrently


def get_missing_care_types(
    existing: DataFrame, care_types: Sequence[CareType] = STANDARD_CARE_TYPES
) -> list[tuple[int, str, str, str]]:
    """Return the rows to append for the given care types whose code is not in the dimension."""
    code = F.col(CARE_TYPE.code)
    matching_code = F.when(code.isin([care_type[0] for care_type in care_types]), code)
    aggregates = F.collect_set(matching_code), F.zeroifnull(F.max(CARE_TYPE.id))
    existing_codes, max_id = [], 0
    if not is_empty_by_plan(existing):
        existing_codes, max_id = coalesce_if_small(existing).agg(*aggregates).first()
    missing = [
        care_type for care_type in care_types if care_type[0] not in existing_codes
    ]
    return [
        (new_id, *care_type) for new_id, care_type in enumerate(missing, max_id + 1)
    ]


def highest_id(rows: DataFrame, column: str) -> int:
    """Return the highest ID in use, or 0 if there is none."""
    if is_empty_by_plan(rows):
        return 0
    return coalesce_if_small(rows).agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def get_first_rows_of_new_codes(
    rows: DataFrame, existing: DataFrame, dimension: Dimension, file_col: str = FILE_ID
) -> DataFrame:
    """Return the source position and attributes of the first row for each new code."""
    rows_with_code = rows.where(F.col(dimension.code).isNotNull())
    first_rows = get_first_rows(
        rows_with_code, dimension.code, dimension.attributes, file_col
    )
    return anti_join_after_aggregate(first_rows, existing, dimension.code)


def build_new_members(
    rows: DataFrame, existing: DataFrame, dimension: Dimension, file_col: str = FILE_ID
) -> DataFrame:
    """Build the dimension rows to append for new codes in the incoming rows.

    All attributes come from a code's first row. IDs continue from the highest existing ID, in
    the source order of those first rows.
    """
    new_rows = get_first_rows_of_new_codes(rows, existing, dimension, file_col)
    numbered, max_id = run_concurrently(
        rows.sparkSession,
        partial(number_rows, new_rows, [file_col, LINE_NUMBER], dimension.id),
        partial(highest_id, existing, dimension.id),
    )
    next_id = F.col(dimension.id) + max_id
    return numbered.withColumn(dimension.id, next_id).select(*dimension.columns)


def get_ids_by_code(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one ID per code, using the lowest if the code is duplicated."""
    by_code = coalesce_if_small(members).groupBy(dimension.code)
    return by_code.agg(F.min(dimension.id).alias(dimension.id))


def with_first_id(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ``first_id``: the lowest ID among the members with the same code."""
    first_ids = get_ids_by_code(members, dimension).withColumnRenamed(
        dimension.id, "first_id"
    )
    return lookup(members, first_ids, dimension.code, "left", spread_by=dimension.id)


def resolve_ids(
    rows: DataFrame,
    dimension_tables: Mapping[Dimension, DataFrame],
    repeated: bool = False,
) -> DataFrame:
    """Add each given dimension's surrogate key to cleaned rows. Unmatched codes get null."""
    id_lookups = {
        dimension.code: get_ids_by_code(members, dimension)
        for dimension, members in dimension_tables.items()
    }
    return lookup_all(
        rows, id_lookups, "left", spread_by=LINE_NUMBER, repeated=repeated
    )
