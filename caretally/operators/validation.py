"""Validation rules that fail a strict load.

A strict load silently drops rows without a well-formed facility and rejects any other data that
cannot be stored. A *violation* is one row failing one rule; a row with a violation is *fatal*.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.fields import extract_facility_code, is_integer
from caretally.model import FACILITY, FILE_ID, LINE_NUMBER, PROCEDURE, Dimension
from caretally.operators import cleaning
from caretally.operators.joins import (
    coalesce_if_small,
    union_all,
    anti_join_after_aggregate,
)
from caretally.operators.source_order import get_first_rows

RULE_NAMES = (
    "month_format",
    "quantity_format",
    "month_null",
    "quantity_range",
    "care_type",
    "fact_text",
    "name",
    "procedure",
)

_MEMBER_RULES = {FACILITY: "name", PROCEDURE: "procedure"}


@cache
def _row_rules() -> Mapping[str, Column]:
    """Return each rule's violation predicate. Only the format rules also apply to dropped rows."""
    defects = cleaning.defects()
    is_kept = cleaning.is_kept()
    month_is_null = F.col("ano_mes").isNull()
    quantity_is_integer = is_integer(F.col("quantidade"))
    return {
        "month_format": defects["month"] & ~month_is_null,
        "quantity_format": ~quantity_is_integer,
        "month_null": month_is_null & is_kept,
        "quantity_range": defects["quantity"] & quantity_is_integer & is_kept,
        "care_type": defects["care_type"] & is_kept,
        "fact_text": defects["fact_text"] & is_kept,
        "procedure": F.col(PROCEDURE.code).isNull() & is_kept,
    }


def find_row_violations(raw_df: DataFrame, file_col: str = FILE_ID) -> DataFrame:
    """Return the ``rule_name`` and source position of each row-level violation."""
    invalid_df = cleaning.filter_and_tag_rows(raw_df, _row_rules(), "rules")
    return invalid_df.select(
        F.explode_outer("rules").alias("rule_name"), file_col, LINE_NUMBER
    )


def _offers(df: DataFrame, dimensions: Iterable[Dimension], file_col: str) -> DataFrame:
    """Explode each kept raw row into one candidate ``code`` per dimension, ``unfit`` if invalid."""
    facility_code = extract_facility_code(F.col("estabelecimento_cnes"))
    codes = {FACILITY: facility_code, PROCEDURE: F.col(PROCEDURE.code)}
    candidates = [
        F.struct(
            F.lit(_MEMBER_RULES[dimension]).alias("rule_name"),
            codes[dimension].alias("code"),
            cleaning.defects()[_MEMBER_RULES[dimension]].alias("unfit"),
        )
        for dimension in dimensions
    ]
    return df.select(file_col, LINE_NUMBER, F.inline(F.array(*candidates)))


def find_member_violations(
    raw_df: DataFrame,
    existing_dims: Mapping[Dimension, DataFrame] | None = None,
    file_col: str = FILE_ID,
) -> DataFrame:
    """Return ``rule_name`` and position of rows that would insert a null or over-long attribute.

    Only the first kept row for a new code is inserted into a dimension, so only that row can fail.
    """
    candidates = _offers(raw_df.where(cleaning.is_kept()), _MEMBER_RULES, file_col)
    return _find_invalid_inserts(candidates, existing_dims, file_col)


def find_variant_violations(
    variants: Mapping[Dimension, DataFrame],
    existing_dims: Mapping[Dimension, DataFrame],
    file_col: str,
) -> DataFrame:
    """Like :func:`find_member_violations`, given the first kept row of each raw member variant."""
    candidates = [
        _offers(df, [dimension], file_col) for dimension, df in variants.items()
    ]
    return _find_invalid_inserts(
        coalesce_if_small(union_all(candidates)), existing_dims, file_col
    )


def _find_invalid_inserts(
    candidates: DataFrame,
    existing_dims: Mapping[Dimension, DataFrame] | None,
    file_col: str,
) -> DataFrame:
    key_cols = ["rule_name", "code"]
    invalid_df = get_first_rows(
        candidates.dropna(subset="code"), key_cols, ["unfit"], file_col
    ).where("unfit")
    if existing_dims is not None:
        existing_codes = [
            existing_dims[dimension].select(F.lit(rule), dimension.code).toDF(*key_cols)
            for dimension, rule in _MEMBER_RULES.items()
        ]
        invalid_df = anti_join_after_aggregate(
            invalid_df, union_all(existing_codes), key_cols
        )
    return invalid_df.select("rule_name", file_col, LINE_NUMBER)


def count_violations(violations: DataFrame, file_col: str = FILE_ID) -> DataFrame:
    """Return the number of ``violations`` and the first failing line per file and violated rule."""
    return violations.groupBy(file_col, "rule_name").agg(
        F.count("*").alias("violations"), F.min(LINE_NUMBER).alias(LINE_NUMBER)
    )
