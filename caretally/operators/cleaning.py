"""Parse raw extract rows into typed rows and tag invalid rows with their failed checks.

:func:`is_kept` only requires a well-formed facility field, while :func:`is_sound` requires passing
all seven checks in :func:`defects`. Nothing here shuffles, so it also works on streaming
DataFrames. The expressions are large and constant, so they are cached.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions import fields
from caretally.functions.text import WHITE_SPACE, strip
from caretally.model import FACILITY, FACT, PROCEDURE, RAW_FIELDS

# Text fields to trim. Procedure hierarchy codes and names keep their whitespace.
STRIPPED_FIELDS = (
    "complexidade",
    "grupo",
    "procedimento",
    "cod_carater_atendimento",
    "cod_forma_organizacao",
)


@cache
def is_kept() -> Column:
    return fields.is_facility(F.col("estabelecimento_cnes"))


@cache
def _clean_field(name: str) -> tuple[Column, ...]:
    """Return the cleaned columns for a raw field. Other columns pass through unchanged."""
    raw = F.col(name)
    if name == "ano_mes":
        return (fields.parse_month(raw).alias("competencia"),)
    if name == "estabelecimento_cnes":
        facility_code = fields.extract_facility_code(raw)
        facility_name = fields.extract_facility_name(raw)
        return facility_code.alias(FACILITY.code), facility_name.alias("nome")
    if name == "quantidade":
        return (fields.parse_quantity(raw).alias(name),)
    return (strip(raw).alias(name) if name in STRIPPED_FIELDS else raw,)


def _has_invalid_field(limits: Mapping[str, int]) -> Column:
    """Check whether any of the raw fields is null or exceeds its length limit after trimming.

    Trimming only shortens text, so it is skipped when the raw byte length is within the limit.
    """
    too_long = {}
    for name, limit in limits.items():
        raw = F.col(name)
        cleaned = F.btrim(raw, F.lit(WHITE_SPACE)) if name in STRIPPED_FIELDS else raw
        too_long[name] = (F.octet_length(raw) > limit) & (F.length(cleaned) > limit)
    return F.coalesce(any_of(too_long), F.lit(True))


@cache
def defects() -> Mapping[str, Column]:
    """Return the seven validation checks for a raw row. Each is true on failure and never null.

    ``facility``, ``month`` and ``quantity`` flag unparseable fields, and ``quantity`` also flags
    negative values. ``care_type`` flags a non-standard code. ``fact_text``, ``name`` and
    ``procedure`` flag text that violates the fact, facility or procedure table's constraints.
    """
    return {
        "facility": ~is_kept(),
        "month": ~fields.is_month(F.col("ano_mes")),
        "quantity": F.coalesce(fields.parse_quantity(F.col("quantidade")), F.lit(-1))
        < 0,
        "care_type": ~fields.is_standard_care(F.col("cod_carater_atendimento")),
        "fact_text": _has_invalid_field(FACT.limits),
        "name": fields.has_long_name(
            F.col("estabelecimento_cnes"), FACILITY.limits["nome"]
        ),
        "procedure": _has_invalid_field(PROCEDURE.limits),
    }


@cache
def is_sound() -> Column:
    return ~any_of(defects())


def any_of(conditions: Mapping[str, Column]) -> Column:
    return reduce(operator.or_, conditions.values())


def filter_and_tag_rows(
    df: DataFrame, conditions: Mapping[str, Column], name: str
) -> DataFrame:
    """Keep rows that match any condition and list the matching labels in column ``name``.

    A filter followed by a projection would inline the conditions twice, which makes the
    generated code too large for the JVM to compile. A generator does both in one step.
    """
    matched_labels = F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
    non_empty_labels = F.explode(F.array_remove(F.array(matched_labels), ""))
    return df.withColumn(name, non_empty_labels).withColumn(name, F.split(name, ","))


def clean_extract(extract: DataFrame) -> DataFrame:
    """Clean the raw fields present. Code and name are only meaningful for a valid facility field."""
    return extract.select(
        [column for name in extract.columns for column in _clean_field(name)]
    )


def kept_rows(extract: DataFrame) -> DataFrame:
    """Return cleaned rows with a well-formed facility field. Other fields may parse to null."""
    return clean_extract(extract.where(is_kept()))


def parse_valid_rows(extract: DataFrame) -> DataFrame:
    """Return cleaned rows with a well-formed facility field and a 32-bit integer quantity."""
    return kept_rows(extract).where(F.col("quantidade").isNotNull())


def sound_rows(extract: DataFrame) -> DataFrame:
    """Return cleaned rows that pass every validation check."""
    return clean_extract(extract.where(is_sound()))


def unsound_rows(extract: DataFrame) -> DataFrame:
    """Return raw rows that fail validation, with the failed checks listed in ``defects``."""
    passthrough_cols = [name for name in extract.columns if name not in RAW_FIELDS]
    return filter_and_tag_rows(extract, defects(), "defects").select(
        *passthrough_cols, "defects", *RAW_FIELDS
    )


def with_category(df: DataFrame) -> DataFrame:
    """Add ``categoria_atendimento`` to cleaned rows."""
    category = fields.care_category(F.col("cod_carater_atendimento"))
    return df.withColumn("categoria_atendimento", category)
