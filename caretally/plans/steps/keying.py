"""Steps that derive dimension members and assign surrogate keys to extract rows."""

from pyspark.sql import DataFrame, SparkSession

from caretally.model import (
    CARE_TYPE,
    DIMENSIONS,
    EXTRACT,
    FACILITY,
    FACT,
    FILE_ID,
    LINE_NUMBER,
    PROCEDURE,
    Dimension,
)
from caretally.operators import cleaning, members, source_order
from caretally.operators.joins import lookup, anti_join_after_aggregate
from caretally.reports import report
from caretally.sources.tables import read_table


def _read_kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.kept_rows(read_table(spark, data_dir, EXTRACT))


def _read_with_dimension_ids(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    dimension_dfs = {
        dimension: read_table(spark, data_dir, dimension) for dimension in dimensions
    }
    return members.resolve_ids(_read_kept_rows(spark, data_dir), dimension_dfs)


@report
def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility codes in the extracts that are not yet in the dimension."""
    incoming_df = _read_kept_rows(spark, data_dir).select(FACILITY.code).distinct()
    return anti_join_after_aggregate(
        incoming_df, read_table(spark, data_dir, FACILITY), FACILITY.code
    )


@report
def rows_with_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows whose facility is not yet in the dimension."""
    existing_df = read_table(spark, data_dir, FACILITY).select(FACILITY.code)
    cleaned_df = _read_kept_rows(spark, data_dir)
    return lookup(
        cleaned_df, existing_df, FACILITY.code, "left_anti", spread_by=LINE_NUMBER
    ).select(*cleaned_df.columns)


@report
def dimension_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of procedure code and attributes in the cleaned rows."""
    return (
        _read_kept_rows(spark, data_dir)
        .select(PROCEDURE.code, *PROCEDURE.attributes)
        .distinct()
    )


@report
def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source position and name from each facility code's first occurrence."""
    return source_order.get_first_rows(
        _read_kept_rows(spark, data_dir), FACILITY.code, FACILITY.attributes
    )


@report
def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that would be assigned to new facilities in the extracts."""
    existing_df = read_table(spark, data_dir, FACILITY)
    return members.build_new_members(
        _read_kept_rows(spark, data_dir), existing_df, FACILITY
    )


@report
def fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact id that each valid row would be assigned in an empty star schema."""
    valid_df = cleaning.sound_rows(read_table(spark, data_dir, EXTRACT)).select(
        FILE_ID, LINE_NUMBER
    )
    return source_order.with_ordinal(
        valid_df, source_order.build_line_index(valid_df), FACT.id
    )


@report
def lookup_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's facility code and surrogate key (null if unmatched)."""
    return _read_with_dimension_ids(spark, data_dir, FACILITY).select(
        FILE_ID, LINE_NUMBER, FACILITY.code, FACILITY.id
    )


@report
def lookup_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's procedure code and surrogate key (null if unmatched)."""
    return _read_with_dimension_ids(spark, data_dir, PROCEDURE).select(
        FILE_ID, LINE_NUMBER, PROCEDURE.code, PROCEDURE.id
    )


@report
def lookup_care_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's care type code and surrogate key (null if unmatched)."""
    return _read_with_dimension_ids(spark, data_dir, CARE_TYPE).select(
        FILE_ID, LINE_NUMBER, CARE_TYPE.code, CARE_TYPE.id
    )


@report
def fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cleaned rows to fact columns, resolving keys against the existing dimensions."""
    return _read_with_dimension_ids(spark, data_dir, *DIMENSIONS).select(
        *FACT.columns[1:]
    )
