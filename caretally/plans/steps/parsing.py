"""Row-level output of each step that parses and cleans the extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions import fields
from caretally.functions.text import strip
from caretally.model import CSV_LINES, EXTRACT, FILE_ID, LINE_NUMBER
from caretally.operators import cleaning
from caretally.reports import report
from caretally.sources import csv_extracts
from caretally.sources.tables import read_table


def _select_per_row(spark: SparkSession, data_dir: str, **values: Column) -> DataFrame:
    aliased_columns = [column.alias(name) for name, column in values.items()]
    return read_table(spark, data_dir, EXTRACT).select(
        FILE_ID, LINE_NUMBER, *aliased_columns
    )


@report
def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extract records already split into columns with those parsed from CSV lines."""
    parsed_df = csv_extracts.records(
        csv_extracts.parse_lines(read_table(spark, data_dir, CSV_LINES))
    )
    return read_table(spark, data_dir, EXTRACT).unionByName(parsed_df)


@report
def parse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's month as a date, or null if it cannot be parsed."""
    return _select_per_row(
        spark, data_dir, competencia=fields.parse_month(F.col("ano_mes"))
    )


@report
def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's quantity as an integer, or null if it cannot be parsed."""
    return _select_per_row(
        spark, data_dir, quantidade=fields.parse_quantity(F.col("quantidade"))
    )


@report
def split_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each row's facility field into code and name, both null if the field is malformed."""
    facility_col = F.when(cleaning.is_kept(), F.col("estabelecimento_cnes"))
    code = fields.extract_facility_code(facility_col)
    name = fields.extract_facility_name(facility_col)
    return _select_per_row(spark, data_dir, cnes_codigo=code, nome=name)


@report
def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each row's five padded text fields."""
    stripped_columns = {name: strip(F.col(name)) for name in cleaning.STRIPPED_FIELDS}
    return _select_per_row(spark, data_dir, **stripped_columns)


@report
def care_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's dashboard category, or null if its care type code is non-standard."""
    category = fields.care_category(strip(F.col("cod_carater_atendimento")))
    return _select_per_row(spark, data_dir, categoria_atendimento=category)


@report
def drop_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing a facility code or a quantity and return the rest."""
    parsed_df = cleaning.parse_valid_rows(read_table(spark, data_dir, EXTRACT))
    return parsed_df.select(FILE_ID, LINE_NUMBER, "cnes_codigo", "quantidade")


@report
def loaded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining in each file after cleaning."""
    return (
        drop_unparsed(spark, data_dir)
        .groupBy(FILE_ID)
        .agg(F.count("*").alias("row_count"))
    )
