"""Name and group changes that insert-only dimensions do not capture."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.model import EXTRACT, FACILITY, FILE_ID, LINE_NUMBER, PROCEDURE
from caretally.operators.cleaning import sound_rows
from caretally.operators.joins import lookup
from caretally.operators.ranking import top_per_group
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_table


def find_discarded_values(valid_df: DataFrame) -> DataFrame:
    """Find attribute values that differ from the value on the dimension member's first row."""
    dim_columns = [dimension.columns[1:] for dimension in (FACILITY, PROCEDURE)]
    # Aggregate both dimensions in one scan. Valid rows have no nulls, so a null marks the other one.
    variants = valid_df.groupingSets(
        [[FILE_ID, *columns] for columns in dim_columns],
        FILE_ID,
        *dim_columns[0],
        *dim_columns[1],
    ).agg(F.count("*").alias("row_count"), F.min(LINE_NUMBER).alias(LINE_NUMBER))
    key_columns = ["attribute", "member_code"]
    attribute_values = materialize(
        variants.withColumn("member_code", F.coalesce(FACILITY.code, PROCEDURE.code))
        .unpivot(
            ["member_code", "row_count", FILE_ID, LINE_NUMBER],
            [*FACILITY.attributes, *PROCEDURE.attributes],
            "attribute",
            "other_value",
        )
        .where(F.col("other_value").isNotNull())
        .groupBy(*key_columns, "other_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(F.struct(FILE_ID, LINE_NUMBER)).alias("first"),
        )
    )
    first_values = (
        attribute_values.groupBy(*key_columns)
        .agg(
            F.min_by("other_value", "first").alias("kept_value"),
            F.count("*").alias("values"),
        )
        .where(F.col("values") > 1)
    )
    return (
        lookup(attribute_values, first_values, key_columns, spread_by="other_value")
        .where(F.col("other_value") != F.col("kept_value"))
        .select(
            *key_columns,
            "other_value",
            "kept_value",
            "row_count",
            F.col("first")[FILE_ID].alias("first_arquivo_id"),
            F.col("first")[LINE_NUMBER].alias("first_linha"),
        )
    )


def build_name_history(valid_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per facility from its most frequent name in each month."""
    code = FACILITY.code
    name_counts = valid_df.groupBy(code, "competencia", "nome").count()
    monthly_names = top_per_group(
        name_counts, [code, "competencia"], [F.desc("count"), "nome"], 1
    )
    facility_window = Window.partitionBy(code).orderBy("competencia")
    name_changed = ~F.col("nome").eqNullSafe(F.lag("nome").over(facility_window))
    return (
        monthly_names.withColumn("renamed", name_changed)
        .withColumn(
            "version_no", F.count_if("renamed").over(facility_window).cast("int")
        )
        .groupBy(code, "version_no", "nome")
        .agg(
            F.min("competencia").alias("competencia"), F.count("*").alias("months_seen")
        )
        .select(
            code,
            "version_no",
            "nome",
            F.col("competencia").alias("valid_from"),
            F.lead("competencia").over(facility_window).alias("valid_to"),
            F.col("months_seen").cast("int"),
        )
    )


@report
def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name and group changes that a load silently discards.

    Returns one row per member, attribute and value other than the ``kept_value``, with its row
    count and first occurrence.
    """
    return find_discarded_values(sound_rows(read_table(spark, data_dir, EXTRACT)))


@report
def facility_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each facility code's name history with validity periods.

    ``valid_to`` is exclusive, and null for the current name. Reverting to an earlier name creates a
    new version.
    """
    return build_name_history(sound_rows(read_table(spark, data_dir, EXTRACT)))
