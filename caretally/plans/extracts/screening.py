"""Row-level cleaning, profiling and validation of a delivery before it is loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import EXTRACT, FILE_ID, LINE_NUMBER, RAW_FIELDS
from caretally.operators import cleaning, validation
from caretally.reports import report
from caretally.sources.tables import read_table

# The free-text care label is the only field that is never stored.
_USED_FIELDS = [name for name in RAW_FIELDS if name != "carater_atendimento"]


def profile(extract: DataFrame) -> DataFrame:
    """Count each file's nulls in every used field and its malformed facility fields."""
    checks = {name: F.col(name).isNull() for name in _USED_FIELDS}
    checks["facility_format"] = (
        F.col("estabelecimento_cnes").isNotNull() & ~cleaning.is_kept()
    )
    failure_counts = [
        F.count_if(condition).alias(name) for name, condition in checks.items()
    ]
    return (
        extract.groupBy(FILE_ID)
        .agg(F.count("*").alias("rows_checked"), *failure_counts)
        .unpivot([FILE_ID, "rows_checked"], list(checks), "check_name", "rows_failed")
        .select(FILE_ID, "check_name", "rows_checked", "rows_failed")
        .withColumn("passed", F.col("rows_failed") == 0)
    )


def dry_run(extract: DataFrame) -> DataFrame:
    """Simulate a strict load into an empty star schema.

    Returns the violation count and first violating row for every rule.
    """
    violations = validation.find_row_violations(extract).unionByName(
        validation.find_member_violations(extract)
    )
    rules = extract.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(validation.RULE_NAMES))).alias("rule_name"),
        F.lit(0).alias("violations"),
    )
    first_violation = F.min(
        F.when(F.col("violations") > 0, F.struct(FILE_ID, LINE_NUMBER))
    )
    return (
        validation.count_violations(violations)
        .unionByName(rules, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(
            F.sum("violations").alias("violations"),
            first_violation[FILE_ID].alias("first_arquivo_id"),
            first_violation[LINE_NUMBER].alias("first_linha"),
        )
    )


@report
def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract into typed rows, dropping those with an unparseable facility or quantity.

    The facility field is split into code and name, five text fields are trimmed, and an unparseable
    month becomes null. Codes and lengths are not validated here.
    """
    return cleaning.parse_valid_rows(read_table(spark, data_dir, EXTRACT))


@report
def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row that cannot be loaded as is, with all its defects, for the publisher.

    Fields keep their raw values. :func:`cleaning.defects` defines the names in ``defects``.
    """
    return cleaning.unsound_rows(read_table(spark, data_dir, EXTRACT))


@report
def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for nulls in the used fields and for malformed facility fields.

    Returns one row per file and check, whether it passed or failed. Use it as a quick check of the
    raw values before the dry run of a load.
    """
    return profile(read_table(spark, data_dir, EXTRACT))


@report
def validate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would fail each rule of a strict load, and locate the first violation.

    Returns a row for each of the eight rules. A load into an empty star schema succeeds if and only
    if every count is 0.
    """
    return dry_run(read_table(spark, data_dir, EXTRACT))
