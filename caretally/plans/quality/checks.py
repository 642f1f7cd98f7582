"""Data quality checks, one per constraint type. Each scans the fact table once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import CARE_TYPE, DIMENSIONS, FACT, STAR_TABLES, Table
from caretally.operators import constraints
from caretally.operators.cleaning import any_of
from caretally.operators.joins import union_all, anti_join_after_aggregate
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.tables import read_star, read_table

# The documented grain of the fact table: every column except the id and the quantity.
GRAIN = FACT.columns[1:-1]


def count_nulls(star: Star) -> DataFrame:
    """Count the nulls in every column of the four star schema tables."""

    def check_table(table: Table) -> DataFrame:
        null_counts = [
            F.count_if(is_null).alias(name)
            for name, is_null in constraints.nulls(table).items()
        ]
        return (
            star[table]
            .agg(F.count("*").alias("rows_checked"), *null_counts)
            .unpivot("rows_checked", table.columns, "column_name", "null_rows")
            .withColumn("table_name", F.lit(table.name))
        )

    return (
        union_all([check_table(table) for table in STAR_TABLES])
        .select("table_name", "column_name", "rows_checked", "null_rows")
        .withColumn("passed", F.col("null_rows") == 0)
    )


def find_duplicate_keys(star: Star) -> DataFrame:
    """Return the primary and natural key values that appear in more than one row."""

    def check_key(table: Table, key_col: str) -> DataFrame:
        duplicates = star[table].groupBy(key_col).count().where(F.col("count") > 1)
        return duplicates.select(
            F.lit(table.name).alias("table_name"),
            F.lit(key_col).alias("column_name"),
            F.col(key_col).cast("string").alias("key_value"),
            F.col("count").alias("copies"),
        )

    duplicate_ids = [check_key(table, table.id) for table in STAR_TABLES]
    return union_all(
        [
            *duplicate_ids,
            *[check_key(dimension, dimension.code) for dimension in DIMENSIONS],
        ]
    )


def find_orphan_ids(star: Star) -> DataFrame:
    """Return foreign keys with no matching dimension member, and the attendances lost for each."""
    key_cols = ["column_name", "missing_id"]
    referenced_ids = (
        star[FACT]
        .unpivot(
            [FACT.id, "quantidade"],
            [dimension.id for dimension in DIMENSIONS],
            *key_cols
        )
        .where(F.col("missing_id").isNotNull())
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("facts"),
            F.sum("quantidade").alias("total"),
            F.min(FACT.id).alias("first_atendimento_id"),
        )
    )
    dimension_ids = union_all(
        [
            star[dimension].unpivot([], dimension.id, *key_cols)
            for dimension in DIMENSIONS
        ]
    )
    return anti_join_after_aggregate(referenced_ids, dimension_ids, key_cols)


def find_invalid_values(star: Star) -> DataFrame:
    """Return the rows with a negative quantity or an unknown category."""

    def check_rule(table: Table, rule: str, column: str) -> DataFrame:
        invalid_rows = star[table].where(constraints.bad_value(table))
        return invalid_rows.groupBy(
            F.lit(rule).alias("rule_name"),
            F.col(table.id).alias("row_id"),
            F.col(column).cast("string").alias("bad_value"),
        ).agg(F.count("*").alias("copies"))

    return check_rule(FACT, "quantity", "quantidade").unionByName(
        check_rule(CARE_TYPE, "category", "categoria")
    )


def find_length_violations(star: Star) -> DataFrame:
    """Find string values that exceed their declared maximum length."""

    def check_table(table: Table) -> DataFrame:
        length_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.col(table.id).alias("row_id"),
                F.length(column).alias("text_length"),
                F.lit(limit).alias("max_length"),
            )
            for column, limit in table.limits.items()
        ]
        invalid_rows = star[table].where(any_of(constraints.length_violations(table)))
        return invalid_rows.select(
            F.lit(table.name).alias("table_name"), F.inline(F.array(*length_structs))
        )

    lengths = union_all([check_table(table) for table in STAR_TABLES])
    return lengths.where(F.col("text_length") > F.col("max_length")).distinct()


def run_checks(star: Star) -> dict[str, DataFrame]:
    """Return each check's violations. Every DataFrame is empty if all constraints hold."""
    return {
        "columns with nulls": count_nulls(star).where(~F.col("passed")),
        "repeated keys": find_duplicate_keys(star),
        "orphan ids": find_orphan_ids(star),
        "bad values": find_invalid_values(star),
        "long texts": find_length_violations(star),
    }


def find_grain_duplicates(facts: DataFrame) -> DataFrame:
    """Return the grain keys that appear in more than one fact row."""
    by_id = facts.groupBy(*GRAIN, FACT.id).agg(
        F.count("*").alias("facts"), F.sum("quantidade").alias("total")
    )
    return (
        by_id.groupBy(*GRAIN)
        .agg(
            F.sum("facts").alias("facts"),
            F.count("*").alias("distinct_ids"),
            F.sum("total").alias("total"),
            F.min(FACT.id).alias("first_atendimento_id"),
        )
        .where(F.col("facts") > 1)
    )


@report
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the NOT NULL constraint on every stored column.

    Return one row per column of the four tables, pass or fail. Empty strings do not count as null.
    """
    return count_nulls(read_star(spark, data_dir))


@report
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness of the four primary keys and three natural keys.

    Return one row per key and duplicate value, with its number of ``copies``.
    """
    return find_duplicate_keys(read_star(spark, data_dir))


@report
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys and the facts and totals each excludes from the dashboard.

    Return one row per column and missing id. Null ids are covered by the not-null check.
    """
    return find_orphan_ids(read_star(spark, data_dir))


@report
def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored rows with a negative quantity or a category other than the two standard ones.

    Duplicates of the same fact are reported in a single row.
    """
    return find_invalid_values(read_star(spark, data_dir))


@report
def check_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fact rows that have a negative quantity."""
    return read_table(spark, data_dir, FACT).where(constraints.bad_value(FACT))


@report
def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored strings that exceed their declared maximum length.

    Return one row per invalid row and column. Lengths are in code points, not bytes.
    """
    return find_length_violations(read_star(spark, data_dir))


@report
def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates at the documented grain of the fact table.

    If ``distinct_ids`` is less than ``facts``, a row was written twice, not just duplicated in
    the source. Nothing is removed.
    """
    return find_grain_duplicates(read_table(spark, data_dir, FACT))
