"""Publish a star schema that satisfies every constraint and quarantine the remaining rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import DIMENSIONS, FACT, STAR_TABLES, Dimension, Table
from caretally.operators import constraints
from caretally.operators.cleaning import any_of
from caretally.operators.joins import lookup, union_all
from caretally.operators.members import with_first_id
from caretally.operators.star import Star
from caretally.parallel import map_concurrently
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.tables import read_star
from caretally.sources.warehouse import Warehouse

PUBLISHED = "published"


def quarantine_of(table: Table) -> Table:
    """Return a table's quarantine schema. Identical facts share one row with a ``copies`` count."""
    return Table(
        f"quarentena_{table.name}",
        {**table.types, "outcome": "string", "copies": "bigint"},
    )


def validate_members(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add each member's validation ``outcome``. Only the lowest valid id per code is published."""
    checked_df = members_df.withColumn(
        "outcome", constraints.first_violation(dimension)
    )
    is_first = F.col(dimension.id) == F.col("first_id")
    valid_df = with_first_id(
        checked_df.where(F.col("outcome").isNull()), dimension
    ).withColumn("outcome", F.when(is_first, PUBLISHED).otherwise("duplicate"))
    validated_df = checked_df.where(F.col("outcome").isNotNull()).unionByName(
        valid_df.drop("first_id")
    )
    return validated_df.withColumn("copies", F.lit(1).cast("bigint"))


def validate_facts(star: Star) -> DataFrame:
    """Return each distinct fact with its ``copies`` count and validation ``outcome``.

    Foreign keys are checked against the star's dimensions. Rows that share an id are assumed to be
    duplicates of the same fact.
    """
    facts_df = star[FACT].groupBy(*FACT.columns).agg(F.count("*").alias("copies"))
    orphan_checks = {}
    for dimension in DIMENSIONS:
        ids_df = star[dimension].select(dimension.id, F.lit(True).alias(dimension.name))
        facts_df = lookup(
            facts_df,
            ids_df,
            dimension.id,
            "left",
            spread_by=FACT.id,
            keys_like=star[FACT],
        )
        orphan_checks[dimension.name] = F.col(dimension.name).isNull()
    outcome = (
        constraints.first_violation(FACT)
        .when(any_of(orphan_checks), "orphan")
        .otherwise(PUBLISHED)
    )
    return facts_df.select(*FACT.columns, outcome.alias("outcome"), "copies")


def _get_quarantined_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation and the extra copies of those that passed."""
    is_published = F.col("outcome") == PUBLISHED
    return validated_df.withColumns(
        {
            "copies": F.col("copies") - is_published.cast("int"),
            "outcome": F.when(is_published, "duplicate").otherwise(F.col("outcome")),
        }
    ).where(F.col("copies") > 0)


def _get_published_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("outcome") == PUBLISHED).drop("outcome", "copies")


def publish(star: Star, target: Warehouse) -> None:
    """Write the quarantine tables, valid members and then valid facts to an empty warehouse."""
    spark = target.spark

    def validate_dimension(dimension: Dimension) -> DataFrame:
        return scratch.materialize(validate_members(star[dimension], dimension))

    def write_quarantine(table: Table) -> None:
        target.table(quarantine_of(table)).write(
            _get_quarantined_rows(validated_dfs[table]).hint("rebalance")
        )

    with target.writing(), scratch.scope(spark):
        target.require_empty([*STAR_TABLES, *map(quarantine_of, STAR_TABLES)])
        validated_dfs = map_concurrently(spark, validate_dimension, DIMENSIONS)
        valid_star = Star(
            {
                dimension: _get_published_rows(df)
                for dimension, df in validated_dfs.items()
            }
        )
        validated_dfs[FACT] = scratch.materialize(
            validate_facts(valid_star.replace(FACT, star[FACT]))
        )
        map_concurrently(spark, write_quarantine, STAR_TABLES)
        target.import_star(
            valid_star.replace(FACT, _get_published_rows(validated_dfs[FACT]))
        )


def count_outcomes(target: Warehouse) -> DataFrame:
    """Count rows and attendances per table and outcome in the output of :func:`publish`."""
    star = target.star()

    def read_outcomes(table: Table) -> DataFrame:
        published_df = star[table].withColumns(
            {"outcome": F.lit(PUBLISHED), "copies": F.lit(1)}
        )
        combined_df = union_all(
            [published_df, target.table(quarantine_of(table)).read()], fill_missing=True
        )
        quantity = F.col("quantidade") if table is FACT else F.lit(None).cast("int")
        return combined_df.select(
            F.lit(table.name).alias("table_name"),
            "outcome",
            "copies",
            quantity.alias("quantidade"),
        )

    return (
        union_all([read_outcomes(table) for table in STAR_TABLES])
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") * F.col("quantidade")).alias("total"),
        )
    )


@report
def publish_valid_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the rows that satisfy all constraints, quarantine the rest, and count both.

    A row's ``outcome`` is the first of ``null_value``, ``too_long``, ``bad_value``, ``orphan`` and
    ``duplicate`` that applies, otherwise ``published``. A fact is also an orphan if it references a
    quarantined dimension member.
    """
    warehouse = Warehouse.at(spark, target)
    publish(read_star(spark, data_dir), warehouse)
    return count_outcomes(warehouse)
