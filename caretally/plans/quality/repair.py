"""Merge duplicate dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import DIMENSIONS, FACT, Dimension
from caretally.operators.joins import lookup
from caretally.operators.members import with_first_id
from caretally.operators.star import Star
from caretally.parallel import map_concurrently
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star
from caretally.sources.warehouse import Warehouse


def deduplicate_members(star: Star) -> Star:
    """Keep the lowest id for each code and remap the facts' foreign keys to it.

    Adds ``changed_ids`` to each fact, the number of its foreign keys that were remapped. Facts are
    joined only to the ids of the removed duplicates, which are few even when a dimension is large.
    """

    def with_canonical_id(dimension: Dimension) -> DataFrame:
        return materialize(with_first_id(star[dimension], dimension))

    facts_df = star[FACT].withColumn("changed_ids", F.lit(0))
    for dimension, members_df in map_concurrently(
        facts_df.sparkSession, with_canonical_id, DIMENSIONS
    ).items():
        is_canonical = F.col(dimension.id) == F.col("first_id")
        id_mapping_df = members_df.where(~is_canonical).select(dimension.id, "first_id")
        column_updates = {
            dimension.id: F.coalesce("first_id", dimension.id),
            "changed_ids": F.col("changed_ids")
            + F.col("first_id").isNotNull().cast("int"),
        }
        joined_df = lookup(
            facts_df,
            id_mapping_df,
            dimension.id,
            "left",
            spread_by=FACT.id,
            keys_like=star[FACT],
        )
        facts_df = joined_df.withColumns(column_updates).select(*facts_df.columns)
        star = star.replace(
            dimension, members_df.where(is_canonical).select(*dimension.columns)
        )
    return star.replace(FACT, facts_df)


def repair(star: Star, target: Warehouse) -> DataFrame:
    """Deduplicate members, write the star to an empty warehouse and return the changed facts."""
    deduplicated_star = deduplicate_members(star)
    target.import_star(deduplicated_star)
    changed_df = deduplicated_star[FACT].where(F.col("changed_ids") > 0)
    return changed_df.select(
        FACT.id, *[dimension.id for dimension in DIMENSIONS], "changed_ids"
    )


@report
def merge_duplicate_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a star schema with one member per code and return the remapped facts.

    The lowest id for each code is kept. No facts are added or dropped, and null or orphaned foreign
    keys are left unchanged.
    """
    return repair(read_star(spark, data_dir), Warehouse.at(spark, target))
