"""Totals by facility name, with reports on name variants and collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import category_rates, category_totals
from caretally.functions.text import caseless
from caretally.model import FACILITY
from caretally.operators.dashboard import CATEGORY, FACILITY_NAME
from caretally.operators.joins import lookup
from caretally.operators.ranking import number_rows
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star


def rank_facilities(star: Star) -> DataFrame:
    """Rank all facility names by total, including their category totals and rates."""
    totals = (
        star.summable(FACILITY_NAME, CATEGORY)
        .groupBy(FACILITY_NAME)
        .agg(*category_totals())
    )
    return number_rows(
        totals.withColumns(category_rates()),
        [F.desc("total"), FACILITY_NAME],
        "rank_no",
    )


def sum_by_normalized_name(star: Star) -> DataFrame:
    """Sum attendances by facility name, ignoring case and trailing spaces."""
    return (
        star.totals(FACILITY_NAME)
        .groupBy(caseless(F.col(FACILITY_NAME)).alias("_key"))
        .agg(
            F.min(FACILITY_NAME).alias(FACILITY_NAME),
            F.count("*").alias("spellings"),
            F.sum("total").alias("total"),
        )
        .drop("_key")
    )


def find_shared_names(star: Star) -> DataFrame:
    """Return the code and total of each facility that shares its name with another."""
    totals = materialize(star.totals(FACILITY_NAME, FACILITY.code).drop("facts"))
    name_totals = totals.groupBy(FACILITY_NAME).agg(
        F.sum("total").alias("name_total"), F.count("*").alias("codes")
    )
    return lookup(
        totals,
        name_totals.where(F.col("codes") > 1),
        FACILITY_NAME,
        spread_by=FACILITY.code,
    )


@report
def facility_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full facility ranking, with outpatient and emergency totals and rates.

    Returns one row per facility name. ``rank_no`` has no gaps, with ties broken by ascending name.
    """
    return rank_facilities(read_star(spark, data_dir))


@report
def facility_totals_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility totals grouped as under a case-insensitive collation.

    Use this to reconcile with a case-insensitive database. Each row is labelled with the name
    variant that sorts first, and ``spellings`` is the number of variants.
    """
    return sum_by_normalized_name(read_star(spark, data_dir))


@report
def shared_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct facilities that the dashboard merges because they have the same name.

    Returns one row per shared name and code. ``total`` is the total for that code, and
    ``name_total`` is the combined total shown to users.
    """
    return find_shared_names(read_star(spark, data_dir))
