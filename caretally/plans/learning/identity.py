"""Connected components of facility codes linked by shared names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.text import strip
from caretally.model import EXTRACT, FACILITY
from caretally.operators.cleaning import kept_rows
from caretally.operators.components import find_connected_components, follow
from caretally.operators.joins import lookup
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_table

CODE = FACILITY.code


def collect_facility_names(facilities: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the distinct (code, trimmed name) pairs from the facility dimension and the extract.

    The distinct raw values are materialized first, or the optimizer would parse every row.
    """
    raw_values = materialize(extract.select("estabelecimento_cnes").distinct())
    names = facilities.select(CODE, "nome").union(
        kept_rows(raw_values).select(CODE, "nome")
    )
    return names.select(CODE, strip(F.col("nome")).alias("nome")).distinct()


def assign_connected_components(codes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_code``, the smallest code in its component, and ``group_size`` to each code."""
    singletons = codes.withColumn("group_code", F.col(CODE))
    labelled = materialize(
        follow(singletons, "group_code", find_connected_components(edges), CODE)
    )
    group_sizes = labelled.groupBy("group_code").agg(F.count("*").alias("group_size"))
    with_sizes = lookup(labelled, group_sizes, "group_code", spread_by=CODE)
    return with_sizes.select(*codes.columns, "group_code", "group_size")


def group_by_shared_name(names: DataFrame) -> DataFrame:
    """Transitively group the codes that share a non-empty name.

    Each code is linked only to the smallest code with the same name, so a common name produces a
    linear rather than quadratic number of edges.
    """
    names = materialize(names)
    min_codes = (
        names.where(F.col("nome") != "").groupBy("nome").agg(F.min(CODE).alias("right"))
    )
    edges = lookup(names, min_codes, "nome", spread_by=CODE).select(
        F.col(CODE).alias("left"), "right"
    )
    return assign_connected_components(names.select(CODE).distinct(), edges)


@report
def facility_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes linked by shared names, as candidates for one renamed or re-registered facility.

    Returns one row per stored or delivered code. ``group_code`` is the smallest code in its group.
    """
    facilities, extract = (
        read_table(spark, data_dir, table) for table in (FACILITY, EXTRACT)
    )
    return group_by_shared_name(collect_facility_names(facilities, extract))
