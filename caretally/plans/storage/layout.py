"""Partition and cluster the fact table for fast access by month, facility and care type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import FACT
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.commits import MONTH, OverwriteTable
from caretally.sources.tables import read_table
from caretally.sources.warehouse import FACT_SORT_COLUMNS


def write_clustered(facts_df: DataFrame, path: str) -> DataFrame:
    """Write the facts partitioned by month and sorted across files by facility and care type.

    Month filters can then prune partitions, and id filters can skip files and row groups. The range
    partitioning keys end with the fact id and the input partition id to limit skew: a facility that
    dominates a month is still spread across tasks, as are duplicates of a single fact.
    """
    table = OverwriteTable(facts_df.sparkSession, path, FACT)
    sort_columns = [*FACT_SORT_COLUMNS, FACT.id]
    partitioned_df = facts_df.withColumn(
        "_task", F.spark_partition_id()
    ).repartitionByRange(*sort_columns, "_task")
    table.write(
        partitioned_df.sortWithinPartitions(*sort_columns), partition_by=[MONTH]
    )
    return table.read()


def summarize_access_paths(facts_df: DataFrame) -> DataFrame:
    """Count facts and attendances separately by month, by facility id and by care type id."""
    column_name = F.coalesce(
        *[F.when(F.grouping(column) == 0, column) for column in FACT_SORT_COLUMNS]
    )
    key_value = F.coalesce(
        *[F.col(column).cast("string") for column in FACT_SORT_COLUMNS], F.lit("none")
    )
    summary_df = facts_df.groupingSets(
        [[column] for column in FACT_SORT_COLUMNS], *FACT_SORT_COLUMNS
    ).agg(
        column_name.alias("column_name"),
        F.count("*").alias("facts"),
        F.sum("quantidade").alias("total"),
    )
    return summary_df.select(
        "column_name", key_value.alias("key_value"), "facts", "total"
    )


@report
def fact_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the facts clustered by month, facility and care type, and summarise the result.

    Returns one row per distinct value of each of those columns. Each column's counts add up to the
    whole table, which confirms that no rows were lost.
    """
    facts_df = read_table(spark, data_dir, FACT)
    return summarize_access_paths(
        write_clustered(facts_df, target or scratch.new_folder(spark, "facts"))
    )
