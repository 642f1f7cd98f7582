"""Test partition sizing for the tasks that sort and write facts."""

from pyspark.sql import functions as F

from caretally.operators.partitioning import MonthPartitioner


def test_large_month_is_split_into_partitions_of_about_a_million_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("caretally.operators.partitioning.task_count", lambda _: 2)
    row_count = 4_000_000
    df = spark.range(row_count).withColumn(
        "competencia", F.date_from_unix_date(F.lit(0))
    )
    partitioned_df = MonthPartitioner.of(spark, {0: row_count}).of_rows(
        df, F.xxhash64("id")
    )
    sizes = dict(
        partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(sizes) == row_count and max(sizes) < 1_050_000
