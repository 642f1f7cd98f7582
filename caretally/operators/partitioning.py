"""Repartition rows into evenly sized write tasks that produce few files per month."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.parallel import task_count
from caretally.sources.literals import literal_array

# Partition key: modulo the partition count it gives the partition id, and within a partition it
# varies by row hash. Co-partitioned DataFrames can be joined on it without another shuffle.
SLOT = "_slot"

_MIN_TASK_ROWS = 10_000
# A write task sorts its rows in memory, at about 170 bytes each.
_MAX_TASK_ROWS = 1_000_000
_HASH_RANGE = 1 << 40


def month_key() -> Column:
    """Return ``competencia`` as days since the epoch, the key used for monthly row counts."""
    return F.unix_date("competencia")


def month_bit(year_month: Column) -> Column:
    """Map a yyyyMM month to one of 64 bits, so that a set of months fits in one bitmask."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), year_month.try_cast("int")
    )


@dataclass(frozen=True)
class MonthPartitioner:
    """Packs months into evenly sized partitions. ``sizes`` holds the row count of each month.

    A large month spans several partitions, and small months share one. Within a month, a row's
    hash determines its partition.
    """

    sizes: Mapping[int, int]
    task_rows: int

    @classmethod
    def of(cls, spark: SparkSession, sizes: Mapping[int, int]) -> MonthPartitioner:
        """Size the partitions once, so DataFrames stay co-partitioned if the executor count changes."""
        rows_per_task = math.ceil(sum(sizes.values()) / task_count(spark))
        return cls(sizes, min(max(rows_per_task, _MIN_TASK_ROWS), _MAX_TASK_ROWS))

    def of_rows(self, df: DataFrame, row_hash: Column) -> DataFrame:
        """Add ``SLOT`` and repartition by it. Rows from unknown months may go to any partition."""
        total_rows = sum(self.sizes.values())
        task_rows = self.task_rows
        # Put the largest months first, so the linear search ends early for most rows.
        months = sorted(self.sizes, key=self.sizes.get, reverse=True)
        partition_spans = [self.sizes[month] / task_rows for month in months]
        month_index = (
            F.array_position(literal_array(months, "int"), month_key()).cast("int") - 1
        )
        start, span = (
            F.get(literal_array(values, "double"), month_index)
            for values in (accumulate(partition_spans, initial=0.0), partition_spans)
        )
        # Use at least two partitions, because Spark would reshuffle a single one for a join.
        num_partitions = max(math.ceil(total_rows / task_rows), 2)
        fraction = F.pmod(row_hash, F.lit(_HASH_RANGE)) / _HASH_RANGE
        partition_id = F.coalesce(
            (start + span * fraction).cast("int"), F.hash(row_hash)
        )
        slot = F.pmod(partition_id, num_partitions) + num_partitions * F.pmod(
            row_hash, 2**31 // num_partitions
        ).cast("int")
        # If the key were nullable, a join would add a null filter that repeats the whole expression.
        return df.withColumn(SLOT, F.coalesce(slot, F.lit(0))).repartitionById(
            num_partitions, SLOT
        )

    def of_companions(
        self, df: DataFrame, row_hash: Column, month_mask_col: str
    ) -> DataFrame:
        """Replicate each row once to every slot that its hash maps to for a month in its bitmask."""
        dates = F.transform(
            literal_array(self.sizes, "int"), lambda day: F.date_from_unix_date(day)
        )
        exploded_df = df.withColumn("competencia", F.explode(dates))
        year_month = F.year("competencia") * 100 + F.month("competencia")
        matching_df = exploded_df.where(
            month_bit(year_month).bitwiseAND(F.col(month_mask_col)) != 0
        )
        return self.of_rows(matching_df, row_hash).drop("competencia").distinct()
