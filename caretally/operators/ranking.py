"""Ranking and row numbering without moving a whole group into one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.sources.literals import literal_array
from caretally.sources.scratch import materialize

# The low 33 bits of ``monotonically_increasing_id`` are the 0-based row index within a partition.
ROW_INDEX_MASK = (1 << 33) - 1


def top_per_group(
    rows: DataFrame,
    group: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Spark applies the limit in each partition before the shuffle, so a huge group costs no more to
    shuffle than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).where(F.col(name) <= count)


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Assign consecutive row numbers starting at 1. ``order`` must have no ties.

    The sort range-partitions the rows, and each partition is offset by the row count before it.
    """
    local_row_number = F.monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) + 1
    numbered_df = materialize(
        rows.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), name: local_row_number}
        )
    )
    if len(numbered_df.inputFiles()) > 1:
        sizes = dict(numbered_df.groupBy("_range").count().collect())
        ordered_sizes = [
            sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
        ]
        offset = literal_array([0, *accumulate(ordered_sizes)], "bigint")[
            F.col("_range")
        ]
        numbered_df = numbered_df.withColumn(name, F.col(name) + offset)
    return numbered_df.drop("_range")
