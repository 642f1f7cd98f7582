"""Approximate top-k selection from a table of counts, without sorting it."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.frames import hash_to_uniform
from caretally.sources.literals import literal_array

_LEVELS_PER_DOUBLING = 16


def build_top_k_filter(
    counts: DataFrame, item_col: str, k: int, group: Column
) -> Column:
    """Build a filter that matches approximately the top ``k`` rows per group, and never more.

    The filter is a minimum ``count`` threshold derived from a histogram. Ties are broken by a hash
    of ``item_col``. Group ids start at 0.
    """
    level = F.floor(
        _LEVELS_PER_DOUBLING
        * F.log2(F.col("count") + hash_to_uniform(F.xxhash64(item_col)))
    )
    histogram = (
        counts.groupBy(group.alias("group"), level.alias("level")).count().collect()
    )
    running_totals, thresholds = Counter(), Counter()
    for group_id, bin_level, n_rows in sorted(histogram, reverse=True):
        running_totals[group_id] += n_rows
        if running_totals[group_id] > k:
            thresholds.setdefault(group_id, bin_level + 1)
    min_levels = [
        thresholds[group_id] for group_id in range(max(running_totals, default=0) + 1)
    ]
    return level >= F.get(literal_array(min_levels, "long"), group.cast("int"))
