"""Compute multiple aggregations of a DataFrame in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.sources.scratch import materialize


def aggregate_grouping_sets(
    rows: DataFrame, groupings: Sequence[Sequence[str]], aggregates: Sequence[Column]
) -> list[DataFrame]:
    """Return the materialized ``rows.groupBy(*grouping).agg(*aggregates)`` for each grouping."""
    keys = list(dict.fromkeys(chain(*groupings)))
    grouped = rows.groupingSets(groupings, *keys)
    aggregated = materialize(
        grouped.agg(F.grouping_id().alias("_grouping"), *aggregates)
    )

    def select_grouping(grouping: Sequence[str]) -> DataFrame:
        # The grouping ID has a bit set for each key excluded from the grouping set.
        excluded_key_bits = {
            key: 1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping
        }
        grouping_rows = aggregated.where(
            F.col("_grouping") == sum(excluded_key_bits.values())
        )
        return grouping_rows.drop("_grouping", *excluded_key_bits)

    return [select_grouping(grouping) for grouping in groupings]
