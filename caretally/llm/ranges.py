"""Deterministic range partitioning, independent of row order and cluster configuration.

Spark's own range partitioning samples by partition, so its boundaries differ from run to run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.frames import hash_to_uniform

# Caps the shard count to bound the sample size. At the cap, shards exceed their target weight.
MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 32


def nulls_last_sort_key(identifier: Column, tie_breaker: Column) -> Column:
    """Build a sort key that orders by id, nulls last, and then by a tie-breaking hash."""
    return F.struct(
        identifier.isNull().alias("missing"),
        F.coalesce(identifier, F.lit(0)).alias("id"),
        tie_breaker.alias("tie"),
    )


def _sample_range_boundaries(
    df: DataFrame, key: Column, weight: Column, draw: Column, target: int
) -> list[str]:
    """Return the shard boundary keys as JSON, sampling rows in proportion to their weight."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    n_shards = min(math.ceil(total_weight / target), MAX_SHARDS)
    if n_shards < 2:
        return []
    sample_df = df.where(
        hash_to_uniform(draw) < weight * (n_shards * _SAMPLES_PER_SHARD / total_weight)
    )
    keys = (
        sample_df.select(key.alias("key"))
        .distinct()
        .select("key", F.to_json("key"))
        .collect()
    )
    keys.sort()
    boundary_indices = {
        len(keys) * shard // n_shards for shard in range(1, n_shards)
    } - {0}
    return [keys[index][1] for index in sorted(boundary_indices)]


def _find_shard_index(key: Column, boundaries: Column, n_boundaries: int) -> Column:
    """Count the boundaries less than or equal to the key, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= key, index + step
        ).otherwise(index)

    steps = [F.lit(1 << power) for power in reversed(range(n_boundaries.bit_length()))]
    return F.aggregate(F.array(*steps), F.lit(0), advance) if n_boundaries else F.lit(0)


def range_partition_and_sort(
    df: DataFrame,
    key: Column,
    *,
    weight: Column,
    draw: Column,
    shard_weight: int,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``shard`` column and repartition so each partition holds one shard, sorted by key.

    Args:
        key: A struct of non-null booleans and integers. Equal keys go to the same shard.
        draw: A hash of the row that determines whether it is sampled to compute the boundaries.
        shard_weight: The target total weight per shard.
        keys_like: An optional DataFrame with the same keys and weights that is cheaper to scan
            twice.
    """
    boundaries = _sample_range_boundaries(
        df if keys_like is None else keys_like, key, weight, draw, shard_weight
    )
    keyed_df = df.withColumn("_key", key)
    key_type = keyed_df.schema["_key"].dataType.simpleString()
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), f"array<{key_type}>"
    )
    sharded_df = keyed_df.withColumn(
        "shard", _find_shard_index(F.col("_key"), boundary_array, len(boundaries))
    )
    return (
        sharded_df.repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("_key")
        .drop("_key")
    )
