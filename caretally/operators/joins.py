"""Lookup joins that broadcast small tables and fall back to a salted shuffle join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from caretally.parallel import map_concurrently, task_count
from caretally.sources.scratch import materialize

BROADCAST_SETTING = "spark.caretally.broadcastBytes"
BROADCAST_BYTES = 64 << 20

_ONE_TASK_BYTES = 1 << 20
# Size limit for a table that is broadcast repeatedly within one job.
_REPEATED_BYTES = 2 << 20
_FIELD_OVERHEAD = 16
# Per-row overhead in the join's hash table, in bytes.
_ROW_OVERHEAD = 48
_SIZE_CACHE_MAX_ENTRIES = 256


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        content_bytes = F.lit(0)
    else:
        content_bytes = F.octet_length(F.to_json(field.name))
    return F.coalesce(content_bytes, F.lit(0)) + _FIELD_OVERHEAD


def _estimate_plan_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_empty_by_plan(rows: DataFrame) -> bool:
    """Check whether the query plan alone proves there are no rows, as for an unwritten table."""
    max_rows = rows._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small input to one partition so that aggregating it needs no shuffle."""
    return rows.coalesce(1) if _estimate_plan_bytes(rows) <= _ONE_TASK_BYTES else rows


@dataclass(frozen=True, eq=False)
class _PlanCacheKey:
    """A cache key that treats DataFrames with the same query plan and input files as equal."""

    rows: DataFrame
    plan: int
    files: frozenset[str]
    estimate: int

    def __eq__(self, other: _PlanCacheKey) -> bool:
        return hash(self) == hash(other) and self.rows.sameSemantics(other.rows)

    def __hash__(self) -> int:
        return hash((self.plan, self.files, self.estimate))


@lru_cache(maxsize=_SIZE_CACHE_MAX_ENTRIES)
def _measure_size_bytes(contents: _PlanCacheKey) -> int:
    rows = coalesce_if_small(contents.rows)
    row_count, *column_sizes = rows.agg(
        F.count("*"), *map(F.sum, map(_estimate_field_bytes, rows.schema))
    ).first()
    return row_count * _ROW_OVERHEAD + sum(size or 0 for size in column_sizes)


def _size(rows: DataFrame) -> int:
    files = frozenset(rows.inputFiles())
    return _measure_size_bytes(
        _PlanCacheKey(rows, rows.semanticHash(), files, _estimate_plan_bytes(rows))
    )


def fits_broadcast(members: DataFrame) -> bool:
    """Check whether the table is within the broadcast threshold.

    The size is measured from the data because the optimizer only knows the compressed size,
    which may be thousands of times smaller. Measurements are cached.
    """
    threshold = int(
        members.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
    return threshold >= 0 and _size(members) <= threshold


def fits_broadcast_by_key(members_by_key: Mapping[str, DataFrame]) -> dict[str, bool]:
    """Run :func:`fits_broadcast` on several tables concurrently."""
    if not members_by_key:
        return {}
    spark = next(iter(members_by_key.values())).sparkSession
    keys = list(members_by_key)
    return map_concurrently(
        spark, lambda key: fits_broadcast(members_by_key[key]), keys
    )


def lookup(
    rows: DataFrame,
    members: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table of any size, handling skewed join keys.

    Args:
        members: The lookup table. It may be read twice, so materialize it if it is expensive.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Columns of ``rows`` that vary within a join key, used to compute the salt.
        keys_like: A cheaper DataFrame to scan for hot keys instead of ``rows``.
    """
    keys = listed(on)
    if fits_broadcast(members):
        return rows.join(F.broadcast(members), keys, how)
    return salted_join(rows, members, keys, how, listed(spread_by), keys_like)


def lookup_all(
    rows: DataFrame,
    members_by_key: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    repeated: bool = False,
) -> DataFrame:
    """Apply one :func:`lookup` per join key, without recomputing earlier joins to find hot keys.

    Set ``repeated`` when the same lookup tables are joined many times. Each broadcast would
    collect them to the driver again, so only very small tables are broadcast in that case.
    """
    joined = rows
    can_broadcast = fits_broadcast_by_key(members_by_key)
    for key, members in members_by_key.items():
        if can_broadcast[key] and not (repeated and _size(members) > _REPEATED_BYTES):
            joined = _broadcast_join(joined, members, key, how)
        else:
            joined = salted_join(
                joined, members, [key], how, listed(spread_by), rows, can_broadcast[key]
            )
    return joined


def _broadcast_join(
    rows: DataFrame, members: DataFrame, key: str, how: str
) -> DataFrame:
    """Compute ``rows.join(broadcast(members), key, how)``, looking up string keys by hash.

    Spark probes a broadcast table much faster with numeric keys than with strings. The strings
    are also compared, so hash collisions do not produce false matches.
    """
    if not rows.schema[key].dataType == members.schema[key].dataType == StringType():
        return rows.join(F.broadcast(members), key, how)
    key_hash = f"{key}_hash"
    member_key = "_member_key"
    member_hash = "_member_hash"
    members = members.withColumn(member_hash, F.xxhash64(key)).withColumnRenamed(
        key, member_key
    )
    # Use between() because an equality would make the string a join key again.
    join_condition = (F.col(key_hash) == F.col(member_hash)) & F.col(key).between(
        F.col(member_key), F.col(member_key)
    )
    joined = rows.withColumn(key_hash, F.xxhash64(key)).join(
        F.broadcast(members), join_condition, how
    )
    return joined.select(
        key, *joined.drop(key, key_hash, member_key, member_hash).columns
    )


def salted_join(
    rows: DataFrame,
    members: DataFrame,
    keys: list[str],
    how: str,
    spread_by: list[str],
    keys_like: DataFrame | None = None,
    use_shuffle_hash: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts each key in proportion to its share of the rows.

    Only keys with more than one task's share are salted. There are fewer of those than tasks,
    which bounds both their broadcast and the replication of lookup rows. The salt is a hash of
    the row and its partition ID. This spreads even identical rows, and a retried task assigns
    every row the same salt as before.

    Set ``use_shuffle_hash`` if the lookup table is known to fit in a task's memory. This stops
    Spark from choosing a sort-merge join or switching to a broadcast join.
    """
    spark = rows.sparkSession
    num_tasks = max(
        task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_slices = 4 * num_tasks
    # Count keys by hash bucket so the result stays small for high-cardinality keys.
    bucket = F.pmod(F.xxhash64(*keys), F.lit(64 * num_slices))
    key_source = rows if keys_like is None else keys_like
    bucket_counts = materialize(key_source.groupBy(bucket.alias("_slot")).count())
    total_rows = bucket_counts.agg(F.sum("count")).first()[0] or 1
    hot_buckets = F.broadcast(
        bucket_counts.select(
            "_slot",
            F.ceil(F.col("count") / total_rows * num_slices).cast("int").alias("_ways"),
        ).where(F.col("_ways") > 1)
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_slot", bucket).join(hot_buckets, "_slot", "left")
        return bucketed.withColumn("_salt", salt).drop("_slot", "_ways")

    salted_rows = add_salt(
        rows, F.pmod(F.hash(*spread_by, F.spark_partition_id()), num_salts)
    )
    replicated = add_salt(members, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    replicated = replicated.hint("shuffle_hash") if use_shuffle_hash else replicated
    return salted_rows.join(replicated, [*keys, "_salt"], how).drop("_salt")


def anti_join_after_aggregate(
    aggregated: DataFrame, existing: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the aggregated rows whose key is not in ``existing``.

    The optimizer would push a plain anti join below the aggregate, where it shuffles every input
    row by a potentially skewed key. An outer join is not pushed down. Both sides are already
    grouped by the key, so a sort-merge join is used instead of a broadcast.
    """
    existing_keys = (
        existing.select(*listed(on))
        .distinct()
        .withColumn("_known", F.lit(True))
        .hint("merge")
    )
    return (
        aggregated.join(existing_keys, listed(on), "left")
        .where(F.col("_known").isNull())
        .drop("_known")
    )


def union_all(dfs: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def listed(names: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)
