"""Spark session settings. None of them affects results, and the library works with any session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import lru_cache, wraps

from pyspark.sql import DataFrame, SparkSession

START_UP_SETTINGS = {
    "spark.app.name": "caretally",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default cache of 100, forcing every load to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

TUNING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding the sort, when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These tables compress so well that a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_MAX_OPEN_FILES = 32
# Spark recompiles generated code for each session, so writer sessions are cached and reused.
_SESSION_CACHE_SIZE = 4


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply any ``TUNING_SETTINGS`` not already set by the user or the cluster."""
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tuned(entry_point: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an entry point to call :func:`tune_session` on its first argument, the session."""

    @wraps(entry_point)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return entry_point(tune_session(spark), *args, **kwargs)

    return wrapper


@lru_cache(maxsize=_SESSION_CACHE_SIZE)
def _get_sibling_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.difference(session.conf.getAll.items()):
        session.conf.set(key, value)
    return session


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return the same DataFrame in a session with concurrent output file writers enabled.

    Each task keeps one file open per output partition, so rows need not be sorted by partition.
    Spark sorts a task's remaining rows only beyond ``_MAX_OPEN_FILES`` or the user's own limit. The
    setting is applied in a separate session because changing it could break writes in progress.
    """
    spark = df.sparkSession
    view_name = f"caretally_{uuid.uuid4().hex}"
    if int(spark.conf.get(OPEN_FILES_SETTING)) > 0:
        return df
    settings = {**spark.conf.getAll, OPEN_FILES_SETTING: str(_MAX_OPEN_FILES)}
    writer_session = _get_sibling_session(spark, frozenset(settings.items()))
    df.createGlobalTempView(view_name)
    try:
        return writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session with the given settings."""
    builder = SparkSession.builder.config(map={**START_UP_SETTINGS, **(settings or {})})
    return tune_session(builder.getOrCreate())
