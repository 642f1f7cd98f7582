"""Base class for Structured Streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caretally.model import Table
from caretally.sources import scratch
from caretally.sources.commits import CommittedTable

DEFAULT_TRIGGER_INTERVAL = "30 seconds"

Stored = TypeVar("Stored", bound=CommittedTable)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one folder.

    After a failure Spark replays the last micro-batch with the same batch id, so ``apply`` must
    be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, table_cls: type[Stored], table_def: Table) -> Stored:
        return table_cls(self.spark, f"{self.folder}/{table_def.name}", table_def)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch."""

    def start(
        self, stream_df: DataFrame, period: str = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start a query that triggers every ``period`` until it is stopped."""
        return self._start(stream_df, processingTime=period)

    def drain(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._start(stream_df, availableNow=True).awaitTermination()

    def _start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger_options)
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            if self.output_mode != "append":
                # Evaluating a stateful aggregation commits its state, so it must run exactly once.
                # Its session also has adaptive execution disabled, so move the rows to the job's session.
                batch_df = scratch.materialize(batch_df, self.spark)
            self.apply(batch_df, batch_id)
