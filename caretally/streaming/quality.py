"""Streaming data quality metrics: running counts by file and defect type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import EXTRACT, FILE_ID, Table
from caretally.operators import cleaning
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.commits import OverwriteTable
from caretally.sources.tables import stream_table
from caretally.streaming.job import StreamJob


class QualityMonitor(StreamJob):
    """Publishes the counts for all files after every batch. A file may span batches."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._flags = {
            f"bad_{name}": condition for name, condition in cleaning.defects().items()
        }
        column_types = dict.fromkeys(
            [FILE_ID, "row_count", "sound_rows", *self._flags], "bigint"
        )
        table_def = Table(
            "qualidade_arquivo", {**column_types, "defect_share": "double"}
        )
        self._counts = self.table(OverwriteTable, table_def)

    def counts(self) -> DataFrame:
        return self._counts.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        has_defect = cleaning.any_of({name: F.col(name) for name in self._flags})
        return (
            stream_df.withColumns(self._flags)
            .groupBy(FILE_ID)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(~has_defect).alias("sound_rows"),
                *[F.count_if(name).alias(name) for name in self._flags],
                (F.count_if(has_defect) / F.count("*")).alias("defect_share"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.replace(batch_df)


@report
def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the extracts through the quality monitor and return its final counts.

    The result has one row per file. An input row with several defects is counted under each defect
    type, but only once in ``defect_share``.
    """
    job = QualityMonitor(spark, target or scratch.new_folder(spark, "quality"))
    job.drain(stream_table(spark, data_dir, EXTRACT))
    return job.counts()
