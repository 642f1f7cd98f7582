"""Streaming ingestion of extracts into the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession

from caretally.model import FILE_ID, LINE_NUMBER, Table
from caretally.operators.source_order import FILE_POSITION
from caretally.plans.loading.batch import Batch, store
from caretally.plans.loading.receipts import ChangedFileError
from caretally.plans.loading.tolerant import load
from caretally.sources import csv_extracts
from caretally.sources.commits import AppendTable
from caretally.sources.csv_extracts import DEFAULT_DIALECT, Dialect, ExtractFile
from caretally.sources.literals import literal_table
from caretally.sources.warehouse import Warehouse
from caretally.streaming.job import StreamJob

CORRUPT_RECORDS = Table(
    "linha_quebrada",
    {FILE_ID: "bigint", LINE_NUMBER: "bigint", csv_extracts.CORRUPT_RECORD: "string"},
)
REJECTED_FILES = Table(
    "arquivo_recusado", {FILE_ID: "bigint", "path": "string", "reason": "string"}
)

log = logging.getLogger(__name__)


class IngestJob(StreamJob):
    """Ingests a stream of extract rows, with one warehouse load per micro-batch.

    A file's lines must arrive together or in ascending order. The warehouse's load receipts track
    which lines have been read, so replaying a batch is idempotent even if the checkpoint is lost.
    Lines that arrive out of order fail the query.
    """

    def __init__(self, spark: SparkSession, folder: str, warehouse: Warehouse):
        super().__init__(spark, folder)
        self.warehouse = warehouse

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        load(self.warehouse, batch_df)


class CsvIngestJob(IngestJob):
    """Ingests files from :func:`csv_extracts.stream_folder` without failing on bad lines or files.

    Corrupt records are quarantined, as is any file that differs from one loaded under the same id.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        dialect: Dialect = DEFAULT_DIALECT,
    ):
        super().__init__(spark, folder, warehouse)
        self.dialect = dialect

    def broken_lines(self) -> DataFrame:
        return self.table(AppendTable, CORRUPT_RECORDS).read()

    def refused_files(self) -> DataFrame:
        return self.table(AppendTable, REJECTED_FILES).read()

    def _refuse(self, files: list[ExtractFile], batch_id: int) -> None:
        reason = "differs from the file that was loaded under its id"
        log.warning(
            "Set aside, because each %s: %s", reason, [file.path for file in files]
        )
        rows = [(file.file_id, file.path, reason) for file in files]
        rejected_df = literal_table(self.spark, rows, REJECTED_FILES.types)
        self.table(AppendTable, REJECTED_FILES).append_once(rejected_df, batch_id)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines, files = csv_extracts.number_lines_in_load_order(batch_df, self.dialect)
        corrupt_records = csv_extracts.broken_lines(lines)
        self.table(AppendTable, CORRUPT_RECORDS).append_once(corrupt_records, batch_id)
        records = csv_extracts.records(lines)
        with self.warehouse.writing():
            try:
                pending_batch = Batch.unread(
                    self.warehouse, records, file=FILE_POSITION
                )
            except ChangedFileError as error:
                self._refuse(
                    [file for file in files if file.file_id in error.file_ids], batch_id
                )
                accepted_records = records.where(~records[FILE_ID].isin(error.file_ids))
                pending_batch = Batch.unread(
                    self.warehouse, accepted_records, file=FILE_POSITION
                )
            store(self.warehouse, pending_batch)
