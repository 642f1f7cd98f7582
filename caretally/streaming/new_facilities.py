"""Detect facility codes that are not yet in the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caretally.model import FACILITY, FILE_ID, LINE_NUMBER, Table
from caretally.operators.cleaning import kept_rows
from caretally.operators.members import get_first_rows_of_new_codes
from caretally.sources.commits import AppendTable
from caretally.streaming.job import StreamJob

ANNOUNCEMENTS = Table(
    "estabelecimento_novo",
    {
        FACILITY.code: "string",
        "nome": "string",
        FILE_ID: "bigint",
        LINE_NUMBER: "bigint",
    },
)


class NewFacilityDetector(StreamJob):
    """Emits each new facility code once, with the first row it appears in.

    The output table doubles as the deduplication state. ``read_facilities`` is called for every
    batch and returns the stored facility dimension.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_facilities: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self._read_facilities = read_facilities
        self._announced = self.table(AppendTable, ANNOUNCEMENTS)

    def announcements(self) -> DataFrame:
        return self._announced.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return kept_rows(stream_df).select(*ANNOUNCEMENTS.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        known_df = self._read_facilities().unionByName(
            self.announcements(), allowMissingColumns=True
        )
        self._announced.append_once(
            get_first_rows_of_new_codes(batch_df, known_df, FACILITY), batch_id
        )
