"""Incrementally maintain a cleaned, typed table from a folder of CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import FILE_ID, Table
from caretally.operators import cleaning
from caretally.parallel import map_concurrently
from caretally.sources import csv_extracts, warehouse
from caretally.sources.commits import AppendTable
from caretally.sources.csv_extracts import CORRUPT_RECORD, DEFAULT_DIALECT, Dialect
from caretally.streaming.job import StreamJob

CLEANED = Table(
    "extrato_limpo",
    {
        FILE_ID: "bigint",
        "competencia": "date",
        "cnes_codigo": "string",
        "nome": "string",
        "complexidade": "string",
        "cod_grupo": "string",
        "grupo": "string",
        "cod_subgrupo": "string",
        "cod_procedimento": "string",
        "procedimento": "string",
        "quantidade": "int",
        "cod_carater_atendimento": "string",
        "cod_forma_organizacao": "string",
    },
)
QUARANTINE = warehouse.QUARANTINE.with_columns(**{CORRUPT_RECORD: "string"})


class CsvCleaningJob(StreamJob):
    """Cleans each file from :func:`csv_extracts.stream_folder` once. Bad rows never fail the job."""

    def __init__(
        self, spark: SparkSession, folder: str, dialect: Dialect = DEFAULT_DIALECT
    ):
        super().__init__(spark, folder)
        self.dialect = dialect

    def cleaned(self) -> DataFrame:
        return self.table(AppendTable, CLEANED).read()

    def quarantine(self) -> DataFrame:
        """Return invalid records with their validation errors and corrupt ones with their raw text."""
        return self.table(AppendTable, QUARANTINE).read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = csv_extracts.number_lines(batch_df, self.dialect)
        records = csv_extracts.records(lines)
        corrupt_df = csv_extracts.broken_lines(lines).withColumn(
            "defects", F.lit([CORRUPT_RECORD])
        )
        rejected_df = cleaning.unsound_rows(records).unionByName(
            corrupt_df, allowMissingColumns=True
        )
        outputs = {
            CLEANED: cleaning.sound_rows(records),
            QUARANTINE: rejected_df.hint("rebalance"),
        }

        def write_output(table_def: Table) -> None:
            self.table(AppendTable, table_def).append_once(outputs[table_def], batch_id)

        map_concurrently(self.spark, write_output, list(outputs))
