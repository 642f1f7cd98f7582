"""Totals by facility and month, maintained from the raw stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import category_totals
from caretally.model import EXTRACT, FILE_ID, Table
from caretally.operators import cleaning
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.commits import MonthlyOverwriteTable
from caretally.sources.tables import stream_table
from caretally.streaming.job import StreamJob

KEY = {"cnes_codigo": "string", "competencia": "date"}
_MEASURES = ("row_count", "total", "ambulatorial", "emergencia", "last_arquivo_id")
FACILITY_MONTHS = Table(
    "total_estabelecimento", {**KEY, **dict.fromkeys(_MEASURES, "bigint")}
)


class FacilityMonthTotals(StreamJob):
    """Keeps running totals in Spark's state store and upserts the changed rows into a table.

    There is no watermark, because late data can arrive for any month. Each batch holds cumulative
    totals rather than deltas, so the upsert is idempotent.
    """

    output_mode = "update"

    def totals(self) -> DataFrame:
        return self.table(MonthlyOverwriteTable, FACILITY_MONTHS).read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            cleaning.with_category(cleaning.sound_rows(stream_df))
            .groupBy(*KEY)
            .agg(
                F.count("*").alias("row_count"),
                *category_totals("quantidade"),
                F.max(FILE_ID).alias("last_arquivo_id"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table(MonthlyOverwriteTable, FACILITY_MONTHS)
        unchanged_df = table.read_months_of(batch_df).join(
            batch_df, list(KEY), "left_anti"
        )
        table.replace_months(unchanged_df.unionByName(batch_df))


@report
def stream_facility_month_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the extracts into totals by facility and month, and return the maintained table.

    Only valid rows are counted, however late they arrive. If ``target`` is set, the next run reads
    only new files.
    """
    job = FacilityMonthTotals(
        spark, target or scratch.new_folder(spark, "facility-months")
    )
    job.drain(stream_table(spark, data_dir, EXTRACT))
    return job.totals()
