"""Answer dashboard requests as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import REQUESTS, Table
from caretally.operators.dashboard import CATEGORY, FACILITY_NAME, SPECIALTY
from caretally.operators.requests import compute_answers
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.commits import AppendTable
from caretally.sources.tables import read_star, stream_table
from caretally.streaming.job import StreamJob

ANSWERS = Table(
    "resposta_painel",
    {
        "consulta_id": "bigint",
        "total": "bigint",
        "ambulatorial": "bigint",
        "emergencia": "bigint",
        "top_estabelecimento": "string",
        "top_total": "bigint",
    },
)


class RequestAnsweringJob(StreamJob):
    """Appends one answer per request.

    ``read_summary`` is called for every batch and returns totals pre-aggregated by at least facility
    name, specialty and category, such as the dashboard's summary table. The fact table is not read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_summary: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self._read_summary = read_summary
        self._answers = self.table(AppendTable, ANSWERS)

    def answers(self) -> DataFrame:
        return self._answers.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        top_facility = F.get("top", 0)
        answers_df = compute_answers(
            batch_df, self._read_summary(), [CATEGORY], count=1
        ).withColumns(
            {
                "top_estabelecimento": top_facility[FACILITY_NAME],
                "top_total": top_facility["total"],
            }
        )
        self._answers.append_once(answers_df, batch_id)


@report
def stream_filter_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the dashboard requests against the stored star schema and return all answers.

    The result has one row per request, with its totals and its top facility by volume. If ``target``
    is set, the next run processes only new requests.
    """
    summary = scratch.materialize(
        read_star(spark, data_dir).totals(FACILITY_NAME, SPECIALTY, CATEGORY)
    )
    job = RequestAnsweringJob(
        spark, target or scratch.new_folder(spark, "answers"), lambda: summary
    )
    job.drain(stream_table(spark, data_dir, REQUESTS))
    return job.answers()
