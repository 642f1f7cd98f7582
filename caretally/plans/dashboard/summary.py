"""Summary table that serves any dashboard filter without reading the fact table."""

from pyspark.sql import DataFrame, SparkSession

from caretally.model import Table
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.commits import OverwriteTable
from caretally.sources.tables import read_star

GRAIN = {
    "competencia": "date",
    "estabelecimento": "string",
    "especialidade": "string",
    "categoria_atendimento": "string",
}
SUMMARY = Table("resumo_painel", {**GRAIN, "facts": "bigint", "total": "bigint"})


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return OverwriteTable(spark, path, SUMMARY).read()


def write_summary(spark: SparkSession, star: Star, path: str) -> DataFrame:
    """Overwrite and return the summary. Readers see the previous version until the write commits."""
    OverwriteTable(spark, path, SUMMARY).write(star.totals(*GRAIN))
    return read_summary(spark, path)


@report
def dashboard_summary_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the totals by month, facility name, specialty and category.

    Any filter selection gives the same results from this table as from the fact table, at a
    fraction of the cost.
    """
    path = target or scratch.new_folder(spark, "summary")
    return write_summary(spark, read_star(spark, data_dir), path)
