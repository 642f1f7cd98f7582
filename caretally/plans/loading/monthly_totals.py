"""Materialized totals by month, facility and category, updated incrementally from new extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.model import EXTRACT, Table
from caretally.operators import cleaning
from caretally.operators.star import Star
from caretally.parallel import run_concurrently
from caretally.plans.loading import receipts
from caretally.reports import report
from caretally.sources import scratch, turns
from caretally.sources.commits import AppendTable, MonthlyOverwriteTable
from caretally.sources.tables import read_star, read_table

KEY = {
    "competencia": "date",
    "cnes_codigo": "string",
    "categoria_atendimento": "string",
}
TOTALS = Table(
    "total_mensal",
    {**KEY, "total": "bigint", "previous_total": "bigint", "changed_by": "string"},
)
MERGED_FILES = Table(
    "arquivo_somado", dict.fromkeys(receipts.RECEIPT_COLUMNS, "bigint")
)


class MonthlyTotals:
    """A monthly totals table and its log of merged files, stored under one folder.

    A merge writes its file receipts first, under the commit name that its totals will use. The
    receipts take effect only once those totals are committed, so an interrupted merge is neither
    lost nor applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._totals = MonthlyOverwriteTable(spark, f"{folder}/{TOTALS.name}", TOTALS)
        self._files = AppendTable(spark, f"{folder}/{MERGED_FILES.name}", MERGED_FILES)

    def started(self) -> bool:
        return bool(self._totals.commits())

    def start_from(self, star: Star) -> None:
        """Initialize the totals from the star schema's view rows."""
        if self.started():
            raise ValueError(f"There are totals in {self._totals.path} already")
        audit_cols = {
            name: F.lit(None).cast(TOTALS.types[name]) for name in TOTALS.columns[-2:]
        }
        self._totals.replace_months(star.totals(*KEY).withColumns(audit_cols))

    def merged_files(self) -> DataFrame:
        return self._files.read(
            sorted(set(self._files.commits()) & set(self._totals.commits()))
        )

    def merge(self, extract: DataFrame) -> str:
        """Merge valid, unprocessed rows into the totals and return the commit name.

        Only months with new rows are rewritten, however old they are. As in a load, a file may be
        appended to, but it is rejected if previously merged lines have changed.
        """
        with turns.turn(self._spark, self._folder), scratch.scope(self._spark):
            return self._merge(extract)

    def _merge(self, extract: DataFrame) -> str:
        commit = self._totals.new_commit()
        new_rows = receipts.get_unread_rows(self.merged_files(), extract)
        valid_rows = cleaning.with_category(cleaning.sound_rows(new_rows))
        increments = valid_rows.groupBy(*KEY).agg(F.sum("quantidade").alias("added"))
        changes, _ = run_concurrently(
            self._spark,
            lambda: scratch.materialize(increments),
            lambda: self._files.write(receipts.build_receipts(new_rows), commit),
        )
        merged = self._totals.read_months_of(changes).join(changes, list(KEY), "full")
        updates = {
            "total": F.zeroifnull("total") + F.zeroifnull("added"),
            "previous_total": F.nvl2("added", "total", "previous_total"),
            "changed_by": F.nvl2("added", F.lit(commit), "changed_by"),
        }
        return self._totals.replace_months(merged.withColumns(updates), commit)

    def read(self) -> DataFrame:
        return self._totals.read().select(*KEY, "total")

    def effect_of(self, commit: str) -> DataFrame:
        """Return every total with the change made by ``commit``, which must be the latest merge."""
        is_changed = F.col("changed_by").eqNullSafe(commit)
        previous_total = F.when(is_changed, F.col("previous_total")).otherwise(
            F.col("total")
        )
        action = F.when(~is_changed, "unchanged").when(
            previous_total.isNull(), "inserted"
        )
        return self._totals.read().select(
            *KEY,
            previous_total.alias("previous_total"),
            (F.col("total") - F.zeroifnull(previous_total)).alias("added"),
            "total",
            action.otherwise("updated").alias("merge_action"),
        )


@report
def merge_monthly_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the extracts into the stored star schema's monthly totals and report the changes.

    ``merge_action`` is ``inserted``, ``updated`` or ``unchanged``. Late-arriving rows restate the
    month they belong to, and previously merged lines are skipped.
    """
    totals = MonthlyTotals(spark, target or scratch.new_folder(spark, "totals"))
    if not totals.started():
        totals.start_from(read_star(spark, data_dir))
    return totals.effect_of(totals.merge(read_table(spark, data_dir, EXTRACT)))
