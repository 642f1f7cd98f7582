"""Incrementally refresh the dashboard from a stream of facts."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caretally.model import DIMENSIONS, FACT, Table
from caretally.operators import dashboard
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources import scratch
from caretally.sources.commits import OverwriteTable, number_of
from caretally.sources.tables import read_star, stream_table
from caretally.sources.warehouse import Warehouse
from caretally.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob

PANEL_TOTALS = Table(
    "total_painel",
    {"panel": "string", "competencia": "date", "label": "string", "total": "bigint"},
)
PANELS = Table(
    "painel",
    {
        "panel": "string",
        "ordinal": "int",
        "competencia": "date",
        "label": "string",
        "total": "bigint",
        "rate": "double",
        "consultado_text": "string",
    },
)


class LiveDashboard(StreamJob):
    """Adds each micro-batch of facts to running totals and rebuilds the stored panels from them.

    Processed facts are never reread. ``read_members`` is called for every batch and returns the
    star schema whose dimensions are joined to the facts, so new dimension members are picked up.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_members: Callable[[], Star]
    ):
        super().__init__(spark, folder)
        self._read_members = read_members
        self._totals = self.table(OverwriteTable, PANEL_TOTALS)
        self._panels = self.table(OverwriteTable, PANELS)

    def panels(self) -> DataFrame:
        """Return the latest panels with their timestamp, or an empty dashboard if never refreshed."""
        return self._panels.read() if self._panels.commits() else self._drawn()

    def _drawn(self) -> DataFrame:
        return dashboard.with_query_timestamp(dashboard.panels(self._totals.read()))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        foreign_keys = [dimension.id for dimension in DIMENSIONS]
        return stream_df.select("competencia", *foreign_keys, "quantidade")

    def _add(self, previous_totals: DataFrame, facts: DataFrame, commit: str) -> None:
        batch_totals = dashboard.compute_panel_totals(
            self._read_members().replace(FACT, facts)
        )
        grouped = previous_totals.unionByName(batch_totals).groupBy(
            "panel", "competencia", "label"
        )
        self._totals.replace(grouped.agg(F.sum("total").alias("total")), commit)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._totals.has(batch_id):
            self._add(self._totals.read(), batch_df, self._totals.new_commit(batch_id))
        self._panels.replace(self._drawn())


class WarehouseDashboard(LiveDashboard):
    """A live dashboard for one set of filters, driven by ``Warehouse.finished_loads``.

    The commit name of the totals records the last load included, as a high-water mark. Each refresh
    adds the finished loads after it, so every load is counted exactly once, wherever either job was
    interrupted. After a reset, or a load that withdraws a file, the totals are fully recomputed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        facilities: Sequence[str] | None = None,
        specialties: Sequence[str] | None = None,
    ):
        filter_key = repr(
            [sorted(map(repr, values or ())) for values in (facilities, specialties)]
        )
        super().__init__(
            warehouse.spark,
            f"{folder}/filters-{hashlib.sha256(filter_key.encode()).hexdigest()[:12]}",
            lambda: warehouse.star([]).restrict(facilities, specialties),
        )
        self._warehouse = warehouse

    def _start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Refresh before starting, in case a loader stopped before signaling its finished load."""
        with scratch.scope(self.spark):
            self.refresh()
        return super()._start(stream_df, **trigger_options)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.refresh()

    def refresh(self) -> None:
        """Update the stored panels to include all finished loads."""
        loads = self._warehouse.loads()
        version = max(self._totals.commits(), default="")
        last_applied_load = version.partition("-after-")[2]
        if last_applied_load != max(loads, default=""):
            pending_loads = [load for load in loads if load > last_applied_load]
            previous_totals = self._totals.read()
            if last_applied_load not in loads or self._warehouse.withdrawn(
                pending_loads
            ):
                pending_loads = loads
                previous_totals = previous_totals.limit(0)
            version = f"{self._totals.new_commit()}-after-{max(loads, default='')}"
            self._add(previous_totals, self._warehouse.facts(pending_loads), version)
        if version and not self._panels.has(number_of(version)):
            self._panels.replace(
                self._drawn(), self._panels.new_commit(number_of(version))
            )


@report
def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: str = DEFAULT_TRIGGER_INTERVAL,
    follow_seconds: float = 0,
) -> DataFrame:
    """Stream the facts through the live dashboard and return its latest panels.

    The panels match an unfiltered ``dashboard_snapshot``. If ``data_dir`` is a warehouse, its
    finished loads are streamed. The query triggers every ``period`` for ``follow_seconds``, and once
    more at the end. If ``target`` is set, the next run reads only new data.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = target or scratch.new_folder(spark, "dashboard")
    if warehouse.exists():
        job = WarehouseDashboard(warehouse, folder)
        stream_df = warehouse.finished_loads()
    else:
        job = LiveDashboard(spark, folder, lambda: read_star(spark, data_dir))
        stream_df = stream_table(spark, data_dir, FACT)
    if follow_seconds:
        query = job.start(stream_df, period)
        query.awaitTermination(follow_seconds)
        query.stop()
    job.drain(stream_df)
    return job.panels().drop("consultado_text")
