"""Dashboard queries for one filter selection: time series, top facilities and KPIs.

Functions expect a star schema that has already been filtered with :meth:`Star.restrict`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.display import format_rate, format_time, format_total
from caretally.functions.measures import category_rates, category_totals
from caretally.model import EMERGENCY, OUTPATIENT
from caretally.operators.ranking import number_rows, top_per_group
from caretally.operators.star import Star

TOP_COUNT = 10

FACILITY_NAME = "estabelecimento"
SPECIALTY = "especialidade"
CATEGORY = "categoria_atendimento"
SERIES_KEYS = ("competencia", CATEGORY)


def get_filter_options(star: Star) -> DataFrame:
    """Return the view's distinct facility names and specialties, each list sorted and numbered."""
    options = (
        star.summable(FACILITY_NAME, SPECIALTY)
        .unpivot([], [FACILITY_NAME, SPECIALTY], "filter_name", "option_value")
        .distinct()
    )
    numbered = number_rows(options, ["filter_name", "option_value"], "place")
    filter_offsets = numbered.groupBy("filter_name").agg(F.min("place").alias("start"))
    ordinal = (F.col("place") - F.col("start") + 1).cast("int")
    return numbered.join(F.broadcast(filter_offsets), "filter_name").select(
        "filter_name", ordinal.alias("ordinal"), "option_value"
    )


def series(star: Star) -> DataFrame:
    """Return attendance totals sorted by month and category. Missing months are not filled in."""
    return star.totals(*SERIES_KEYS).drop("facts").orderBy(*SERIES_KEYS)


def get_top_facilities(star: Star, count: int = TOP_COUNT) -> DataFrame:
    """Return the top facility names by descending total, breaking ties by ascending name."""
    return (
        star.totals(FACILITY_NAME)
        .drop("facts")
        .orderBy(F.desc("total"), FACILITY_NAME)
        .limit(count)
    )


def compute_kpis(totals: DataFrame) -> DataFrame:
    """Return one row with the grand total, the two category totals and their rates."""
    return totals.agg(*category_totals()).withColumns(category_rates())


def format_kpis() -> dict[str, Column]:
    """Return expressions that format the three KPIs from :func:`compute_kpis` for display."""
    return {
        "total_text": format_total(F.col("total")),
        "ambulatorial_text": format_rate(F.col("taxa_ambulatorial")),
        "emergencia_text": format_rate(F.col("taxa_emergencia")),
    }


def compute_panel_totals(star: Star) -> DataFrame:
    """Compute all dashboard aggregates in a single scan of the fact table.

    Returns ``panel``, ``competencia``, ``label`` and ``total`` for each time series point and
    each facility name. The totals are additive, so they can be updated incrementally.
    """
    grouped = star.summable(FACILITY_NAME, *SERIES_KEYS).groupingSets(
        [SERIES_KEYS, [FACILITY_NAME]], FACILITY_NAME, *SERIES_KEYS
    )
    is_series = F.grouping(FACILITY_NAME) == 1
    return grouped.agg(
        F.when(is_series, "series").otherwise("top").alias("panel"),
        F.sum("total").alias("total"),
    ).select(
        "panel",
        "competencia",
        F.coalesce(CATEGORY, FACILITY_NAME).alias("label"),
        "total",
    )


def panels(totals: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Build the ``series``, ``top`` and ``kpi`` panels from :func:`compute_panel_totals`.

    Facilities are first limited to the top ``count``. Together with a few points per month, they
    are small enough to aggregate into a single row.
    """
    is_series = F.col("panel") == "series"
    group_keys = ["panel", "competencia", F.when(is_series, F.col("label"))]
    top_rows = top_per_group(totals, group_keys, [F.desc("total"), "label"], count)

    def build_entry(
        month: Column, total_col: str, label: Column, rate: Column
    ) -> Column:
        return F.struct(
            month.alias("competencia"),
            label.alias("label"),
            F.col(total_col).alias("total"),
            rate.alias("rate"),
        )

    def collect_entries(condition: Column, *sort_cols: str) -> Column:
        item = build_entry(
            F.col("competencia"), "total", F.col("label"), null_rate
        ).alias("item")
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct(*sort_cols, item)))
        )["item"]

    null_month = F.lit(None).cast("date")
    null_rate = F.lit(None).cast("double")
    aggregated = top_rows.withColumns(
        {CATEGORY: F.col("label"), "point_total": F.when(is_series, F.col("total"))}
    ).agg(
        collect_entries(is_series, "competencia", "label").alias("series"),
        collect_entries(~is_series, "total", "label").alias("top"),
        *category_totals("point_total"),
    )
    rates = category_rates()
    kpis = F.array(
        build_entry(null_month, "total", F.lit("Total"), null_rate),
        build_entry(
            null_month, "ambulatorial", F.lit(OUTPATIENT), rates["taxa_ambulatorial"]
        ),
        build_entry(
            null_month, "emergencia", F.lit(EMERGENCY), rates["taxa_emergencia"]
        ),
    )
    return (
        aggregated.withColumn("kpi", kpis)
        .unpivot([], ["series", "top", "kpi"], "panel", "entries")
        .select("panel", F.posexplode("entries").alias("place", "entry"))
        .select("panel", (F.col("place") + 1).alias("ordinal"), "entry.*")
    )


def with_query_timestamp(df: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add the formatted timestamp as ``consultado_text``, defaulting to the query time."""
    timestamp = F.current_timestamp() if timestamp is None else timestamp
    return df.withColumn("consultado_text", format_time(timestamp))
