"""Batch computation of dashboard results for a table of requests.

``rows`` is the output of :meth:`Star.summable`, or a stored summary with the same columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.display import format_time
from caretally.functions.measures import category_rates
from caretally.model import FACILITY, PROCEDURE, REQUESTS
from caretally.operators import requests as matching
from caretally.operators.dashboard import (
    CATEGORY,
    FACILITY_NAME,
    SERIES_KEYS,
    SPECIALTY,
    TOP_COUNT,
    format_kpis,
)
from caretally.operators.joins import lookup
from caretally.operators.requests import STATE
from caretally.operators.star import Star
from caretally.parallel import run_concurrently
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star, read_table


def total_per_request(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Return total attendances for each request, or 0 if no rows match."""
    totals = matching.sum_by_state(
        matching.picks_of(requests), matching.aggregate_cells(rows, []), []
    )
    request_totals = matching.join_answers_to_requests(requests, totals)
    return request_totals.select("consulta_id", F.zeroifnull("total").alias("total"))


def series_per_request(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each request's attendances by month and category, numbered in that order."""
    cells = matching.aggregate_cells(rows, SERIES_KEYS)
    points = matching.sum_by_state(matching.picks_of(requests), cells, SERIES_KEYS)
    # Series length is bounded by the number of months, so collect each into one row before the join.
    series = points.groupBy(STATE).agg(
        F.sort_array(F.collect_list(F.struct(*SERIES_KEYS, "total"))).alias("series")
    )
    return (
        matching.join_answers_to_requests(requests, series)
        .select("consulta_id", F.posexplode("series").alias("place", "point"))
        .select("consulta_id", "point.*", (F.col("place") + 1).alias("ordinal"))
    )


def top_per_request(
    requests: DataFrame, rows: DataFrame, top_n: int = TOP_COUNT
) -> DataFrame:
    """Return each request's top facilities, with their rank and bar chart position."""
    selections, cells = run_concurrently(
        requests.sparkSession,
        lambda: matching.picks_of(requests),
        lambda: materialize(matching.sum_by_name_and_specialty(rows)),
    )
    top_by_state = matching.get_top_facilities_by_state(selections, cells, top_n)
    charts = top_by_state.groupBy(STATE).agg(
        F.sort_array(F.collect_list(F.struct("total", FACILITY_NAME, "rank_no"))).alias(
            "chart"
        )
    )
    return (
        matching.join_answers_to_requests(requests, charts)
        .select("consulta_id", F.posexplode("chart").alias("place", "bar"))
        .select(
            "consulta_id",
            "bar.rank_no",
            f"bar.{FACILITY_NAME}",
            "bar.total",
            (F.col("place") + 1).alias("chart_ordinal"),
        )
    )


def display_per_request(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each request's KPIs, top facilities and timestamp, formatted for display."""
    rates = category_rates()
    formatted_kpis = format_kpis()
    return (
        matching.compute_answers(requests, rows, SERIES_KEYS)
        .withColumns(rates)
        .withColumns(formatted_kpis)
        .select(
            "consulta_id",
            "total",
            *rates,
            *formatted_kpis,
            F.col("points").alias("series_points"),
            F.col(f"top.{FACILITY_NAME}").alias("top_names"),
            format_time(F.col("consultado_em")).alias("consultado_text"),
        )
    )


def get_requested_rows(requests: DataFrame, star: Star) -> DataFrame:
    """Return view rows matched by requests with a facility filter, with a request count per row.

    Request counts are attached to the facility dimension, so the fact table is joined only once.
    """
    specialties = star[PROCEDURE].select(F.col("grupo").alias(SPECIALTY))
    request_counts = matching.count_requests_by_name(
        requests, specialties
    ).withColumnRenamed(FACILITY_NAME, "nome")
    requested_facilities = lookup(
        star[FACILITY], materialize(request_counts), "nome", spread_by=FACILITY.id
    )
    columns = (
        "atendimento_id",
        "competencia",
        FACILITY_NAME,
        SPECIALTY,
        CATEGORY,
        "quantidade",
    )
    return (
        star.replace(FACILITY, materialize(requested_facilities))
        .rows(*columns, "demand")
        .select(
            *columns,
            matching.count_matching_requests(F.col(SPECIALTY)).alias("requests"),
        )
        .where(F.col("requests") > 0)
    )


def _read_view_rows(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return read_star(spark, data_dir).summable(FACILITY_NAME, SPECIALTY, *keys)


@report
def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly outpatient and emergency series for every dashboard request.

    Returns one row per request, month and category with a matching fact. ``ordinal`` is the
    row's position in the line chart.
    """
    requests = read_table(spark, data_dir, REQUESTS)
    return series_per_request(requests, _read_view_rows(spark, data_dir, *SERIES_KEYS))


@report
def top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten facilities by volume for every dashboard request.

    ``rank_no`` orders by descending total and ``chart_ordinal`` by ascending total, matching the
    bar chart. Both break ties by ascending name.
    """
    return top_per_request(
        read_table(spark, data_dir, REQUESTS), _read_view_rows(spark, data_dir)
    )


@report
def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display-ready results for every dashboard request.

    Returns one row per request, with zeros if nothing matches: the total and both rates (numeric
    and formatted), the series length, the top facilities and the timestamp.
    """
    requests = read_table(spark, data_dir, REQUESTS)
    return display_per_request(requests, _read_view_rows(spark, data_dir, *SERIES_KEYS))


@report
def filtered_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for all dashboard requests that filter by facility.

    Use this drill-down to verify a metric. Each view row appears once, and ``requests`` is the
    number of requests it contributed to.
    """
    return get_requested_rows(
        read_table(spark, data_dir, REQUESTS), read_star(spark, data_dir)
    )
