"""Batch evaluation of a table of dashboard requests.

Requests are deduplicated into *filter states*, and facts are aggregated into *cells*, their totals
by facility name and specialty. Each state selects the *scopes* it needs: its facilities if it
filters on any, otherwise its specialties, otherwise all facts. Each cell is exploded into the scopes
it belongs to. The scope is then the key of a single equi-join, so the cost scales with what was
requested rather than with requests times facilities. Filter values are always treated as data.

Any ``facts_df`` argument accepts view rows or an aggregate of them, with a ``total`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.functions.measures import category_totals
from caretally.functions.text import digest
from caretally.operators.dashboard import FACILITY_NAME, SPECIALTY, TOP_COUNT
from caretally.operators.joins import fits_broadcast, lookup, salted_join, union_all
from caretally.operators.ranking import top_per_group
from caretally.parallel import run_concurrently, task_count
from caretally.sources.scratch import materialize

STATE = "filter_state"

# The scope of all facts, and the prefixes that distinguish facility and specialty scopes.
_EVERYTHING, _FACILITY, _SPECIALTY = "*", "@", "="


def _normalize_filter(column: str) -> Column:
    """Normalize a filter list. In the result, null means no filter and empty matches nothing."""
    return F.when(
        F.size(column) > 0, F.sort_array(F.array_distinct(F.array_compact(column)))
    )


def with_filter_state(requests: DataFrame) -> DataFrame:
    """Normalize both filter lists and add a hash that is the same for equivalent filters."""
    filter_cols = ("unidades", "especialidades")
    normalized_df = requests.withColumns(
        {column: _normalize_filter(column) for column in filter_cols}
    )
    return normalized_df.withColumn(STATE, digest(F.array(*filter_cols)))


def _facility_scope(name: Column) -> Column:
    return F.concat(F.lit(_FACILITY), name)


def _specialty_scope(specialty: Column) -> Column:
    return F.concat(F.lit(_SPECIALTY), specialty)


def _requested_specialty_scopes() -> Column:
    return F.coalesce(
        F.transform("especialidades", _specialty_scope), F.lit([_EVERYTHING])
    )


def _row_specialty_scopes() -> Column:
    """Return a row's global and specialty scopes. A null specialty's scope is null and never joins."""
    return F.array(F.lit(_EVERYTHING), _specialty_scope(F.col(SPECIALTY)))


def picks_of(requests: DataFrame) -> DataFrame:
    """Return one row per filter state and selected ``scope``, with a null scope if there is none.

    Rows for a facility scope also carry the state's ``especialidades`` filter.
    """
    states = (
        with_filter_state(requests)
        .select(STATE, "unidades", "especialidades")
        .distinct()
    )
    scopes = F.coalesce(
        F.transform("unidades", _facility_scope), _requested_specialty_scopes()
    )
    specialty_filter = F.when(F.col("unidades").isNotNull(), F.col("especialidades"))
    return materialize(
        states.select(
            STATE,
            specialty_filter.alias("especialidades"),
            F.explode_outer(scopes).alias("scope"),
        )
    )


def _sum_selected_scopes(
    selections: DataFrame, cells: DataFrame, scopes: Column, keys: Sequence[str]
) -> DataFrame:
    """Sum ``total`` by state and keys over the cells whose ``scopes`` the state selects.

    Both join strategies avoid skew on a hot scope: the broadcast join distributes it across tasks
    by cell, and the salted join by state.
    """
    scoped_cells = cells.select(
        F.explode(scopes).alias("scope"), SPECIALTY, *keys, "total"
    )
    if fits_broadcast(selections):
        joined_df = scoped_cells.join(F.broadcast(selections), "scope")
    else:
        joined_df = salted_join(
            selections, scoped_cells, ["scope"], "inner", spread_by=[STATE]
        )
    specialties = F.col("especialidades")
    matching_df = joined_df.where(
        specialties.isNull() | F.array_contains(specialties, F.col(SPECIALTY))
    )
    return matching_df.groupBy(STATE, *keys).agg(F.sum("total").alias("total"))


def aggregate_cells(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``total`` by facility name, specialty and keys, plus an ``overall`` all-facility rollup."""
    grain = [SPECIALTY, *keys]
    return facts_df.groupingSets(
        [[FACILITY_NAME, *grain], grain], FACILITY_NAME, *grain
    ).agg(
        (F.grouping(FACILITY_NAME) == 1).alias("overall"), F.sum("total").alias("total")
    )


def sum_by_state(
    selections: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum ``total`` by state and keys, given the :func:`aggregate_cells` output for those keys."""
    facility_scopes = F.array(_facility_scope(F.col(FACILITY_NAME)))
    scopes = F.when(F.col("overall"), _row_specialty_scopes()).otherwise(
        facility_scopes
    )
    return _sum_selected_scopes(selections, cells, scopes, keys)


def flag_top_n_candidates(cells: DataFrame, count: int) -> DataFrame:
    """Add ``contends``: whether some set of specialties can put the facility in the top ``count``.

    ``cells`` holds one total per name and specialty. A specialty's ``floor`` is a lower bound that
    ``count`` facilities reach in every set containing that specialty. To rank for a set, a facility
    must reach the highest bound among its own specialties in the set, and therefore must do so
    using only specialties whose bounds are no higher. A facility that cannot do this for any of its
    specialties never ranks, so pruning it does not change any result.
    """
    facility_window = Window.partitionBy(FACILITY_NAME)
    positive_part = F.greatest("total", F.lit(0))
    negative_part = F.least("total", F.lit(0))
    # Wrap the specialty in a struct to make the join key null-safe.
    keyed_df = cells.withColumn("key", F.struct(SPECIALTY))
    worst_case_df = keyed_df.withColumn(
        "floor", positive_part + F.sum(negative_part).over(facility_window)
    )
    lower_bounds = (
        top_per_group(worst_case_df, ["key"], [F.desc("floor")], count)
        .where(F.col("rank_no") == count)
        .select("key", "floor")
    )
    meets_bound = F.coalesce(
        F.sum(positive_part).over(facility_window.orderBy("floor")) >= F.col("floor"),
        F.lit(True),
    )
    return (
        # Safe to broadcast: one row per specialty, and the catalogue does not grow with the data.
        keyed_df.join(F.broadcast(lower_bounds), "key", "left")
        .withColumn("reaches", meets_bound)
        .select(
            *cells.columns, F.max("reaches").over(facility_window).alias("contends")
        )
    )


def sum_by_name_and_specialty(facts_df: DataFrame) -> DataFrame:
    return facts_df.groupBy(FACILITY_NAME, SPECIALTY).agg(F.sum("total").alias("total"))


def get_top_facilities_by_state(
    selections: DataFrame, cells: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top facility names for each filter state, with their ``total`` and ``rank_no``.

    ``cells`` comes from :func:`sum_by_name_and_specialty` and is read twice. States without a
    facility filter are joined only to the top-N candidates.
    """
    facility_scopes = F.array(_facility_scope(F.col(FACILITY_NAME)))
    scopes = F.when(
        F.col("contends"), F.concat(facility_scopes, _row_specialty_scopes())
    ).otherwise(facility_scopes)
    totals = _sum_selected_scopes(
        selections, flag_top_n_candidates(cells, count), scopes, [FACILITY_NAME]
    )
    return top_per_group(totals, [STATE], [F.desc("total"), FACILITY_NAME], count)


def join_answers_to_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join requests to ``answers``, which must have at most one row per filter state."""
    repartitioned_df = requests.repartition(
        task_count(requests.sparkSession), "consulta_id"
    )
    keyed_df = with_filter_state(repartitioned_df).select(
        "consulta_id", "consultado_em", STATE
    )
    return lookup(
        keyed_df, materialize(answers), STATE, "left", spread_by="consulta_id"
    ).drop(STATE)


def compute_answers(
    requests: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    count: int = TOP_COUNT,
) -> DataFrame:
    """Return one row per request, including requests that match no facts.

    The result has ``total``, ``ambulatorial``, ``emergencia``, ``top`` (the top facilities in rank
    order) and ``points`` (the number of distinct key values). ``keys`` must include the category.
    """
    selections, cells = run_concurrently(
        requests.sparkSession,
        partial(picks_of, requests),
        partial(materialize, aggregate_cells(facts_df, keys)),
    )
    top_facilities = get_top_facilities_by_state(
        selections, sum_by_name_and_specialty(cells.where("NOT overall")), count
    )
    partial_results = [
        selections.select(STATE),
        sum_by_state(selections, cells, keys),
        top_facilities.select(
            STATE, F.struct("rank_no", FACILITY_NAME, "total").alias("leader")
        ),
    ]
    by_state = union_all(partial_results, fill_missing=True).groupBy(STATE)
    top = F.sort_array(F.collect_list("leader"))
    answers = by_state.agg(
        *category_totals(), F.count("total").alias("points"), top.alias("top")
    )
    return join_answers_to_requests(requests, answers)


def count_requests_by_name(requests: DataFrame, specialties: DataFrame) -> DataFrame:
    """Count requests per facility name, as a ``demand`` map for :func:`count_matching_requests`.

    Only the known ``specialties`` are kept, which bounds the size of a row.
    """
    known_scopes = specialties.select(
        F.explode(_row_specialty_scopes()).alias("scope")
    ).distinct()
    request_counts = (
        with_filter_state(requests)
        .select(F.explode("unidades").alias(FACILITY_NAME), "especialidades")
        .groupBy(FACILITY_NAME, "especialidades")
        .count()
        .select(
            FACILITY_NAME,
            F.explode(_requested_specialty_scopes()).alias("scope"),
            "count",
        )
    )
    return (
        lookup(
            request_counts, known_scopes, "scope", "left_semi", spread_by=FACILITY_NAME
        )
        .groupBy(FACILITY_NAME, "scope")
        .agg(F.sum("count").alias("requests"))
        .groupBy(FACILITY_NAME)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("scope", "requests"))).alias(
                "demand"
            )
        )
    )


def count_matching_requests(specialty: Column) -> Column:
    """Return the number of requests in the ``demand`` map that match a row with this specialty."""
    unfiltered_count, specialty_count = (
        F.zeroifnull(F.try_element_at("demand", scope))
        for scope in (F.lit(_EVERYTHING), _specialty_scope(specialty))
    )
    return unfiltered_count + specialty_count
