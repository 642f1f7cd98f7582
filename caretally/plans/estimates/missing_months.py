"""Imputation of attendances for months that a facility did not report.

The model is ``attendances = facility factor * month factor``, fitted to match the facility and
month totals over the observed cells. Facility factors can be derived from the month factors, so
only the latter are solved for. Each Newton iteration is one Spark pass over the facilities and
returns two month-by-month matrices, whose size depends only on the number of months.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import array_sum, month_number, month_start
from caretally.model import FACILITY
from caretally.operators import kernels
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star

# Convergence is quadratic, so after a step of this size the next would be roughly its square.
_CONVERGENCE_TOLERANCE = 1e-6
_FLOAT_TOLERANCE = 1e-14
_MAX_ITERATIONS = 200

# Default (factor, component id) for a month in which no facility reported.
_UNREPORTED = (0.0, -1)


def _compute_residuals_and_coupling(
    observations: DataFrame, months: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's residual (observed minus fitted) and the month coupling matrix.

    Residuals are summed from pairwise differences between months. Subtracting the two totals
    directly would cause catastrophic cancellation when a single cell is very large.
    """
    products = observations.mapInArrow(
        partial(kernels.share_products, months, factors),
        "row bigint, column bigint, observed double, fitted double",
    )
    sums = products.groupBy("row", "column").sum("observed", "fitted")
    observed_products, coupling = np.zeros((2, len(months), len(months)))
    for row, column, observed, fitted in sums.collect():
        observed_products[row, column], coupling[row, column] = observed, fitted
    return (
        np.array(
            [
                math.fsum(differences)
                for differences in observed_products - observed_products.T
            ]
        ),
        coupling,
    )


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each month with the lowest month index reachable through shared facilities."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def fit_month_factors(
    observations: DataFrame, totals: dict[int, int]
) -> dict[int, tuple[float, int]]:
    """Return each month's fitted factor and connected component id.

    Factors are comparable only within a component.
    """
    if not totals:
        return {}
    months = np.array(sorted(totals))
    observed_totals = np.array([totals[month] for month in months], dtype=float)
    factors = observed_totals / observed_totals.mean()
    for _ in range(_MAX_ITERATIONS):
        residuals, coupling = _compute_residuals_and_coupling(
            observations, months, factors
        )
        adjacency = coupling > 0
        components = _find_connected_components(adjacency)
        np.fill_diagonal(coupling, 0)
        hessian = np.diag(coupling.sum(axis=1)) - coupling
        # Each component's scale is arbitrary, so hold the factor of its first month fixed.
        free_mask = components != np.arange(len(months))
        step = np.zeros(len(months))
        step[free_mask] = np.linalg.solve(
            hessian[np.ix_(free_mask, free_mask)], residuals[free_mask]
        )
        step_size = np.abs(step[:, None] - step)[adjacency].max()
        # Damping the step to log(1 + step_size) guarantees progress from any starting point.
        factors = factors * np.exp(
            step * (np.log1p(step_size) / step_size if step_size else 1)
        )
        if (
            step_size < _CONVERGENCE_TOLERANCE
            or np.abs(residuals / observed_totals).max() < _FLOAT_TOLERANCE
        ):
            return dict(
                zip(months.tolist(), zip(factors.tolist(), components.tolist()))
            )
    raise RuntimeError(f"The month factors did not converge in {_MAX_ITERATIONS} steps")


def impute_missing_months(star: Star) -> DataFrame:
    """Impute each missing month between a facility's first and last reported months.

    Months outside the facility's connected component cannot be estimated and are omitted.
    """
    cells = star.attended().monthly_totals(FACILITY.code, over=[FACILITY])
    facilities = materialize(
        cells.groupBy(FACILITY.code).agg(
            F.sort_array(
                F.collect_list(
                    F.struct(month_number("competencia").alias("month"), "total")
                )
            ).alias("cells"),
            F.sum("total").alias("total"),
        )
    ).withColumn("months", F.col("cells.month"))
    totals = dict(
        facilities.select(F.inline("cells")).groupBy("month").sum("total").collect()
    )
    observations = facilities.select("months", F.col("cells.total").alias("amounts"))
    fitted = fit_month_factors(observations, totals)

    month_range = range(min(fitted, default=0), max(fitted, default=0) + 1)
    factors, components = zip(
        *[fitted.get(month, _UNREPORTED) for month in month_range]
    )

    def get_month_value(values: Sequence, month: Column) -> Column:
        return F.lit(np.array(values))[month - month_range.start]

    first_month = F.array_min("months")
    last_month = F.array_max("months")
    month = F.col("month")
    exposure = array_sum(
        F.transform(
            "months", lambda reported_month: get_month_value(factors, reported_month)
        )
    )
    return (
        facilities.withColumn("factor", F.col("total") / exposure)
        .withColumn(
            "month",
            F.explode(F.array_except(F.sequence(first_month, last_month), "months")),
        )
        .where(
            get_month_value(components, month)
            == get_month_value(components, first_month)
        )
        .select(
            FACILITY.code,
            month_start(month).alias("competencia"),
            (F.col("factor") * get_month_value(factors, month)).alias("estimate"),
            F.size("months").alias("months_reported"),
        )
    )


@report
def estimate_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attendances for unreported months from facility size and month factors.

    Use this to assess how much a total is understated. ``months_reported`` is the number of
    months used to estimate the facility's size.
    """
    return impute_missing_months(read_star(spark, data_dir))
