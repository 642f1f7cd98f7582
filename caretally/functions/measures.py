"""Subtotals, rates and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.model import EMERGENCY, OUTPATIENT


def sum_or_zero(value_col: Column | str) -> Column:
    return F.coalesce(F.sum(value_col), F.lit(0))


def sum_where(condition: Column, value_col: str = "total") -> Column:
    return sum_or_zero(F.when(condition, F.col(value_col)))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def category_totals(value_col: str = "total") -> list[Column]:
    """Return the ``total``, ``ambulatorial`` and ``emergencia`` sums, each defaulting to 0.

    Categories other than the two standard ones contribute only to ``total``.
    """
    category = F.col("categoria_atendimento")
    return [
        sum_or_zero(value_col).alias("total"),
        sum_where(category == OUTPATIENT, value_col).alias("ambulatorial"),
        sum_where(category == EMERGENCY, value_col).alias("emergencia"),
    ]


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or null if the denominator is 0. Adding zero normalises -0.0 to 0.0."""
    return F.try_divide(numerator, denominator) + 0.0


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or 0 if the denominator is 0."""
    return F.coalesce(share(numerator, denominator) * 100, F.lit(0.0))


def category_rates() -> dict[str, Column]:
    """Compute the outpatient and emergency rates from the :func:`category_totals` columns."""
    return {
        "taxa_ambulatorial": percent("ambulatorial", "total"),
        "taxa_emergencia": percent("emergencia", "total"),
    }


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indices gives a difference in months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` index."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        F.pmod(month_index, F.lit(12)) + 1,
        F.lit(1),
    )
