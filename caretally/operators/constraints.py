"""Star schema table constraints, expressed as conditions that are true for violating rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.functions.text import longer_than
from caretally.model import CARE_TYPE, EMERGENCY, FACT, OUTPATIENT, Table
from caretally.operators.cleaning import any_of


def nulls(table: Table) -> dict[str, Column]:
    return {column: F.col(column).isNull() for column in table.columns}


def length_violations(table: Table) -> dict[str, Column]:
    return {
        column: longer_than(F.col(column), limit)
        for column, limit in table.limits.items()
    }


def bad_value(table: Table) -> Column:
    """Flag a negative quantity, or a category other than the two the dashboard supports."""
    if table is FACT:
        return F.col("quantidade") < 0
    if table is CARE_TYPE:
        return ~F.col("categoria").isin(OUTPATIENT, EMERGENCY)
    return F.lit(False)


def first_violation(table: Table) -> Column:
    """Return the type of the first row-level constraint violation, or null if there is none."""
    return (
        F.when(any_of(nulls(table)), "null_value")
        .when(any_of(length_violations(table)), "too_long")
        .when(bad_value(table), "bad_value")
    )
