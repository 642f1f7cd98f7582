"""File-level lineage metrics, computed from the stored facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.functions.measures import sum_or_zero
from caretally.model import FACILITY, FILE_ID, PROCEDURE
from caretally.operators.joins import union_all
from caretally.sources.warehouse import Warehouse


def compute_file_contributions(warehouse: Warehouse) -> DataFrame:
    """Count each file's view rows, attendances and new codes (those with no fact in a lower file id)."""
    star = warehouse.star()
    code_metrics = {"new_facilities": FACILITY.code, "new_procedures": PROCEDURE.code}
    first_occurrences = [
        star.summable(code, FILE_ID)
        .groupBy(code)
        .agg(F.min(FILE_ID).alias(FILE_ID), F.lit(1).alias(name))
        for name, code in code_metrics.items()
    ]
    return (
        union_all([star.totals(FILE_ID), *first_occurrences], fill_missing=True)
        .groupBy(FILE_ID)
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("facts", "total", *code_metrics)
            ]
        )
    )


def compare_fact_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the row counts and totals of two fact table snapshots by file and month."""
    key_cols = [FILE_ID, "competencia"]

    def aggregate_metrics(facts: DataFrame, suffix: str) -> DataFrame:
        return facts.groupBy(*key_cols).agg(
            F.count("*").alias(f"facts_{suffix}"),
            F.sum("quantidade").alias(f"total_{suffix}"),
        )

    joined = aggregate_metrics(before, "before").join(
        aggregate_metrics(after, "after"), key_cols, "full"
    )
    return joined.fillna(0, joined.columns[len(key_cols) :])
