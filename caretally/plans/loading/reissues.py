"""Replace monthly files that have been superseded by a reissue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import sum_or_zero
from caretally.model import EXTRACT, FACILITY, FILE_ID, FILE_LISTS
from caretally.operators.joins import union_all
from caretally.operators.star import Star
from caretally.plans.loading.batch import Batch, store
from caretally.plans.loading.tolerant import load
from caretally.reports import report
from caretally.sources.tables import read_table
from caretally.sources.warehouse import Warehouse


def group_reissues_by_month(
    file_ids: DataFrame, file_lists: DataFrame
) -> list[list[int]]:
    """Return the file ids, in ascending order, for each month with several of the given files."""
    available_files = file_lists.join(file_ids.groupBy(FILE_ID).count(), FILE_ID)
    months = available_files.groupBy("mes_arquivo").agg(
        F.sort_array(F.collect_list(FILE_ID)).alias("issues")
    )
    return [month.issues for month in months.where(F.size("issues") > 1).collect()]


def replace_reissued(
    warehouse: Warehouse, extract: DataFrame, file_lists: DataFrame
) -> list[int]:
    """Replace each reissued month's earlier files with its latest; return the replaced file ids.

    The swap is one atomic load, so readers never see the month duplicated or missing. All facts
    from a replaced file are removed, including late-arriving rows for other months. No other fact
    is rewritten, dimension members are retained, and the operation is idempotent.
    """
    with warehouse.writing():
        loaded_files = warehouse.receipts().select(FILE_ID)
        reissues = group_reissues_by_month(
            extract.select(FILE_ID).union(loaded_files), file_lists
        )
        outdated_ids = [file_id for versions in reissues for file_id in versions[:-1]]
        stored_ids = {
            file_id
            for (file_id,) in loaded_files.where(
                F.col(FILE_ID).isin(outdated_ids)
            ).collect()
        }
        replaced_ids = sorted(stored_ids - set(warehouse.withdrawn()))
        latest_rows = extract.where(
            F.col(FILE_ID).isin([versions[-1] for versions in reissues])
        )
        store(warehouse, Batch.unread(warehouse, latest_rows), withdraw=replaced_ids)
    return replaced_ids


def _aggregate_snapshot(
    star: Star, suffix: str, file_ids: list[int], count_col: str
) -> DataFrame:
    return star.totals(
        FACILITY.code, "competencia", FILE_ID, over=[FACILITY]
    ).withColumns(
        {
            f"facts_{suffix}": F.col("facts"),
            f"total_{suffix}": F.col("total"),
            count_col: F.when(F.col(FILE_ID).isin(file_ids), F.col("facts")),
        }
    )


@report
def replace_reissued_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each month's first file, replace those that were reissued, and report the changes.

    Return one row per facility code and month, with fact counts and totals before and after, and
    the number of facts from the replaced files and from their replacements.
    """
    warehouse = Warehouse.at(spark, target)
    extract, file_lists = (
        read_table(spark, data_dir, table) for table in (EXTRACT, FILE_LISTS)
    )
    reissues = group_reissues_by_month(extract, file_lists)
    load(
        warehouse,
        extract.where(
            ~F.col(FILE_ID).isin(
                [file_id for versions in reissues for file_id in versions[1:]]
            )
        ),
    )
    star_before = warehouse.star()
    replaced_ids = replace_reissued(warehouse, extract, file_lists)
    replacement_ids = [
        versions[-1] for versions in reissues if set(versions) & set(replaced_ids)
    ]
    snapshots = [
        _aggregate_snapshot(star_before, "before", replaced_ids, "facts_removed"),
        _aggregate_snapshot(warehouse.star(), "after", replacement_ids, "facts_added"),
    ]
    metrics = "facts_before total_before facts_removed facts_added facts_after total_after".split()
    by_month = union_all(snapshots, fill_missing=True).groupBy(
        FACILITY.code, "competencia"
    )
    return by_month.agg(*[sum_or_zero(name).alias(name) for name in metrics])
