"""Registry of reports: jobs that take a session and a data directory and return a DataFrame.

A report never modifies its data directory. Reports that write output accept a ``target`` directory
and fall back to scratch space if none is given.

If a report's result can be expressed in plain SQL, ``<report>.sql`` is stored next to its module.
That SQL is written for DuckDB, is not optimised, and serves as an independent correctness check.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caretally.session import tuned
from caretally.sources import scratch

Report = Callable[[SparkSession, str], DataFrame]

_REPORTS: dict[str, Report] = {}

# Shared CTEs that report SQL can reference by name. Each may depend on those listed before it.
_SHARED_SQL = (
    "sources/csv_rows.sql",
    "operators/assessed_rows.sql",
    "operators/kept_rows.sql",
    "operators/sound_rows.sql",
    "operators/offences.sql",
    "operators/standard_care_types.sql",
    "operators/view_rows.sql",
    "operators/matched_rows.sql",
    "operators/dashboard_panels.sql",
)


def report(function: Report) -> Report:
    """Register the function as a report, exposed on the command line under its own name."""
    _REPORTS[function.__name__] = tuned(function)
    return _REPORTS[function.__name__]


def get_available_reports() -> dict[str, Report]:
    for package in ("caretally.plans", "caretally.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_REPORTS.items()))


@contextmanager
def fresh(
    function: Report, spark: SparkSession, data_dir: str, **options
) -> Iterator[DataFrame]:
    """Run a report, yield its result and remove its scratch tables on exit.

    Use this when polling. Calling a report directly keeps its scratch tables until the application
    ends.
    """
    with scratch.scope(spark):
        yield function(spark, data_dir, **options)


def get_report_sql(function: Report) -> str | None:
    """Return a report's SQL with the shared CTEs it uses, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(inspect.unwrap(function))).with_name(
        f"{function.__name__}.sql"
    )
    return (
        prepend_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement depends on."""
    ctes: list[str] = []
    for cte_path in reversed([Path(__file__).parent / path for path in _SHARED_SQL]):
        if re.search(
            rf"\b(FROM|JOIN) {cte_path.stem}\b", "\n".join([*ctes, statement])
        ):
            ctes.insert(
                0, f"{cte_path.stem} AS (\n{cte_path.read_text(encoding='utf-8')})"
            )
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
