"""The star schema: one fact table and three dimensions, with their joins and aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.functions.text import caseless
from caretally.model import (
    DIMENSIONS,
    FACILITY,
    FACT,
    PROCEDURE,
    VIEW_COLUMNS,
    Dimension,
    Table,
)
from caretally.operators.joins import fits_broadcast_by_key, lookup_all

_VIEW_NAMES = {
    source: name for name, source in VIEW_COLUMNS.items() if source.isidentifier()
}


def build_in_filter(
    column: str, values: Sequence[str | None] | None, ignore_case: bool = False
) -> Column:
    """Build an IN predicate for a dashboard filter. A missing or empty list matches all rows."""
    if not values:
        return F.lit(True)
    normalize = caseless if ignore_case else (lambda text: text)
    return normalize(F.col(column)).isin(
        [normalize(F.lit(value).cast("string")) for value in values]
    )


@dataclass(frozen=True)
class Star:
    """The four tables as lazy DataFrames. A *view row* is a fact that matches all three dimensions."""

    tables: Mapping[Table, DataFrame]

    def __getitem__(self, table: Table) -> DataFrame:
        return self.tables[table]

    def replace(self, table: Table, df: DataFrame) -> Star:
        return Star({**self.tables, table: df})

    def where(self, table: Table, condition: Column) -> Star:
        """Return a copy with one table filtered by the condition."""
        return self.replace(table, self[table].where(condition))

    def attended(self) -> Star:
        """Return a copy with only the facts that have a positive quantity."""
        return self.where(FACT, F.col("quantidade") > 0)

    def restrict(
        self,
        facilities: Sequence[str | None] | None = None,
        specialties: Sequence[str | None] | None = None,
        ignore_case: bool = False,
    ) -> Star:
        """Apply the dashboard's facility and specialty filters to their dimensions.

        Values are bound as literals and never interpolated into SQL. With ``ignore_case`` they
        match regardless of case and trailing spaces.
        """
        filtered = self.where(
            FACILITY, build_in_filter("nome", facilities, ignore_case)
        )
        if facilities:
            filtered = filtered._skipping_other_facilities()
        return filtered.where(
            PROCEDURE, build_in_filter("grupo", specialties, ignore_case)
        )

    def _skipping_other_facilities(self) -> Star:
        """Filter facts by facility id range for data skipping, as they are stored sorted by facility."""
        min_id, max_id = (
            self[FACILITY].agg(F.min(FACILITY.id), F.max(FACILITY.id)).first()
        )
        return self.where(FACT, F.col(FACILITY.id).between(min_id, max_id))

    def _members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        dim_df = self[dimension].withColumnsRenamed(_VIEW_NAMES)
        return dim_df.select(
            *[name for name in dim_df.columns if name in (dimension.id, *columns)]
        )

    def rows(self, *columns: str, over: Sequence[Dimension] = DIMENSIONS) -> DataFrame:
        """Inner join the facts to the dimensions in ``over`` and select the given columns.

        Dimension columns use their names in the view.
        """
        dims_by_key = {
            dimension.id: self._members(dimension, columns) for dimension in over
        }
        return lookup_all(self[FACT], dims_by_key, spread_by=FACT.id).select(*columns)

    def view(self) -> DataFrame:
        """Return the 13-column dashboard view."""
        stored_cols = _VIEW_NAMES.values()
        derived_cols = {
            name: F.expr(sql)
            for name, sql in VIEW_COLUMNS.items()
            if name not in stored_cols
        }
        return self.rows(*stored_cols).withColumns(derived_cols).select(*VIEW_COLUMNS)

    def summable(
        self, *columns: str, over: Sequence[Dimension] = DIMENSIONS
    ) -> DataFrame:
        """Return the given columns with the additive measures ``facts`` and ``total``.

        Small dimensions are broadcast, so the caller's aggregation is the only shuffle.
        If a dimension is too large to broadcast, the facts are pre-aggregated by its join key,
        which also reduces a hot key to a few rows.
        """
        df = self[FACT].withColumns({"facts": F.lit(1), "total": F.col("quantidade")})
        dims_by_key = {
            dimension.id: self._members(dimension, columns) for dimension in over
        }
        large_dims = {}
        for key, can_broadcast in fits_broadcast_by_key(dims_by_key).items():
            if can_broadcast:
                df = df.join(F.broadcast(dims_by_key[key]), key)
            else:
                large_dims[key] = dims_by_key[key]
        if large_dims:
            grain = [
                name for name in df.columns if name in columns or name in large_dims
            ]
            df = _sum_measures(df, grain)
            for key, dim_df in large_dims.items():
                df = df.join(dim_df, key)
        return df.select(*columns, "facts", "total")

    def totals(
        self, *columns: str, over: Sequence[Dimension] = DIMENSIONS
    ) -> DataFrame:
        """Return the number of ``facts`` and their ``total`` quantity, grouped by the columns."""
        return _sum_measures(self.summable(*columns, over=over), columns)

    def monthly_totals(
        self, *columns: str, over: Sequence[Dimension] = DIMENSIONS
    ) -> DataFrame:
        """Return :meth:`totals` per calendar month, with ``competencia`` as the month's first day."""
        df = self.summable("competencia", *columns, over=over)
        monthly_df = df.withColumn("competencia", F.trunc("competencia", "month"))
        return _sum_measures(monthly_df, [*columns, "competencia"])


def _sum_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(
        F.sum("facts").alias("facts"), F.sum("total").alias("total")
    )
