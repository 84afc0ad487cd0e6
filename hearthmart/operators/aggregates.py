"""Sums and unweighted means per key, computed in one step or as mergeable partial aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """An output column that aggregates the SQL expression ``source``, skipping nulls."""

    name: str
    source: str
    is_mean: bool

    @property
    def sql(self) -> str:
        return (
            f"avg({self.source})"
            if self.is_mean
            else f"coalesce(sum({self.source}), 0D)"
        )

    @property
    def sum_column(self) -> str:
        return f"{self.name}__sum"

    @property
    def count_column(self) -> str:
        return f"{self.name}__count"


def total(name: str, source: str | None = None) -> Measure:
    """Define a sum measure, which is 0 for a group with no non-null values."""
    return Measure(name, source or name, is_mean=False)


def mean(name: str, source: str | None = None) -> Measure:
    """Define an unweighted mean measure, which is null for a group with no non-null values."""
    return Measure(name, source or name, is_mean=True)


def aggregate(rows: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in columns.items())
    )


def roll_up(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, dropping rows with a null key."""
    return aggregate(
        drop_null_keys(rows, keys), keys, **{m.name: m.sql for m in measures}
    )


def compute_partial_totals(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate like ``roll_up``, but keep each measure as a sum and a count so results can be merged later."""
    columns = {m.sum_column: f"sum({m.source})" for m in measures}
    columns |= {m.count_column: f"count({m.source})" for m in measures}
    return aggregate(drop_null_keys(rows, keys), keys, **columns)


def merge_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    **extra_aggs: str,
) -> DataFrame:
    """Merge partial totals per key. ``extra_aggs`` are additional named SQL aggregates."""
    columns = [m.sum_column for m in measures] + [m.count_column for m in measures]
    return aggregate(
        totals_df, keys, **{name: f"sum({name})" for name in columns}, **extra_aggs
    )


def finalize_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    *extra_cols: str,
) -> DataFrame:
    """Convert partial totals to the output of ``roll_up``, followed by ``extra_cols``."""

    def build_measure_sql(m: Measure) -> str:
        return (
            f"try_divide({m.sum_column}, {m.count_column})"
            if m.is_mean
            else f"coalesce({m.sum_column}, 0D)"
        )

    return totals_df.selectExpr(
        *keys, *(f"{build_measure_sql(m)} AS {m.name}" for m in measures), *extra_cols
    )


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
