"""Exact per-group ranks, medians and row counts that scale to skewed groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate, drop_null_keys
from hearthmart.operators.joins import attach
from hearthmart.operators.skew import transform_by_group_size, join_groups
from hearthmart.runtime.workspace import stage


@dataclass(frozen=True)
class WindowGroupStats:
    """Adds group statistics to each row using window functions. Each group must fit in one task."""

    keys: Sequence[str]

    def with_size(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the group's row count."""
        return rows.withColumn(
            output_col, F.count("*").over(Window.partitionBy(*self.keys))
        )

    def with_rank(
        self, rows: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add each row's rank: 1 plus the number of rows in its group that sort strictly lower."""
        return rows.withColumn(
            output_col,
            F.rank()
            .over(Window.partitionBy(*self.keys).orderBy(*order_by))
            .cast("bigint"),
        )

    def with_median(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the median of the group's non-null values, averaging the middle two if the count is even."""
        return rows.withColumn(
            output_col, F.median(value_col).over(Window.partitionBy(*self.keys))
        )


class SkewedGroupStats(WindowGroupStats):
    """Computes the same statistics for groups of any size, at the cost of extra shuffles."""

    def with_size(self, rows: DataFrame, output_col: str) -> DataFrame:
        return _join_group_stats(
            rows,
            aggregate(rows, self.keys, **{output_col: "count(*)"}),
            self.keys,
            output_col,
        )

    def with_rank(
        self, rows: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        ranks = _compute_cumulative_counts(rows, self.keys, order_by).withColumn(
            output_col, F.col("_before") + 1
        )
        return _join_group_stats(rows, ranks, [*self.keys, *order_by], output_col)

    def with_median(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        return _join_group_stats(
            rows,
            _compute_medians(rows, self.keys, value_col, output_col),
            self.keys,
            output_col,
        )


def apply_group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, WindowGroupStats], DataFrame],
) -> DataFrame:
    """Apply ``compute`` with ``SkewedGroupStats`` for hot keys and ``WindowGroupStats`` for all other keys."""
    return transform_by_group_size(
        rows,
        keys,
        ordinary=lambda ordinary_df: compute(ordinary_df, WindowGroupStats(keys)),
        hot=lambda hot_df: compute(hot_df, SkewedGroupStats(keys)),
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's rank in its group."""
    return apply_group_stats(
        rows, keys, lambda df, stats: stats.with_rank(df, order_by, output_col)
    )


def aggregate_with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Compute the SQL aggregates ``agg_exprs`` and the exact median of non-null ``value_col`` values per group."""

    def aggregate_hot_groups(hot_df: DataFrame) -> DataFrame:
        return join_groups(
            aggregate(hot_df, keys, **agg_exprs),
            _compute_medians(hot_df, keys, value_col, output_col),
            keys,
            "left",
        )

    all_exprs = agg_exprs | {output_col: f"median({value_col})"}
    return transform_by_group_size(
        rows,
        keys,
        ordinary=lambda df: aggregate(df, keys, **all_exprs),
        hot=aggregate_hot_groups,
    )


def _join_group_stats(
    rows: DataFrame, stats: DataFrame, keys: Sequence[str], stat_col: str
) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    join_key = f"struct({', '.join(f'`{key}`' for key in keys)}) AS _key"
    return attach(
        rows.selectExpr("*", join_key),
        stats.selectExpr(join_key, stat_col),
        ["_key"],
        "left",
    ).drop("_key")


def _compute_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    counts = _compute_cumulative_counts(
        drop_null_keys(rows, [value_col]), keys, [value_col]
    )
    middle_values = counts.filter(
        "_total BETWEEN 2 * _before AND 2 * (_before + _rows)"
    )
    return aggregate(middle_values, keys, **{output_col: f"avg({value_col})"})


def _compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Count tied (``_rows``), preceding (``_before``) and all (``_total``) rows for each ``order_by`` value in a group.

    Values are range-partitioned and counted in parallel, then offset by the row count of the preceding ranges.
    Staging ensures that both steps see the same sampled range bounds.
    """
    value_counts = aggregate(rows, [*keys, *order_by], _rows="count(*)")
    ranges = stage(
        value_counts.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).rows
    offsets = aggregate(ranges, [*keys, "_range"], _rows="sum(_rows)").withColumns(
        {
            "_offset": _count_preceding_rows(keys, ["_range"]),
            "_total": F.sum("_rows").over(Window.partitionBy(*keys)),
        }
    )
    with_offsets = join_groups(ranges, offsets.drop("_rows"), [*keys, "_range"])
    return with_offsets.withColumn(
        "_before", F.col("_offset") + _count_preceding_rows([*keys, "_range"], order_by)
    )


def _count_preceding_rows(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_rows").over(running_window) - F.col("_rows")
