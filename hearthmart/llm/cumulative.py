"""Running aggregates that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import union_all


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    ranges: str,
    fold: str = "sum",
    **value_exprs: str,
) -> DataFrame:
    """Add the running aggregate ``fold`` of each SQL expression per ``keys``, up to and including the current row.

    The SQL expression ``ranges`` must be non-decreasing in ``order_by``; it splits a group into ranges that each fit
    in a task. Each range is sorted separately by ``order_by``, after a carry row that holds the aggregate of all
    preceding ranges. ``df`` is scanned twice.
    """
    ranged_df = df.withColumns(
        {name: F.expr(sql) for name, sql in {"_range": ranges, **value_exprs}.items()}
    )
    agg_exprs = {name: f"{fold}({name})" for name in value_exprs}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = aggregate(ranged_df, [*keys, "_range"], **agg_exprs).withColumns(
        {"_carry": F.lit(True)}
        | {name: F.expr(sql).over(preceding_window) for name, sql in agg_exprs.items()}
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(F.asc_nulls_last("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = union_all([ranged_df, carry_df]).withColumns(
        {name: F.expr(sql).over(running_window) for name, sql in agg_exprs.items()}
    )
    return totals.filter("_carry IS NULL").drop("_range", "_carry")
