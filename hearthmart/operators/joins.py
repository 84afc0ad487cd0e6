"""Equi-joins and the as-of join."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.functions.dates import month_number
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.skew import SaltedRows, skew_join
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.limits import task_count
from hearthmart.runtime.workspace import StagedTable, stage


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(
    dfs: Sequence[DataFrame], keys: Sequence[str], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join DataFrames that have unique, non-null join keys and no other column names in common.

    Chained outer joins sort every input and shuffle again after each join. A union followed by an aggregation
    needs one shuffle, or none if the inputs come directly from aggregations on the same keys.

    Spark sizes the aggregation's tasks by compressed shuffle bytes, although in memory every row is as wide as the
    result. If ``spread_by`` names some or all of the keys, the inputs are instead staged, counted and repartitioned
    by those columns according to the task limit. This materializes all their columns, including unused ones.
    """
    union_df = _union_and_repartition(dfs, spread_by) if spread_by else union_all(dfs)
    return aggregate(
        union_df,
        keys,
        **{name: f"max(`{name}`)" for name in union_df.columns if name not in keys},
    )


def attach(
    rows: DataFrame,
    lookup: DataFrame | StagedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table to ``rows``, broadcasting it if its measured size allows and salting hot keys otherwise."""
    staged = lookup if isinstance(lookup, StagedTable) else stage(lookup)
    if staged.fits_broadcast:
        return rows.join(staged.lookup, list(keys), how)
    return skew_join(rows, staged.lookup, keys, how)


def as_of_join(
    rows: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    latest: date,
) -> DataFrame:
    """Left join each row to its key's history row with the latest ``since`` date on or before its ``at`` date.

    ``history_df`` must have at most one row per key and date, and none after ``latest``. Each history row is exploded
    into the months in which it is valid, which makes this an equi-join on key and month: each row matches about one
    candidate, and any remaining hot keys are salted. Month buckets start on the last day of the previous month, so
    that month-end observations fall into exactly one bucket.
    """
    latest_sql = f"DATE '{latest.isoformat()}'"
    intervals_df = history_df.withColumn(
        "_until", F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    )
    months = F.sequence(
        month_number(f"{since} + 1"),
        month_number(f"coalesce(_until, {latest_sql} + 1)"),
    )
    # Force a sort-merge join: size estimates ignore the rows added by explode, so Spark could wrongly broadcast.
    candidates_df = intervals_df.withColumn("_month", F.explode(months)).hint("merge")
    salted = SaltedRows(
        rows.withColumn("_month", month_number(f"least({at}, {latest_sql}) + 1")),
        [*keys, "_month"],
    )
    rows, candidates_df, join_keys = salted.spread(candidates_df)
    key_aliases = {key: f"_history_{key}" for key in join_keys}
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    conditions += [f"{since} <= {at}", f"(_until IS NULL OR {at} < _until)"]
    joined_df = rows.join(
        candidates_df.withColumnsRenamed(key_aliases),
        F.expr(" AND ".join(conditions)),
        "left",
    )
    return joined_df.drop("_month", "_salt", "_until", *key_aliases.values())


def _union_and_repartition(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    staged_tables = run_concurrently(
        dfs[0].sparkSession, *(partial(stage, df) for df in dfs)
    )
    union_df = union_all([table.rows for table in staged_tables])
    return union_df.repartition(
        task_count(union_df, sum(table.count for table in staged_tables)), *keys
    )
