"""Select and deduplicate rows by their order within a key, without shuffling a whole group to one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.functions.numbers import quantize_values, differs
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.columns import get_double_columns
from hearthmart.runtime.workspace import stage

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}

# Relative tolerance for floating-point error caused by a different summation order.
_FLOAT_TOLERANCE = 1e-12
# Irrational, so that no simple fraction falls on a rounding boundary.
_ROUNDING_SCALE = 1 / math.pi


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, including null keys, sorted by ``order_by``.

    The first ``order_by`` column must not be null. Nulls sort first in the remaining columns.
    """
    return _select_row_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, with the same ordering and null handling as ``first_per_key``."""
    return _select_row_per_key(df, keys, order_by, "max_by")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every task before
    the shuffle, which reduces the rows shuffled for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def drop_last_per_key(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Drop each key's row with the greatest ``position_col``, which must be unique across the table.

    The position is the join key, so a very large group does not skew the join.
    """
    last_positions = stage(
        aggregate(df, keys, **{position_col: f"max({position_col})"}).select(
            position_col
        )
    )
    return df.join(last_positions.lookup, position_col, "left_anti").select(*df.columns)


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct rows not in ``existing_df``. Unlike ``subtract``, this deduplicates map-side and shuffles once."""
    combined = df.selectExpr("*", "false AS _seen").union(
        existing_df.select(*df.columns, F.lit(True))
    )
    return (
        aggregate(combined, df.columns, _seen="bool_or(_seen)")
        .filter("NOT _seen")
        .drop("_seen")
    )


def deduplicate_versions(
    df: DataFrame, keys: Sequence[str], compare_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Drop rows that match an earlier version of their key on ``compare_cols``, comparing doubles with a tolerance.

    Each key must have at most one row per version.
    """
    double_cols = [name for name in get_double_columns(df) if name in compare_cols]
    doubles_sql = f"CAST(array({', '.join(f'`{name}`' for name in double_cols)}) AS array<double>)"
    exact_sql = _struct_sql([name for name in compare_cols if name not in double_cols])
    entry_sql = f"struct(`{version_col}` AS version, {doubles_sql} AS doubles, {exact_sql} AS others, {_struct_sql(df.columns)} AS row)"

    def is_duplicate(current: Column, prior: Column) -> Column:
        changed = F.array_contains(
            F.zip_with(
                prior.doubles,
                current.doubles,
                lambda a, b: differs(a, b, _FLOAT_TOLERANCE),
            ),
            True,
        )
        return (
            (prior.version < current.version)
            & (prior.others == current.others)
            & ~changed
        )

    unique_versions = F.filter(
        "_versions",
        lambda current: ~F.exists(
            "_versions", lambda prior: is_duplicate(current, prior)
        ),
    )
    return aggregate(df, keys, _versions=f"collect_list({entry_sql})").select(
        F.inline(unique_versions.row)
    )


def deduplicate_with_tolerance(
    df: DataFrame, compare_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``compare_cols``, keeping the first row by ``order_by`` and comparing doubles with a tolerance.

    Doubles are rounded to ten digits to assign each row to a bucket, identified by a 128-bit hash. Floating-point
    error can move a value across a boundary, so each bucket's first row is then ranked in all buckets within tolerance.
    """
    double_cols = [name for name in get_double_columns(df) if name in compare_cols]
    exact_cols = [name for name in compare_cols if name not in double_cols]
    if not double_cols:
        return first_per_key(df, exact_cols, order_by)
    bucket_key = f"struct(xxhash64(1, _coarse) AS high, xxhash64(2, _coarse) AS low{''.join(f', `{c}`' for c in exact_cols)})"
    bucketed = df.withColumn(
        "_coarse", quantize_values(double_cols, _ROUNDING_SCALE)
    ).withColumn("_home", F.expr(bucket_key))
    first_rows = stage(
        first_per_key(bucketed.drop("_coarse"), ["_home"], order_by)
    ).rows
    bounds = (
        quantize_values(double_cols, _ROUNDING_SCALE * (1 + shift))
        for shift in (-_FLOAT_TOLERANCE, _FLOAT_TOLERANCE)
    )
    nearby_buckets_sql = """aggregate(_choices, array(CAST(array() AS array<double>)), (cells, choices) ->
        flatten(transform(choices, value -> transform(cells, so_far -> array_append(so_far, value)))))"""
    candidates = (
        first_rows.withColumn(
            "_choices",
            F.zip_with(*bounds, lambda low, high: F.array_distinct(F.array(low, high))),
        )
        .selectExpr("*", f"explode({nearby_buckets_sql}) AS _coarse")
        .selectExpr(
            "_home", f"{bucket_key} AS _cell", f"{_struct_sql(order_by)} AS _order"
        )
    )
    ranked = candidates.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy("_cell").orderBy("_order", "_home")),
    )
    return first_rows.join(
        ranked.filter("_place > 1").select("_home"), "_home", "left_anti"
    ).drop("_home")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    dtypes = dict(df.dtypes)
    value_cols = [name for name in dtypes if name not in keys]
    if len(order_by) == 1 and all(
        dtypes[name] in _FIXED_WIDTH_TYPES for name in value_cols
    ):
        # Fixed-width buffers allow hash aggregation; a struct buffer would make Spark sort its input.
        agg_exprs = {
            name: f"{agg_func}(`{name}`, `{order_by[0]}`)" for name in value_cols
        }
        return aggregate(df, keys, **agg_exprs).selectExpr(
            *(f"`{name}`" for name in dtypes)
        )
    selected = aggregate(
        df, keys, _row=f"{agg_func}({_struct_sql(value_cols)}, {_struct_sql(order_by)})"
    )
    return selected.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in dtypes)
    )


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'`{name}`' for name in columns)})"
