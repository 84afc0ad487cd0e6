"""A national sale-price index adjusted for changes in market mix."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.graphs import find_component_roots
from hearthmart.operators.vectors import sum_partition_matrices
from hearthmart.plans.sales import read_sales
from hearthmart.runtime.workspace import stage

_MARKET_KEY = ["zip", "property_type"]


def fit_fixed_effects_index(sales_df: DataFrame) -> DataFrame:
    """Fit ``log price = market effect + month effect`` by least squares and return the month effects as an index.

    A market's effect is its mean residual, so it can be eliminated by demeaning within each market. This leaves one
    equation per month regardless of the number of markets, and the system is solved directly, without iterating.
    """
    priced_df = sales_df.where("median_sale_price > 0").selectExpr(
        "*", "unix_date(month) AS day"
    )
    monthly_df = aggregate(
        priced_df,
        [*_MARKET_KEY, "day"],
        rows="double(count(*))",
        logs="sum(ln(median_sale_price))",
    )
    staged = stage(monthly_df, days="collect_set(day)")
    days = np.array(sorted(staged.metrics["days"]), dtype=np.int32)
    markets_df = aggregate(
        staged.rows, _MARKET_KEY, cells="collect_list(struct(day, rows, logs))"
    ).select("cells")
    system = sum_partition_matrices(
        markets_df, partial(_build_normal_equations, days=days), len(days) + 1
    )
    overlap = system[:-1, :-1]
    residuals = system[:-1, -1]
    row_counts = system[-1, :-1]

    month_effects = np.full(len(days), np.nan)
    month_effects[:1] = 0
    connected = np.flatnonzero(
        find_component_roots(len(days), *overlap.nonzero()) == 0
    )[1:]
    month_effects[connected] = np.linalg.solve(
        (np.diag(row_counts) - overlap)[np.ix_(connected, connected)],
        residuals[connected],
    )
    index_columns = {
        "month": pa.array(days, pa.date32()),
        "row_count": row_counts.astype(np.int64),
        "index_level": pa.array(100 * np.exp(month_effects), from_pandas=True),
    }
    return sales_df.sparkSession.createDataFrame(pa.table(index_columns))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly index (first month = 100); null for months not connected to the first by shared markets."""
    return fit_fixed_effects_index(read_sales(spark, data_dir))


def _build_normal_equations(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> np.ndarray:
    """Build the month-by-month market overlap matrix, augmented with a column of residual sums and a row of counts."""
    system = np.zeros((len(days) + 1, len(days) + 1))
    for batch in batches:
        cells = batch["cells"].flatten()
        indices = pc.list_parent_indices(batch["cells"]).to_numpy(), np.searchsorted(
            days, cells.field("day")
        )
        row_counts, log_sums = np.zeros((2, len(batch), len(days)))
        row_counts[indices], log_sums[indices] = cells.field("rows"), cells.field(
            "logs"
        )
        shares = row_counts / row_counts.sum(axis=1, keepdims=True)
        system[:-1, :-1] += row_counts.T @ shares
        system[:-1, -1] += (
            log_sums - shares * log_sums.sum(axis=1, keepdims=True)
        ).sum(axis=0)
        system[-1, :-1] += row_counts.sum(axis=0)
    return system
