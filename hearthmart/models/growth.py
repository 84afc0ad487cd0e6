"""Home-value growth models: per-ZIP trends, similar markets and principal components across ZIPs."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.dates import month_end, month_number
from hearthmart.models import is_finite_positive
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.similarity import find_approximate_neighbors
from hearthmart.operators.vectors import compute_gram_matrix
from hearthmart.plans.home_values import (
    compute_index_levels,
    monthly_index,
    read_home_values,
)

LAST_QUARTER_END = date(2022, 12, 31)
QUARTERS = 12

_FACTOR_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "quarter_end": pa.date32(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
    }
)


def fit_log_linear_trends(index_df: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit a least-squares line to each ZIP's log index and return its annual growth factor and last fitted value."""
    log_index_df = index_df.withColumns(
        {"time": month_number("date") / 12, "log": F.ln("level")}
    )
    trends_df = aggregate(
        log_index_df,
        ["zip"],
        month_count="count(*)",
        slope="regr_slope(log, time)",
        mean_log="avg(log)",
        to_last="max(time) - avg(time)",
    )
    return trends_df.filter(f"month_count >= {min_months}").selectExpr(
        "zip",
        "month_count",
        "exp(slope) AS yearly_factor",
        "exp(mean_log + slope * to_last) AS fitted_last",
    )


def zip_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-run growth rate to every ZIP's home-value series."""
    return fit_log_linear_trends(monthly_index(read_home_values(spark, data_dir)))


def quarter_ends(end_date: date) -> list[date]:
    """Return the start date of a growth path, followed by the end date of each quarter it covers."""
    return [month_end(end_date, 3 * quarter) for quarter in range(-QUARTERS, 1)]


def compute_growth_paths(wide_df: DataFrame, end_date: date) -> DataFrame:
    """Compute quarterly log growth up to ``end_date`` as ``path``, for each ZIP with an index at every quarter end."""
    complete_df = compute_index_levels(wide_df, quarter_ends(end_date)).filter(
        f"forall(levels, x -> {is_finite_positive('x')})"
    )
    growth_sql = ", ".join(
        f"ln(levels[{quarter + 1}] / levels[{quarter}])" for quarter in range(QUARTERS)
    )
    return complete_df.selectExpr("zip", f"array({growth_sql}) AS path")


def approx_similar_markets(
    spark: SparkSession, data_dir: str, end_date: date = LAST_QUARTER_END
) -> DataFrame:
    """Find each ZIP's five approximate nearest neighbors nationwide by home-value growth over the last three years."""
    paths_df = compute_growth_paths(read_home_values(spark, data_dir), end_date)
    return find_approximate_neighbors(paths_df.toDF("id", "position"), 5).toDF(
        "zip", "place", "similar_zip", "distance"
    )


def compute_principal_components(
    paths_df: DataFrame, end_date: date, num_components: int = 3
) -> DataFrame:
    """Compute the top principal components of the centered paths, each signed so its largest loading is positive."""
    gram = compute_gram_matrix(paths_df, "concat(array(1D), path)", QUARTERS + 1)
    zip_count = gram[0, 0]
    sums = gram[0, 1:]
    cross_products = gram[1:, 1:]
    scatter = cross_products - np.outer(sums, sums) / max(zip_count, 1)
    rows = []
    # If all paths are identical, the scatter matrix contains only floating-point error.
    if zip_count > num_components and scatter.trace() > 1e-12 * cross_products.trace():
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        for component in range(1, num_components + 1):
            loadings = eigenvectors[:, -component]
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            variance_share = max(eigenvalues[-component], 0) / scatter.trace()
            rows += [
                (component, day, loading, variance_share)
                for day, loading in zip(quarter_ends(end_date)[1:], loadings)
            ]
    table = pa.Table.from_pylist(
        [dict(zip(_FACTOR_SCHEMA.names, row)) for row in rows], _FACTOR_SCHEMA
    )
    return paths_df.sparkSession.createDataFrame(table)


def growth_factors(
    spark: SparkSession, data_dir: str, end_date: date = LAST_QUARTER_END
) -> DataFrame:
    """Return the three principal components that explain the most variance in quarterly growth across ZIPs."""
    return compute_principal_components(
        compute_growth_paths(read_home_values(spark, data_dir), end_date), end_date
    )
