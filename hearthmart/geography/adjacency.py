"""Spatial statistics over neighbouring ZIPs. Two ZIPs are neighbours if they share a census tract."""

import math

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.columns import suffix_columns
from hearthmart.operators.reach import NeighborAggregator
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.home_values import get_positive_yearly_values, read_home_values
from hearthmart.plans.sales import read_sales
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import StagedTable, stage
from hearthmart.sources.tables import read_table

_STEPS_PER_STAGE = 4
_MIN_TOLERANCE = 1e-14


def compute_morans_i(values: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Compute Moran's I of ``ln(value)`` per year: near 1 if neighbours are similar, near 0 if uncorrelated."""
    log_values, aggregator = run_concurrently(
        values.sparkSession,
        lambda: stage(values.selectExpr(*ZIP_YEAR, "ln(value) AS log")).rows,
        lambda: NeighborAggregator(tract_zip, "zip", "tract"),
    )
    # Small enough to broadcast: one row per calendar year.
    means = F.broadcast(aggregate(log_values, ["year"], mean="avg(log)"))
    deviations = log_values.join(means, "year").selectExpr(
        *ZIP_YEAR, "log - mean AS deviation", "1L AS zips"
    )
    neighbor_sums = suffix_columns(
        aggregator.sums(deviations, ["deviation", "zips"], by=["year"]),
        ZIP_YEAR,
        "_around",
    )
    covariance = "try_divide(sum(deviation * deviation_around), sum(zips_around))"
    return aggregate(
        deviations.join(neighbor_sums, ZIP_YEAR, "left"),
        ["year"],
        zip_count="count(*)",
        pair_count="coalesce(sum(zips_around), 0L) DIV 2",
        morans_i=f"if(min(deviation) < max(deviation), try_divide({covariance}, avg(deviation * deviation)), NULL)",
    )


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly spatial autocorrelation of home values between neighbouring ZIPs."""
    values = get_positive_yearly_values(read_home_values(spark, data_dir))
    return compute_morans_i(values, read_table(spark, data_dir, "tract_zip"))


def smooth_prices(
    prices: DataFrame, tract_zip: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Solve ``smoothed = own_price / 2 + mean of the neighbours' smoothed / 2`` for every ZIP and year.

    With M as the neighbour-averaging operator, the solution is ``f(M) own_price`` for ``f(t) = 1 / (2 - t)``. The
    eigenvalues of M lie in [-1, 1], where a Chebyshev polynomial approximates f with half as many applications of M
    as fixed-point iteration. Years are pivoted into columns, one row per ZIP, so they are all solved together.
    """
    staged, aggregator = run_concurrently(
        prices.sparkSession,
        lambda: stage(
            prices,
            years="collect_set(year)",
            evenness="coalesce(min(own_price) / max(own_price), 1D)",
        ),
        lambda: NeighborAggregator(tract_zip, "zip", "tract"),
    )
    years = {f"y{year}": year for year in sorted(staged.metrics["years"]) or [0]}
    pivoted = aggregate(
        staged.rows,
        ["zip"],
        **{y: f"max(own_price) FILTER (WHERE year = {years[y]})" for y in years},
    )
    counts = aggregator.sums(
        pivoted.selectExpr("zip", *(f"int({y} IS NOT NULL) AS {y}" for y in years)),
        list(years),
    )
    pivoted = suffix_columns(pivoted, ["zip"], "_own")
    counts = suffix_columns(counts, ["zip"], "_count")
    zip_prices = stage(pivoted.join(counts, "zip", "left")).rows

    # The error scales with the highest price, and the relative tolerance must hold for the lowest.
    coefficients = _compute_smoothing_coefficients(
        max(_MIN_TOLERANCE, tolerance * staged.metrics["evenness"])
    )
    smoothed = _apply_polynomial(coefficients, zip_prices, aggregator, list(years))
    stack_args = (
        f"{year}, {y}_own, coalesce({y}_count, 0L), coalesce({y}, {y}_own)"
        for y, year in years.items()
    )
    unpivot_sql = f"stack({len(years)}, {', '.join(stack_args)}) AS (year, own_price, neighbor_count, smoothed_price)"
    return (
        zip_prices.join(smoothed, "zip", "left")
        .selectExpr("zip", unpivot_sql)
        .filter("own_price IS NOT NULL")
    )


def value_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth noisy yearly sale prices across neighbouring ZIPs to convergence."""
    priced_sales = read_sales(spark, data_dir).filter("median_sale_price > 0")
    prices = aggregate(priced_sales, ZIP_YEAR, own_price="avg(median_sale_price)")
    return smooth_prices(prices, read_table(spark, data_dir, "tract_zip"))


def _compute_smoothing_coefficients(tolerance: float) -> list[float]:
    """Return the coefficients, highest degree first. Each degree reduces the error by a factor of 2 + sqrt(3)."""
    degree = math.ceil(-math.log(tolerance, 2 + math.sqrt(3)))
    return (
        Chebyshev.interpolate(lambda t: 1 / (2 - t), degree)
        .convert(kind=Polynomial)
        .coef[::-1]
        .tolist()
    )


def _apply_polynomial(
    coefficients: list[float],
    zip_prices: DataFrame,
    aggregator: NeighborAggregator,
    year_columns: list[str],
) -> DataFrame:
    """Evaluate a polynomial in the neighbour-averaging operator by Horner's method, for ZIPs that have neighbours."""
    state = zip_prices.selectExpr(
        "zip", *(f"{coefficients[0]}D * {y}_own AS {y}" for y in year_columns)
    )
    checkpoint: StagedTable | None = None
    for step, coefficient in enumerate(coefficients[1:], 1):
        # A plain literal would be inlined into the generated code, forcing a recompile at every step.
        factor = f"array({coefficient}D)[int(zip & 0)]"
        terms = [
            f"{factor} * {y}_own + try_divide({y}, {y}_count) AS {y}"
            for y in year_columns
        ]
        state = (
            aggregator.sums(state, year_columns)
            .join(zip_prices, "zip")
            .selectExpr("zip", *terms)
        )
        if step % _STEPS_PER_STAGE == 0:
            previous_checkpoint = checkpoint
            checkpoint = stage(state)
            state = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
    return state
