"""Home-value forecasts and decline risk for the twelve months after a cutoff date.

Growth is autocorrelated, so both models use *momentum* features: a ZIP's trailing growth rates at a forecast origin.
Training origins fall a whole number of years before the cutoff, and no data after the cutoff is used for training.
"""

import math
from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.dates import month_end, month_ends, utc_date
from hearthmart.models import is_finite_positive
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.vectors import compute_gram_matrix
from hearthmart.plans.home_values import (
    date_columns,
    compute_index_levels,
    read_home_values,
)
from hearthmart.plans.listings import listing_rows
from hearthmart.runtime.workspace import StagedTable, stage
from hearthmart.sources.tables import read_tables

CUT_OFF = date(2021, 12, 31)
HORIZON = 12
MOMENTUM_MONTHS = (1, 2, 3, 6, 12)

# Monthly growth beyond this many log points is treated as a data error and clipped so it cannot dominate a fit.
_MAX_MONTHLY_GROWTH = 5
_RIDGE_PENALTY = 0.1
# Market features derived from a year of listings, each clipped to [0, 1].
_LISTING_SIGNALS = {
    "price_cuts": "price_reduced_count / active_listing_count",
    "demand": "pending_listing_count / active_listing_count",
    "slowness": "median_days_on_market / 365",
}


def forecast_home_values(wide_df: DataFrame, cutoff: date) -> DataFrame:
    """Forecast monthly values by regressing log growth since the cutoff on momentum, pooled across all ZIPs."""
    history_months = _months_up_to(wide_df, cutoff)
    cutoff_idx = len(history_months) - 1
    num_inputs = 1 + len(MOMENTUM_MONTHS)
    targets_sql = f"transform(sequence(1, {HORIZON}), months -> months * {_monthly_growth_sql('origin', 'origin + months')})"
    train_df = _with_momentum(
        compute_index_levels(wide_df, history_months),
        range(cutoff_idx - HORIZON, 0, -HORIZON),
    )
    gram = compute_gram_matrix(
        train_df, f"concat(array(1D), momentum, {targets_sql})", num_inputs + HORIZON
    )
    weights = np.linalg.solve(
        gram[:num_inputs, :num_inputs] + _RIDGE_PENALTY * np.eye(num_inputs),
        gram[:num_inputs, num_inputs:],
    ).T

    lookback = max(MOMENTUM_MONTHS)
    levels_df = compute_index_levels(
        wide_df, [month_end(cutoff, offset) for offset in range(-lookback, HORIZON + 1)]
    )
    scoring_df = _with_momentum(levels_df, [lookback]).withColumn(
        "weights", F.lit(weights.tolist())
    )
    return scoring_df.selectExpr(
        "* EXCEPT (weights)", "posexplode(weights) AS (step, weights)"
    ).selectExpr(
        "zip",
        f"last_day(add_months(DATE '{cutoff}', step + 1)) AS date",
        "levels[origin] AS base_value",
        "levels[origin + step + 1] AS actual_value",
        f"levels[origin] * exp({_linear_predictor_sql('momentum', num_inputs - 1)} / 100) AS forecast_value",
    )


def home_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUT_OFF
) -> DataFrame:
    """Return a twelve-month home-value forecast for each ZIP, alongside the actual values."""
    return forecast_home_values(read_home_values(spark, data_dir), cutoff)


def predict_decline_risk(
    wide_df: DataFrame, listings_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict one-year decline risk by logistic regression on momentum and the listings available at the origin."""
    history_months = _months_up_to(wide_df, cutoff)
    cutoff_idx = len(history_months) - 1
    momentum_df = _with_momentum(
        compute_index_levels(wide_df, history_months), range(cutoff_idx, -1, -HORIZON)
    ).selectExpr(
        "zip",
        f"int(({cutoff_idx} - origin) / {HORIZON}) AS years_back",
        f"double(get(levels, origin + {HORIZON}) < levels[origin]) AS label",
        "momentum",
    )
    signals_sql = ", ".join(
        f"coalesce({name}, 0D), double({name} IS NULL)" for name in _LISTING_SIGNALS
    )
    joined_df = momentum_df.join(
        _compute_listing_signals(listings_df, cutoff).hint("merge"),
        ["zip", "years_back"],
        "left",
    )
    examples = stage(
        joined_df.selectExpr(
            "zip",
            "years_back",
            "label",
            f"concat(momentum, array({signals_sql})) AS inputs",
        ),
        others="count_if(label = 0)",
        declines="count_if(label = 1)",
    )
    weights = _fit_logistic(examples)
    scoring_df = examples.rows.filter("years_back = 0").withColumn(
        "weights", F.lit(weights)
    )
    risk_df = scoring_df.selectExpr(
        "zip",
        f"1 / (1 + exp(-{_linear_predictor_sql('inputs', len(weights) - 1)})) AS risk",
    )
    actuals_df = compute_index_levels(
        wide_df, [history_months[cutoff_idx], month_end(cutoff, HORIZON)]
    )
    return actuals_df.selectExpr("zip", "levels[1] < levels[0] AS declined").join(
        risk_df.hint("merge"), "zip"
    )


def price_decline_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUT_OFF
) -> DataFrame:
    """Return the probability that each ZIP's home value will be lower in a year, alongside the actual outcome."""
    wide_df, raw_listings_df = read_tables(spark, data_dir, "home_values", "listings")
    # Let footer rows fail parsing to avoid data leakage: a file's last row may only be known after the cutoff.
    return predict_decline_risk(wide_df, listing_rows(raw_listings_df), cutoff)


def _months_up_to(wide_df: DataFrame, cutoff: date) -> list[date]:
    return month_ends(
        [cutoff, *(day for day in date_columns(wide_df) if day <= cutoff)]
    )


def _monthly_growth_sql(start: str, end: str) -> str:
    """Build SQL for clipped monthly growth in log points between two entries of ``logs``; null if either is missing."""
    rate_sql = f"100 * (get(logs, {end}) - get(logs, {start})) / ({end} - ({start}))"
    return f"signum({rate_sql}) * least(abs({rate_sql}), {_MAX_MONTHLY_GROWTH})"


def _with_momentum(levels_df: DataFrame, origins: Iterable[int]) -> DataFrame:
    """Add momentum per ZIP and ``origin`` with an index. Missing rates fall back to the longest available lookback."""
    origins_sql = ", ".join(map(str, origins))
    rates_sql = f"transform(array{MOMENTUM_MONTHS}, months -> {_monthly_growth_sql('origin - months', 'origin')})"
    fallbacks_sql = ", ".join(
        f"rates[{i}]" for i in reversed(range(len(MOMENTUM_MONTHS)))
    )
    return (
        levels_df.selectExpr(
            "*",
            f"transform(levels, x -> if({is_finite_positive('x')}, ln(x), NULL)) AS logs",
        )
        .selectExpr("*", f"explode(CAST(array({origins_sql}) AS array<int>)) AS origin")
        .filter("levels[origin] IS NOT NULL")
        .selectExpr("*", f"{rates_sql} AS rates")
        .selectExpr(
            "*",
            f"transform(rates, rate -> coalesce(rate, {fallbacks_sql}, 0D)) AS momentum",
        )
    )


def _compute_listing_signals(listings_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute each ZIP's trailing twelve-month signals at every yearly origin, using only rows received by then."""
    cutoff_sql = f"DATE '{month_end(cutoff)}'"
    years_back = F.expr(
        f"int(floor(months_between(trunc({cutoff_sql}, 'month'), month) / {HORIZON}))"
    )
    available_df = listings_df.withColumns(
        {"years_back": years_back, "received": utc_date("received_at")}
    ).filter(
        f"active_listing_count > 0 AND years_back >= 0 AND received <= add_months({cutoff_sql}, -{HORIZON} * years_back)"
    )
    signal_exprs = {
        name: f"avg(greatest(least({sql}, 1D), 0D)) FILTER (WHERE {sql} IS NOT NULL)"
        for name, sql in _LISTING_SIGNALS.items()
    }
    return aggregate(available_df, ["zip", "years_back"], **signal_exprs)


def _fit_logistic(examples: StagedTable) -> list[float]:
    """Return the fitted intercept and coefficients, or only the smoothed base log-odds if either class is absent."""
    num_positives = examples.metrics["declines"]
    num_negatives = examples.metrics["others"]
    if not (num_positives and num_negatives):
        return [math.log((num_positives + 1) / (num_negatives + 1))]
    train_df = examples.rows.filter("label IS NOT NULL").select(
        "label", array_to_vector("inputs").alias("features")
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        train_df
    )
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _linear_predictor_sql(features_col: str, width: int) -> str:
    """Build SQL that applies the ``weights`` array (intercept, then coefficients) to the ``features_col`` array."""
    return f"({' + '.join(['weights[0]', *(f'weights[{i + 1}] * {features_col}[{i}]' for i in range(width))])})"
