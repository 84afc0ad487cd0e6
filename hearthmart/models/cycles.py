"""Detect turning points between the boom, plateau and decline phases of each metro's market."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.analytics.home_values import compute_metro_link_ratios
from hearthmart.functions.dates import month_number
from hearthmart.operators.aggregates import aggregate, mean, roll_up
from hearthmart.operators.joins import full_outer_join_all
from hearthmart.plans.home_values import (
    read_home_values,
    pack_value_series,
    map_zips_to_metros,
)
from hearthmart.plans.listings import read_listings
from hearthmart.plans.sales import IS_TOTAL, read_sales

# Market score range for each phase, in annual log growth.
PHASES = {
    "plateau": (-0.01, 0.04),
    "boom": (0.04, math.inf),
    "decline": (-math.inf, -0.01),
}
# Sales and inventory are far more volatile than prices, so they are downweighted in the score.
ACTIVITY_WEIGHT = 0.05
# Penalty per phase transition, in cumulative score: e.g. one percentage point of annual growth for five months.
TURN_COST = 0.05


def compute_metro_activity(
    sales: DataFrame, listings: DataFrame, metros: DataFrame
) -> DataFrame:
    """Compute the mean ZIP-level year-over-year log growth in sales and inventory per metro and month.

    Comparing each ZIP with itself a year earlier controls for both seasonality and changes in coverage.
    """
    join_keys = ["zip", "month"]
    log_count_dfs = [
        roll_up(
            sales.where(f"{IS_TOTAL} AND homes_sold >= 0"),
            join_keys,
            [mean("sales", "log1p(homes_sold)")],
        ),
        roll_up(
            listings.where("active_listing_count >= 0"),
            join_keys,
            [mean("inventory", "log1p(active_listing_count)")],
        ),
    ]
    prior_year_window = "OVER (PARTITION BY zip ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"
    growth_exprs = [
        f"{name} - max({name}) {prior_year_window} AS {name}"
        for name in ("sales", "inventory")
    ]
    zip_growth_df = (
        full_outer_join_all(log_count_dfs, join_keys, spread_by=["zip"])
        .withColumn("month_no", month_number("month"))
        .selectExpr("zip", "last_day(month) AS date", *growth_exprs)
    )
    return aggregate(
        zip_growth_df.join(metros.hint("merge"), "zip"),
        ["metro", "date"],
        sales_growth="avg(sales)",
        inventory_growth="avg(inventory)",
    )


def find_turning_points(signals: DataFrame) -> DataFrame:
    """Return one row per phase transition, with the duration and mean signals of the new phase.

    ``signals`` has one row per ``metro`` and consecutive month-end ``date``, with the annual log rates
    ``price_growth``, ``sales_growth`` and ``inventory_growth``. A month without a price favours no phase.
    """
    score_sql = f"price_growth + {ACTIVITY_WEIGHT}D * (coalesce(sales_growth, 0D) - coalesce(inventory_growth, 0D))"
    signal_cols = ("price_growth", "sales_growth", "inventory_growth")
    metro_series_df = aggregate(
        signals,
        ["metro"],
        months=f"sort_array(collect_list(struct(date, {score_sql} AS score, {', '.join(signal_cols)})))",
    )
    label_phases_udf = F.pandas_udf(_label_phases, "array<string>")
    metro_window = "OVER (PARTITION BY metro ORDER BY date)"
    monthly_phases_df = (
        metro_series_df.withColumn("phase", label_phases_udf("months.score"))
        .selectExpr("metro", "inline(arrays_zip(months, phase)) AS (month, phase)")
        .selectExpr("metro", "month.*", "phase")
        .selectExpr("*", f"lag(phase) {metro_window} AS before")
        .selectExpr(
            "*", f"max(if(phase != before, date, NULL)) {metro_window} AS turn_date"
        )
    )
    return aggregate(
        monthly_phases_df.where("turn_date IS NOT NULL"),
        ["metro", "turn_date"],
        from_phase="min_by(before, date)",
        to_phase="min(phase)",
        phase_months="int(count(*))",
        **{name: f"avg({name})" for name in signal_cols},
    )


def market_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each metro's market turning points from its combined price, sales and inventory signals."""
    wide_df = read_home_values(spark, data_dir)
    prices = compute_metro_link_ratios(wide_df).selectExpr(
        "metro", "date", "if(matched_zips > 0, 12 * ln(link), NULL) AS price_growth"
    )
    metros = map_zips_to_metros(pack_value_series(wide_df))
    activity = compute_metro_activity(
        read_sales(spark, data_dir), read_listings(spark, data_dir), metros
    )
    return find_turning_points(prices.join(activity, ["metro", "date"], "left"))


def find_optimal_phases(scores: np.ndarray) -> np.ndarray:
    """Find the minimum-cost phase sequence for each row of ``scores`` using the Viterbi algorithm.

    The cost is ``TURN_COST`` per transition plus each score's capped distance from its phase's range.
    Phases are indexed in ``PHASES`` order. A non-finite score has zero cost in every phase.
    """
    low, high = np.array(list(PHASES.values())).T
    masked_scores = np.where(np.isfinite(scores), scores, np.nan)[:, :, None]
    # Cap the monthly cost so that a single outlier cannot trigger a transition.
    emission_costs = np.nan_to_num(
        np.clip(np.maximum(low - masked_scores, masked_scores - high), 0, TURN_COST / 2)
    )
    costs = np.zeros((len(scores), len(PHASES)))
    backpointers = []
    for month in range(scores.shape[1]):
        switch_costs = costs.min(axis=1, keepdims=True) + TURN_COST
        backpointers.append(
            np.where(
                costs <= switch_costs,
                np.arange(len(PHASES)),
                costs.argmin(axis=1, keepdims=True),
            )
        )
        costs = np.minimum(costs, switch_costs) + emission_costs[:, month]
    phases = [costs.argmin(axis=1, keepdims=True)]
    for prev_phases in backpointers[:0:-1]:
        phases.append(np.take_along_axis(prev_phases, phases[-1], axis=1))
    return np.hstack(phases[::-1])


def _label_phases(scores: pd.Series) -> pd.Series:
    lengths = scores.str.len().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.full(mask.shape, np.nan)
    padded[mask] = np.concatenate(scores.to_numpy())
    return pd.Series(
        np.split(
            np.array(list(PHASES), object)[find_optimal_phases(padded)[mask]],
            lengths.cumsum()[:-1],
        )
    )
