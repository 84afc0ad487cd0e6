"""Estimate sale prices from appraisals, asking prices and the home-value index."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.aggregates import aggregate
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.facts import select_positive_prices, read_facts
from hearthmart.runtime.workspace import stage

PREDICTORS = ("appraisal", "listing", "index")

# Log ratios are clipped and binned to bound the size of the histogram collected to the driver.
_BIN_WIDTH = 0.001
_MAX_LOG_RATIO = 8
# A source is excluded as an outlier when it is more than this many median absolute deviations from the anchor estimate.
_OUTLIER_THRESHOLD = 8


@dataclass(frozen=True)
class Calibration:
    """The median (``offset``) and median absolute deviation (``spread``) of ``ln(sale price / source price)``."""

    offset: float = 0.0
    spread: float = 1.0


def calibrate(train_df: DataFrame) -> dict[str, Calibration]:
    """Calibrate each predictor using medians, which are robust to order-of-magnitude price errors."""
    stack_args = ", ".join(f"'{name}', ln(sale / {name})" for name in PREDICTORS)
    ratios_df = train_df.selectExpr(
        f"stack({len(PREDICTORS)}, {stack_args}) AS (source, ratio)"
    ).where("ratio IS NOT NULL")
    clipped_sql = f"greatest(least(ratio, {_MAX_LOG_RATIO}), -{_MAX_LOG_RATIO})"
    binned_df = ratios_df.selectExpr(
        "source", f"rint({clipped_sql} / {_BIN_WIDTH}D) * {_BIN_WIDTH}D AS ratio"
    )
    histogram = (
        aggregate(binned_df, ["source", "ratio"], rows="count(*)").toArrow().to_pandas()
    )
    calibrations = dict.fromkeys(PREDICTORS, Calibration())
    for source, bins in histogram.groupby("source"):
        ratios = bins["ratio"].to_numpy()
        counts = bins["rows"].to_numpy()
        offset = _weighted_median(ratios, counts)
        calibrations[source] = Calibration(
            offset, _weighted_median(np.abs(ratios - offset), counts) + _BIN_WIDTH
        )
    return calibrations


def predict(prices_df: DataFrame, model: dict[str, Calibration]) -> DataFrame:
    """Add ``predicted_price``: the precision-weighted geometric mean of the calibrated sources, excluding outliers.

    Outliers are measured against an anchor: the median of the three sources or, if any is missing, the most precise
    one available.
    """
    by_precision = sorted(model.items(), key=lambda item: item[1].spread)
    log_exprs = [
        f"ln(nullif({name}, double('inf'))) + {fit.offset}D AS {name}_log"
        for name, fit in by_precision
    ]
    estimates_sql = ", ".join(f"{name}_log" for name, _ in by_precision)
    median_sql = f"{estimates_sql.replace(',', ' +')} - least({estimates_sql}) - greatest({estimates_sql})"
    weight_exprs = {
        name: f"if(abs({name}_log - anchor) <= {_OUTLIER_THRESHOLD * fit.spread}D, {fit.spread**-2}D, 0D)"
        for name, fit in by_precision
    }
    weighted_sum_sql = " + ".join(
        f"{weight} * coalesce({name}_log, 0D)" for name, weight in weight_exprs.items()
    )
    mean_sql = f"coalesce(try_divide({weighted_sum_sql}, {' + '.join(weight_exprs.values())}), 0D)"
    anchored_df = prices_df.selectExpr("*", *log_exprs).selectExpr(
        "*", f"coalesce({median_sql}, {estimates_sql}) AS anchor"
    )
    return anchored_df.selectExpr(
        *prices_df.columns, f"exp({mean_sql}) AS predicted_price"
    )


def estimate_sale_prices(facts_df: DataFrame, first_test_year: int) -> DataFrame:
    """Fit on the years before ``first_test_year``, then score every ZIP-year that has a predictor."""
    split_sql = f"CASE WHEN sale IS NULL THEN 'unlabelled' WHEN year < {first_test_year} THEN 'train' ELSE 'test' END"
    valid_df = select_positive_prices(facts_df).where(
        f"coalesce({', '.join(PREDICTORS)}) IS NOT NULL"
    )
    prices_df = stage(valid_df.selectExpr("*", f"{split_sql} AS split")).rows
    scored_df = predict(prices_df, calibrate(prices_df.where("split = 'train'")))
    return scored_df.selectExpr(
        *ZIP_YEAR, "split", "sale AS actual_price", "predicted_price"
    )


def sale_price_model(
    spark: SparkSession, data_dir: str, first_test_year: int = 2021
) -> DataFrame:
    """Predict sale prices from the other three sources, including for ZIP-years missing from the sales feed."""
    return estimate_sale_prices(read_facts(spark, data_dir), first_test_year)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
