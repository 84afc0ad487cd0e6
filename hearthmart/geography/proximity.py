"""Nearest-neighbour search and distance-weighted imputation for ZIPs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.skew import skew_join
from hearthmart.operators.spatial import find_nearest_on_sphere, sum_within_radius
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.home_values import date_columns, get_positive_yearly_values
from hearthmart.plans.postal import HAS_VALID_COORDINATES, filter_us_entries
from hearthmart.runtime.workspace import stage
from hearthmart.sources.tables import read_table, read_tables

LOCAL_MARKET_KM = 25


def get_zip_positions(postal_codes: DataFrame) -> DataFrame:
    """Return one ``position`` per ``zip``: its minimum valid (latitude, longitude) pair."""
    valid_entries = filter_us_entries(postal_codes).filter(HAS_VALID_COORDINATES)
    return aggregate(
        valid_entries, ["zip"], position="min(struct(latitude, longitude))"
    )


def nearest_zips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each ZIP's comparable local markets: the ``k`` nearest other ZIPs within 25 km."""
    points = get_zip_positions(
        read_table(spark, data_dir, "postal_codes")
    ).withColumnRenamed("zip", "id")
    return find_nearest_on_sphere(points, k, LOCAL_MARKET_KM).toDF(
        "zip", "place", "neighbor_zip", "distance_km"
    )


def impute_from_neighbors(
    points: DataFrame, home_values: DataFrame, radius_km: float = LOCAL_MARKET_KM
) -> DataFrame:
    """Impute each missing ZIP-year as the mean of values within ``radius_km``, weighted by inverse squared distance.

    ZIPs that share a position are grouped on both sides of the search, and each distance is reused for all years.
    """
    years = sorted({day.year for day in date_columns(home_values)}) or [0]
    pivot_sql = ", ".join(f"max(value) FILTER (WHERE year = {year})" for year in years)
    values = aggregate(
        get_positive_yearly_values(home_values), ["zip"], yearly=f"array({pivot_sql})"
    )
    zips = stage(points.join(values.hint("merge"), "zip", "left")).rows
    # Array layout: the per-year counts of ZIPs with a value, followed by the per-year sums of those values.
    agg_exprs = [
        f"coalesce({agg_func}(yearly[{i}]), 0D)"
        for agg_func in ("count", "sum")
        for i in range(len(years))
    ]
    donors = aggregate(
        zips.filter("yearly IS NOT NULL"),
        ["position"],
        amounts=f"array({', '.join(agg_exprs)})",
    )
    targets = zips.filter("yearly IS NULL OR exists(yearly, value -> value IS NULL)")
    sums = sum_within_radius(
        targets.select("position").distinct(),
        donors,
        radius_km,
        _inverse_square_weights,
        len(agg_exprs),
    )
    return (
        skew_join(targets, sums.hint("merge"), ["position"])
        .select("*", F.posexplode(F.lit(years)).alias("place", "year"))
        .filter("yearly[place] IS NULL AND plain[place] > 0")
        .selectExpr(
            *ZIP_YEAR,
            "bigint(plain[place]) AS donor_count",
            f"weighted[place + {len(years)}] / weighted[place] AS estimated_value",
        )
    )


def neighbor_value_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly home values missing from the index, using the ZIPs within 25 km."""
    postal_codes, home_values = read_tables(
        spark, data_dir, "postal_codes", "home_values"
    )
    return impute_from_neighbors(get_zip_positions(postal_codes), home_values)


def _inverse_square_weights(distances_km: np.ndarray) -> np.ndarray:
    return 1 / np.maximum(distances_km, 1) ** 2
