"""Reports on appraisals."""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.aggregates import (
    aggregate,
    finalize_totals,
    mean,
    compute_partial_totals,
    total,
)
from hearthmart.operators.skew import skew_join
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.appraisals import (
    APPRAISAL_SOURCES,
    filter_appraisals,
    map_tracts_to_zips,
    aggregate_zip_totals,
)
from hearthmart.sources.tables import read_tables


def allocate_totals(
    totals: DataFrame,
    crosswalk: DataFrame,
    source_col: str,
    target_col: str,
    weight_col: str,
) -> DataFrame:
    """Allocate additive ``totals`` per ``area`` and ``year`` to target areas in proportion to positive weights."""
    valid_crosswalk = crosswalk.filter(
        f"{source_col} IS NOT NULL AND {target_col} IS NOT NULL AND {weight_col} > 0 AND NOT isnan({weight_col})"
    )
    overlaps = valid_crosswalk.selectExpr(
        f"{source_col} AS area",
        f"{target_col} AS target",
        f"double({weight_col}) AS size",
    )
    area_totals = totals.join(aggregate(overlaps, ["area"], whole="sum(size)"), "area")
    weighted_sums = {
        name: f"sum({name} * (size / whole))"
        for name in totals.columns
        if name not in ("area", "year")
    }
    allocated = aggregate(
        skew_join(overlaps, area_totals, ["area"]), ["target", "year"], **weighted_sums
    )
    return allocated.withColumnRenamed("target", "area")


def allocate_appraisals_to_zips(
    appraisals: DataFrame, tract_map: DataFrame, tract_zip: DataFrame
) -> DataFrame:
    """Allocate each tract's appraisals to all overlapping ZIPs, weighted by land area and then residential ratio.

    Totals are aggregated after each join, so cost scales with crosswalk size rather than the number of join paths.
    """
    count_measure = total("appraisal_count", "if(seriesid = 'COUNT', value, NULL)")
    measures = [count_measure, mean("mean_value", "if(seriesid = 'MEAN', value, NULL)")]
    filtered = filter_appraisals(
        appraisals, series=["COUNT", "MEAN"]
    ).withColumnRenamed("tract", "area")
    by_tract = compute_partial_totals(filtered, ["area", "year"], measures)
    by_2010_tract = allocate_totals(
        by_tract, tract_map, "geoid_tract_20", "geoid_tract_10", "land_area"
    )
    by_zip = allocate_totals(
        by_2010_tract, tract_zip, "tract", "zip", "res_ratio"
    ).withColumnRenamed("area", "zip")
    return finalize_totals(
        by_zip.filter(f"{count_measure.count_column} > 0"), ZIP_YEAR, measures
    )


def appraisal_weighted_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appraisals per ZIP and year using weighted tract allocation instead of first-match assignment."""
    return allocate_appraisals_to_zips(
        *read_tables(spark, data_dir, *APPRAISAL_SOURCES)
    )


def compute_purpose_mix(
    appraisals: DataFrame, tract_map: DataFrame, tract_zip: DataFrame
) -> DataFrame:
    """Compute purchase and refinance counts and average medians for each ZIP and year that reports either count."""
    purposes = ("Purchase", "Refinance")

    def build_value_expr(purpose: str, series: str) -> str:
        return f"if(purpose = '{purpose}' AND seriesid = '{series}', value, NULL)"

    counts = [
        total(f"{purpose.lower()}_count", build_value_expr(purpose, "COUNT"))
        for purpose in purposes
    ]
    medians = [
        mean(f"{purpose.lower()}_median", build_value_expr(purpose, "MEDIAN"))
        for purpose in purposes
    ]
    filtered = filter_appraisals(appraisals, purposes, ["COUNT", "MEDIAN"])
    totals = aggregate_zip_totals(
        filtered, map_tracts_to_zips(tract_map, tract_zip), counts + medians
    )
    totals_with_counts = totals.filter(
        " OR ".join(f"{measure.count_column} > 0" for measure in counts)
    )
    total_count_expr = "(purchase_count + refinance_count)"
    return finalize_totals(totals_with_counts, ZIP_YEAR, counts + medians).selectExpr(
        *ZIP_YEAR,
        "purchase_count",
        "refinance_count",
        f"if({total_count_expr} > 0, refinance_count / {total_count_expr}, NULL) AS refinance_share",
        "purchase_median",
        "refinance_median",
    )


def appraisal_purpose_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchase and refinance appraisals for each ZIP and year."""
    return compute_purpose_mix(*read_tables(spark, data_dir, *APPRAISAL_SOURCES))
