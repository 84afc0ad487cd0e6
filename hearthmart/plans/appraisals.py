"""Appraisal statistics, reported per 2020 census tract and mapped to ZIPs through two crosswalks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import (
    Measure,
    finalize_totals,
    mean,
    merge_totals,
    compute_partial_totals,
    total,
    drop_null_keys,
)
from hearthmart.operators.selection import first_per_key
from hearthmart.operators.skew import skew_join
from hearthmart.operators.validation import find_invalid_rows
from hearthmart.plans import ZIP_YEAR
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import stage
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_tables

APPRAISAL_TABLE = "zip_uad_table"
APPRAISAL_SOURCES = ("appraisals", "tract_map", "tract_zip")

# The published series and their output columns.
SERIES = ("COUNT", "MEAN", "MEDIAN", "P25", "P75")
APPRAISAL_COUNT = total("VALUE_count", "if(seriesid = 'COUNT', value, NULL)")
APPRAISAL_MEASURES = (
    APPRAISAL_COUNT,
    *(
        mean(f"VALUE_{series.lower()}", f"if(seriesid = '{series}', value, NULL)")
        for series in SERIES[1:]
    ),
)


def filter_appraisals(
    raw_df: DataFrame,
    purposes: Sequence[str] = ("Both",),
    series: Sequence[str] = SERIES,
) -> DataFrame:
    """Keep rows for the given purposes and series that have a year and a value."""
    is_selected = F.col("purpose").isin(*purposes) & F.col("seriesid").isin(*series)
    return raw_df.filter(is_selected).filter(
        "year IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"
    )


def deduplicate_crosswalk(
    crosswalk: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Keep the first row for each source id in a many-to-many crosswalk, even if its target is null."""
    return first_per_key(
        drop_null_keys(crosswalk, [source_col]).select("pos", source_col, target_col),
        [source_col],
        ["pos"],
    )


def join_tract_crosswalks(tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Look up ``tract_10``, the ``in_tract_zip`` match flag and ``zip`` for each 2020 ``tract``; null if unmatched."""
    deduped_map = deduplicate_crosswalk(tract_map, "geoid_tract_20", "geoid_tract_10")
    tracts_2010 = deduped_map.selectExpr(
        "geoid_tract_20 AS tract", "geoid_tract_10 AS tract_10"
    )
    zip_lookup = deduplicate_crosswalk(tract_zip, "tract", "zip").selectExpr(
        "tract AS tract_10", "true AS in_tract_zip", "zip"
    )
    return skew_join(tracts_2010, zip_lookup, ["tract_10"], "left")


def map_tracts_to_zips(tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Map each 2020 ``tract`` to its ``zip``, dropping tracts without one."""
    return (
        join_tract_crosswalks(tract_map, tract_zip)
        .filter("zip IS NOT NULL")
        .select("tract", "zip")
    )


def find_unmapped_tracts(raw_df: DataFrame, tract_map: DataFrame) -> DataFrame:
    """Return the deduplicated ``tract_map`` rows where an appraised tract has a null 2010 tract."""
    deduped_map = deduplicate_crosswalk(tract_map, "geoid_tract_20", "geoid_tract_10")
    appraised_tracts = (
        raw_df.filter("NOT isnan(value) AND value IS NOT NULL")
        .selectExpr("tract AS geoid_tract_20")
        .distinct()
    )
    unmapped_tracts = find_invalid_rows(
        deduped_map, {"geoid_tract_10": F.isnull("geoid_tract_10")}
    )
    return unmapped_tracts.join(appraised_tracts, "geoid_tract_20")


def aggregate_zip_totals(
    appraisals: DataFrame,
    zip_lookup: DataFrame,
    measures: Sequence[Measure] = APPRAISAL_MEASURES,
) -> DataFrame:
    """Compute partial totals per ZIP and year. Tracts are pre-aggregated, so a hot tract joins as one row per year."""
    tract_totals = compute_partial_totals(appraisals, ["tract", "year"], measures)
    return merge_totals(tract_totals.join(zip_lookup, "tract"), ZIP_YEAR, measures)


def finalize_appraisals(totals: DataFrame) -> DataFrame:
    """Compute the final appraisal statistics for the ZIP-years that have a count."""
    return finalize_totals(
        totals.filter(f"{APPRAISAL_COUNT.count_column} > 0"),
        ZIP_YEAR,
        APPRAISAL_MEASURES,
    )


def yearly_appraisals(
    raw_df: DataFrame, tract_map: DataFrame, tract_zip: DataFrame
) -> DataFrame:
    """Aggregate by ZIP and year, one column per series. A tract is fully allocated to its first match in each crosswalk."""
    return finalize_appraisals(
        aggregate_zip_totals(
            filter_appraisals(raw_df), map_tracts_to_zips(tract_map, tract_zip)
        )
    )


def validate_and_aggregate_appraisals(
    raw_df: DataFrame, tract_map: DataFrame, tract_zip: DataFrame, run: Run
) -> DataFrame:
    """Compute ``yearly_appraisals`` and concurrently reject ``tract_map`` rows that leave an appraised tract unmapped.

    If an earlier stage of the run already saved the appraisal table, return that instead.
    """
    if run.has(APPRAISAL_TABLE):
        return run.read(APPRAISAL_TABLE)
    yearly_stats, _ = run_concurrently(
        run.spark,
        lambda: stage(yearly_appraisals(raw_df, tract_map, tract_zip)),
        lambda: run.reject("tract_map", find_unmapped_tracts(raw_df, tract_map)),
    )
    return yearly_stats.rows


def appraisal_zip_year(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute appraisal counts and mean statistics per ZIP and year, and report unmapped tracts."""
    return validate_and_aggregate_appraisals(
        *read_tables(spark, data_dir, *APPRAISAL_SOURCES), run or Run(spark)
    )
