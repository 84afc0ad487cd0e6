"""Individual pipeline steps, each run in isolation on a full source table.

Use these to inspect intermediate results when debugging an unexpected value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.parsing import (
    parse_iso_date,
    parse_region_zip,
    parse_year_month,
    parse_zip_code,
)
from hearthmart.operators.aggregates import (
    finalize_totals,
    mean,
    roll_up,
    compute_partial_totals,
    total,
)
from hearthmart.operators.columns import get_double_columns, nan_to_null, suffix_columns
from hearthmart.operators.joins import attach, full_outer_join_all
from hearthmart.operators.selection import first_per_key
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.appraisals import (
    APPRAISAL_COUNT,
    APPRAISAL_MEASURES,
    APPRAISAL_SOURCES,
    SERIES,
    filter_appraisals,
    deduplicate_crosswalk,
    map_tracts_to_zips,
)
from hearthmart.plans.facts import SUFFIXES
from hearthmart.plans.home_values import (
    SERIES_COLUMN_RENAMES,
    date_columns,
    read_home_values,
)
from hearthmart.plans.listings import (
    LISTING_MEASURES,
    read_listings,
    drop_footer_rows,
    aggregate_yearly_listings,
)
from hearthmart.plans.postal import IS_US, zip_states
from hearthmart.plans.sales import read_sales, yearly_sales
from hearthmart.sources.tables import (
    LISTING_FIGURES,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    read_table,
    read_tables,
)

_TRACT_YEAR = ["tract", "year"]


def stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales table, validating its schema and replacing NaN with null."""
    return _read_source(spark, data_dir, "zip_sales")


def listing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listing columns used by the pipeline."""
    return _read_source(spark, data_dir, "listings").select(
        "month_date_yyyymm", "postal_code", *LISTING_FIGURES
    )


def trimmed_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the publisher's metadata columns from the wide home-value index."""
    return _read_source(spark, data_dir, "home_values").drop(
        *OPTIONAL_COLUMNS["home_values"]
    )


def home_value_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-date columns of the home-value index, renamed to match the output tables."""
    wide_df = read_home_values(spark, data_dir)
    return wide_df.drop(*date_columns(wide_df).values()).withColumnsRenamed(
        SERIES_COLUMN_RENAMES
    )


def directory_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the postal directory's twelve columns by position."""
    admin_columns = (
        f"{level}{suffix}"
        for level in ("state", "county", "community")
        for suffix in ("_name", "")
    )
    directory = read_table(spark, data_dir, "postal_codes").select(
        *SCHEMAS["postal_codes"]
    )
    return nan_to_null(directory).toDF(
        "country", "code", "city", *admin_columns, "lat", "lon", "point_accuracy"
    )


def keyed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the prices from valid sales and listings rows, using common key names and types."""
    sales = read_sales(spark, data_dir).selectExpr(
        "'zip_sales' AS source", *ZIP_YEAR, "median_sale_price AS price"
    )
    return sales.union(
        read_listings(spark, data_dir).selectExpr(
            "'listings'", *ZIP_YEAR, "median_listing_price"
        )
    )


def tagged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales with the column suffix used in the fact table."""
    return suffix_columns(
        yearly_sales(read_sales(spark, data_dir)), ZIP_YEAR, SUFFIXES["sales"]
    )


def listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed keys of every listings row."""
    raw_keys = read_table(spark, data_dir, "listings").select(
        "pos", "postal_code", "month_date_yyyymm"
    )
    return raw_keys.withColumns(
        {
            "zip": parse_zip_code("postal_code"),
            "month": parse_year_month("month_date_yyyymm"),
        }
    )


def disclosed_appraisals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out appraisal rows with suppressed (null or NaN) values."""
    return read_table(spark, data_dir, "appraisals").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def us_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US rows of the postal directory without validating their postal codes."""
    return _read_source(spark, data_dir, "postal_codes").filter(IS_US)


def published_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter appraisals to the five series that become output columns."""
    return _read_source(spark, data_dir, "appraisals").filter(
        F.col("seriesid").isin(*SERIES)
    )


def appraisal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ``COUNT`` rows for purchase and refinance appraisals combined."""
    return filter_appraisals(
        read_table(spark, data_dir, "appraisals"), series=["COUNT"]
    )


def appraisals_with_old_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join appraisals to their 2010 tracts, using the first tract map row for each 2020 tract."""
    appraisals, tract_map = read_tables(spark, data_dir, "appraisals", "tract_map")
    deduplicated = deduplicate_crosswalk(tract_map, "geoid_tract_20", "geoid_tract_10")
    lookup = deduplicated.selectExpr(
        "geoid_tract_20 AS tract", "geoid_tract_20", "geoid_tract_10"
    )
    return attach(nan_to_null(appraisals), lookup, ["tract"], "left")


def appraisals_with_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join appraisals to ZIPs through both crosswalks, dropping unmatched rows."""
    appraisals, tract_map, tract_zip = read_tables(spark, data_dir, *APPRAISAL_SOURCES)
    return attach(
        nan_to_null(appraisals), map_tracts_to_zips(tract_map, tract_zip), ["tract"]
    )


def tract_counts_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall appraisal count per tract and year, with purchase and refinance counts where available."""
    appraisals = read_table(spark, data_dir, "appraisals")
    counts = [
        roll_up(
            filter_appraisals(appraisals, [purpose], ["COUNT"]),
            _TRACT_YEAR,
            [total(f"{purpose.lower()}_count", "value")],
        )
        for purpose in ("Both", "Purchase", "Refinance")
    ]
    return full_outer_join_all(counts, _TRACT_YEAR).filter("both_count IS NOT NULL")


def sales_beside_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join yearly sales and listings on ZIP and year."""
    listings = suffix_columns(
        aggregate_yearly_listings(read_listings(spark, data_dir)),
        ZIP_YEAR,
        SUFFIXES["listings"],
    )
    return full_outer_join_all([tagged_sales(spark, data_dir), listings], ZIP_YEAR)


def sales_with_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each ZIP's state to yearly sales, or null if the ZIP is not in the postal directory."""
    states = zip_states(read_table(spark, data_dir, "postal_codes"))
    return yearly_sales(read_sales(spark, data_dir)).join(states, "zip", "left")


def tract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum appraisal counts by tract and year, returning 0 where all counts are suppressed."""
    counts = _read_source(spark, data_dir, "appraisals").filter(
        "purpose = 'Both' AND seriesid = 'COUNT'"
    )
    return roll_up(counts, _TRACT_YEAR, [total("appraisal_count", "value")])


def tract_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the reported medians by tract and year, returning null where all are suppressed."""
    medians = _read_source(spark, data_dir, "appraisals").filter(
        "purpose = 'Both' AND seriesid = 'MEDIAN'"
    )
    return roll_up(medians, _TRACT_YEAR, [mean("median_value", "value")])


def national_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the twelve listing measures by month across all ZIPs."""
    return roll_up(read_listings(spark, data_dir), ["month"], LISTING_MEASURES)


def property_type_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum homes sold and average prices by raw property type and calendar year."""
    measures = [total("homes_sold"), mean("median_sale_price")]
    return roll_up(read_sales(spark, data_dir), ["property_type", "year"], measures)


def mean_listing_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average every numeric listing measure by ZIP and year."""
    listings = read_listings(spark, data_dir)
    return roll_up(
        listings, ZIP_YEAR, [mean(name) for name in get_double_columns(listings)]
    )


def distinct_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal directory with exact duplicates removed."""
    return _read_source(spark, data_dir, "postal_codes").distinct()


def home_value_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the index's date columns into ``column_name`` and ``value``, dropping null values."""
    wide_df = _read_source(spark, data_dir, "home_values")
    long_df = wide_df.unpivot(
        ["pos", "regionname"],
        list(date_columns(wide_df).values()),
        "column_name",
        "value",
    )
    return long_df.filter("value IS NOT NULL")


def tract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the appraisal series into columns for each tract and year that has a count."""
    partial_totals = compute_partial_totals(
        filter_appraisals(read_table(spark, data_dir, "appraisals")),
        _TRACT_YEAR,
        APPRAISAL_MEASURES,
    )
    return finalize_totals(
        partial_totals.filter(f"{APPRAISAL_COUNT.count_column} > 0"),
        _TRACT_YEAR,
        APPRAISAL_MEASURES,
    )


def first_tract_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first crosswalk row for each 2010 tract, which determines its ZIP."""
    return first_per_key(_read_source(spark, data_dir, "tract_zip"), ["tract"], ["pos"])


def listing_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings and drop each file's last row as its footer."""
    return drop_footer_rows(_read_source(spark, data_dir, "listings"))


def directory_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw US postal code with its numeric ZIP, which is null for codes that fail a strict run."""
    return (
        us_directory(spark, data_dir)
        .select("postal_code")
        .withColumn("zip", parse_zip_code("postal_code"))
    )


def region_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct region label in the sales feed with its row count and parsed ZIP."""
    return _count_raw_values(spark, data_dir, "zip_sales", "region").withColumn(
        "zip", parse_region_zip("region")
    )


def listing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw month in the listings feed with its row count and parsed date."""
    month_counts = _count_raw_values(spark, data_dir, "listings", "month_date_yyyymm")
    return month_counts.withColumn("month", parse_year_month("month_date_yyyymm"))


def sales_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ``period_end`` in the sales feed with its row count and parsed date."""
    return _count_raw_values(spark, data_dir, "zip_sales", "period_end").withColumn(
        "date", parse_iso_date("period_end")
    )


def sales_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ``period_end`` in the sales feed to the calendar year it is aggregated into."""
    return sales_periods(spark, data_dir).selectExpr(
        "period_end", "row_count", "year(date) AS year"
    )


def _read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, name))


def _count_raw_values(
    spark: SparkSession, data_dir: str, source: str, column: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, source)
        .groupBy(column)
        .count()
        .withColumnRenamed("count", "row_count")
    )
