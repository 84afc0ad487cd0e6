"""Build the ZIP dimension from the worldwide postal directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.parsing import parse_zip_code
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.columns import with_columns_evaluated_once, nan_to_null
from hearthmart.operators.joins import attach
from hearthmart.operators.validation import find_invalid_rows
from hearthmart.plans.home_values import get_first_observations, pack_value_series
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import passing_stages
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_table, read_tables

DIMENSION_TABLE = "zipcode_table"
IS_US = "country_code = 'US'"
HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def filter_us_entries(directory: DataFrame) -> DataFrame:
    """Return US entries with a well-formed ZIP. A ZIP may have multiple entries."""
    parsed = with_columns_evaluated_once(
        nan_to_null(directory.filter(IS_US)), zip=parse_zip_code("postal_code")
    )
    return parsed.filter("zip IS NOT NULL").selectExpr(
        "zip",
        "place_name AS city",
        "admin_code1 AS state",
        "latitude",
        "longitude",
        "accuracy",
    )


def malformed_postal_codes(directory: DataFrame) -> DataFrame:
    """Return US entries whose postal code is not a valid ZIP. Non-US codes are not validated."""
    return find_invalid_rows(
        directory.filter(IS_US),
        {"postal_code": F.isnull(parse_zip_code("postal_code"))},
    )


def zip_states(directory: DataFrame) -> DataFrame:
    """Return one ``state`` per ``zip``, choosing the first alphabetically when entries conflict."""
    return aggregate(
        filter_us_entries(directory).filter("state IS NOT NULL"),
        ["zip"],
        state="min(state)",
    )


def build_zip_dimension(directory: DataFrame, series: DataFrame) -> DataFrame:
    """Enrich US entries with metro and county from the home-value index, using a left join on ZIP."""
    return attach(
        filter_us_entries(directory),
        get_first_observations(series).select("zip", "metro", "county"),
        ["zip"],
        "left",
    )


def build_validated_dimension(
    directory: DataFrame, series: DataFrame, run: Run
) -> DataFrame:
    """Build the ZIP dimension while concurrently rejecting malformed US postal codes."""
    dimension, _ = run_concurrently(
        run.spark,
        lambda: build_zip_dimension(directory, series),
        lambda: run.reject("postal_codes", malformed_postal_codes(directory)),
    )
    return dimension


def us_postal_codes(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return US postal directory entries with numeric ZIPs; malformed codes are quarantined."""
    directory = read_table(spark, data_dir, "postal_codes")
    (run or Run(spark)).reject("postal_codes", malformed_postal_codes(directory))
    return filter_us_entries(directory)


@passing_stages()
def zipcode_table(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Build the ZIP dimension and save it as a snapshot; malformed codes are quarantined."""
    run = run or Run(spark)
    directory, home_values = read_tables(spark, data_dir, "postal_codes", "home_values")
    return run.save(
        DIMENSION_TABLE,
        build_validated_dimension(directory, pack_value_series(home_values), run),
    )


def select_primary_entries(dimension: DataFrame) -> DataFrame:
    """Deduplicate the dimension by ZIP, recording each ZIP's original row count in ``entries``.

    Prefer rows with valid coordinates, then the fewest nulls in state and city, then the highest accuracy.
    """
    quality_penalties = (
        f"({HAS_VALID_COORDINATES}) IS NOT TRUE, int(state IS NULL) + int(city IS NULL)"
    )
    sort_key = f"struct({quality_penalties}, -coalesce(accuracy, 0), state, city, latitude, longitude, accuracy)"
    primary_entries = aggregate(
        dimension,
        ["zip"],
        entry=f"min_by(struct(* EXCEPT (zip)), {sort_key})",
        entries="count(*)",
    )
    return primary_entries.select("zip", "entry.*", "entries")


def unique_zipcode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP dimension with exactly one row per ZIP, to avoid fan-out when joining to facts."""
    directory, home_values = read_tables(spark, data_dir, "postal_codes", "home_values")
    return select_primary_entries(
        build_zip_dimension(directory, pack_value_series(home_values))
    )
