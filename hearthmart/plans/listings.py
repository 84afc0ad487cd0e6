"""Transform home listings, reported per ZIP and month in files that end with a summary footer row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.parsing import parse_year_month, parse_zip_code
from hearthmart.operators.aggregates import mean, roll_up, total
from hearthmart.operators.columns import with_columns_evaluated_once, nan_to_null
from hearthmart.operators.selection import drop_last_per_key
from hearthmart.operators.validation import find_invalid_rows
from hearthmart.plans import ZIP_YEAR
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_table

# Yearly listing measures: the output column, followed by the source column if its name differs.
LISTING_MEASURES = (
    mean("median_list_price", "median_listing_price"),
    mean("avg_list_price", "average_listing_price"),
    total("active_list_count", "active_listing_count"),
    mean("median_DOM", "median_days_on_market"),
    total("new_list_count", "new_listing_count"),
    total("price_increase_count", "price_increased_count"),
    total("price_reduced_count"),
    total("pending_list_count", "pending_listing_count"),
    mean("median_list_price_per_square_foot", "median_listing_price_per_square_foot"),
    mean("median_square_feet"),
    total("total_list_count", "total_listing_count"),
    mean("pending_ratio"),
)


def drop_footer_rows(raw: DataFrame) -> DataFrame:
    """Drop each file's last row, regardless of its contents."""
    return drop_last_per_key(raw, ["file_id"], "pos")


def listing_rows(body: DataFrame) -> DataFrame:
    """Parse ``zip``, ``year`` and ``month`` from batch or streaming listings, keeping rows with valid keys."""
    parsed = with_columns_evaluated_once(
        nan_to_null(body),
        zip=parse_zip_code("postal_code"),
        month=parse_year_month("month_date_yyyymm"),
    )
    return parsed.filter("zip IS NOT NULL AND month IS NOT NULL").selectExpr(
        "zip",
        "year(month) AS year",
        "month",
        "* EXCEPT (zip, month, postal_code, month_date_yyyymm)",
    )


def malformed_listings(body: DataFrame) -> DataFrame:
    """Return rows with a missing or invalid ZIP, or an unparseable month. A null month is not an error."""
    invalid_month = F.isnotnull("month_date_yyyymm") & F.isnull(
        parse_year_month("month_date_yyyymm")
    )
    invalid_zip = F.isnull(parse_zip_code("postal_code"))
    return find_invalid_rows(
        body, {"postal_code": invalid_zip, "month_date_yyyymm": invalid_month}
    )


def aggregate_yearly_listings(listings: DataFrame) -> DataFrame:
    """Aggregate valid listings by ZIP and year, including duplicate, revised and flagged rows."""
    return roll_up(listings, ZIP_YEAR, LISTING_MEASURES)


def validate_and_aggregate_listings(body: DataFrame, run: Run) -> DataFrame:
    """Reject malformed rows and aggregate valid ones. Rejected rows are filtered out before the shuffle."""
    run.reject("listings", malformed_listings(body))
    return aggregate_yearly_listings(listing_rows(body))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings source and return its valid rows."""
    return listing_rows(drop_footer_rows(read_table(spark, data_dir, "listings")))


def listings_zip_year(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Average listing prices and sum counts by ZIP and year; malformed rows are quarantined."""
    return validate_and_aggregate_listings(
        drop_footer_rows(read_table(spark, data_dir, "listings")), run or Run(spark)
    )
