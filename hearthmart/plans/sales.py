"""Transform closed sales, reported per region label, period and property type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.parsing import parse_iso_date, parse_region_zip
from hearthmart.operators.aggregates import mean, roll_up, total
from hearthmart.operators.columns import with_columns_evaluated_once, nan_to_null
from hearthmart.operators.validation import find_invalid_rows
from hearthmart.plans import ZIP_YEAR
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_table

# Measures in the yearly sales output.
SALES_MEASURES = (
    mean("median_sale_price"),
    mean("median_list_price"),
    mean("median_ppsf"),
    total("homes_sold"),
    total("pending_sales"),
    total("new_listings"),
    total("inventory"),
    mean("avg_sale_to_list"),
)

# Natural key of the sales feed. Not unique: revisions and duplicates share the same key.
SALES_KEY = ["zip", "period_end", "property_type"]

# The feed reports the total across all property types as a separate property type.
IS_TOTAL = "property_type = 'All Homes'"


def sales_rows(raw: DataFrame) -> DataFrame:
    """Return valid batch or streaming sales rows with parsed ``zip``, ``period_end``, ``year`` and ``month``."""
    parsed = with_columns_evaluated_once(
        nan_to_null(raw),
        zip=parse_region_zip("region"),
        _day=parse_iso_date("period_end"),
    )
    return parsed.filter("zip IS NOT NULL AND _day IS NOT NULL").selectExpr(
        "zip",
        "_day AS period_end",
        "year(_day) AS year",
        "trunc(_day, 'month') AS month",
        "* EXCEPT (zip, _day, region, period_end)",
    )


def malformed_sales(raw: DataFrame) -> DataFrame:
    """Return rows with no valid ZIP in ``region``, or an unparseable date. A null date is not an error."""
    invalid_date = F.isnotnull("period_end") & F.isnull(parse_iso_date("period_end"))
    return find_invalid_rows(
        raw,
        {"region": F.isnull(parse_region_zip("region")), "period_end": invalid_date},
    )


def yearly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate valid sales by ZIP and year across all property types, including the 'All Homes' totals."""
    return roll_up(sales, ZIP_YEAR, SALES_MEASURES)


def validate_and_aggregate_sales(raw: DataFrame, run: Run) -> DataFrame:
    """Reject malformed rows and aggregate valid ones. Rejected rows are filtered out before the shuffle."""
    run.reject("zip_sales", malformed_sales(raw))
    return yearly_sales(sales_rows(raw))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales source and return its valid rows."""
    return sales_rows(read_table(spark, data_dir, "zip_sales"))


def sales_zip_year(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Average sales prices and sum counts by ZIP and year; malformed rows are quarantined."""
    return validate_and_aggregate_sales(
        read_table(spark, data_dir, "zip_sales"), run or Run(spark)
    )
