"""Yearly sales as of the start of each quarter, stored as SCD Type 2 versions with validity dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmart.functions.dates import utc_date
from hearthmart.functions.numbers import differs
from hearthmart.operators.aggregates import (
    finalize_totals,
    mean,
    compute_partial_totals,
    total,
)
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.sales import read_sales
from hearthmart.sinks.run import Run

_MEASURES = (total("homes_sold"), mean("median_sale_price"))
# Tighter than the default: one late-arriving row barely moves a large ZIP's mean but must still create a version.
_CHANGE_TOLERANCE = 1e-12


def build_sales_versions(sales: DataFrame) -> DataFrame:
    """Build one row per ZIP, year and range of consecutive quarterly snapshots with unchanged measures.

    Snapshots are never materialized. Rows are aggregated by the first snapshot that includes them, and running
    totals are then computed over this much smaller result.
    """
    keys = [*ZIP_YEAR, "valid_from"]
    first_snapshot_date = F.add_months(F.trunc(utc_date("received_at"), "quarter"), 3)
    totals = compute_partial_totals(
        sales.withColumn("valid_from", first_snapshot_date), keys, _MEASURES
    )
    window = Window.partitionBy(*ZIP_YEAR).orderBy("valid_from")
    running_totals = totals.withColumns(
        {name: F.sum(name).over(window) for name in totals.columns if name not in keys}
    )
    # The sum is never null, so a ZIP-year's first snapshot always differs from the null that lag() returns.
    sold_changed, price_changed = (
        differs(F.lag(m.name).over(window), F.col(m.name), _CHANGE_TOLERANCE)
        for m in _MEASURES
    )
    versions = (
        finalize_totals(running_totals, keys, _MEASURES)
        .withColumn("is_new", sold_changed | price_changed)
        .filter("is_new")
    )
    return versions.select(
        *keys,
        F.lead("valid_from").over(window).alias("valid_to"),
        *(m.name for m in _MEASURES)
    )


def get_snapshot_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Reconstruct the latest snapshot on or before ``as_of_date``."""
    is_effective = (F.col("valid_from") <= as_of_date) & (
        F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    )
    return versions.filter(is_effective).drop("valid_from", "valid_to")


def snapshot_history(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Build and save the version history of yearly sales."""
    return (run or Run(spark)).save(
        "sales_history", build_sales_versions(read_sales(spark, data_dir))
    )
