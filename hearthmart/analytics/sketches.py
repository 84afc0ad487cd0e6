"""Approximate sales reports that merge bounded-size sketches instead of shuffling rows."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach
from hearthmart.plans.postal import zip_states
from hearthmart.plans.sales import read_sales, sales_rows
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_tables

PERCENTILES = (10, 50, 90, 99)


def estimate_price_quantiles(
    sales: DataFrame, states: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate ``PERCENTILES`` of reported prices per state and year, with rank error at most ``1 / accuracy``."""
    prices = attach(
        sales.filter("median_sale_price > 0").select(
            "zip", "year", "median_sale_price"
        ),
        states,
        ["zip"],
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    summaries = aggregate(
        prices,
        ["state", "year"],
        row_count="count(*)",
        quantiles=f"percentile_approx(median_sale_price, array({fractions}), {accuracy})",
    )
    columns = [
        f"quantiles[{i}] AS p{percentile}" for i, percentile in enumerate(PERCENTILES)
    ]
    return summaries.selectExpr("state", "year", "row_count", *columns)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reported sale prices for each state and year."""
    raw_sales, postal_codes = read_tables(spark, data_dir, "zip_sales", "postal_codes")
    return estimate_price_quantiles(sales_rows(raw_sales), zip_states(postal_codes))


def monthly_zip_sketches(sales: DataFrame) -> DataFrame:
    """Count rows with sales per month and sketch their ZIPs with HyperLogLog (at most 32 kB, 0.6% standard error)."""
    return aggregate(
        sales.filter("homes_sold > 0"),
        ["month"],
        row_count="count(*)",
        zips="hll_sketch_agg(zip, 15)",
    )


def estimate_distinct_zips_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct ZIP counts per month, quarter and year, and for all time."""
    year = "format_string('%04d', year(month))"
    periods = [
        f"{year} || format_string('-%02d', month(month))",
        f"{year} || '-Q' || quarter(month)",
        year,
        "'all'",
    ]
    return aggregate(
        sketches.selectExpr("*", f"explode(array({', '.join(periods)})) AS period"),
        ["period"],
        row_count="sum(row_count)",
        approx_zips="hll_sketch_estimate(hll_union_agg(zips))",
    )


def approx_distinct_zips(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Save monthly sketches and estimate the distinct ZIPs with sales per period from the sketches alone."""
    sketches = (run or Run(spark)).save(
        "monthly_zip_sketches", monthly_zip_sketches(read_sales(spark, data_dir))
    )
    return estimate_distinct_zips_by_period(sketches)


def find_frequent_zips(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all ZIPs with at least ``min_share`` of a year's rows, and none with less than half that share.

    The frequent-items sketch tracks enough ZIPs to keep its error below a tenth of ``min_share``.
    """
    top_k_expr = f"approx_top_k(zip, {ceil(2 / min_share)}, {ceil(30 / min_share)})"
    candidates = aggregate(
        sales, ["year"], year_rows="count(*)", top=top_k_expr
    ).selectExpr("year", "year_rows", "inline(top)")
    heavy_hitters = candidates.filter(f"count >= {0.75 * min_share}D * year_rows")
    return heavy_hitters.selectExpr(
        "year", "item AS zip", "year_rows", "count AS approx_rows"
    )


def approx_heavy_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect catch-all ZIPs that account for at least 1% of a year's sales rows."""
    return find_frequent_zips(read_sales(spark, data_dir))
