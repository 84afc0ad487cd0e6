"""Build the fact tables by joining the price sources."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import mean, roll_up, total
from hearthmart.operators.columns import suffix_columns
from hearthmart.operators.joins import full_outer_join_all
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.appraisals import (
    APPRAISAL_SOURCES,
    validate_and_aggregate_appraisals,
    yearly_appraisals,
)
from hearthmart.plans.home_values import (
    HOME_VALUE,
    explode_observations,
    require_known_columns,
    pack_value_series,
    aggregate_yearly_home_values,
)
from hearthmart.plans.listings import (
    validate_and_aggregate_listings,
    listing_rows,
    drop_footer_rows,
    aggregate_yearly_listings,
)
from hearthmart.plans.sales import (
    validate_and_aggregate_sales,
    sales_rows,
    yearly_sales,
)
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import passing_stages
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_table

FACT_TABLE = "house_price_table"
FACT_SOURCES = (*APPRAISAL_SOURCES, "zip_sales", "listings", "home_values")
ALL_SOURCES = (*FACT_SOURCES, "postal_codes")

# Column name suffix for each source, in fact table column order.
SUFFIXES = {
    "appraisals": "_uad",
    "sales": "_redfin",
    "listings": "_realtor",
    "home_value": "_zillow",
}

# Fact table column that holds each source's representative price.
PRICES = {
    "appraisal": "VALUE_median_uad",
    "sale": "median_sale_price_redfin",
    "listing": "median_list_price_realtor",
    "index": "zhvi_usd_dominated_zillow",
}

# DataFrames by source name. All are raw except listings (footers dropped) and home values (packed into series).
Sources = Mapping[str, DataFrame]


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, validate its schema and preprocess it as described for ``Sources``."""
    table = read_table(spark, data_dir, name)
    if name == "listings":
        return drop_footer_rows(table)
    return (
        pack_value_series(require_known_columns(table))
        if name == "home_values"
        else table
    )


def read_sources(
    spark: SparkSession, data_dir: str, names: Sequence[str] = FACT_SOURCES
) -> dict[str, DataFrame]:
    """Read the named sources concurrently."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, *(partial(read_source, spark, data_dir, name) for name in names)
            ),
        )
    )


def build_yearly_tables(sources: Sources) -> dict[str, DataFrame]:
    """Lazily aggregate each price source by ZIP and year, silently dropping malformed rows."""
    return {
        "appraisals": yearly_appraisals(*(sources[name] for name in APPRAISAL_SOURCES)),
        "sales": yearly_sales(sales_rows(sources["zip_sales"])),
        "listings": aggregate_yearly_listings(listing_rows(sources["listings"])),
        "home_value": aggregate_yearly_home_values(sources["home_values"]),
    }


def build_validated_yearly_tables(sources: Sources, run: Run) -> dict[str, DataFrame]:
    """Aggregate each price source by ZIP and year, rejecting malformed rows through ``run`` before returning."""
    builders = {
        "appraisals": lambda: validate_and_aggregate_appraisals(
            *(sources[name] for name in APPRAISAL_SOURCES), run
        ),
        "sales": lambda: validate_and_aggregate_sales(sources["zip_sales"], run),
        "listings": lambda: validate_and_aggregate_listings(sources["listings"], run),
        "home_value": lambda: aggregate_yearly_home_values(sources["home_values"]),
    }
    return dict(zip(builders, run_concurrently(run.spark, *builders.values())))


def build_yearly_facts(
    tables: Mapping[str, DataFrame], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join the yearly tables on ZIP and year. Columns from sources with no match are null."""
    suffixed_tables = [
        suffix_columns(tables[name], ZIP_YEAR, suffix)
        for name, suffix in SUFFIXES.items()
    ]
    return full_outer_join_all(suffixed_tables, ZIP_YEAR, spread_by)


def prepare_facts_for_write(tables: Mapping[str, DataFrame], run: Run) -> DataFrame:
    """Build the yearly facts in partitions of bounded size, or read them back if ``run`` already saved them."""
    return (
        run.read(FACT_TABLE)
        if run.has(FACT_TABLE)
        else build_yearly_facts(tables, spread_by=ZIP_YEAR)
    )


def select_positive_prices(facts: DataFrame) -> DataFrame:
    """Select ZIP, year and one column per ``PRICES`` entry, replacing non-positive prices with null."""
    return facts.selectExpr(
        *ZIP_YEAR,
        *(
            f"if({column} > 0, {column}, NULL) AS {alias}"
            for alias, column in PRICES.items()
        ),
    )


def build_monthly_facts(sources: Sources) -> DataFrame:
    """Aggregate sales, listings and home values by ZIP and month, then full outer join them."""
    keys = ["zip", "month"]
    sales_measures = [mean("sale_price", "median_sale_price"), total("homes_sold")]
    listing_measures = [
        mean("list_price", "median_listing_price"),
        total("active_listings", "active_listing_count"),
    ]
    observations = explode_observations(sources["home_values"]).withColumn(
        "month", F.trunc("date", "month")
    )
    tables = [
        roll_up(sales_rows(sources["zip_sales"]), keys, sales_measures),
        roll_up(listing_rows(sources["listings"]), keys, listing_measures),
        roll_up(observations, keys, [mean("home_value", HOME_VALUE)]),
    ]
    return full_outer_join_all(tables, keys)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly fact table as a lazy plan, so Spark can prune whatever a query does not use."""
    return build_yearly_facts(build_yearly_tables(read_sources(spark, data_dir)))


@passing_stages()
def house_price_table(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Build the yearly fact table and save it as a snapshot; malformed rows are quarantined."""
    run = run or Run(spark)
    return run.save(
        FACT_TABLE,
        prepare_facts_for_write(
            build_validated_yearly_tables(read_sources(spark, data_dir), run), run
        ),
    )


@passing_stages()
def house_price_monthly(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Build the monthly fact table and save it as a snapshot."""
    sources = read_sources(spark, data_dir, ("zip_sales", "listings", "home_values"))
    return (run or Run(spark)).save("house_price_monthly", build_monthly_facts(sources))
