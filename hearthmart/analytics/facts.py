"""Reports across the four price sources."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.ranking import aggregate_with_median
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.facts import (
    ALL_SOURCES,
    PRICES,
    select_positive_prices,
    read_facts,
    read_sources,
    build_yearly_facts,
    build_yearly_tables,
)
from hearthmart.plans.postal import build_zip_dimension


def aggregate_by_region(facts: DataFrame, zip_dimension: DataFrame) -> DataFrame:
    """Roll up yearly facts to county, metro, state and nation, after deduplicating the dimension by ZIP."""
    zip_regions = aggregate(
        zip_dimension,
        ["zip"],
        state="min(state)",
        metro="min(metro)",
        county="min(county)",
    )
    stack_args = "'nation', 'US', 'state', state, 'metro', metro, 'county', concat(state, '/', county)"
    region_facts = facts.join(zip_regions, "zip", "left").selectExpr(
        f"stack(4, {stack_args}) AS (level, region)",
        "year",
        "homes_sold_redfin AS sold",
        f"{PRICES['sale']} AS price",
        f"{PRICES['index']} AS value",
    )
    return aggregate_with_median(
        region_facts.filter("region IS NOT NULL"),
        ["level", "region", "year"],
        "value",
        "median_home_value",
        zip_count="count(*)",
        homes_sold="sum(sold)",
        mean_sale_price="avg(price)",
    )


def region_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the fact table up to county, metro, state and nation without double-counting ZIPs."""
    sources = read_sources(spark, data_dir, ALL_SOURCES)
    zip_dimension = build_zip_dimension(sources["postal_codes"], sources["home_values"])
    return aggregate_by_region(
        build_yearly_facts(build_yearly_tables(sources)), zip_dimension
    )


def compute_growth_ratios(facts: DataFrame) -> DataFrame:
    """Compute each source's year-over-year price ratio where both years' prices are positive."""
    window = "OVER (PARTITION BY zip ORDER BY year)"
    is_consecutive = f"lag(year) {window} + 1L = year"
    ratios = [
        f"if({is_consecutive}, {name} / lag({name}) {window}, NULL) AS {name}_ratio"
        for name in PRICES
    ]
    return select_positive_prices(facts).selectExpr(*ZIP_YEAR, *ratios)


def yearly_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year price growth per ZIP for each of the four sources."""
    return compute_growth_ratios(read_facts(spark, data_dir))


def compute_price_agreement(facts: DataFrame) -> DataFrame:
    """Compute the median price ratio and log-price correlation for each year and pair of sources."""
    pair_exprs = [f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sorted(PRICES), 2)]
    price_pairs = select_positive_prices(facts).selectExpr(
        "year",
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (source_a, source_b, a, b)",
    )
    keys = ["year", "source_a", "source_b"]
    correlation = (
        "try_divide(covar_pop(ln(a), ln(b)), sqrt(var_pop(ln(a)) * var_pop(ln(b))))"
    )
    return aggregate_with_median(
        price_pairs.filter("a IS NOT NULL AND b IS NOT NULL").selectExpr(
            "*", "a / b AS ratio"
        ),
        keys,
        "ratio",
        "median_ratio",
        zip_count="count(*)",
        correlation=f"if(count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b), {correlation}, NULL)",
    ).select(*keys, "zip_count", "median_ratio", "correlation")


def source_price_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely the four sources agree on prices in each year."""
    return compute_price_agreement(read_facts(spark, data_dir))
