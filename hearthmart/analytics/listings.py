"""Reports on for-sale listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmart.functions.dates import month_ends, month_number
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.ranking import WindowGroupStats, apply_group_stats
from hearthmart.operators.selection import last_per_key
from hearthmart.plans.facts import read_sources
from hearthmart.plans.home_values import (
    date_columns,
    compute_index_levels,
    read_home_values,
    pack_value_series,
    map_zips_to_metros,
)
from hearthmart.plans.listings import (
    listing_rows,
    read_listings,
    aggregate_yearly_listings,
)

LEADING_SIGNALS = ("pending_ratio", "median_days_on_market")


def rank_market_heat(listings: DataFrame, metros: DataFrame) -> DataFrame:
    """Rank ZIPs per metro and year by days on market, pending ratio, price-cut share and the sum of those ranks."""
    keys = ["metro", "year"]
    # For each criterion, a lower value indicates a more competitive market.
    criteria = {
        "speed": "median_DOM",
        "demand": "-pending_list_count / active_list_count",
        "firmness": "price_reduced_count / active_list_count",
    }

    def add_ranks(df: DataFrame, group_stats: WindowGroupStats) -> DataFrame:
        for name in criteria:
            df = group_stats.with_rank(df, [name], f"{name}_rank")
        df = df.selectExpr(
            "*", " + ".join(f"{name}_rank" for name in criteria) + " AS heat"
        )
        return group_stats.with_rank(df, ["heat"], "heat_rank")

    active_listings = aggregate_yearly_listings(listings).filter(
        "median_DOM IS NOT NULL AND active_list_count > 0"
    )
    score_exprs = [f"{sql} AS {name}" for name, sql in criteria.items()]
    markets = active_listings.join(metros, "zip").selectExpr("zip", *keys, *score_exprs)
    rank_exprs = [f"int({name}_rank) AS {name}_rank" for name in (*criteria, "heat")]
    return apply_group_stats(markets, keys, add_ranks).selectExpr(
        "zip", "year", "metro", *rank_exprs
    )


def market_heat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ZIPs of each metro by selling speed, pending demand and price cuts."""
    sources = read_sources(spark, data_dir, ("listings", "home_values"))
    return rank_market_heat(
        listing_rows(sources["listings"]), map_zips_to_metros(sources["home_values"])
    )


def find_price_cut_streaks(listings: DataFrame, min_months: int = 3) -> DataFrame:
    """Find consecutive months with price cuts on at least 25% of a ZIP's listings, using each month's latest row."""
    listing_counts = listings.select(
        "zip", "month", "pos", "active_listing_count", "price_reduced_count"
    )
    qualifying_months = last_per_key(listing_counts, ["zip", "month"], ["pos"]).filter(
        "active_listing_count > 0 AND 4 * price_reduced_count >= active_listing_count"
    )
    # Gaps and islands: the month number minus the row number is constant within a streak.
    streak_id = month_number("month") - F.row_number().over(
        Window.partitionBy("zip").orderBy("month")
    )
    streaks = aggregate(
        qualifying_months.withColumn("run", streak_id),
        ["zip", "run"],
        start_month="min(month)",
        end_month="max(month)",
        month_count="int(count(*))",
        price_cuts="sum(price_reduced_count)",
    )
    return streaks.filter(f"month_count >= {min_months}").drop("run")


def price_cut_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more months in which at least 25% of a ZIP's listings had price cuts."""
    return find_price_cut_streaks(read_listings(spark, data_dir))


def compute_lead_correlations(
    listings: DataFrame, home_values: DataFrame, max_lead_months: int = 12
) -> DataFrame:
    """Correlate ZIP-level listing signals with home-value growth ``lead_months`` later, per metro, signal and lead.

    Only the latest listings row per ZIP and month is used. Each ZIP's growth series is joined as a single array,
    so the pairs are generated and partially aggregated without an extra shuffle.
    """
    dates = month_ends(date_columns(home_values))
    first_month = dates[0].year * 12 + dates[0].month - 1 if dates else 0
    zip_levels = compute_index_levels(home_values, dates).join(
        map_zips_to_metros(pack_value_series(home_values)).hint("merge"), "zip"
    )
    growth_series = zip_levels.selectExpr(
        "zip",
        "metro",
        "transform(levels, (now, at) -> ln(now / get(levels, at - 1))) AS growths",
    )
    latest_listings = last_per_key(
        listings.select("zip", "month", "pos", *LEADING_SIGNALS),
        ["zip", "month"],
        ["pos"],
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in LEADING_SIGNALS)
    pairs = (
        latest_listings.join(growth_series.hint("merge"), "zip")
        .withColumn("lead_months", F.explode(F.lit(list(range(max_lead_months + 1)))))
        .withColumn(
            "growth",
            F.get(
                "growths", month_number("month") - first_month + F.col("lead_months")
            ),
        )
        .selectExpr(
            "metro",
            "lead_months",
            "growth",
            f"stack({len(LEADING_SIGNALS)}, {stack_args}) AS (signal, value)",
        )
        .filter("value IS NOT NULL AND growth IS NOT NULL")
    )
    # Growth is a derived value, so treat it as constant if it varies only by floating-point error.
    has_variance = (
        "count(*) > 2 AND min(value) < max(value) AND max(growth) - min(growth) > 1e-14"
    )
    pearson = (
        "try_divide(covar_pop(value, growth), stddev_pop(value) * stddev_pop(growth))"
    )
    keys = ["metro", "signal", "lead_months"]
    return aggregate(
        pairs,
        keys,
        pair_count="count(*)",
        correlation=f"if({has_variance}, {pearson}, NULL)",
    )


def listing_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per metro, by how many months pending ratio and days on market lead home-value growth."""
    return compute_lead_correlations(
        read_listings(spark, data_dir), read_home_values(spark, data_dir)
    )
