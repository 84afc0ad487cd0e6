"""Reports on the home-value index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmart.functions.dates import date_array, month_ends, month_number
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.ranking import WindowGroupStats, apply_group_stats
from hearthmart.operators.selection import top_per_key
from hearthmart.plans.home_values import (
    date_columns,
    compute_index_levels,
    monthly_index,
    get_positive_yearly_values,
    read_home_values,
    pack_value_series,
    map_zips_to_metros,
)
from hearthmart.plans.postal import zip_states
from hearthmart.runtime.limits import task_count
from hearthmart.sources.tables import read_tables

_ZIP_DATE_WINDOW = "OVER (PARTITION BY zip ORDER BY date)"


def rank_zips_by_appreciation(
    home_values: DataFrame,
    states: DataFrame,
    start_year: int,
    end_year: int,
    places: int,
) -> DataFrame:
    """Return the top ``places`` ZIPs per state by the ratio of ``end_year`` to ``start_year`` mean home value."""
    unused_columns = [
        name
        for day, name in date_columns(home_values).items()
        if day.year not in (start_year, end_year)
    ]
    values = aggregate(
        get_positive_yearly_values(home_values.drop(*unused_columns)),
        ["zip"],
        start_value=f"max(value) FILTER (WHERE year = {start_year})",
        end_value=f"max(value) FILTER (WHERE year = {end_year})",
    )
    growth = values.selectExpr("*", "end_value / start_value AS growth_ratio").filter(
        "growth_ratio IS NOT NULL"
    )
    top_zips = top_per_key(
        growth.join(states, "zip"),
        ["state"],
        [F.desc("growth_ratio"), "zip"],
        places,
        "place",
    )
    return top_zips.select("state", "place", *growth.columns)


def top_appreciating_zips(
    spark: SparkSession, data_dir: str, end_year: int = 2022
) -> DataFrame:
    """Return the ten ZIPs in each state with the highest five-year home-value appreciation."""
    home_values, postal_codes = read_tables(
        spark, data_dir, "home_values", "postal_codes"
    )
    return rank_zips_by_appreciation(
        home_values, zip_states(postal_codes), end_year - 5, end_year, places=10
    )


def count_tier_transitions(yearly_values: DataFrame, num_tiers: int = 5) -> DataFrame:
    """Count ZIP transitions between national ``value`` tiers in consecutive years."""

    def assign_tiers(df: DataFrame, year_stats: WindowGroupStats) -> DataFrame:
        ranked = year_stats.with_rank(
            year_stats.with_size(df, "zips"), ["value", "zip"], "rank"
        )
        return ranked.selectExpr(
            "zip", "year", f"int({num_tiers} * (rank - 1) DIV zips) + 1 AS to_tier"
        )

    zip_tiers = apply_group_stats(yearly_values, ["year"], assign_tiers)
    window = "OVER (PARTITION BY zip ORDER BY year)"
    transitions = zip_tiers.selectExpr(
        "*",
        f"if(lag(year) {window} = year - 1, lag(to_tier) {window}, NULL) AS from_tier",
    )
    counts = aggregate(
        transitions.filter("from_tier IS NOT NULL"),
        ["year", "from_tier", "to_tier"],
        zip_count="count(*)",
    )
    return counts.selectExpr(
        "*", "zip_count / sum(zip_count) OVER (PARTITION BY year, from_tier) AS share"
    )


def price_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year ZIP transitions between national home-value quintiles."""
    return count_tier_transitions(
        get_positive_yearly_values(read_home_values(spark, data_dir))
    )


def compute_max_drawdowns(index: DataFrame) -> DataFrame:
    """Compute each ZIP's maximum drawdown as a trough-to-peak ratio, with peak, trough and recovery dates."""
    peaks = index.selectExpr("*", f"max(level) {_ZIP_DATE_WINDOW} AS peak")
    troughs = peaks.selectExpr(
        "*",
        "min(struct(level / peak AS ratio, date, peak)) OVER (PARTITION BY zip) AS trough",
    )
    return aggregate(
        troughs.selectExpr(
            "zip", "date", "level", "trough.ratio", "trough.date AS low", "trough.peak"
        ),
        ["zip"],
        trough_ratio="min(ratio)",
        peak_date="min(date) FILTER (WHERE ratio < 1 AND level = peak)",
        trough_date="min(low) FILTER (WHERE ratio < 1)",
        recovery_date="min(date) FILTER (WHERE ratio < 1 AND date > low AND level >= peak)",
    )


def home_value_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's maximum home-value drawdown and its recovery date."""
    return compute_max_drawdowns(monthly_index(read_home_values(spark, data_dir)))


def interpolate_monthly_index(index: DataFrame) -> DataFrame:
    """Return every month from a ZIP's first index value to its last, filling gaps by linear interpolation."""
    intervals = index.withColumn("month_no", month_number("date")).selectExpr(
        "*",
        f"coalesce(lead(month_no) {_ZIP_DATE_WINDOW} - month_no, 1) AS steps",
        f"lead(level) {_ZIP_DATE_WINDOW} AS next_level",
    )
    return (
        intervals.filter("steps > 0")
        .selectExpr("*", "explode(sequence(0, steps - 1)) AS step")
        .selectExpr(
            "zip",
            "last_day(add_months(date, step)) AS date",
            "if(step = 0, level, level + (next_level - level) * step / steps) AS home_value",
            "step > 0 AS is_filled",
        )
    )


def home_value_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the interior gaps in each ZIP's monthly home-value series."""
    return interpolate_monthly_index(monthly_index(read_home_values(spark, data_dir)))


def compute_metro_link_ratios(home_values: DataFrame) -> DataFrame:
    """Compute each metro's month-over-month ``link`` ratio from the ``matched_zips`` with values in both months."""
    dates = month_ends(date_columns(home_values))
    zip_levels = compute_index_levels(home_values, dates).join(
        map_zips_to_metros(pack_value_series(home_values)).hint("merge"), "zip"
    )
    # Size partitions by ZIP-months, not ZIPs. Range partitioning co-locates a small metro's ZIPs but splits large metros.
    repartitioned = zip_levels.repartitionByRange(
        task_count(home_values, home_values.count() * len(dates)), "metro", "zip"
    )
    zip_months = repartitioned.selectExpr(
        "metro", "levels", "posexplode(levels) AS (place, level)"
    ).selectExpr(
        "metro",
        "place",
        "level",
        "if(level IS NOT NULL, get(levels, place - 1), NULL) AS before",
    )
    metro_months = aggregate(
        zip_months,
        ["metro", "place"],
        indexed_place="if(count(level) > 0, place, NULL)",
        matched_zips="count(before)",
        link="coalesce(sum(level) FILTER (WHERE before IS NOT NULL) / sum(before), 1D)",
    )
    observed_range = "min(indexed_place) OVER (PARTITION BY metro) AND max(indexed_place) OVER (PARTITION BY metro)"
    months_in_range = metro_months.selectExpr(
        "*", f"place BETWEEN {observed_range} AS is_inside"
    ).filter("is_inside")
    return months_in_range.select(
        "metro", F.get(date_array(dates), "place").alias("date"), "matched_zips", "link"
    )


def metro_chained_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked monthly index per metro (base 100) that controls for changes in ZIP coverage."""
    link_ratios = compute_metro_link_ratios(read_home_values(spark, data_dir))
    index_level = 100 * F.product("link").over(
        Window.partitionBy("metro").orderBy("date")
    )
    return link_ratios.withColumn("index_level", index_level).drop("link")
