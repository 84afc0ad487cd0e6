"""Reports on closed sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmart.functions.dates import month_number
from hearthmart.functions.names import ascii_lower
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import as_of_join, attach
from hearthmart.operators.ranking import WindowGroupStats, apply_group_stats
from hearthmart.operators.selection import first_per_key, last_per_key
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.home_values import date_columns, monthly_index
from hearthmart.plans.postal import zip_states
from hearthmart.plans.sales import IS_TOTAL, SALES_KEY, read_sales, sales_rows
from hearthmart.sources.tables import SALES_FIGURES, read_tables

_WEIGHT = "if(median_sale_price > 0 AND homes_sold > 0, homes_sold, NULL)"
_WEIGHTED_PRICE = f"sum({_WEIGHT} * median_sale_price) / sum({_WEIGHT})"


def aggregate_by_property_type(sales: DataFrame) -> DataFrame:
    """Aggregate sales by ZIP, year and property type, trimming and lowercasing the type first."""
    return aggregate(
        sales.withColumn("property_type", _normalize_property_type()),
        [*ZIP_YEAR, "property_type"],
        row_count="count(*)",
        homes_sold="coalesce(sum(homes_sold), 0D)",
        mean_price="avg(median_sale_price)",
        weighted_price=_WEIGHTED_PRICE,
    )


def sales_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales per ZIP and property type, with volume-weighted and unweighted mean prices."""
    return aggregate_by_property_type(read_sales(spark, data_dir))


def aggregate_deduplicated_sales(sales: DataFrame) -> DataFrame:
    """Aggregate yearly sales from the latest revision of each month's rows, counting each sale once.

    Each month uses its total row if present, falling back to the sum over property types and then to the row
    with no type. Property types are trimmed and lowercased before comparison.
    """
    month_keys = [*ZIP_YEAR, "month"]
    revisions = sales.select(
        *month_keys,
        _normalize_property_type().alias("kind"),
        "received_at",
        "period_end",
        *SALES_FIGURES,
    )
    latest = last_per_key(
        revisions, [*month_keys, "kind"], ["received_at", "period_end", *SALES_FIGURES]
    )
    candidate_totals = aggregate(
        latest.withColumn(
            "choice",
            F.expr(
                "CASE kind WHEN 'all homes' THEN 1 WHEN 'unknown' THEN 3 ELSE 2 END"
            ),
        ),
        [*month_keys, "choice"],
        **{
            name: f"sum({name})" for name in ("homes_sold", "new_listings", "inventory")
        },
        weight=f"sum({_WEIGHT})",
        turnover=f"sum({_WEIGHT} * median_sale_price)",
    )
    return aggregate(
        first_per_key(candidate_totals, month_keys, ["choice"]),
        ZIP_YEAR,
        periods="count(*)",
        homes_sold="sum(homes_sold)",
        new_listings="sum(new_listings)",
        mean_inventory="avg(inventory)",
        weighted_price="sum(turnover) / sum(weight)",
    )


def settled_sales_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales without overcounting from total rows, duplicates, revisions or summed inventory."""
    return aggregate_deduplicated_sales(read_sales(spark, data_dir))


def compute_months_of_supply(sales: DataFrame) -> DataFrame:
    """Divide closing inventory by mean monthly sales per ZIP and year, using each period's latest revision."""
    revision_order = ["received_at", "homes_sold", "inventory"]
    totals = sales.filter(IS_TOTAL).select(*ZIP_YEAR, "period_end", *revision_order)
    yearly_stats = aggregate(
        last_per_key(totals, [*ZIP_YEAR, "period_end"], revision_order),
        ZIP_YEAR,
        closing_inventory="max_by(inventory, period_end) FILTER (WHERE inventory IS NOT NULL)",
        monthly_sales="avg(homes_sold)",
    )
    return yearly_stats.selectExpr(
        "*",
        "if(monthly_sales > 0, closing_inventory / monthly_sales, NULL) AS supply_months",
    )


def months_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many months each ZIP's year-end inventory would last at that year's sales rate."""
    return compute_months_of_supply(read_sales(spark, data_dir))


def compute_trailing_year_sales(sales: DataFrame) -> DataFrame:
    """Compute each ZIP's sales volume and volume-weighted price over a rolling window of twelve calendar months."""
    valid_sales = sales.filter(
        f"{IS_TOTAL} AND median_sale_price > 0 AND homes_sold > 0"
    )
    monthly_sales = aggregate(
        valid_sales,
        ["zip", "month"],
        sold="sum(homes_sold)",
        paid="sum(homes_sold * median_sale_price)",
    )
    window = Window.partitionBy("zip").orderBy("month_no").rangeBetween(-11, 0)
    return monthly_sales.withColumn("month_no", month_number("month")).select(
        "zip",
        "month",
        F.sum("sold").over(window).alias("homes_sold_12m"),
        (F.sum("paid").over(window) / F.sum("sold").over(window)).alias("price_12m"),
        F.count("month").over(window).cast("int").alias("months_present"),
    )


def rolling_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing twelve-month sale price and volume for each ZIP and month."""
    return compute_trailing_year_sales(read_sales(spark, data_dir))


def compute_seasonal_indexes(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each calendar month's sales relative to the monthly average per state, using only complete years."""
    valid_sales = sales.filter(f"{IS_TOTAL} AND homes_sold > 0").select(
        "zip", "year", "month", "homes_sold"
    )
    monthly_sales = aggregate(
        attach(valid_sales, states, ["zip"]),
        ["state", "year", "month"],
        sold="sum(homes_sold)",
    )
    ratios = monthly_sales.selectExpr(
        "state",
        "month(month) AS month_of_year",
        "12 * sold / sum(sold) OVER (PARTITION BY state, year) AS ratio",
        "count(*) OVER (PARTITION BY state, year) AS months",
    )
    return aggregate(
        ratios.filter("months = 12"),
        ["state", "month_of_year"],
        seasonal_index="avg(ratio)",
        year_count="count(*)",
    )


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal index of home sales for each state and calendar month."""
    raw_sales, postal_codes = read_tables(spark, data_dir, "zip_sales", "postal_codes")
    return compute_seasonal_indexes(sales_rows(raw_sales), zip_states(postal_codes))


def find_price_outliers(
    sales: DataFrame, min_rows: int = 8, mad_threshold: float = 6
) -> DataFrame:
    """Return rows priced more than ``mad_threshold`` median absolute deviations (MAD) from their group's median.

    Rows are grouped by ZIP, year and property type. A group needs at least ``min_rows`` prices and a nonzero MAD.
    """
    keys = [*ZIP_YEAR, "property_type"]

    def select_outliers(df: DataFrame, group_stats: WindowGroupStats) -> DataFrame:
        df = group_stats.with_median(
            group_stats.with_size(df, "group_rows"), "median_sale_price", "group_median"
        )
        deviations = df.selectExpr("*", "abs(median_sale_price - group_median) AS gap")
        df = group_stats.with_median(deviations, "gap", "group_mad")
        return df.filter(
            f"group_rows >= {min_rows} AND group_mad > 0 AND gap > {mad_threshold}D * group_mad"
        )

    prices = sales.filter("median_sale_price IS NOT NULL").select(
        *keys, "period_end", "median_sale_price"
    )
    return apply_group_stats(prices, keys, select_outliers).select(
        *SALES_KEY, "median_sale_price", "group_median", "group_mad"
    )


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers, such as unit errors, within each ZIP, year and property type."""
    return find_price_outliers(read_sales(spark, data_dir))


def join_prices_to_index(sales: DataFrame, home_values: DataFrame) -> DataFrame:
    """Join each positive sale price to its ZIP's latest home-value index as of ``period_end``."""
    prices = sales.filter("median_sale_price > 0").select(
        *SALES_KEY, "median_sale_price"
    )
    index = monthly_index(home_values).selectExpr(
        "zip", "date AS index_date", "level AS index_value"
    )
    latest_date = max(date_columns(home_values), default=date.min)
    joined = as_of_join(
        prices, index, ["zip"], at="period_end", since="index_date", latest=latest_date
    )
    return joined.selectExpr("*", "median_sale_price / index_value AS price_ratio")


def sale_to_index_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every sales row with its ZIP's home-value index as of the period's end."""
    raw_sales, home_values = read_tables(spark, data_dir, "zip_sales", "home_values")
    return join_prices_to_index(sales_rows(raw_sales), home_values)


def _normalize_property_type() -> Column:
    return F.coalesce(
        F.nullif(ascii_lower(F.trim("property_type")), F.lit("")), F.lit("unknown")
    )
