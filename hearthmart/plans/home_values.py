"""Transform the monthly home-value index, which arrives in wide format with one column per month.

The wide table is first packed into *series*: one row per source row, with parallel arrays ``dates`` and ``cells``.
This gives files with different date columns a common schema.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.errors import SchemaError
from hearthmart.functions.dates import date_array
from hearthmart.operators.aggregates import aggregate, mean, roll_up, drop_null_keys
from hearthmart.operators.columns import with_columns_evaluated_once, nan_to_null
from hearthmart.operators.selection import first_per_key
from hearthmart.plans import ZIP_YEAR
from hearthmart.sources.tables import SCHEMAS, read_table

# Output column name for the index value.
HOME_VALUE = "zhvi_usd_dominated"

# Maps source column names to their names in the series schema.
SERIES_COLUMN_RENAMES = {"regionname": "zip", "countyname": "county"}

_DATE_COLUMN_PATTERN = re.compile(r"d_([0-9]{4})_([0-9]{2})_([0-9]{2})")


def date_columns(wide_df: DataFrame) -> dict[date, str]:
    """Map dates to their ``d_yyyy_MM_dd`` column names in column order, skipping invalid dates."""
    columns_by_date = {}
    for name in wide_df.columns:
        if match := _DATE_COLUMN_PATTERN.fullmatch(name):
            try:
                columns_by_date[date(*map(int, match.groups()))] = name
            except ValueError:
                continue
    return columns_by_date


def require_known_columns(wide_df: DataFrame) -> DataFrame:
    """Return ``wide_df``, or raise ``SchemaError`` if an unknown column has values, as it may be a misspelled month."""
    known_columns = {*SCHEMAS["home_values"], *date_columns(wide_df).values()}
    if unknown_columns := [
        name for name in wide_df.columns if name not in known_columns
    ]:
        non_null_counts = aggregate(
            nan_to_null(wide_df),
            [],
            **{name: f"count(`{name}`)" for name in unknown_columns},
        ).first()
        if populated_columns := [
            name for name in unknown_columns if non_null_counts[name]
        ]:
            raise SchemaError(
                f"home_values has values in the unknown columns {', '.join(populated_columns)}"
            )
    return wide_df


def pack_value_series(wide_df: DataFrame) -> DataFrame:
    """Pack the monthly columns into parallel ``dates`` and ``cells`` arrays."""
    columns_by_date = date_columns(wide_df)
    packed = wide_df.selectExpr(
        "pos",
        "regionname",
        "city",
        "metro",
        "countyname",
        f"{_double_array_sql(columns_by_date.values())} AS cells",
    )
    return packed.withColumnsRenamed(SERIES_COLUMN_RENAMES).withColumn(
        "dates", date_array(list(columns_by_date))
    )


def explode_observations(series: DataFrame) -> DataFrame:
    """Explode each series into one row per ``date``, keeping its other columns and dropping null or NaN values."""
    exploded = series.selectExpr("*", f"posexplode(cells) AS (_place, {HOME_VALUE})")
    return exploded.filter(
        f"{HOME_VALUE} IS NOT NULL AND NOT isnan({HOME_VALUE})"
    ).selectExpr("dates[_place] AS date", "* EXCEPT (dates, cells, _place)")


def aggregate_yearly_home_values(series: DataFrame) -> DataFrame:
    """Average home values by ZIP and year, including observations from all rows that share a ZIP."""
    return roll_up(
        explode_observations(series).withColumn("year", F.year("date")),
        ZIP_YEAR,
        [mean(HOME_VALUE)],
    )


def get_positive_yearly_values(wide_df: DataFrame) -> DataFrame:
    """Return each ZIP's yearly mean as ``value``, keeping only positive means for use in ratios and logarithms."""
    yearly_values = aggregate_yearly_home_values(pack_value_series(wide_df))
    return yearly_values.selectExpr("zip", "year", f"{HOME_VALUE} AS value").filter(
        "value > 0"
    )


def get_first_observations(series: DataFrame) -> DataFrame:
    """Return the geography and first observation (in column order) from each ZIP's first non-empty series."""
    first_valid_position = F.expr(
        "CAST(array_position(transform(cells, x -> x IS NOT NULL AND NOT isnan(x)), true) AS int)"
    )
    non_empty_series = with_columns_evaluated_once(
        drop_null_keys(series, ["zip"]), _place=first_valid_position
    ).filter("_place > 0")
    observations = non_empty_series.selectExpr(
        "pos",
        "zip",
        "city",
        "metro",
        "county",
        "dates[_place - 1] AS date",
        f"cells[_place - 1] AS {HOME_VALUE}",
    )
    return first_per_key(observations, ["zip"], ["pos"]).drop("pos")


def map_zips_to_metros(series: DataFrame) -> DataFrame:
    """Return a ``zip`` to ``metro`` lookup, excluding ZIPs with no metro."""
    return (
        get_first_observations(series)
        .filter("metro IS NOT NULL")
        .select("zip", "metro")
    )


def compute_index_levels(wide_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return one row per ZIP with a ``levels`` array: the mean of the positive values for each date, or null.

    Only the requested date columns are read, and each ZIP is shuffled as one row instead of one per month.
    """
    columns_by_date = date_columns(wide_df)
    values_sql = _double_array_sql(columns_by_date.get(day, "NULL") for day in dates)
    positive_values = wide_df.filter("regionname IS NOT NULL").selectExpr(
        "regionname AS zip",
        f"transform({values_sql}, x -> if(x > 0 AND NOT isnan(x), x, NULL)) AS cells",
    )
    return aggregate(
        positive_values,
        ["zip"],
        levels=_double_array_sql(f"avg(cells[{i}])" for i in range(len(dates))),
    )


def monthly_index(wide_df: DataFrame) -> DataFrame:
    """Return the index ``level`` per ZIP and ``date``, partitioned by ZIP so per-ZIP windows need no shuffle."""
    dates = sorted(date_columns(wide_df))
    monthly_levels = compute_index_levels(wide_df, dates).selectExpr(
        "zip", "posexplode(levels) AS (place, level)"
    )
    return (
        monthly_levels.filter("level IS NOT NULL")
        .withColumn("date", F.get(date_array(dates), "place"))
        .drop("place")
    )


def read_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the home-value source table in wide format."""
    return read_table(spark, data_dir, "home_values")


def home_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the index to long format, with one row per source row and observed month."""
    long_df = explode_observations(pack_value_series(read_home_values(spark, data_dir)))
    return long_df.select("pos", "date", "zip", "city", "metro", "county", HOME_VALUE)


def home_value_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average home values by ZIP and year. Raise ``SchemaError`` if an unknown source column has values."""
    return aggregate_yearly_home_values(
        pack_value_series(require_known_columns(read_home_values(spark, data_dir)))
    )


def zip_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city, metro and county of each ZIP, taken from its first home-value observation."""
    return get_first_observations(pack_value_series(read_home_values(spark, data_dir)))


def _double_array_sql(expressions: Iterable[str]) -> str:
    return f"CAST(array({', '.join(expressions)}) AS array<double>)"
