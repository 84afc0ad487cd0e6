"""Schemas and readers for the source tables, each a Parquet file or folder named ``<source>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthmart.errors import SchemaError
from hearthmart.functions.identifiers import quoted
from hearthmart.runtime.concurrency import run_concurrently

# Metric columns in the sales and listings feeds, as named by their publishers.
SALES_FIGURES = (
    "median_sale_price",
    "median_list_price",
    "median_ppsf",
    "homes_sold",
    "pending_sales",
    "new_listings",
    "inventory",
    "avg_sale_to_list",
)
LISTING_FIGURES = (
    "median_listing_price",
    "average_listing_price",
    "active_listing_count",
    "median_days_on_market",
    "new_listing_count",
    "price_increased_count",
    "price_reduced_count",
    "pending_listing_count",
    "median_listing_price_per_square_foot",
    "median_square_feet",
    "total_listing_count",
    "pending_ratio",
    "quality_flag",
)

# Column names and types of each source. ``pos`` is a row's position in its source; lower is earlier.
SCHEMAS: dict[str, dict[str, str]] = {
    "appraisals": {
        "seriesid": "string",
        "purpose": "string",
        "tract": "bigint",
        "year": "int",
        "value": "double",
    },
    "tract_map": {
        "pos": "bigint",
        "geoid_tract_20": "bigint",
        "geoid_tract_10": "bigint",
        "land_area": "bigint",
    },
    "tract_zip": {
        "pos": "bigint",
        "tract": "bigint",
        "zip": "bigint",
        "res_ratio": "double",
    },
    "zip_sales": {
        "region": "string",
        "period_end": "string",
        "property_type": "string",
        **dict.fromkeys(SALES_FIGURES, "double"),
        "received_at": "timestamp",
    },
    "listings": {
        "pos": "bigint",
        "file_id": "bigint",
        "month_date_yyyymm": "string",
        "postal_code": "string",
        **dict.fromkeys(LISTING_FIGURES, "double"),
        "received_at": "timestamp",
    },
    # Followed by one double column per month, named d_yyyy_MM_dd.
    "home_values": {
        "pos": "bigint",
        "regionid": "bigint",
        "sizerank": "bigint",
        "regionname": "bigint",
        "regiontype": "string",
        "statename": "string",
        "state": "string",
        "city": "string",
        "metro": "string",
        "countyname": "string",
    },
    "postal_codes": {
        "country_code": "string",
        "postal_code": "string",
        "place_name": "string",
        "admin_name1": "string",
        "admin_code1": "string",
        "admin_name2": "string",
        "admin_code2": "string",
        "admin_name3": "string",
        "admin_code3": "string",
        "latitude": "double",
        "longitude": "double",
        "accuracy": "double",
    },
    "landed_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "received_at": "timestamp",
        "content": "binary",
    },
}

# Columns that are not required to build the three main tables.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "tract_map": ("land_area",),
    "tract_zip": ("res_ratio",),
    "zip_sales": ("property_type", "received_at"),
    "listings": ("received_at",),
    "home_values": ("regionid", "sizerank", "regiontype", "statename", "state"),
    "landed_files": ("received_at",),
}


def schema_ddl(name: str) -> str:
    """Return a source's declared schema as a DDL string for ``spark.read.schema``."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source and cast it to its schema, keeping extra columns. Raise if a required column is missing."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS[name]
    require_columns(
        name, df.columns, (c for c in schema if c not in OPTIONAL_COLUMNS.get(name, ()))
    )
    if all(
        schema.get(column) == dtype
        for column, dtype in df.dtypes
        if column.lower() in schema
    ):
        return df
    return df.selectExpr(
        *(
            (
                f"CAST(`{column}` AS {schema[column.lower()]}) AS {column.lower()}"
                if column.lower() in schema
                else quoted(column)
            )
            for column in df.columns
        )
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several sources, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def require_columns(
    source: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise ``SchemaError`` if any required column is missing. Matching is case-insensitive."""
    available = {column.lower() for column in actual_columns}
    if missing := [
        column for column in required_columns if column.lower() not in available
    ]:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")
