"""Data quality audits for the monthly sales and listings feeds and the postal directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.dates import utc_date
from hearthmart.functions.parsing import parse_year_month, parse_zip_code
from hearthmart.operators.aggregates import aggregate, roll_up, total
from hearthmart.operators.columns import get_double_columns, nan_to_null
from hearthmart.operators.joins import union_all
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.facts import read_source, read_sources
from hearthmart.plans.listings import listing_rows, malformed_listings
from hearthmart.plans.postal import malformed_postal_codes
from hearthmart.plans.sales import (
    IS_TOTAL,
    SALES_KEY,
    malformed_sales,
    read_sales,
    sales_rows,
)
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import stage
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_table, read_tables

MONTHLY_FEEDS = ("listings", "zip_sales")

_VALIDATORS = {
    "listings": malformed_listings,
    "zip_sales": malformed_sales,
    "postal_codes": malformed_postal_codes,
}


def count_invalid_values(malformed: DataFrame) -> DataFrame:
    """Count quarantined rows by the string column that failed validation and its raw value."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN `{name}`"
        for name, dtype in malformed.dtypes
        if dtype == "string"
    )
    invalid_values = malformed.selectExpr(
        "*", "explode(malformed_columns) AS column_name"
    ).selectExpr("column_name", f"CASE column_name {when_clauses} END AS raw_value")
    return aggregate(invalid_values, ["column_name", "raw_value"], row_count="count(*)")


def bad_row_quarantine(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Quarantine the rows that would fail a strict run, and count each invalid value."""
    run = run or Run(spark)

    def audit_source(source: str) -> DataFrame:
        run.quarantine(
            source, _VALIDATORS[source](read_source(spark, data_dir, source))
        )
        return count_invalid_values(run.quarantined(source))

    return _union_by_source(
        dict(
            zip(
                _VALIDATORS,
                run_concurrently(
                    spark, *(partial(audit_source, source) for source in _VALIDATORS)
                ),
            )
        )
    )


def audit_dropped_footers(raw: DataFrame) -> DataFrame:
    """Report each listings file's dropped footer row, whether it was valid data, and counts of retained rows."""
    is_data = F.isnotnull(parse_zip_code("postal_code")) & F.isnotnull(
        parse_year_month("month_date_yyyymm")
    )
    return aggregate(
        raw.withColumn("is_data", is_data),
        ["file_id"],
        dropped_pos="max(pos)",
        dropped_month="max_by(month_date_yyyymm, pos)",
        kept_rows="count(*) - 1",
        data_lost="max_by(is_data, pos)",
        kept_non_data="count_if(NOT is_data) - int(NOT max_by(is_data, pos))",
    )


def footer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row dropped as each listings file's footer, flagging any that contained valid data."""
    return audit_dropped_footers(read_table(spark, data_dir, "listings"))


def profile_by_delivery_month(raw: DataFrame) -> DataFrame:
    """Compute the missing count, min, max and mean of every double column by UTC month of ``received_at``."""
    profiles_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count, count(*) - count(`{name}`) AS missing_count, "
        f"min(`{name}`) AS min_value, max(`{name}`) AS max_value, avg(`{name}`) AS mean_value)"
        for name in get_double_columns(raw)
    )
    df = nan_to_null(raw).withColumn(
        "delivery_month", F.trunc(utc_date("received_at"), "month")
    )
    return aggregate(
        df, ["delivery_month"], columns=f"array({profiles_sql})"
    ).selectExpr("delivery_month", "inline(columns)")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monthly feeds by delivery month to detect missing values or data drift."""
    tables = read_tables(spark, data_dir, *MONTHLY_FEEDS)
    return _union_by_source(
        {
            name: profile_by_delivery_month(table)
            for name, table in zip(MONTHLY_FEEDS, tables)
        }
    )


def count_duplicate_keys(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Count duplicate keys per ``year``, and how many of them have conflicting measure values.

    Rows are compared by a 64-bit hash to reduce shuffle size. Hashes are only compared within a key.
    """
    # xxhash64 skips nulls, so replace them with NaN to make the hash reflect which column is missing.
    hash_inputs = ", ".join(
        f"coalesce({name}, double('NaN'))" for name in get_double_columns(df)
    )
    hashed = df.selectExpr("year", *key_columns, f"xxhash64({hash_inputs}) AS figures")
    key_stats = aggregate(
        hashed,
        ["year", *key_columns],
        copies="count(*)",
        conflicts="min(figures) != max(figures)",
    )
    return aggregate(
        key_stats,
        ["year"],
        row_count="sum(copies)",
        key_count="count(*)",
        repeated_keys="count_if(copies > 1)",
        conflicting_keys="count_if(conflicts)",
        largest_key_rows="max(copies)",
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys with duplicate or revised rows in each feed, since the yearly sums do not deduplicate."""
    sources = read_sources(spark, data_dir, MONTHLY_FEEDS)
    return _union_by_source(
        {
            "listings": count_duplicate_keys(
                listing_rows(sources["listings"]), ["zip", "month"]
            ),
            "zip_sales": count_duplicate_keys(
                sales_rows(sources["zip_sales"]), SALES_KEY
            ),
        }
    )


def find_incomplete_years(df: DataFrame) -> DataFrame:
    """Return ZIP-years missing a calendar month within the feed's date range, even if no ZIP has that month."""
    month_coverage = stage(
        aggregate(
            df,
            ZIP_YEAR,
            months="bit_or(shiftleft(1, month(month)))",
            first="min(month)",
            last="max(month)",
        ),
        first="nvl(min(year * 12 + month(first)), 0)",
        last="nvl(max(year * 12 + month(last)), 0)",
    )
    first_month_sql, last_month_sql = (
        f"{month_coverage.metrics[bound]} - year * 12" for bound in ("first", "last")
    )
    expected_mask_sql = f"shiftleft(2, least({last_month_sql}, 12)) - shiftleft(1, greatest({first_month_sql}, 1))"
    missing_months_sql = (
        "filter(sequence(1, 12), month -> getbit(feed_months - months, month) = 1)"
    )
    return (
        month_coverage.rows.withColumn("feed_months", F.expr(expected_mask_sql))
        .filter("months != feed_months")
        .selectExpr(
            *ZIP_YEAR,
            "bit_count(months) AS months_present",
            "bit_count(feed_months) AS months_expected",
            f"array_join(CAST({missing_months_sql} AS array<string>), ',') AS missing_months",
        )
    )


def partial_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ZIP-years whose yearly sums are too low because months are missing from a feed."""
    sources = read_sources(spark, data_dir, MONTHLY_FEEDS)
    parsed_feeds = {
        "listings": listing_rows(sources["listings"]),
        "zip_sales": sales_rows(sources["zip_sales"]),
    }
    return _union_by_source(
        {name: find_incomplete_years(df) for name, df in parsed_feeds.items()}
    )


def reconcile_sales_totals(sales: DataFrame) -> DataFrame:
    """Compare homes sold per ZIP and year from total rows, property type detail rows, and both combined."""
    measures = [
        total("total", f"if({IS_TOTAL}, homes_sold, NULL)"),
        total("detail", f"if({IS_TOTAL}, NULL, homes_sold)"),
    ]
    return aggregate(
        roll_up(sales, [*ZIP_YEAR, "period_end"], measures),
        ZIP_YEAR,
        total_sold="sum(total)",
        detail_sold="sum(detail)",
        pooled_sold="sum(total) + sum(detail)",
        periods="count(*)",
        mismatched_periods="count_if(abs(total - detail) > 0.5)",
    )


def sales_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's totals with its property type detail rows, and show the overcount from summing both."""
    return reconcile_sales_totals(read_sales(spark, data_dir))


def _union_by_source(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            report.selectExpr(f"'{name}' AS source", "*")
            for name, report in reports.items()
        ]
    )
