"""Read a feed's landed files into typed rows. Invalid files are quarantined without failing the rest of the batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.plans.home_values import (
    HOME_VALUE,
    SERIES_COLUMN_RENAMES,
    explode_observations,
)
from hearthmart.runtime.workspace import stage
from hearthmart.sinks.run import Run
from hearthmart.sources.landed import (
    IS_VALID_FILE,
    FileBatch,
    validate_files,
    flag_duplicate_files,
)
from hearthmart.sources.layouts import FEEDS, Layout
from hearthmart.sources.tables import read_table


def scan_feed(files: DataFrame, feed: str, layout: Layout, run: Run) -> DataFrame:
    """Return the rows of all valid files in ``feed``, including duplicate deliveries, and quarantine invalid files."""
    batch = FileBatch(files.filter(F.col("feed") == feed), {feed: layout})
    run.quarantine(f"{feed}_files", batch.verdicts().filter(f"NOT {IS_VALID_FILE}"))
    return batch.rows(feed)


def scan_zipped_csv(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Read appraisal statistics from ZIP archives that each contain one CSV file."""
    return _scan(spark, data_dir, "appraisals", run)


def scan_xlsx(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Read the tract-to-ZIP crosswalk from the first sheet of each workbook."""
    return _scan(spark, data_dir, "tract_zip", run)


def scan_delimited(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Read the 2020-to-2010 tract mapping from pipe-delimited files."""
    return _scan(spark, data_dir, "tract_map", run)


def scan_gzip_tsv(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Read sales metrics from gzipped TSV files."""
    return _scan(spark, data_dir, "zip_sales", run)


def scan_csv_with_footer(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Read listing metrics from CSV files, skipping the summary rows in the footer."""
    return _scan(spark, data_dir, "listings", run)


def scan_headerless(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Read the global postal code directory from zipped headerless files, mapping columns by position."""
    return _scan(spark, data_dir, "postal_codes", run)


def scan_wide_csv(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Read home values from wide CSV files with varying date columns and unpivot them to one row per observation."""
    observations = explode_observations(
        _scan(spark, data_dir, "home_values", run).withColumnsRenamed(
            SERIES_COLUMN_RENAMES
        )
    )
    return observations.select(
        "file_id", "row_no", "date", "zip", "city", "metro", "county", HOME_VALUE
    )


def landed_file_check(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Validate each file's format and columns, flag duplicate deliveries, and quarantine invalid files."""
    validation_results = stage(
        validate_files(read_table(spark, data_dir, "landed_files"))
    ).rows
    (run or Run(spark)).quarantine(
        "faulty_files", validation_results.filter(f"NOT {IS_VALID_FILE}")
    )
    return flag_duplicate_files(validation_results).select(
        "file_id", "feed", "status", "row_count", "is_repeat"
    )


def _scan(spark: SparkSession, data_dir: str, feed: str, run: Run | None) -> DataFrame:
    return scan_feed(
        read_table(spark, data_dir, "landed_files"),
        feed,
        FEEDS[feed],
        run or Run(spark),
    )
