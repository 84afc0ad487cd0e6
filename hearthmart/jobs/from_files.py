"""Jobs that ingest raw landed files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.jobs.build import Job
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import union_all
from hearthmart.plans.appraisals import (
    APPRAISAL_SOURCES,
    APPRAISAL_TABLE,
    validate_and_aggregate_appraisals,
)
from hearthmart.plans.facts import ALL_SOURCES, FACT_TABLE
from hearthmart.plans.home_values import SERIES_COLUMN_RENAMES
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import passing_stages, stage
from hearthmart.sinks.run import Run
from hearthmart.sources.landed import IS_VALID_FILE, FileBatch, flag_duplicate_files
from hearthmart.sources.landing import read_landing_folder
from hearthmart.sources.layouts import FEEDS
from hearthmart.sources.tables import read_table


def read_landed_sources(
    files: DataFrame, run: Run, feeds: Sequence[str] = ALL_SOURCES
) -> dict[str, DataFrame]:
    """Read each feed's files into one DataFrame, with a ``pos`` column that gives the file and row order.

    Invalid files, and files whose name was already received, are skipped and recorded in the quarantine.
    """
    batch = FileBatch(files, {feed: FEEDS[feed] for feed in feeds})
    file_statuses = flag_duplicate_files(batch.verdicts())
    duplicates, _ = run_concurrently(
        run.spark,
        lambda: stage(file_statuses.filter("is_repeat").select("file_id")),
        lambda: run.quarantine(
            "landed_files", file_statuses.filter(f"is_repeat OR NOT {IS_VALID_FILE}")
        ),
    )
    return {
        feed: batch.rows(feed, without=duplicates.lookup)
        .selectExpr("struct(file_id, row_no) AS pos", "* EXCEPT (file_id, row_no)")
        .withColumnsRenamed(SERIES_COLUMN_RENAMES)
        for feed in feeds
    }


@passing_stages()
def appraisal_job(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Build and save appraisals per ZIP and year from appraisal archives, tract maps and crosswalk workbooks.

    A full job with the same run label reuses this table.
    """
    run = run or Run(spark)
    files = read_table(spark, data_dir, "landed_files").filter(
        F.col("feed").isin(*APPRAISAL_SOURCES)
    )
    sources = read_landed_sources(files, run, APPRAISAL_SOURCES)
    return run.save(
        APPRAISAL_TABLE, validate_and_aggregate_appraisals(*sources.values(), run)
    )


def full_job_from_files(
    spark: SparkSession, data_dir: str, job: Job | None = None
) -> DataFrame:
    """Run the full job on the landed files. Return the fact table from the warehouse if loaded, else its snapshot."""
    job = job or Job(Run(spark))
    job.execute(
        lambda: read_landed_sources(
            read_table(spark, data_dir, "landed_files"), job.run
        )
    )
    if FACT_TABLE in job.loaded_tables:
        return job.warehouse.read(FACT_TABLE)
    return job.run.read(FACT_TABLE)


def landing_folder_job(landing_dir: str, job: Job) -> DataFrame:
    """Run the full job on the raw files in ``landing_dir``, regardless of their size.

    Returns the job's control totals, followed by rejected file counts by reason (in ``destination``) and feed
    (in ``table_name``). The quarantine lists each rejected file with its path.
    """
    job.execute(
        lambda: read_landed_sources(
            read_landing_folder(job.run.spark, landing_dir), job.run
        )
    )
    rejected_files = job.run.quarantined("landed_files").selectExpr(
        "if(is_repeat, 'repeat', status) AS destination", "feed AS table_name"
    )
    return union_all(
        [
            job.summary(),
            aggregate(rejected_files, rejected_files.columns, row_count="count(*)"),
        ]
    )
