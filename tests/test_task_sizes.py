"""Tests that partition size follows the per-task row limit regardless of input size."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from hearthmart.analytics.home_values import compute_metro_link_ratios
from hearthmart.jobs.build import Job, LoadChoices, full_job
from hearthmart.jobs.release import CANDIDATE_TABLE, coverage_check, gated_release
from hearthmart.models.cycles import compute_metro_activity
from hearthmart.operators.joins import full_outer_join_all
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.appraisals import APPRAISAL_TABLE, appraisal_zip_year
from hearthmart.plans.facts import (
    FACT_TABLE,
    prepare_facts_for_write,
    house_price_table,
    read_sources,
    build_yearly_tables,
)
from hearthmart.runtime.limits import TASK_LIMIT_SETTING
from hearthmart.runtime.settings import session_settings
from hearthmart.sinks.run import Run
from hearthmart.sinks.snapshots import Storage
from hearthmart.sinks.warehouse import FolderWarehouse
from tests.comparison import assert_same_table, rows_of
from tests.tables import make_failing_df, make_df, make_source_df, write_tables

TASK_ROWS = 50
ZIPS = 200
YEARS = (2020, 2021, 2022)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {TASK_LIMIT_SETTING: str(TASK_ROWS)}):
        yield


@pytest.fixture
def index_dir(tmp_path):
    rows = [
        {"regionname": code, **{f"d_{year}_01_31": float(code) for year in YEARS}}
        for code in range(ZIPS)
    ]
    return write_tables(tmp_path / "sources", home_values=rows)


def assert_written_by_small_tasks(facts_df):
    rows_per_file = [
        row_count
        for _, row_count in facts_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == ZIPS * len(YEARS)
    # Allow for some skew from hash partitioning.
    assert max(rows_per_file) <= 1.5 * TASK_ROWS


def test_fact_table_is_built_within_task_limit(spark, index_dir):
    assert_written_by_small_tasks(house_price_table(spark, index_dir))


def test_full_outer_join_is_correct_when_partitioned_by_subset_of_join_keys(spark):
    left_df = make_df(
        spark,
        "zip int, year int, a double",
        [(1, 2020, 1.0), (1, 2021, 2.0), (2, 2020, None)],
    )
    right_df = make_df(
        spark, "zip int, year int, b double", [(1, 2021, -2.0), (3, 2020, 3.0)]
    )
    assert_same_table(
        full_outer_join_all([left_df, right_df], ZIP_YEAR, spread_by=["zip"]),
        left_df.join(right_df, ["zip", "year"], "full"),
    )


def test_full_job_builds_facts_within_task_limit(spark, index_dir):
    run = Run(spark)
    full_job(spark, index_dir, Job(run, publish=False, load=False))
    assert_written_by_small_tasks(run.read(FACT_TABLE))


def test_resumed_job_builds_missing_facts_within_task_limit_and_reuses_saved_facts(
    spark, index_dir
):
    run = Run(spark)
    run.save(APPRAISAL_TABLE, appraisal_zip_year(spark, index_dir, run))
    full_job(
        spark,
        index_dir,
        Job(Run(spark, run.output_dir, run.label), publish=False, load=False),
    )

    failing_dfs = {
        name: make_failing_df(df)
        for name, df in build_yearly_tables(read_sources(spark, index_dir)).items()
    }
    assert_written_by_small_tasks(
        prepare_facts_for_write(failing_dfs, Run(spark, run.output_dir, run.label))
    )


def test_job_with_load_options_deduplicates_across_partitions(spark, index_dir):
    load_options = LoadChoices(
        "newest", ZIP_YEAR, replace=True, storage=Storage(("year",))
    )
    job = Job(Run(spark), publish=False, load=[FACT_TABLE], choices=load_options)
    full_job(spark, index_dir, job)

    assert_written_by_small_tasks(job.run.read(FACT_TABLE))
    assert rows_of(job.warehouse.read(FACT_TABLE), *ZIP_YEAR) == [
        (code, YEARS[0]) for code in range(ZIPS)
    ]


def get_fixed_partition_counts(df, capsys):
    """Return the partition count of each shuffle in the plan that AQE cannot coalesce."""
    df.explain("formatted")
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    ]


def test_release_is_built_and_validated_within_task_limit(
    spark, index_dir, tmp_path, capsys
):
    run = Run(spark)
    gated_release(
        partial(read_sources, spark, index_dir),
        run,
        FolderWarehouse(spark, str(tmp_path / "warehouse")),
    )

    assert_written_by_small_tasks(run.read(CANDIDATE_TABLE))
    coverage_df = coverage_check(run.read(CANDIDATE_TABLE), run.read(FACT_TABLE), 0.01)
    assert get_fixed_partition_counts(coverage_df, capsys) == [
        2 * ZIPS * len(YEARS) // TASK_ROWS
    ]


def test_metro_activity_partition_count_scales_with_row_count(spark, capsys):
    zips_df = spark.range(ZIPS).selectExpr("id AS zip", "'Alpha' AS metro")
    monthly_df = zips_df.selectExpr(
        "zip",
        "stack(2, DATE '2020-01-01', 0D, DATE '2021-01-01', e() - 1) AS (month, n)",
    )
    sales_df = monthly_df.selectExpr(
        "zip", "month", "'All Homes' AS property_type", "n AS homes_sold"
    )
    activity_df = compute_metro_activity(
        sales_df, monthly_df.withColumnRenamed("n", "active_listing_count"), zips_df
    )

    assert get_fixed_partition_counts(activity_df, capsys) == [4 * ZIPS // TASK_ROWS]
    assert rows_of(activity_df, "sales_growth", "inventory_growth") == [
        (None, None),
        pytest.approx((1, 1)),
    ]


def test_link_ratio_partition_count_scales_with_value_count_for_skewed_metro(
    spark, capsys
):
    rows = [
        {"regionname": code, "metro": "Alpha", "d_2020_01_31": 2.0, "d_2020_02_29": 3.0}
        for code in range(ZIPS)
    ]
    link_ratios_df = compute_metro_link_ratios(
        make_source_df(spark, "home_values", rows)
    )

    assert get_fixed_partition_counts(link_ratios_df, capsys) == [2 * ZIPS // TASK_ROWS]
    assert rows_of(link_ratios_df, "matched_zips", "link") == [(0, 1), (ZIPS, 1.5)]
