"""End-to-end tests for the pipeline jobs."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthmart.errors import MalformedRowsError, SchemaError
from hearthmart.jobs.build import BUILT_TABLES, Job, LoadChoices, full_job
from hearthmart.jobs.from_files import appraisal_job, full_job_from_files
from hearthmart.jobs.release import CANDIDATE_TABLE, gated_release
from hearthmart.plans.appraisals import appraisal_zip_year
from hearthmart.plans.facts import house_price_table, read_sources
from hearthmart.plans.home_values import home_value_zip_year
from hearthmart.plans.listings import listings_zip_year
from hearthmart.plans.postal import us_postal_codes, zipcode_table
from hearthmart.plans.sales import validate_and_aggregate_sales, sales_zip_year
from hearthmart.quality.lineage import fact_lineage
from hearthmart.sinks.run import Run
from hearthmart.sinks.snapshots import Storage
from hearthmart.sinks.warehouse import FolderWarehouse
from tests import worked_example
from tests.comparison import assert_same_table, rows_of
from tests.tables import (
    make_arrow_table,
    make_landed_file,
    listing,
    sale,
    make_source_df,
    write_tables,
)

CLEAN_SOURCES = {
    "appraisals": [
        {"seriesid": "COUNT", "purpose": "Both", "tract": 1, "year": 2020, "value": 4.0}
    ],
    "tract_map": [{"geoid_tract_20": 1, "geoid_tract_10": 2}, {"geoid_tract_20": 9}],
    "tract_zip": [{"tract": 2, "zip": 602}],
    "zip_sales": [sale(602, "2021-01-31", 100), sale(602, None, 5)],
    "listings": [listing(602, "202101", 120), listing("all", "Total")],
    "home_values": [{"regionname": 602, "metro": "Alpha, AA", "d_2021_01_31": 90.0}],
    "postal_codes": [
        {"country_code": "US", "postal_code": "00602"},
        {"country_code": "US", "postal_code": "00602"},
        {"country_code": "CA", "postal_code": "K1"},
    ],
}

MALFORMED = {
    "zip_sales": (
        sales_zip_year,
        sale("602-1", "2021-02-30", 7),
        ["region", "period_end"],
    ),
    "listings": (listings_zip_year, listing(602, "202113"), ["month_date_yyyymm"]),
    "postal_codes": (
        us_postal_codes,
        {"country_code": "US", "postal_code": None},
        ["postal_code"],
    ),
    "tract_map": (
        appraisal_zip_year,
        {"geoid_tract_20": 1, "geoid_tract_10": None},
        ["geoid_tract_10"],
    ),
}


@pytest.fixture
def clean_dir(tmp_path):
    return write_tables(tmp_path / "sources", **CLEAN_SOURCES)


def write_sources_with_prepended_rows(tmp_path, source, *rows):
    return write_tables(
        tmp_path / "sources",
        **CLEAN_SOURCES | {source: [*rows, *CLEAN_SOURCES[source]]},
    )


def test_full_job_builds_expected_tables_from_raw_files(spark, tmp_path):
    other_map = "GEOID_TRACT_20|GEOID_TRACT_10\n01001000400|01001009200\n"
    files = [
        make_landed_file("tract_map", "", "tracts.txt"),
        *worked_example.FILES,
        make_landed_file("tract_map", other_map, "tracts.txt"),
    ]
    run = Run(spark, str(tmp_path / "out"))

    loaded_df = full_job_from_files(
        spark, write_tables(tmp_path / "in", landed_files=files), Job(run)
    )

    assert rows_of(loaded_df) == worked_example.EXPECTED_FACT_ROWS
    assert rows_of(run.read("zipcode_table")) == worked_example.EXPECTED_DIMENSION_ROWS
    published_df = spark.read.parquet(str(tmp_path / "out/bucket/zipcode_table"))
    assert (
        rows_of(published_df.drop("snapshot")) == worked_example.EXPECTED_DIMENSION_ROWS
    )
    quarantined_files = rows_of(
        run.quarantined("landed_files"), "file_id", "status", "is_repeat"
    )
    assert quarantined_files == [(1, "unreadable", False), (9, "ok", True)]


def test_first_match_orders_by_file_id_then_row_number(spark, tmp_path):
    earlier_map = (
        "GEOID_TRACT_20|GEOID_TRACT_10\n1|1\n2|2\n3|3\n4|4\n56001000200|01001009100\n"
    )
    files = [
        *worked_example.FILES,
        make_landed_file("tract_map", earlier_map, "earlier.txt", file_id=0),
    ]
    saved_df = appraisal_job(spark, write_tables(tmp_path, landed_files=files))
    assert rows_of(saved_df, "zip", "year", "VALUE_count") == [
        (602, 2020, 10),
        (602, 2021, 5),
        (999, 2020, 30),
    ]


def test_full_job_reuses_appraisal_job_output(spark, clean_dir, tmp_path):
    run = Run(spark)
    appraisal_job(
        spark, write_tables(tmp_path / "files", landed_files=worked_example.FILES), run
    )
    full_job(spark, clean_dir, Job(run, publish=False, load=False))
    assert rows_of(run.read("house_price_table"), "year", "VALUE_count_uad") == [
        (2020, 40),
        (2021, 5),
    ]


@pytest.mark.parametrize("source", MALFORMED)
def test_malformed_rows_are_quarantined_intact_or_raise_in_strict_mode(
    spark, tmp_path, source
):
    query, row, malformed_columns = MALFORMED[source]
    data_dir = write_sources_with_prepended_rows(tmp_path, source, row, row)
    run = Run(spark)

    query(spark, data_dir, run)

    # The tract map is deduplicated to the first row per tract.
    expected_count = 1 if source == "tract_map" else 2
    assert (
        rows_of(run.quarantined(source), *row, "malformed_columns")
        == [(*row.values(), malformed_columns)] * expected_count
    )
    with pytest.raises(MalformedRowsError, match=source):
        query(spark, data_dir, Run(spark, strict=True))


def test_strict_job_fails_before_writing_any_table(spark, tmp_path):
    run = Run(spark, strict=True)
    with pytest.raises(MalformedRowsError):
        full_job(
            spark,
            write_sources_with_prepended_rows(
                tmp_path, "zip_sales", sale("x", "2021-01-31")
            ),
            Job(run),
        )
    assert not any(map(run.has, BUILT_TABLES))


def test_strict_snapshot_only_job_accepts_footers_null_dates_and_non_us_postal_codes(
    spark, clean_dir, tmp_path
):
    job = Job(Run(spark, str(tmp_path / "out"), strict=True), publish=False, load=False)
    summary_df = full_job(spark, clean_dir, job)
    assert rows_of(summary_df, "destination", "row_count") == [
        ("snapshot", 1),
        ("snapshot", 2),
        ("snapshot", 2),
    ]
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(BUILT_TABLES)


def test_failed_job_resumes_without_data_loss_or_duplicates(spark, clean_dir, tmp_path):
    class FailingWarehouse(FolderWarehouse):
        def append(self, name, *args):
            if name == "house_price_table":
                raise ConnectionError(name)
            super().append(name, *args)

    output_dir = str(tmp_path / "out")
    warehouse = FailingWarehouse(spark, f"{output_dir}/warehouse")
    with pytest.raises(ConnectionError):
        full_job(
            spark, clean_dir, Job(Run(spark, output_dir, "monday"), warehouse=warehouse)
        )
    assert warehouse.read("zipcode_table").count() == 1
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "out").rglob("*.parquet")
    }

    expected_summary = full_job(spark, clean_dir).toArrow()
    for data_dir in (str(tmp_path / "gone"), clean_dir):
        assert_same_table(
            full_job(spark, data_dir, Job(Run(spark, output_dir, "monday"))),
            expected_summary,
        )
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_second_run_keeps_earlier_snapshots_and_appends_to_warehouse(
    spark, clean_dir, tmp_path
):
    for label in ("monday", "tuesday"):
        summary_df = full_job(
            spark, clean_dir, Job(Run(spark, str(tmp_path / "out"), label))
        )
    assert rows_of(
        summary_df.filter("table_name != 'zip_uad_table'"),
        "destination",
        "table_name",
        "row_count",
    ) == [
        ("bucket", "zipcode_table", 4),
        ("snapshot", "house_price_table", 4),
        ("snapshot", "zipcode_table", 4),
        ("warehouse", "house_price_table", 4),
        ("warehouse", "zipcode_table", 2),
    ]


@pytest.mark.parametrize("query", [house_price_table, zipcode_table])
def test_tables_are_saved_under_run_label(spark, clean_dir, tmp_path, query):
    result_df = query(spark, clean_dir, Run(spark, str(tmp_path / "out"), "monday"))
    assert_same_table(
        spark.read.parquet(str(tmp_path / "out" / query.__name__ / "snapshot=monday")),
        result_df,
    )


def test_missing_column_raises_schema_error(spark, clean_dir):
    pq.write_table(
        make_arrow_table("zip_sales", []).drop_columns("inventory"),
        f"{clean_dir}/zip_sales.parquet",
    )
    with pytest.raises(SchemaError, match="zip_sales lacks the columns inventory"):
        house_price_table(spark, clean_dir)


def test_columns_are_resolved_case_insensitively_and_cast_to_schema(spark, clean_dir):
    raw_table = pa.table(
        {
            "SERIESID": ["COUNT"],
            "PURPOSE": ["Both"],
            "TRACT": ["01"],
            "YEAR": [2020],
            "VALUE": [4],
        }
    )
    pq.write_table(raw_table, f"{clean_dir}/appraisals.parquet")
    assert rows_of(
        appraisal_zip_year(spark, clean_dir), "zip", "year", "VALUE_count"
    ) == [(602, 2020, 4.0)]


@pytest.mark.parametrize("column", ["outlook", "d_2021_02_30"])
def test_unknown_home_value_column_raises_only_if_populated(spark, tmp_path, column):
    data_dir = write_sources_with_prepended_rows(
        tmp_path, "home_values", {column: float("nan")}
    )
    assert rows_of(home_value_zip_year(spark, data_dir)) == [(602, 2021, 90)]
    with pytest.raises(SchemaError, match=column):
        home_value_zip_year(
            spark,
            write_sources_with_prepended_rows(tmp_path, "home_values", {column: 1.0}),
        )


def test_millions_of_duplicate_malformed_rows_are_all_quarantined(spark):
    duplicates_df = make_source_df(
        spark, "zip_sales", [sale("x", "2021-01-31")]
    ).selectExpr("*", "explode(sequence(1, 2000)) a")
    run = Run(spark)
    assert validate_and_aggregate_sales(
        duplicates_df.selectExpr("*", "explode(sequence(1, 1500)) b").drop("a", "b"),
        run,
    ).isEmpty()
    assert run.quarantined("zip_sales").count() == 3_000_000


def test_completed_job_cleans_up_staging_dirs(spark, tmp_path):
    def list_staging_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/stage-*"))

    dirs_before = list_staging_dirs()
    assert (
        full_job_from_files(
            spark, write_tables(tmp_path, landed_files=worked_example.FILES)
        ).count()
        == 5
    )
    assert list_staging_dirs() == dirs_before


def test_second_run_applies_load_options_to_selected_tables_only(
    spark, clean_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    full_job(spark, clean_dir, Job(Run(spark, output_dir, "monday")))
    updated_dir = write_sources_with_prepended_rows(
        tmp_path, "zip_sales", sale(9, "2019-01-31", 5), sale(8, "2022-01-31", 5)
    )
    run = Run(spark, output_dir, "tuesday")
    load_options = LoadChoices(
        "newest", ["zip", "year"], replace=True, storage=Storage(("year",))
    )
    job = Job(
        run,
        publish=["house_price_table"],
        load=["zip_uad_table", "house_price_table"],
        choices=load_options,
    )

    full_job(spark, updated_dir, job)

    assert rows_of(job.warehouse.read("house_price_table"), "zip", "year") == [
        (8, 2022),
        (602, 2020),
        (602, 2021),
    ]
    summary_df = (
        Job(run, publish=BUILT_TABLES, load=BUILT_TABLES)
        .summary()
        .filter("destination != 'snapshot'")
    )
    assert [row[2] for row in rows_of(summary_df)] == [6, 1, 2, 3, 1, 1]
    with pytest.raises(ValueError, match="rents"):
        Job(run, load=["rents"])


def test_release_is_blocked_when_source_loses_zip_coverage(spark, tmp_path):
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))

    def run_release(label, zip_codes):
        data_dir = write_tables(
            tmp_path / label,
            zip_sales=[sale(zip_code, "2021-01-31") for zip_code in zip_codes],
        )
        run = Run(spark, str(tmp_path / "out"), label)
        return run, tuple(
            gated_release(
                partial(read_sources, spark, data_dir), run, warehouse
            ).collect()[1]
        )

    assert run_release("a", range(100))[1] == ("zip_sales", 100, 0, True, 100)
    blocked_run, report = run_release("b", range(2, 300))
    assert report == ("zip_sales", 298, 2, False, 100)
    assert blocked_run.has(CANDIDATE_TABLE) and not blocked_run.has("house_price_table")
    assert (
        run_release("c", range(1, 102))[1]
        == run_release("c", [])[1]
        == ("zip_sales", 101, 1, True, 101)
    )


def test_lineage_lists_all_source_files_for_each_fact_row(spark, tmp_path):
    files = [*worked_example.FILES, worked_example.FILES[3]]
    assert rows_of(fact_lineage(spark, write_tables(tmp_path, landed_files=files))) == [
        (602, 2020, 1, "appraisals", 7),
        (602, 2020, 2, "tract_map", 2),
        (602, 2020, 3, "tract_zip", 2),
        (602, 2020, 4, "listings", 2),
        (602, 2020, 5, "zip_sales", 2),
        (602, 2020, 6, "home_values", 1),
        (602, 2021, 1, "appraisals", 1),
        (602, 2021, 2, "tract_map", 1),
        (602, 2021, 3, "tract_zip", 1),
        (10001, 2021, 4, "listings", 1),
        (10001, 2021, 5, "zip_sales", 1),
        (20002, 2021, 6, "home_values", 1),
        (30003, 2021, 6, "home_values", 1),
    ]
