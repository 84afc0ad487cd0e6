"""Tests for the command-line interface."""

import os
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from hearthmart.cli import main
from hearthmart.jobs.build import Job
from hearthmart.jobs.from_files import landing_folder_job
from hearthmart.sinks.run import Run
from hearthmart.sources.landing import read_landing_folder
from tests import worked_example
from tests.comparison import rows_of
from tests.tables import make_arrow_table, sale, write_tables


@pytest.fixture
def landing(tmp_path):
    for index, file in enumerate(worked_example.FILES):
        path = tmp_path / "landing" / file["feed"] / file["file_name"]
        path.parent.mkdir(parents=True)
        path.write_bytes(file["content"])
        os.utime(path, (1_000 + index, 1_000 + index))
    return str(tmp_path / "landing")


def test_file_ids_follow_arrival_order(spark, landing):
    expected = [
        (n, file["feed"], file["file_name"])
        for n, file in enumerate(worked_example.FILES, 1)
    ]
    files_df = read_landing_folder(spark, landing)
    assert rows_of(files_df.drop("path")) == expected
    assert files_df.selectExpr("spark_partition_id()").distinct().count() == len(
        expected
    )


def test_summary_reports_all_skipped_files(spark, landing):
    # These invalid files are synthetic test data.
    extra_files = {
        "zip_sales/empty 100%#?.gz": b"",
        "feed=tract_map/file_id=10/file_name=a%2Fb+c": b"GEOID_TRACT_20|GEOID_TRACT_10\n1001000400|1001009200\n",
        "feed=tract_map/file_id=9/file_name=a%2Fb+c": b"GEOID_TRACT_20|GEOID_TRACT_10\n",
        "listings/_hidden.csv": b"<html>",
        "stray.txt": b"x",
    }
    for name, content in extra_files.items():
        Path(landing, name).parent.mkdir(parents=True, exist_ok=True)
        Path(landing, name).write_bytes(content)
    job = Job(Run(spark))

    summary_df = landing_folder_job(landing, job)

    assert rows_of(
        summary_df.filter("zip_count IS NULL"), "destination", "table_name", "row_count"
    ) == [
        ("bad_columns", "listings", 1),
        ("repeat", "tract_map", 1),
        ("unknown_feed", "", 1),
        ("unreadable", "zip_sales", 1),
    ]
    [(name, path)] = rows_of(
        job.run.quarantined("landed_files").filter("is_repeat"), "file_name", "path"
    )
    assert name == "a/b+c" and "file_id=10" in unquote(path)
    assert (
        rows_of(job.warehouse.read("house_price_table"))
        == worked_example.EXPECTED_FACT_ROWS
    )


def test_build_applies_warehouse_load_options(spark, landing, tmp_path):
    flags = "--no-publish --load-tables house_price_table --newest --replace --ignore zip year --partition-by year"
    main(
        [
            "build",
            "--landing",
            landing,
            "--output",
            f"{tmp_path}/o",
            *flags.split(),
            "--option",
            "compression=gzip",
        ]
    )
    [table_dir] = (tmp_path / "o/warehouse").iterdir()
    assert rows_of(spark.read.parquet(str(table_dir)), "zip") == [
        (602,),
        (602,),
        (10001,),
        (20002,),
    ]
    assert list(table_dir.glob("load_id=*/year=2020/*.gz.parquet"))


def test_build_from_landing_folder(spark, landing, tmp_path, capsys):
    main(
        [
            "build",
            "--landing",
            landing,
            "--output",
            f"{tmp_path}/out",
            "--warehouse",
            f"{tmp_path}/w",
            "--no-publish",
        ]
    )
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/w/house_price_table").drop("load_id"))
        == worked_example.EXPECTED_FACT_ROWS
    )
    assert "bucket" not in capsys.readouterr().out


def test_query_saves_snapshot_or_exits_on_malformed_rows_in_strict_mode(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", zip_sales=[sale(1, "2020-01-31", 5), sale("x", "2020-01-31")]
    )
    command = [
        "query",
        "sales_zip_year",
        "--tables",
        data_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    main([*command, "--label", "a"])
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/out/sales_zip_year"), "zip", "snapshot"
    ) == [(1, "a")]
    with pytest.raises(SystemExit, match="zip_sales has malformed rows"):
        main([*command, "--strict"])


def test_stream_processes_available_files(spark, tmp_path):
    (tmp_path / "zip_sales.parquet").mkdir()
    pq.write_table(
        make_arrow_table("zip_sales", [sale(1, "2020-01-31")] * 2),
        tmp_path / "zip_sales.parquet/a.parquet",
    )
    main(
        [
            "stream",
            "distinct_sales",
            "--tables",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/distinct_sales").count() == 1


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Build the yearly fact table" in capsys.readouterr().out
