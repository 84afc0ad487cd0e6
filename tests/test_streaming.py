"""Tests for streaming jobs across multiple micro-batches and restarts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthmart.plans.sales import malformed_sales
from hearthmart.runtime.workspace import stage
from hearthmart.sinks.snapshots import SnapshotTable
from hearthmart.sources.tables import read_table, read_tables
from hearthmart.specs import spec_sql
from hearthmart.streaming.appraisals import maintain_yearly_appraisals
from hearthmart.streaming.ingest import FileIngest, ingest_files
from hearthmart.streaming.output import StreamOutput, read_stream
from hearthmart.streaming.prices import maintain_price_alerts, maintain_price_matches
from hearthmart.streaming.sales import (
    maintain_distinct_sales,
    maintain_weekly_deliveries,
    maintain_yearly_sales,
)
from tests import worked_example
from tests.comparison import assert_same_table, rows_of, run_sql
from tests.tables import make_arrow_table, make_landed_file, listing, sale


class CrashingOutput(StreamOutput):
    """Fails after a micro-batch is written but before Spark commits it to the checkpoint, forcing a replay."""

    def start(self, name, stream_df, batch_handler, mode="append"):
        def write_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise ConnectionError("the job is lost")

        return super().start(name, stream_df, write_then_fail, mode)


class StreamInputFolders:
    """Landing directories for file streams, one per source."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, source, table):
        source_dir = self.folder / source
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")

    def stream(self, source):
        return read_stream(
            self.spark, str(self.folder / source), source, files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolders(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return StreamOutput(str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("maintain", "streamed", "fixed", "statement", "quarantine"),
    [
        (maintain_yearly_sales, ["zip_sales"], [], "sales_zip_year", "yearly_sales"),
        (
            maintain_distinct_sales,
            ["zip_sales"],
            [],
            "distinct_sales",
            "distinct_sales",
        ),
        (maintain_weekly_deliveries, ["zip_sales"], [], "weekly_deliveries", None),
        (maintain_price_matches, ["zip_sales", "listings"], [], "price_matches", None),
        (maintain_price_alerts, ["listings"], [], "price_alerts", None),
        (
            maintain_yearly_appraisals,
            ["appraisals"],
            ["tract_map", "tract_zip"],
            "appraisal_zip_year",
            None,
        ),
    ],
)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    spark, odd_dir, inbox, output, maintain, streamed, fixed, statement, quarantine
):
    def write_input_batch(batch_index):
        for source in streamed:
            table = pq.read_table(f"{odd_dir}/{source}.parquet")
            inbox.deliver(
                source, table.take(list(range(batch_index, table.num_rows, 3)))
            )

    def run_job(sink):
        return maintain(
            *map(inbox.stream, streamed), *read_tables(spark, odd_dir, *fixed), sink
        ).wait()

    write_input_batch(2)
    with pytest.raises(StreamingQueryException, match="the job is lost"):
        run_job(CrashingOutput(output.folder))
    write_input_batch(0)
    write_input_batch(1)

    assert_same_table(run_job(output).read(), run_sql(spec_sql(statement), odd_dir))
    if quarantine:
        quarantined_df = SnapshotTable(
            spark, output.folder, f"quarantine/{quarantine}"
        ).read_all()
        expected_df = stage(
            malformed_sales(read_table(spark, odd_dir, "zip_sales"))
        ).rows
        assert_same_table(quarantined_df.drop("snapshot"), expected_df)


def test_revisions_insert_update_and_retract_alerts(inbox, output):
    def ingest_and_get_alerts(*rows):
        inbox.deliver("listings", make_arrow_table("listings", rows))
        return rows_of(
            maintain_price_alerts(inbox.stream("listings"), output).wait().read(),
            "month",
            "direction",
        )

    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    initial = [
        listing(1, "202012", 100, pos=10),
        listing(1, "202101", 110, pos=11),
        listing(1, "202102", 115, pos=12),
    ]
    assert ingest_and_get_alerts(*initial) == [(january, "up")]
    assert ingest_and_get_alerts(
        listing(1, "202101", 101, pos=20), listing(1, "202102", 0, pos=21)
    ) == [(february, "up")]
    assert ingest_and_get_alerts(
        listing(1, "202101", 500, pos=5), listing(1, "202102", 90, pos=30)
    ) == [(february, "down")]


def test_job_with_trigger_interval_runs_until_stopped(inbox, output):
    inbox.deliver("zip_sales", make_arrow_table("zip_sales", [{}]))
    job = maintain_weekly_deliveries(
        inbox.stream("zip_sales"), StreamOutput(output.folder, "100 milliseconds")
    )
    try:
        job.queries[0].processAllAvailable()
        assert job.queries[0].isActive
        assert rows_of(job.read()) == [(date(2022, 12, 26), 1, 1, 0, None)]
    finally:
        job.stop()


def test_ingest_deduplicates_by_file_name_keeping_lowest_valid_id(spark, inbox, output):
    def make_tract_file(file_id, file_name, *tract_ids):
        text = "GEOID_TRACT_20|GEOID_TRACT_10\n" + "".join(
            f"{tract_id}|1\n" for tract_id in tract_ids
        )
        return make_landed_file("tract_map", text, file_name, file_id=file_id)

    def run_job(sink, *files):
        inbox.deliver("landed_files", make_arrow_table("landed_files", files))
        ingest_files(inbox.stream("landed_files"), sink).wait()

    run_job(
        output,
        make_tract_file(5, "a", 50),
        make_tract_file(6, "b", 60),
        make_landed_file("listings", "", "c", file_id=1),
    )
    with pytest.raises(StreamingQueryException):
        run_job(
            CrashingOutput(output.folder),
            make_tract_file(3, "a", 30, 31),
            make_tract_file(4, "a", 40),
            make_tract_file(7, "b", 70),
        )
    run_job(
        output,
        make_landed_file("listings", worked_example.LISTINGS, "c", file_id=8),
        make_landed_file("rents/..", "x", "d", file_id=9),
    )

    ingest = FileIngest(spark, output)
    assert rows_of(ingest.ledger()) == [
        ("listings", "c", 2, 1, 8, 3),
        ("rents/..", "d", 1, 1, None, 0),
        ("tract_map", "a", 3, 0, 3, 2),
        ("tract_map", "b", 2, 0, 6, 1),
    ]
    assert rows_of(ingest.staged_rows("tract_map")) == [
        (3, 1, 30, 1),
        (3, 2, 31, 1),
        (6, 1, 60, 1),
    ]
    assert ingest.staged_rows("listings").count() == 3
    quarantined_df = SnapshotTable(
        spark, output.folder, "quarantine/landed_files"
    ).read_all()
    assert rows_of(quarantined_df, "file_id", "status") == [
        (1, "unreadable"),
        (9, "unknown_feed"),
    ]


def test_distinct_sales_prunes_month_partitions_and_compacts_batches(
    inbox, output, monkeypatch
):
    def run_job(*rows):
        inbox.deliver("zip_sales", make_arrow_table("zip_sales", rows))
        return maintain_distinct_sales(inbox.stream("zip_sales"), output).wait()

    monkeypatch.setattr("hearthmart.streaming.sales.MERGED_BATCHES", 3)
    table_dir = Path(output.folder, "distinct_sales")
    january_sale = sale(1, "2020-01-31")
    june_sale = sale(1, "2020-06-30")
    run_job(january_sale, june_sale)
    [june_file] = table_dir.glob("*/month=202006/*.parquet")
    original_content = june_file.read_bytes()
    # Corrupt the June partition so that the January-only batch fails if it reads it.
    june_file.write_bytes(bytes(len(original_content)))
    run_job(january_sale, sale(2, "2020-01-31"))
    june_file.write_bytes(original_content)

    assert rows_of(run_job(june_sale, sale(3, "2020-06-30")).read(), "zip") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert len(list(table_dir.glob("snapshot=*"))) == 1
    assert run_job(sale("x", None)).read().count() == 4
