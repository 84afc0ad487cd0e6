"""Tests for parsing and validating landed files. All corrupt content is synthetic test data."""

import csv
import io
from datetime import date
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmart.jobs import scans
from hearthmart.sinks.run import Run
from hearthmart.sources import containers, unpacking
from hearthmart.sources.landed import FileBatch, validate_files
from hearthmart.sources.layouts import FEEDS, Layout
from tests import worked_example
from tests.comparison import assert_same_table, rows_of
from tests.tables import (
    make_arrow_table,
    make_gzip,
    make_landed_file,
    make_source_df,
    make_sheet_rows_xml,
    workbook,
    write_tables,
    make_zip_archive,
)

TWO_COLUMN_SCHEMA = {"name": "string", "size": "double"}
WIDE_HEADER = "RegionName,City,Metro,CountyName"


def read(spark, layout, *contents):
    files_df = make_source_df(
        spark,
        "landed_files",
        [make_landed_file("feed", content) for content in contents],
    )
    return rows_of(FileBatch(files_df, {"feed": layout}).rows("feed"))


def test_csv_parsing_handles_quotes_line_endings_and_ragged_rows(spark):
    text = '﻿SIZE,remark,"Name"\r\n1,x,"a,""b""\r\nc"\r\n\r\n2\r\n3,y, d ,surplus\n,,\n4,z,é"q'
    assert read(spark, Layout(TWO_COLUMN_SCHEMA), text) == [
        (1, 1, 'a,"b"\r\nc', 1),
        (1, 2, None, 2),
        (1, 3, " d ", 3),
        (1, 4, None, None),
        (1, 5, 'é"q', 4),
    ]


def test_null_markers_become_null_and_long_fields_are_not_truncated(spark):
    names = [
        "NA",
        "N/A",
        "NaN",
        "null",
        "NULL",
        '""',
        "na",
        "None",
        " NA",
        "x" * 200_000,
    ]
    rows = read(spark, Layout({"name": "string"}), "\n".join(["name", *names]))
    assert [name for _, _, name in rows] == [None] * 6 + names[6:]


def test_footer_is_dropped_regardless_of_content(spark):
    files = ["name,size\na,1\nb,2\n\n", "name,size\nTotal\n", "name,size\n"]
    assert read(spark, Layout(TWO_COLUMN_SCHEMA, footer=True), *files) == [
        (1, 1, "a", 1)
    ]


def test_optional_column_may_be_missing(spark):
    layout = Layout(
        TWO_COLUMN_SCHEMA, container="gzip", separator="\t", optional=("name",)
    )
    assert read(
        spark, layout, make_gzip("size\n1\tsurplus\n"), make_gzip("name\na\n")
    ) == [(1, 1, None, 1)]


def test_xlsx_parsing_handles_mixed_cell_types(spark):
    strings_xml = "<si><t>ZIP</t></si><si><r><t>tr</t></r><r><t>act</t></r><rPh><t>x</t></rPh></si><si><t>00602</t></si>"
    rows_xml = (
        '<row><c r="B1" t="s"><v>0</v></c><c r="AA1" t="s"><v>1</v></c></row>'
        '<row><c r="B2" t="s"><v>2</v></c><c r="AA2"><v>5.60010093E10</v></c></row>'
        '<row><c r="B3"/></row><row/>'
        '<row><c r="AA9" t="inlineStr"><is><t>007</t></is></c></row>'
        '<row><c><v>1</v></c><c><v>2.0</v></c><c r="AA10"><v>2.5</v></c></row>'
        '<row><c r="B11" t="b"><v>1</v></c><c r="AA11"><v>9007199254740993</v></c></row>'
        '<row><c r="C12"><v>3</v></c></row>'
    )
    assert read(spark, FEEDS["tract_zip"], workbook(rows_xml, strings_xml)) == [
        (1, 1, 56001009300, 602),
        (1, 2, 7, None),
        (1, 3, None, 2),
        (1, 4, 9007199254740993, None),
        (1, 5, None, None),
    ]


def test_wide_csv_unpivots_date_columns_per_file(spark, tmp_path):
    files = [
        make_landed_file(
            "home_values",
            f"{WIDE_HEADER},2020-01-31,2020-02-29,notes\n1,a,,c,,NA,N/A\nx,a,m,c,0,5,\n",
        ),
        make_landed_file(
            "home_values", f"2021-03-31,{WIDE_HEADER.lower()},SizeRank\n7,2,b,m,d,1\n"
        ),
    ]
    assert rows_of(
        scans.scan_wide_csv(spark, write_tables(tmp_path, landed_files=files))
    ) == [
        (1, 2, date(2020, 1, 31), None, "a", "m", "c", 0),
        (1, 2, date(2020, 2, 29), None, "a", "m", "c", 5),
        (2, 1, date(2021, 3, 31), 2, "b", "m", "d", 7),
    ]


def test_validation_assigns_expected_status_to_each_file(spark):
    archive = make_zip_archive(worked_example.APPRAISALS)
    sales_gzip = make_gzip(worked_example.SALES)
    cases = [
        ("Listings", worked_example.LISTINGS, "unknown_feed"),
        ("listings", "", "unreadable"),
        ("listings", b"other,columns\n" + b"1,2\n" * 10_000 + b"\xff", "unreadable"),
        ("listings", "<html>Try again later</html>", "bad_columns"),
        ("listings", "\n", "bad_columns"),
        ("listings", worked_example.LISTINGS_HEADER, "ok"),
        ("appraisals", archive[:-30], "unreadable"),
        ("appraisals", archive[:60] + bytes(8) + archive[68:], "unreadable"),
        ("appraisals", make_zip_archive(), "unreadable"),
        (
            "appraisals",
            make_zip_archive(worked_example.APPRAISALS, "notes"),
            "unreadable",
        ),
        ("zip_sales", sales_gzip[:-4], "unreadable"),
        ("zip_sales", worked_example.SALES, "unreadable"),
        ("zip_sales", sales_gzip + make_gzip("2020-01-31\n"), "ok"),
        ("tract_zip", archive, "unreadable"),
        ("tract_zip", workbook("<row>"), "unreadable"),
        ("tract_zip", workbook(make_sheet_rows_xml([["tract"]])), "bad_columns"),
        ("postal_codes", make_zip_archive("US\t1\n"), "bad_columns"),
        ("home_values", f"{WIDE_HEADER},2020-02-30\n1,a,b,c,5\n", "bad_columns"),
        ("home_values", f"{WIDE_HEADER},Outlook\n1,a,b,c\n2,a,b,c,up\n", "bad_columns"),
    ]
    files_df = make_source_df(
        spark,
        "landed_files",
        [make_landed_file(feed, content) for feed, content, _ in cases],
    )
    results = rows_of(validate_files(files_df), "file_id", "status", "reason")
    assert [status for _, status, _ in results] == [status for _, _, status in cases]
    assert all((reason is None) == (status == "ok") for _, status, reason in results)
    assert_same_table(FileBatch(files_df).verdicts(), validate_files(files_df))


def test_only_valid_files_are_flagged_as_duplicates_and_invalid_files_are_quarantined(
    spark, tmp_path
):
    valid_csv = worked_example.LISTINGS
    files = [
        make_landed_file("listings", text) for text in ("", valid_csv, valid_csv, "")
    ]
    files.append(make_landed_file("tract_map", worked_example.TRACT_MAP))
    data_dir = write_tables(tmp_path, landed_files=files)
    run = Run(spark)
    assert rows_of(scans.landed_file_check(spark, data_dir, run)) == [
        (1, "listings", "unreadable", None, False),
        (2, "listings", "ok", 4, False),
        (3, "listings", "ok", 4, True),
        (4, "listings", "unreadable", None, False),
        (5, "tract_map", "ok", 4, False),
    ]
    assert (
        rows_of(scans.scan_csv_with_footer(spark, data_dir, run), "file_id")
        == [(2,)] * 3 + [(3,)] * 3
    )
    for quarantine_name in ("faulty_files", "listings_files"):
        assert rows_of(run.quarantined(quarantine_name), "file_id") == [(1,), (4,)]


def unpack_contents(layout, *contents):
    files = make_arrow_table(
        "landed_files", [make_landed_file("feed", content) for content in contents]
    )
    return pa.Table.from_batches(
        unpacking.unpack_files(files.to_batches(), {"feed": layout}, True)
    ).to_pylist()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*'aé,,""\n\n \ufeff', "\r\n"]), max_size=40).map("".join),
    st.integers(3, 50),
)
def test_chunked_parsing_matches_csv_reader_for_any_chunk_size(body, chunk_bytes):
    with patch.object(containers, "CHUNK_BYTES", chunk_bytes):
        *chunks, status_row = unpack_contents(
            Layout(TWO_COLUMN_SCHEMA), f"name,size\n{body}"
        )
    expected = [
        (row + [""])[:2] for row in csv.reader(io.StringIO(body, newline="")) if row
    ]
    numbered_rows = [
        pair
        for chunk in chunks
        for pair in enumerate(chunk["records"], chunk["first_row_no"])
    ]
    assert numbered_rows == list(enumerate(expected, 1))
    assert (status_row["status"], status_row["row_count"]) == ("ok", len(expected))


def test_large_file_is_streamed_and_ingested_atomically(spark):
    row_count = 3 * containers.CHUNK_BYTES // 1000
    compressed = make_gzip(
        "name,size\n"
        + "".join(f"{'x' * 1000},{row_no}\n" for row_no in range(1, row_count + 1))
    )
    files_df = make_source_df(
        spark,
        "landed_files",
        [
            make_landed_file("feed", compressed),
            make_landed_file("feed", compressed[:-9]),
        ],
    )

    batch = FileBatch(
        files_df, {"feed": Layout(TWO_COLUMN_SCHEMA, container="gzip", footer=True)}
    )

    assert rows_of(batch.rows("feed"), "file_id", "row_no", "size") == [
        (1, n, n) for n in range(1, row_count)
    ]
    assert rows_of(batch.verdicts(), "status", "row_count") == [
        ("ok", row_count),
        ("unreadable", None),
    ]
