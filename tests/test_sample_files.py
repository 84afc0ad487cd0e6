"""Cross-check Spark reads of the sample files against a file-by-file pandas implementation."""

import io
import re
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthmart.jobs import scans
from hearthmart.jobs.from_files import appraisal_job, full_job_from_files
from hearthmart.plans.home_values import HOME_VALUE, SERIES_COLUMN_RENAMES
from hearthmart.sources.layouts import FEEDS
from hearthmart.specs import spec_sql
from tests.comparison import assert_same_table, rows_of, run_sql
from tests.tables import write_tables


def read_sheet(content):
    """Parse the first XLSX sheet. Supports only the features used by the sample files."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.+?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"(?s)<t\b[^>]*>(.*?)</t>", parts["xl/sharedStrings.xml"]
    )
    cell_regex = re.compile(
        r'(?s)<c r="([A-Z]+)\d+"( t="s")?[^>]*>(?:<v>|<is><t[^>]*>)(.*?)</'
    )
    header, *rows = (
        {
            column: shared_strings[int(text)] if is_shared else text
            for column, is_shared, text in cell_regex.findall(row)
        }
        for row in parts[f"xl/{sheet_path}"].split("<row")[1:]
    )
    return pd.DataFrame(filter(None, rows), columns=list(header)).rename(columns=header)


def read_file(content, layout):
    """Return the file as a typed pandas DataFrame, including any footer, or None if it is malformed."""
    try:
        if layout.container == "workbook":
            pdf = read_sheet(content)
        else:
            pdf = pd.read_csv(
                io.BytesIO(content),
                sep=layout.separator,
                header=0 if layout.header else None,
                compression=None if layout.container == "text" else layout.container,
                dtype=str,
            )
        pdf.columns = pdf.columns.str.lower() if layout.header else list(layout.columns)
        pdf = pdf.assign(**{name: None for name in layout.optional if name not in pdf})
        selected_pdf = pdf[[*layout.columns, *pdf.filter(regex=r"^\d{4}-\d\d-\d\d$")]]
    except (ValueError, KeyError, EOFError, zipfile.BadZipFile):
        return None
    if layout.dated and pdf.drop(
        columns=[*selected_pdf, *layout.ignored], errors="ignore"
    ).notna().any(axis=None):
        return None
    numeric_columns = [
        name for name in selected_pdf if layout.columns.get(name) != "string"
    ]
    return selected_pdf.assign(
        **{
            name: pd.to_numeric(selected_pdf[name], "coerce")
            for name in numeric_columns
        }
    )


@pytest.fixture(scope="module")
def files(sample_dir):
    """Return the valid files ordered by ID, each with its ``rows`` (footer excluded) and an ``is_repeat`` flag."""
    valid_files, seen_keys = [], set()
    for file in (
        pq.read_table(f"{sample_dir}/landed_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    ):
        layout = FEEDS[file["feed"]]
        file_key = (file["feed"], file["file_name"])
        if (pdf := read_file(file["content"], layout)) is not None:
            rows = pdf.assign(file_id=file["file_id"], row_no=pdf.index + 1).iloc[
                : -1 if layout.footer else None
            ]
            valid_files.append(
                file
                | {
                    "rows": rows,
                    "row_count": len(pdf),
                    "is_repeat": file_key in seen_keys,
                }
            )
            seen_keys.add(file_key)
    return valid_files


def assert_rows(result_df, expected_pdfs):
    actual = result_df.toArrow()
    expected = [
        pa.Table.from_pandas(pdf, actual.schema) for pdf in expected_pdfs if len(pdf)
    ]
    assert_same_table(actual, pa.concat_tables(expected))


@pytest.mark.parametrize(
    ("feed", "scan"),
    [
        ("appraisals", scans.scan_zipped_csv),
        ("tract_map", scans.scan_delimited),
        ("tract_zip", scans.scan_xlsx),
        ("zip_sales", scans.scan_gzip_tsv),
        ("listings", scans.scan_csv_with_footer),
        ("postal_codes", scans.scan_headerless),
    ],
)
def test_scan_matches_pandas(spark, sample_dir, files, feed, scan):
    assert_rows(
        scan(spark, sample_dir),
        (file["rows"] for file in files if file["feed"] == feed),
    )


def test_wide_csv_scan_matches_pandas(spark, sample_dir, files):
    def unpivot(wide):
        long = wide.melt(
            ["file_id", "row_no", *FEEDS["home_values"].columns],
            var_name="date",
            value_name=HOME_VALUE,
        )
        return (
            long.assign(date=pd.to_datetime(long["date"]))
            .dropna(subset=HOME_VALUE)
            .rename(columns=SERIES_COLUMN_RENAMES)
        )

    assert_rows(
        scans.scan_wide_csv(spark, sample_dir),
        (unpivot(f["rows"]) for f in files if f["feed"] == "home_values"),
    )


def test_landed_file_check_matches_pandas(spark, sample_dir, files):
    columns = ("file_id", "row_count", "is_repeat")
    valid_df = scans.landed_file_check(spark, sample_dir).where("status = 'ok'")
    assert rows_of(valid_df, *columns) == [
        tuple(file[name] for name in columns) for file in files
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [(appraisal_job, "appraisal_zip_year"), (full_job_from_files, "house_price_table")],
)
def test_file_jobs_match_spec_sql_on_equivalent_tables(
    spark, sample_dir, files, tmp_path, job, statement
):
    sources = {feed: [] for feed in FEEDS}
    for file in (file for file in files if not file["is_repeat"]):
        pdf = file["rows"].rename(
            columns=lambda name: re.sub(r"(\d+)-(\d+)-", r"d_\1_\2_", name)
        )
        sources[file["feed"]] += (
            pdf.drop(columns="row_no")
            .astype(object)
            .where(pdf.notna(), None)
            .to_dict("records")
        )
        if file["feed"] == "listings":
            sources["listings"].append(
                {"file_id": file["file_id"], "month_date_yyyymm": "Total"}
            )
    assert_same_table(
        job(spark, sample_dir),
        run_sql(spec_sql(statement), write_tables(tmp_path, **sources)),
    )
