"""Test helpers that build source tables and landed files from literal rows."""

import gzip
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmart.sources.tables import SCHEMAS

Rows = Sequence[dict[str, Any]]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(source: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the source's schema, adding any extra columns as doubles.

    Omitted columns are null, except ``pos``, ``file_id`` and ``received_at``, which get defaults.
    """
    types = {
        name: _ARROW_TYPES[data_type] for name, data_type in SCHEMAS[source].items()
    }
    types |= {name: pa.float64() for row in rows for name in row if name not in types}
    rows_with_defaults = [
        {
            "pos": pos,
            "file_id": pos if source == "landed_files" else 1,
            "received_at": instant("2023-01-01"),
            **row,
        }
        for pos, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, pa.schema(types))


def make_source_df(spark: SparkSession, source: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, rows))


def write_tables(data_dir: Path, **rows: Rows) -> str:
    """Write every source table to ``data_dir`` as Parquet. Omitted sources are written as empty tables."""
    data_dir.mkdir(exist_ok=True)
    for source in SCHEMAS:
        pq.write_table(
            make_arrow_table(source, rows.get(source, [])),
            data_dir / f"{source}.parquet",
        )
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def prices(spark: SparkSession, *rows: tuple[int, float | None]) -> DataFrame:
    return make_df(spark, "zip bigint, price double", rows)


def make_failing_df(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails during task execution."""
    return rows.repartition(2).where("assert_true(spark_partition_id() < 0) IS NULL")


def sale(
    zip_code: int | str,
    period_end: str | None,
    price: float | None = None,
    **others: Any,
) -> dict[str, Any]:
    return {
        "region": f"Zip Code: {zip_code}",
        "period_end": period_end,
        "median_sale_price": price,
        **others,
    }


def listing(
    zip_code: int | str, month: str | None, price: float | None = None, **others: Any
) -> dict[str, Any]:
    return {
        "postal_code": str(zip_code),
        "month_date_yyyymm": month,
        "median_listing_price": price,
        **others,
    }


def make_landed_file(
    feed: str, content: bytes | str, name: str = "file", **others: Any
) -> dict[str, Any]:
    return {"feed": feed, "file_name": name, "content": _as_bytes(content), **others}


def make_gzip(text: str) -> bytes:
    return gzip.compress(text.encode())


def make_zip_archive(*members: bytes | str, **named_members: str) -> bytes:
    """Build a ZIP archive with one member per argument."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in (
            {f"part{index}.txt": text for index, text in enumerate(members)}
            | named_members
        ).items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build an XLSX workbook with ``rows_xml`` in its first sheet.

    That sheet sorts second by both file name and relationship ID.
    """
    sheet_template = (
        f"<worksheet {_SHEET_NAMESPACE}><sheetData>{{}}</sheetData></worksheet>"
    )
    relationships = {
        "rId1": ("worksheet", "worksheets/sheet1.xml"),
        "rId2": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    parts = {
        "xl/worksheets/sheet1.xml": sheet_template.format(
            make_sheet_rows_xml([["notes"]])
        )
    }
    if strings_xml:
        relationships["rId3"] = ("sharedStrings", "sharedStrings.xml")
        parts["xl/sharedStrings.xml"] = f"<sst {_SHEET_NAMESPACE}>{strings_xml}</sst>"
    parts["xl/worksheets/sheet2.xml"] = sheet_template.format(rows_xml)
    parts["xl/workbook.xml"] = (
        f'<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIPS}"><sheets>'
        '<sheet name="data" sheetId="2" r:id="rId2"/><sheet name="notes" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    entries = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(entries)}</Relationships>"
    )
    return make_zip_archive(**parts)


def make_sheet_rows_xml(rows: Sequence[Sequence[str]]) -> str:
    """Render rows as worksheet XML with inline strings, omitting empty cells."""

    def render_cells(row: Sequence[str], row_no: int) -> str:
        cells = ((letter, text) for letter, text in zip("ABCDEFGH", row) if text)
        return "".join(
            f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{text}</t></is></c>'
            for letter, text in cells
        )

    return "".join(
        f"<row>{render_cells(row, row_no)}</row>" for row_no, row in enumerate(rows, 1)
    )


def _as_bytes(content: bytes | str) -> bytes:
    return content.encode() if isinstance(content, str) else content
