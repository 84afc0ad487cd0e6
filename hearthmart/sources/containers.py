"""Stream a single file as Arrow tables of string columns. Runs inside tasks, as Spark cannot read ZIP or XLSX."""

import codecs
import csv
import gzip
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import BinaryIO
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

from hearthmart.sources.layouts import Layout

# Exceptions the standard library raises for input that is truncated, encrypted, not UTF-8 or in the wrong format.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

# Number of bytes to buffer from a file at a time.
CHUNK_BYTES = 4 << 20
_SHEET_ROWS_PER_BATCH = 20_000
_MAX_FIELD_SIZE = 2**31 - 1


def read_fields(file: BinaryIO, layout: Layout) -> tuple[list[str], Iterator[pa.Table]]:
    """Return the file's first record and its data rows, in order, as tables with one column per field of that record.

    Short rows are padded, long rows are truncated, and empty lines are skipped. Any of ``CORRUPT_FILE_ERRORS``
    may be raised by this call or during iteration.
    """
    if not file.read(1):
        raise ValueError("the file is empty")
    file.seek(0)
    if layout.container == "workbook":
        records = _read_first_sheet(zipfile.ZipFile(file))
        first_record = next(records, [])
        rows = records if layout.header else chain([first_record], records)
        batches = iter(lambda: list(islice(rows, _SHEET_ROWS_PER_BATCH)), [])
        return first_record, (
            _records_to_table(batch, max(len(first_record), 1)) for batch in batches
        )
    chunks = _iter_record_chunks(
        _open_decompressed(file, layout.container), layout.separator
    )
    first_chunk = next(chunks, b"")
    first_record = _split_record(first_chunk, layout.separator)
    tables = (
        _parse_chunk(chunk, layout.separator, len(first_record))
        for chunk in chain([first_chunk], chunks)
        if chunk
    )
    return first_record, (
        table[layout.header and not index :] for index, table in enumerate(tables)
    )


def _open_decompressed(file: BinaryIO, container: str) -> BinaryIO:
    if container == "zip":
        archive = zipfile.ZipFile(file)
        if len(members := archive.infolist()) != 1:
            raise ValueError(f"the archive has {len(members)} members")
        return archive.open(members[0])
    return gzip.GzipFile(fileobj=file, mode="rb") if container == "gzip" else file


def _iter_record_chunks(text: BinaryIO, separator: str) -> Iterator[bytes]:
    """Yield non-empty chunks of valid UTF-8, split on record boundaries. Quoting opens only at the start of a field."""
    token_pattern = rf'[^"\r\n]++|(?<=[^{re.escape(separator)}\r\n])"|"(?:[^"]++|"")*+"'
    records_regex = re.compile(rf"(?:(?:{token_pattern})*+[\r\n])*+".encode())
    buffer = text.read(CHUNK_BYTES).removeprefix(codecs.BOM_UTF8)
    while buffer:
        next_bytes = text.read(max(CHUNK_BYTES, len(buffer) // 2))
        end = records_regex.match(buffer).end() if next_bytes else len(buffer)
        chunk = buffer[:end]
        buffer = buffer[end:] + next_bytes
        if chunk.decode().strip("\r\n"):
            yield chunk


def _parse_chunk(chunk: bytes, separator: str, width: int) -> pa.Table:
    """Parse a chunk with Arrow. Rows with the wrong field count are parsed separately and reinserted in order."""
    column_names = [str(index) for index in range(width)]
    ragged_rows = {}

    def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.number - 1] = row.text.encode()
        return "skip"

    table = arrow_csv.read_csv(
        # Prepend a newline so that Arrow cannot mistake the first character for a byte order mark.
        pa.py_buffer(b"\n" + chunk),
        arrow_csv.ReadOptions(
            column_names=column_names, use_threads=False, block_size=len(chunk) + 2
        ),
        arrow_csv.ParseOptions(
            delimiter=separator,
            newlines_in_values=True,
            invalid_row_handler=collect_ragged_row,
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()), check_utf8=False
        ),
    )
    if not ragged_rows:
        return table
    row_indices = np.arange(len(table) + len(ragged_rows))
    if row_indices[-1] in ragged_rows:
        # Arrow strips the trailing newline even when an unterminated quote makes it part of the field.
        ragged_rows[row_indices[-1]] = chunk[
            chunk.rindex(ragged_rows[row_indices[-1]]) :
        ]
    repaired_table = _records_to_table(
        [_split_record(text, separator) for text in ragged_rows.values()], width
    )
    return pa.concat_tables([table, repaired_table]).take(
        np.argsort(np.append(np.delete(row_indices, [*ragged_rows]), [*ragged_rows]))
    )


def _split_record(text: bytes, separator: str) -> list[str]:
    """Return the fields of the first record in ``text``."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    lines = io.TextIOWrapper(io.BytesIO(text), encoding="utf-8", newline="")
    return next(filter(None, csv.reader(lines, delimiter=separator)), [])


def _records_to_table(records: Sequence[list[str]], width: int) -> pa.Table:
    columns = zip(*(record + [""] * (width - len(record)) for record in records))
    return pa.table(
        {
            str(index): pa.array(column, pa.string())
            for index, column in zip(range(width), columns)
        }
    )


def _read_first_sheet(workbook: zipfile.ZipFile) -> Iterator[list[str]]:
    sheet_path, shared_strings = _read_workbook_metadata(workbook)
    for _, element in ElementTree.iterparse(workbook.open(sheet_path)):
        if element.tag.endswith("}row"):
            namespace = element.tag.removesuffix("row")
            record = []
            for cell in element.findall(namespace + "c"):
                record += [""] * (_column_number(cell.get("r", "")) - 1 - len(record))
                record.append(_cell_text(cell, namespace, shared_strings))
            element.clear()
            if any(record):
                yield record


def _read_workbook_metadata(workbook: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet in workbook order, and the shared strings."""
    paths_by_id, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        workbook.read("xl/_rels/workbook.xml.rels")
    ):
        member_path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        paths_by_id[relationship.attrib["Id"]] = member_path
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _join_text_runs(item)
                for item in ElementTree.fromstring(workbook.read(member_path))
            ]
    first_sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    [relationship_id] = (
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    )
    return paths_by_id[relationship_id], shared_strings


def _cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str:
    cell_type = cell.get("t")
    value = cell.findtext(namespace + "v", "")
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell.findall(namespace + "is")))
    if cell_type == "s" and value:
        return shared_strings[int(value)]
    if cell_type == "b" and value:
        return "TRUE" if value == "1" else "FALSE"
    return value


def _join_text_runs(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") or item.findall("{*}r/{*}t")
    )


def _column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for ``A7``, 28 for ``AB7``, or 0 if the address is empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if number > 16_384:
        raise ValueError(f"no sheet has a cell {address}")
    return number
