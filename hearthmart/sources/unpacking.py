"""Unpack landed files into blocks of string fields on the executors. Spark handles casting and all later steps."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from hearthmart.errors import SchemaError
from hearthmart.functions.parsing import MISSING_TOKENS
from hearthmart.sources.containers import CORRUPT_FILE_ERRORS, read_fields
from hearthmart.sources.layouts import Layout

# A data block holds consecutive rows of one file. Each file ends with a trailer block containing its ``status``.
BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "feed": pa.string(),
        "file_name": pa.string(),
        "path": pa.string(),
        "status": pa.string(),
        "reason": pa.string(),
        "row_count": pa.int64(),
        "first_row_no": pa.int64(),
        "dates": pa.list_(pa.date32()),
        "records": pa.list_(pa.list_(pa.string())),
    }
)

_FIELDS_PER_BLOCK = 2_000
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class _Header:
    """The column indices of a file. An index of -1 in ``places`` marks a missing column."""

    places: list[int]
    dates: list[date]
    strays: dict[int, str]
    problem: str | None


def unpack_files(
    batches: Iterator[pa.RecordBatch], layouts: Mapping[str, Layout], with_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Convert batches of files to batches of blocks, reading each file once from its ``content`` or ``path``."""
    buffer, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for blocks in _iter_file_blocks(file, layouts.get(file["feed"]), with_rows):
            buffer.append(blocks)
            buffered_bytes += blocks.get_total_buffer_size()
            if buffered_bytes > _BYTES_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_file_blocks(
    file: dict[str, Any], layout: Layout | None, with_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a file's data blocks, if requested, followed by its status block.

    The last chunk is buffered until validation finishes, so the footer can be dropped and a small invalid file
    yields no data rows.
    """
    result = {"status": "unknown_feed", "reason": "no layout is declared for the feed"}
    row_no = 1
    pending = None
    if layout is not None:
        with _open(file) as stream:
            try:
                first_row, tables = read_fields(stream, layout)
                header = _match_header([name.lower() for name in first_row], layout)
                for table in _validate_columns(tables, header):
                    if pending and with_rows:
                        yield _build_block_batch(file, header, pending, row_no)
                    row_no, pending = row_no + len(pending or ()), table
                result = {"status": "ok", "row_count": row_no - 1 + len(pending or ())}
            except SchemaError as error:
                result = {"status": "bad_columns", "reason": str(error)}
            except CORRUPT_FILE_ERRORS as error:
                result = {
                    "status": "unreadable",
                    "reason": f"{type(error).__name__}: {error}",
                }
    if result["status"] == "ok" and pending and with_rows:
        yield _build_block_batch(
            file, header, pending[: len(pending) - layout.footer], row_no
        )
    yield pa.RecordBatch.from_pylist(
        [file | result | {"first_row_no": row_no}], BLOCK_SCHEMA
    )


def _open(file: dict[str, Any]) -> pa.NativeFile:
    if "content" in file:
        return pa.BufferReader(file["content"] or b"")
    filesystem, path = fs.FileSystem.from_uri(file["path"])
    return filesystem.open_input_file(path)


def _validate_columns(
    tables: Iterator[pa.Table], header: _Header
) -> Iterator[pa.Table]:
    """Yield chunks until one is invalid. Defer schema errors to the end of the file, as corruption takes precedence."""
    error_message = header.problem
    for table in filter(len, tables):
        if not (
            error_message := error_message or _find_unexpected_value(table, header)
        ):
            yield table
    if error_message:
        raise SchemaError(error_message)


def _build_block_batch(
    file: dict[str, Any], header: _Header, table: pa.Table, row_no: int
) -> pa.RecordBatch:
    num_rows = len(table)
    num_columns = len(header.places)
    columns = [
        table[i].combine_chunks() if i >= 0 else pa.nulls(num_rows, pa.string())
        for i in header.places
    ]
    fields = pa.concat_arrays(columns).take(
        np.arange(num_rows * num_columns).reshape(num_columns, num_rows).T.ravel()
    )
    offsets = np.arange(0, num_rows, _FIELDS_PER_BLOCK // num_columns + 1)
    records = pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_columns, fields)
    block_data = {
        "file_id": [file["file_id"]] * len(offsets),
        "feed": [file["feed"]] * len(offsets),
        "first_row_no": row_no + offsets,
        "dates": [header.dates] * len(offsets),
        "records": pa.ListArray.from_arrays(np.append(offsets, num_rows), records),
    }
    return pa.record_batch(
        [block_data.get(c.name, pa.nulls(len(offsets), c.type)) for c in BLOCK_SCHEMA],
        BLOCK_SCHEMA,
    )


def _match_header(names: list[str], layout: Layout) -> _Header:
    if not layout.header:
        num_columns = len(layout.columns)
        error_message = (
            None
            if len(names) == num_columns
            else f"the first row has {len(names)} fields instead of {num_columns}"
        )
        return _Header(list(range(num_columns)), [], {}, error_message)
    indices = {
        column: names.index(column.lower()) if column.lower() in names else -1
        for column in layout.columns
    }
    missing = [
        column
        for column, index in indices.items()
        if index < 0 and column not in layout.optional
    ]
    date_indices: dict[date, int] = {}
    unknown_columns: dict[int, str] = {}
    if layout.dated:
        known_columns = {name.lower() for name in (*layout.columns, *layout.ignored)}
        for index, name in enumerate(names):
            if header_date := _parse_header_date(name):
                date_indices.setdefault(header_date, index)
            elif name not in known_columns:
                unknown_columns[index] = name
    error_message = f"the header lacks {', '.join(missing)}" if missing else None
    return _Header(
        [*indices.values(), *date_indices.values()],
        list(date_indices),
        unknown_columns,
        error_message,
    )


def _parse_header_date(name: str) -> date | None:
    try:
        return (
            date.fromisoformat(name)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", name)
            else None
        )
    except ValueError:
        return None


def _find_unexpected_value(table: pa.Table, header: _Header) -> str | None:
    for index, name in header.strays.items():
        if not pc.all(pc.is_in(table[index], pa.array(MISSING_TOKENS))).as_py():
            return f"the unknown column {name!r} has values"
    return None
