"""Read landed files in parallel: archives, workbooks and delimited text.

The input is a DataFrame of ``file_id``, ``feed``, ``file_name`` and either ``content`` or ``path``.
Each file is streamed once, by a single task, into small blocks in shared storage. After that, a large file is as
splittable as any Parquet table, regardless of its original compression.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmart.functions.parsing import cast_field_sql
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach
from hearthmart.runtime.workspace import stage
from hearthmart.sources.layouts import FEEDS, Layout
from hearthmart.sources.unpacking import BLOCK_SCHEMA, unpack_files

FILE_KEY = ["feed", "file_name"]
IS_VALID_FILE = "status = 'ok'"

_FILE_STATUS_COLUMNS = [
    "file_id",
    "feed",
    "file_name",
    "path",
    "status",
    "reason",
    "row_count",
]
# Matches files that failed after some of their rows had already been emitted.
_IS_PARTIALLY_READ = f"NOT {IS_VALID_FILE} AND first_row_no > 1"


class FileBatch:
    """A batch of landed files, unpacked and staged in shared storage."""

    def __init__(self, files_df: DataFrame, layouts: Mapping[str, Layout] = FEEDS):
        self._layouts = layouts
        # Feed names are untrusted input, so only declared feeds (the only ones with rows) may become partition names.
        blocks_df = _read_blocks(files_df, layouts, with_rows=True).selectExpr(
            "*", "if(status IS NULL, feed, NULL) AS rows_of"
        )
        partition_by = ("rows_of",) if len(layouts) > 1 else ()
        self._staged = stage(
            blocks_df,
            partition_by=partition_by,
            broken_off=f"count_if({_IS_PARTIALLY_READ})",
        )

    def verdicts(self) -> DataFrame:
        """Return one validation result per file, as in ``validate_files``."""
        return self._closing_blocks().select(*_FILE_STATUS_COLUMNS)

    def rows(self, feed: str, without: DataFrame | None = None) -> DataFrame:
        """Return the typed rows of a feed's valid files, with ``file_id`` and the per-file ``row_no`` first.

        ``without`` holds the ``file_id`` values of files to exclude.
        """
        layout = self._layouts[feed]
        blocks_df = self._staged.rows.where(F.col("rows_of") == feed)
        if self._staged.metrics["broken_off"]:
            partially_read_df = (
                self._closing_blocks().where(_IS_PARTIALLY_READ).select("file_id")
            )
            blocks_df = attach(blocks_df, partially_read_df, ["file_id"], "left_anti")
        if without is not None:
            blocks_df = blocks_df.join(without, "file_id", "left_anti")
        records_df = blocks_df.selectExpr(
            "* EXCEPT (records)", "posexplode(records) AS (offset, fields)"
        )
        column_exprs = [
            f"{cast_field_sql(f'fields[{index}]', data_type)} AS `{name}`"
            for index, (name, data_type) in enumerate(layout.columns.items())
        ]
        if layout.dated:
            raw_cells_sql = f"slice(fields, {len(column_exprs) + 1}, size(dates))"
            column_exprs += [
                "dates",
                f"transform({raw_cells_sql}, text -> {cast_field_sql('text', 'double')}) AS cells",
            ]
        return records_df.selectExpr(
            "file_id", "first_row_no + offset AS row_no", *column_exprs
        )

    def _closing_blocks(self) -> DataFrame:
        return self._staged.rows.where("rows_of IS NULL")


def validate_files(
    files_df: DataFrame, layouts: Mapping[str, Layout] = FEEDS
) -> DataFrame:
    """Return each file's ``status``, with a ``reason`` if invalid or a ``row_count`` (including the footer) if valid.

    The status is ``ok``, ``unknown_feed``, ``unreadable`` or ``bad_columns``.
    """
    return _read_blocks(files_df, layouts, with_rows=False).select(
        *_FILE_STATUS_COLUMNS
    )


def flag_duplicate_files(status_df: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true for a valid file with the same feed and name as an earlier valid file."""
    first_files_df = aggregate(
        status_df.where(IS_VALID_FILE), FILE_KEY, file_id="min(file_id)"
    )
    flagged_df = status_df.join(
        first_files_df.selectExpr("file_id", "true AS is_first"), "file_id", "left"
    )
    return flagged_df.selectExpr(
        "* EXCEPT (is_first)", f"{IS_VALID_FILE} AND is_first IS NULL AS is_repeat"
    )


def _read_blocks(
    files_df: DataFrame, layouts: Mapping[str, Layout], with_rows: bool
) -> DataFrame:
    unpack_partition = partial(unpack_files, layouts=dict(layouts), with_rows=with_rows)
    if "content" in files_df.columns:
        # Unpacking costs far more than shuffling the compressed bytes, so rebalance partitions by size first.
        files_df = files_df.select("file_id", *FILE_KEY, "content").hint(
            "rebalance", "file_id"
        )
    return files_df.mapInArrow(unpack_partition, from_arrow_schema(BLOCK_SCHEMA))
