"""Read plain or gzipped delimited text with Spark's CSV reader, which splits large uncompressed files across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.parsing import cast_field_sql
from hearthmart.operators.aggregates import aggregate
from hearthmart.runtime.workspace import stage
from hearthmart.sources.layouts import Layout
from hearthmart.sources.tables import require_columns

# Sort key: file path, then input split, then row order within the task that read the split.
_POSITION = "struct(_metadata.file_path AS file, _metadata.file_block_start AS split, monotonically_increasing_id() AS row)"


def read_text(
    spark: SparkSession,
    path: str,
    layout: Layout,
    *,
    ordered: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read the declared columns from the files at ``path``, which must all have the same header.

    Uncompressed files are split across tasks, unless ``multi_line`` is set to allow line breaks in quoted fields.
    If ``ordered`` is set, a leading ``pos`` column gives the original row order. Its values depend on the input
    splits, so the scan is staged to keep them consistent for all downstream steps.
    """
    if layout.container not in ("text", "gzip") or layout.dated:
        raise ValueError(
            "archives, workbooks and files with date columns are read by hearthmart.sources.landed"
        )
    reader = spark.read.options(
        sep=layout.separator, header=layout.header, escape='"', multiLine=multi_line
    )
    if layout.header:
        raw_df = reader.option("enforceSchema", "false").csv(path)
        require_columns(
            path,
            raw_df.columns,
            (name for name in layout.columns if name not in layout.optional),
        )
    else:
        raw_df = reader.schema(
            ", ".join(f"`{name}` string" for name in layout.columns)
        ).csv(path)
    raw_columns = {name.lower() for name in raw_df.columns}
    cast_exprs = [
        f"{cast_field_sql(f'`{name}`', dtype) if name.lower() in raw_columns else f'CAST(NULL AS {dtype})'} AS `{name}`"
        for name, dtype in layout.columns.items()
    ]
    if not (ordered or layout.footer):
        return raw_df.selectExpr(*cast_exprs)
    typed_df = stage(raw_df.selectExpr(f"{_POSITION} AS pos", *cast_exprs)).rows
    if layout.footer:
        typed_df = _drop_last_rows(typed_df)
    return typed_df if ordered else typed_df.drop("pos")


def _drop_last_rows(df: DataFrame) -> DataFrame:
    footer_ids = stage(
        aggregate(df, ["pos.file"], last_row="max(pos).row").select("last_row")
    )
    return df.join(footer_ids.lookup, F.expr("pos.row = last_row"), "left_anti")
