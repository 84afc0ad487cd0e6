"""List the files in a landing folder as a DataFrame, without reading their contents."""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmart.operators.ranking import WindowGroupStats, apply_group_stats
from hearthmart.runtime.filesystem import FileSystem
from hearthmart.runtime.limits import shuffle_partitions
from hearthmart.runtime.workspace import stage

# ``below`` is the path relative to the landing folder. ``size`` is null for folders.
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "below": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id``, ``feed``, ``file_name`` and ``path`` of every file in ``folder``.

    Empty and hidden files are included. Paths have the form ``<feed>/<file name>`` or
    ``feed=<feed>/file_id=<number>/file_name=<file name>``. The second form has percent-encoded values and allows
    a file name to be delivered more than once. IDs are assigned from 1, ordered by the number in the path, or by
    modification time and then path if there is none. Files are partitioned round-robin in descending order of
    size to balance the bytes per partition.
    """
    root = FileSystem(spark.sparkContext, folder).uri(folder)
    num_partitions = shuffle_partitions(spark.range(0))
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS below", "bigint(NULL) AS size"
    )
    feeds_df = root_df.mapInArrow(
        partial(_expand_folders, root=root, recursive=False), schema
    ).repartition(num_partitions)
    entries_df = feeds_df.mapInArrow(
        partial(_expand_folders, root=root, recursive=True), schema
    )
    files_df = entries_df.where("size IS NOT NULL").selectExpr(
        "*",
        "try_cast(regexp_extract(below, '/file_id=([^/]*)/') AS bigint) AS stated",
        "stated IS NULL AS unnumbered",
    )

    def add_ranks(df: DataFrame, group_stats: WindowGroupStats) -> DataFrame:
        numbered_df = group_stats.with_rank(
            df, ["unnumbered", "stated", "modified", "below"], "file_id"
        )
        return group_stats.with_rank(
            numbered_df.withColumn("room", -F.col("size")), ["room", "below"], "turn"
        )

    ranked_df = apply_group_stats(
        stage(files_df).rows.withColumn("folder", F.lit(root)), ["folder"], add_ranks
    )
    return ranked_df.repartitionById(
        num_partitions, F.expr(f"int(turn % {num_partitions})")
    ).selectExpr(
        "file_id",
        _partition_value_sql("feed", "regexp_extract(below, '^([^/]*)/')"),
        _partition_value_sql("file_name", "substring_index(below, '/', -1)"),
        "path",
    )


def _partition_value_sql(name: str, segment_sql: str) -> str:
    decoded_sql = f"try_url_decode(replace(substring({segment_sql}, {len(name) + 2}), '+', '%2B'))"
    return f"nvl(if(startswith({segment_sql}, '{name}='), {decoded_sql}, NULL), {segment_sql}) AS {name}"


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with a listing of its contents, passing file entries through."""
    filesystem, base_path = fs.FileSystem.from_uri(root)
    base_path = base_path.rstrip("/") + "/"
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows = [entry]
        if entry["size"] is None:
            file_infos = filesystem.get_file_info(
                fs.FileSelector(base_path + entry["below"], recursive=recursive)
            )
            rows = [
                {
                    "below": i.path.removeprefix(base_path),
                    "size": i.size,
                    "modified": i.mtime_ns,
                }
                for i in file_infos
            ]
        yield pa.RecordBatch.from_pylist(
            [{"path": f"{root}/{quote(row['below'])}"} | row for row in rows],
            _ENTRY_SCHEMA,
        )
