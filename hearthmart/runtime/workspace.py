"""Stage intermediate tables in storage shared by all executors.

Jobs truncate lineage by writing Parquet under ``spark.checkpoint.dir``, so losing an executor only reruns its
active tasks. The write also measures the table's size, which determines whether it can be broadcast.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hearthmart.functions.identifiers import quoted
from hearthmart.runtime.filesystem import TemporaryFolder
from hearthmart.runtime.limits import broadcast_limit
from hearthmart.runtime.settings import session_settings

_CLEANUP_CALLBACKS: ContextVar[list[Callable[[], None]]] = ContextVar("discards")


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    fits_broadcast: bool
    metrics: dict[str, Any]
    # Deletes the table's files (idempotent); ``rows`` must not be used afterwards.
    discard: Callable[[], None]

    @property
    def lookup(self) -> DataFrame:
        """The rows hinted as the smaller side of a join: broadcast if their measured size allows, else sort-merge."""
        return (
            F.broadcast(self.rows) if self.fits_broadcast else self.rows.hint("merge")
        )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in shared storage that is deleted when the application exits."""
    return _get_workspace(spark).new_child(purpose)


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path like ``new_scratch_path``, but delete it when the ``with`` block exits."""
    workspace = _get_workspace(spark)
    path = workspace.new_child(purpose)
    try:
        yield path
    finally:
        workspace.release(path)


@contextmanager
def passing_stages() -> Iterator[None]:
    """Delete the tables staged within the ``with`` block on exit. Results must be written out before then."""
    token = _CLEANUP_CALLBACKS.set(callbacks := [])
    try:
        yield
    finally:
        _CLEANUP_CALLBACKS.reset(token)
        for cleanup in callbacks:
            cleanup()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each action in the ``with`` block finishes. Staged tables don't need them."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage(
    rows: DataFrame,
    *,
    partition_by: tuple[str, ...] = (),
    lasting: bool = False,
    **metrics: str,
) -> StagedTable:
    """Materialize ``rows`` in shared storage. ``metrics`` are SQL aggregates computed in the same pass.

    Set ``lasting`` to exclude the table from cleanup by ``passing_stages``.
    """
    spark = rows.sparkSession
    workspace = _get_workspace(spark)
    path = workspace.new_child("stage")
    cleanup = cache(partial(workspace.release, path))
    if not lasting:
        _CLEANUP_CALLBACKS.get([]).append(cleanup)
    observation = Observation()
    metric_exprs = {
        "_count": "count(*)",
        "_bytes": f"coalesce(sum({_row_size_sql(rows.schema)}), 0D)",
        **metrics,
    }
    write_parquet(
        rows.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()),
        ),
        path,
        partition_by,
    )
    observed_metrics = dict(observation.get)
    return StagedTable(
        rows=spark.read.schema(rows.schema).parquet(path),
        count=observed_metrics.pop("_count"),
        fits_broadcast=observed_metrics.pop("_bytes") <= broadcast_limit(rows),
        metrics=observed_metrics,
        discard=cleanup,
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = (), /, **options: str
) -> None:
    """Write ``rows`` to a new Parquet directory. Fails if ``path`` already exists."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).options(**options)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def _row_size_sql(schema: StructType, prefix: str = "", depth: int = 0) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    variable_sizes = (
        _variable_size_sql(prefix + quoted(field.name), field.dataType, depth)
        for field in schema
    )
    return " + ".join([f"{8 * (len(schema) + 1)}D", *filter(None, variable_sizes)])


def _variable_size_sql(expr: str, data_type: DataType, depth: int) -> str | None:
    """Build SQL for a value's size beyond its fixed 8-byte slot. Maps count as infinite, which prevents a broadcast."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return _row_size_sql(data_type, f"{expr}.", depth)
    if isinstance(data_type, ArrayType):
        acc, item = f"_total{depth}", f"_item{depth}"
        item_size = _variable_size_sql(item, data_type.elementType, depth + 1) or "0"
        return f"coalesce(aggregate({expr}, 16D, ({acc}, {item}) -> {acc} + 8 + {item_size}), 0D)"
    return "double('inf')" if isinstance(data_type, MapType) else None


def _get_workspace(spark: SparkSession) -> TemporaryFolder:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    return _get_temp_folder(
        context, checkpoint_dir or _get_local_temp_uri(context.master)
    )


def _get_local_temp_uri(master: str) -> str:
    if not re.fullmatch(r"local(\[.*])?", master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_temp_folder(context: SparkContext, parent: str) -> TemporaryFolder:
    return TemporaryFolder(context, parent)
