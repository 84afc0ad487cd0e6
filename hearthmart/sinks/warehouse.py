"""Warehouse sinks and the loader that populates them from snapshots."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.selection import (
    deduplicate_with_tolerance,
    deduplicate_versions,
    first_per_key,
)
from hearthmart.runtime.workspace import passing_stages
from hearthmart.sinks.snapshots import SnapshotTable, Storage, current_label

LOAD_COLUMN = "load_id"


class Warehouse(Protocol):
    """A destination for batch-loaded tables. Writes are idempotent per ``load_id``."""

    def append(
        self, name: str, df: DataFrame, load_id: str, storage: Storage = Storage()
    ) -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""

    def replace(
        self, name: str, df: DataFrame, load_id: str, storage: Storage = Storage()
    ) -> None:
        """Overwrite the table with ``df``."""

    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read all rows of the table, with the columns they were loaded with."""


class FolderWarehouse:
    """Parquet tables under one directory, with a partition per load. A failed load leaves the table unchanged."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir

    def append(
        self, name: str, df: DataFrame, load_id: str, storage: Storage = Storage()
    ) -> None:
        if not (table := self._table(name)).has(load_id):
            table.save(df, load_id, storage=storage)

    def replace(
        self, name: str, df: DataFrame, load_id: str, storage: Storage = Storage()
    ) -> None:
        if not (table := self._table(name)).has(load_id):
            table.save(df, load_id, storage=storage, supersedes=table.labels())

    def has(self, name: str) -> bool:
        return bool(self._table(name).labels())

    def read(self, name: str) -> DataFrame:
        return self._table(name).read_all().drop(LOAD_COLUMN)

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self._spark, self._folder, name, LOAD_COLUMN)


class CatalogWarehouse:
    """Tables in a database of any Spark catalog, stored in ``table_format`` or the catalog's default format.

    Each table has a ``load_id`` column that detects a retried load, as long as that load's rows are still present.
    Atomicity depends on the table format. Pass ``partitioned=False`` for connectors that cannot partition
    by ``load_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table_format: str | None = None,
        options: Mapping[str, str] | None = None,
        partitioned: bool = True,
    ):
        self._spark = spark
        self._database = database
        self._format = table_format
        self._options = dict(options or {})
        self._partition_by = [LOAD_COLUMN] if partitioned else []

    def append(
        self, name: str, df: DataFrame, load_id: str, storage: Storage = Storage()
    ) -> None:
        self._write(name, df, load_id, storage, "append")

    def replace(
        self, name: str, df: DataFrame, load_id: str, storage: Storage = Storage()
    ) -> None:
        self._write(name, df, load_id, storage, "overwrite")

    def has(self, name: str) -> bool:
        return self._spark.catalog.tableExists(f"{self._database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self._spark.table(f"{self._database}.{name}").drop(LOAD_COLUMN)

    def _write(
        self, name: str, df: DataFrame, load_id: str, storage: Storage, mode: str
    ) -> None:
        table = f"{self._database}.{name}"
        if (
            not self.has(name)
            or self._spark.table(table).filter(F.col(LOAD_COLUMN) == load_id).isEmpty()
        ):
            writer = df.withColumn(LOAD_COLUMN, F.lit(load_id)).write.options(
                **{**self._options, **storage.options}
            )
            writer.saveAsTable(
                table,
                self._format,
                mode,
                [*self._partition_by, *storage.partition_by] or None,
            )


@passing_stages()
def load_snapshots(
    table: SnapshotTable,
    warehouse: Warehouse,
    load_id: str | None = None,
    *,
    labels: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
    unique_key: Sequence[str] = (),
    exact: bool = False,
    replace: bool = False,
    storage: Storage = Storage(),
) -> None:
    """Deduplicate rows across all snapshots and load them into the warehouse table of the same name.

    Rows are not deduplicated against those already in the warehouse.

    Args:
        load_id: Identifies the load, making retries idempotent. Defaults to the current time.
        labels: Load only these snapshots.
        ignore: Columns to exclude when comparing rows. Among duplicates, the row from the earliest snapshot is
            kept, with ties broken by the lowest values in these columns.
        unique_key: Columns that uniquely identify a row within a snapshot. Providing them saves one or two shuffles.
        exact: Compare doubles without a tolerance. Use this when they were copied rather than computed.
        replace: Overwrite the table instead of appending to it.
    """
    labels = table.labels() if labels is None else labels
    df, order_cols = table.read_all(labels), [table.column, *ignore]
    dedup_cols = [name for name in df.columns if name not in order_cols]
    if exact:
        df = (
            first_per_key(df, dedup_cols, order_cols)
            if ignore
            else df.select(*dedup_cols).distinct()
        )
    elif not unique_key or not set(unique_key) <= set(dedup_cols):
        df = deduplicate_with_tolerance(df, dedup_cols, order_cols)
    elif len(labels) > 1:
        df = deduplicate_versions(df, unique_key, dedup_cols, table.column)
    write = warehouse.replace if replace else warehouse.append
    write(
        table.name.rpartition("/")[2],
        df.drop(table.column),
        load_id or current_label(),
        storage,
    )
