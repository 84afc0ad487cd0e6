"""Parquet tables that add one labelled snapshot partition per run and can be published to a bucket."""

import json
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmart.functions.identifiers import quoted
from hearthmart.operators.joins import union_all
from hearthmart.runtime.filesystem import FileSystem
from hearthmart.runtime.workspace import write_parquet

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_MARKER_PREFIX = "_COMPLETE-"


def current_label() -> str:
    """Return the current UTC time as a label that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y-%m-%d_%H-%M-%S")


@dataclass(frozen=True)
class Storage:
    """Partition columns and options for Spark's ``DataFrameWriter``."""

    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)


class _CommittedWrite(NamedTuple):
    """The directory and ID of a committed write."""

    folder: str
    id: str


class _Manifest(NamedTuple):
    """Metadata about a write, stored in its commit marker."""

    schema: str
    partition_by: Sequence[str] = ()
    supersedes: Sequence[str] = ()


class SnapshotTable:
    """A directory of ``<column>=<label>`` partitions, which any Parquet reader can open as one table.

    A partition is committed only once it contains a marker file, so this class never reads a partial write.
    The marker's name contains the write ID, and its content is the write's manifest. Only one writer per label
    at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, name: str, column: str = "snapshot"
    ):
        self.spark = spark
        self.name = name
        self.column = column
        self.path = f"{base_dir.rstrip('/')}/{name}"
        self._files = FileSystem(spark.sparkContext, self.path)
        self._manifests: dict[str, _Manifest] = {}

    def labels(self) -> list[str]:
        """Return the committed labels in ascending order."""
        return list(self._writes())

    def has(self, label: str) -> bool:
        """Return whether a label was committed, even if later superseded. Does not list the whole table."""
        return bool(self._writes([label])) or self._files.exists(
            f"{self.path}/_superseded/{label}"
        )

    def save(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        storage: Storage = Storage(),
        supersedes: Sequence[str] = (),
        write_id: str | None = None,
    ) -> str:
        """Write ``df`` under ``label``, which defaults to the current time, and return the label.

        Saving an existing label overwrites only that partition. Its previous data is moved to ``_replaced`` and read
        from there until the new marker exists, so a crash at any step leaves either the old rows or the new ones.
        The same marker atomically invalidates the labels listed in ``supersedes``.
        """
        label = label or current_label()
        write_id = write_id or uuid.uuid4().hex
        target_dir = self.folder_of(label)
        write_dir = (
            f"{self.path}/_pending/{uuid.uuid4().hex}"
            if self._files.exists(target_dir)
            else target_dir
        )
        write_parquet(df, write_dir, storage.partition_by, **storage.options)
        if write_dir != target_dir:
            self._files.move(
                target_dir, f"{self.path}/_replaced/{label}/{time.time_ns()}"
            )
            self._files.move(write_dir, target_dir)
        self._manifests[write_id] = manifest = _Manifest(
            df.schema.json(), storage.partition_by, supersedes
        )
        self._files.write_text(
            f"{target_dir}/.{write_id}", json.dumps(manifest._asdict())
        )
        self._files.move(
            f"{target_dir}/.{write_id}", f"{target_dir}/{_MARKER_PREFIX}{write_id}"
        )
        for old_label, write in self._writes(supersedes).items():
            self._files.move(
                write.folder, f"{self.path}/_superseded/{old_label}/{time.time_ns()}"
            )
        return label

    def rewrite(self, label: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite a snapshot with the result of applying ``transform`` to it."""
        self.save(transform(self.read(label)), label)

    def read(self, label: str) -> DataFrame:
        """Read the snapshot saved under ``label``."""
        return self.read_all([label]).drop(self.column)

    def read_all(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read all committed partitions, or only those in ``labels``, with the label as the first column.

        The highest label's columns come next, then any found only in other partitions. Missing columns are null.
        """
        writes = self._writes(labels)
        if not writes or len(writes) < len(set(labels or ())):
            raise FileNotFoundError(
                f"{self.path} lacks a complete {self.column} {' or '.join(labels or ())}".strip()
            )
        superseded = {
            old_label
            for write in writes.values()
            for old_label in self._manifest(write).supersedes
        }
        # Partitions at their standard path share one scan if they have the same schema and partition columns.
        scan_groups: dict[tuple, list[str]] = defaultdict(list)
        for label in sorted(writes.keys() - superseded, reverse=True):
            write, manifest = writes[label], self._manifest(writes[label])
            relocated_label = (
                None if write.folder.endswith(f"/{self.column}={label}") else label
            )
            scan_groups[
                manifest.schema, relocated_label, *manifest.partition_by
            ].append(write.folder)
        snapshots_df = union_all(
            [
                self._scan(paths, *scan_key[:2])
                for scan_key, paths in scan_groups.items()
            ]
        )
        return snapshots_df.selectExpr(self.column, f"* EXCEPT ({self.column})")

    def folder_of(self, label: str) -> str:
        """Return the partition directory for ``label``."""
        return f"{self.path}/{self.column}={_validate_label(label)}"

    def publish(self, bucket: str) -> "SnapshotTable":
        """Copy all snapshots to the same relative path in ``bucket`` and return the published table.

        The copy runs on the executors. Snapshots already in the bucket are skipped, unless they have been
        overwritten since they were published.
        """
        target_table = SnapshotTable(self.spark, bucket, self.name, self.column)
        published_ids = {write.id for write in target_table._writes().values()}
        for label, write in self._writes().items():
            if write.id not in published_ids:
                target_table.save(self.read(label), label, write_id=write.id)
        return target_table

    def _scan(
        self, paths: Sequence[str], schema_json: str, relocated_label: str | None
    ) -> DataFrame:
        # Declare the label as a string so that partition type inference doesn't read labels such as 007 as numbers.
        schema = StructType.fromJson(json.loads(schema_json)).add(self.column, "string")
        reader = self.spark.read.schema(schema)
        if relocated_label:
            df = reader.parquet(*paths).withColumn(self.column, F.lit(relocated_label))
        else:
            df = reader.option("basePath", self.path).parquet(*paths)
        return df.selectExpr(*map(quoted, schema.names))

    def _writes(
        self, labels: Sequence[str] | None = None
    ) -> dict[str, _CommittedWrite]:
        """Map each committed label, in ascending order, to the write that holds its rows."""
        writes: dict[str, _CommittedWrite] = {}
        for label_glob in ["*"] if labels is None else map(_validate_label, labels):
            for write in self._marked(f"{self.column}={label_glob}"):
                writes[write.folder.rpartition("=")[2]] = write
            for write in (
                reversed(self._marked(f"_replaced/{label_glob}/*"))
                if label_glob not in writes
                else ()
            ):
                label = write.folder.split("/")[-2]
                if label not in writes and not self._files.exists(
                    f"{self.path}/_superseded/{label}"
                ):
                    writes[label] = write
        return dict(sorted(writes.items()))

    def _marked(self, dir_glob: str) -> list[_CommittedWrite]:
        markers = self._files.glob(self.path, f"{dir_glob}/{_MARKER_PREFIX}*")
        return sorted(
            _CommittedWrite(*marker.rsplit(f"/{_MARKER_PREFIX}", 1))
            for marker in markers
        )

    def _manifest(self, write: _CommittedWrite) -> _Manifest:
        if write.id not in self._manifests:
            text = self._files.read_text(f"{write.folder}/{_MARKER_PREFIX}{write.id}")
            metadata = (
                json.loads(text)
                if text
                else {"schema": self.spark.read.parquet(write.folder).schema.json()}
            )
            self._manifests[write.id] = _Manifest(**metadata)
        return self._manifests[write.id]


def _validate_label(label: str) -> str:
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"a label consists of letters, digits, '.', '_' and '-', unlike {label!r}"
        )
    return label
