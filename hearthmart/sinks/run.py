"""Outputs of a single pipeline run: its snapshots and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.errors import MalformedRowsError
from hearthmart.runtime.workspace import new_scratch_path
from hearthmart.sinks.snapshots import SnapshotTable, current_label


class Run:
    """The output location, snapshot label and malformed-row policy of a pipeline run.

    Tables are written to ``output_dir/<table>`` and rejected rows to ``output_dir/quarantine/<source>``. Without an
    ``output_dir``, outputs go to scratch space and are deleted when the application exits. Reusing a label resumes
    that run without recomputing the outputs it already saved. A ``strict`` run fails on malformed rows before it
    writes any table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        label: str | None = None,
        strict: bool = False,
    ):
        self.spark = spark
        self.output_dir = (output_dir or new_scratch_path(spark, "run")).rstrip("/")
        self.label = label or current_label()
        self.strict = strict
        self._tables: dict[str, SnapshotTable] = {}

    def table(self, name: str) -> SnapshotTable:
        """Return the named table in the output directory, which holds the snapshots of all runs."""
        if name not in self._tables:
            self._tables[name] = SnapshotTable(self.spark, self.output_dir, name)
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Return whether this run's snapshot of a table has been committed."""
        return self.table(name).has(self.label)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write this run's snapshot of a table unless it already exists, then read it back."""
        if not self.has(name):
            self.table(name).save(df, self.label)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read this run's snapshot of a table."""
        return self.table(name).read(self.label)

    def quarantine(self, source: str, df: DataFrame) -> None:
        """Write rows to the source's quarantine table for inspection."""
        name = f"quarantine/{source}"
        if not self.has(name):
            self.table(name).save(df, self.label)

    def quarantined(self, source: str) -> DataFrame:
        """Read the rows from ``source`` that this run quarantined."""
        return self.read(f"quarantine/{source}")

    def reject(self, source: str, malformed_df: DataFrame) -> None:
        """Quarantine a source's malformed rows; in a strict run, raise if there are any."""
        if not self.strict:
            self.quarantine(source, malformed_df)
        elif sample_row := malformed_df.first():
            raise MalformedRowsError(
                f"{source} has malformed rows, such as {sample_row.asDict()}"
            )
