"""A merge-on-read table with one current row per key, updated in batches."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.selection import last_per_key
from hearthmart.sinks.snapshots import SnapshotTable

# Reduces all versions of each key to one row. Each version has its batch's sequence number in ``commit_no``.
# Must be associative: merging some consecutive batches first must not change the result.
Merge = Callable[[DataFrame], DataFrame]

_COMPACTED = "compacted"


def keep_latest(keys: Sequence[str]) -> Merge:
    """Return an upsert merge function that keeps the row from the latest batch for each key."""
    return lambda versions_df: last_per_key(versions_df, keys, ["commit_no"]).drop(
        "commit_no"
    )


class KeyedTable:
    """A plain Parquet table that is merged by key on read.

    Each batch writes only its own rows, so its cost is independent of the table size, and a failed batch leaves
    the table unchanged. A read merges at most ``compact_every`` commits. Above that threshold the newest commits
    are compacted, and an older commit is included only once the newer ones total at least as many rows. Small
    batches therefore never trigger a rewrite of a large table. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        merge: Merge,
        compact_every: int = 16,
    ):
        self._commits = SnapshotTable(spark, base_dir, name, "commit_no")
        self._merge = merge
        self._compact_every = compact_every
        self._written: list[str] = []

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return bool(self._labels())

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether the given batch has been applied."""
        return any(
            label.partition(".")[2] == f"batch-{batch_id}" for label in self._labels()
        )

    def apply(self, batch_id: int | str, changes_df: DataFrame) -> None:
        """Merge in ``changes_df``, which must have one row per key. Idempotent per ``batch_id``."""
        if not self.has_batch(batch_id):
            self._commit(changes_df, f"batch-{batch_id}")
            if len(self._live_labels()) > self._compact_every:
                self._compact_newest()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` filters by key before the versions are shuffled and merged."""
        live_labels = self._live_labels()
        if len(live_labels) == 1:
            return key_filter(self._commits.read(live_labels[0]))
        return self._merged(key_filter(self._commits.read_all(live_labels)))

    def compact(self) -> None:
        """Rewrite the current rows as a single commit, so that reads need no merge."""
        self._commit(self.read(), _COMPACTED)

    def obsolete_folders(self) -> list[str]:
        """List directories whose Parquet files were superseded by compaction. Their markers still track batch IDs."""
        live_labels = self._live_labels()
        return [
            self._commits.folder_of(label)
            for label in self._labels()
            if label not in live_labels
        ]

    def _compact_newest(self) -> None:
        labels = self._live_labels()
        row_counts = Counter(
            dict(self._commits.read_all(labels).groupBy("commit_no").count().collect())
        )
        while len(labels) > 2 and row_counts[labels[0]] > sum(
            row_counts[label] for label in labels[1:]
        ):
            del labels[0]
        self._commit(
            self._merged(self._commits.read_all(labels)),
            f"{_COMPACTED}-{labels[0].partition('.')[0]}",
        )

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        return self._merge(
            versions_df.withColumn(
                "commit_no", F.expr("bigint(substring_index(commit_no, '.', 1))")
            )
        )

    def _commit(self, df: DataFrame, label_suffix: str) -> None:
        labels, self._written = self._labels(), []
        commit_no = int(labels[-1].partition(".")[0]) + 1 if labels else 1
        self._written = [
            *labels,
            self._commits.save(df, f"{commit_no:010d}.{label_suffix}"),
        ]

    def _labels(self) -> list[str]:
        """Return all commit labels. The single writer caches them to avoid slow listings in long-running streams."""
        return self._written or self._commits.labels()

    def _live_labels(self) -> list[str]:
        """Return the labels of commits that have not been superseded by a compaction.

        A compaction supersedes earlier commits starting at the number that ends its label, or all if there is none.
        """
        live_labels: list[str] = []
        for label in self._labels():
            commit_type, _, start_commit = label.partition(".")[2].partition("-")
            if commit_type == _COMPACTED:
                live_labels = [
                    older_label
                    for older_label in live_labels
                    if older_label < start_commit
                ]
            live_labels.append(label)
        return live_labels
