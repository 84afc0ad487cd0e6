"""Ingest raw files into one staging table per feed as they land, deduplicating by file name."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import StagedTable, passing_stages, stage
from hearthmart.sinks.keyed import KeyedTable
from hearthmart.sinks.snapshots import SnapshotTable
from hearthmart.sources.landed import FILE_KEY, IS_VALID_FILE, FileBatch
from hearthmart.sources.layouts import FEEDS, Layout
from hearthmart.streaming.output import StreamingTable, StreamOutput

_SHOULD_LOAD = "loaded_file_id IS NOT NULL AND (standing_file_id IS NULL OR loaded_file_id < standing_file_id)"
_SUPERSEDES = "loaded_file_id < standing_file_id"


class FileIngest:
    """Load files into staging tables, quarantine invalid ones, and record every delivered file name in a ledger.

    For each feed and file name, the staging table holds the valid file with the lowest ID, regardless of arrival
    order. The ledger is written last in each batch, so a failed batch can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: StreamOutput,
        layouts: Mapping[str, Layout] = FEEDS,
    ):
        self._spark = spark
        self._output = output
        self._layouts = layouts
        self._ledger = KeyedTable(
            spark, output.folder, "file_ledger", _merge_ledger_entries
        )
        self._staging = {
            feed: SnapshotTable(spark, output.folder, f"staging/{feed}")
            for feed in layouts
        }

    def ledger(self) -> DataFrame:
        """Return total and invalid delivery counts, and the loaded file's ID and row count, per feed and file name."""
        return self._ledger.read().drop("loaded_in")

    def staged_rows(self, feed: str) -> DataFrame:
        """Return the typed rows of a feed's loaded files."""
        table = self._staging[feed]
        return table.read_all().drop(table.column)

    @passing_stages()
    def load(self, files: DataFrame, batch_id: int) -> None:
        """Load one batch of landed files."""
        if self._ledger.has_batch(batch_id):
            return
        run = self._output.batch_run(self._spark, batch_id)
        file_batch = FileBatch(files, self._layouts)
        entries = self._entries(file_batch.verdicts(), run.label)
        candidates = stage(
            self._beside_standing(entries),
            feeds=f"collect_set(if({_SHOULD_LOAD}, feed, NULL))",
            outdated=f"collect_set(if({_SUPERSEDES}, feed || '/' || standing_in, NULL))",
        )
        run_concurrently(
            self._spark,
            partial(
                run.quarantine,
                "landed_files",
                file_batch.verdicts().filter(f"NOT {IS_VALID_FILE}"),
            ),
            *(
                partial(self._add_rows, file_batch, candidates, feed, run.label)
                for feed in candidates.metrics["feeds"]
            ),
            *(
                partial(self._drop_rows, candidates, *snapshot.rsplit("/", 1))
                for snapshot in candidates.metrics["outdated"]
            ),
        )
        self._ledger.apply(batch_id, candidates.rows.select(*entries.columns))

    def _entries(self, validation_df: DataFrame, label: str) -> DataFrame:
        footer_rows = (
            F.col("feed")
            .isin([feed for feed, layout in self._layouts.items() if layout.footer])
            .cast("int")
        )
        entries = validation_df.withColumn("footer_rows", footer_rows).selectExpr(
            *FILE_KEY,
            "1 AS deliveries",
            f"int(NOT {IS_VALID_FILE}) AS faulty_deliveries",
            f"if({IS_VALID_FILE}, file_id, NULL) AS loaded_file_id",
            "greatest(row_count - footer_rows, 0) AS loaded_rows",
            f"'{label}' AS loaded_in",
        )
        return _merge_ledger_entries(entries)

    def _beside_standing(self, entries: DataFrame) -> DataFrame:
        filter_to_batch_keys = partial(
            attach, lookup=entries.select(*FILE_KEY), keys=FILE_KEY, how="left_semi"
        )
        existing_df = (
            self._ledger.read(filter_to_batch_keys)
            if self._ledger.exists()
            else entries.limit(0)
        )
        loaded_df = existing_df.selectExpr(
            *FILE_KEY, "loaded_file_id AS standing_file_id", "loaded_in AS standing_in"
        )
        return entries.join(loaded_df, FILE_KEY, "left")

    def _add_rows(
        self, file_batch: FileBatch, candidates: StagedTable, feed: str, label: str
    ) -> None:
        selected_ids_df = candidates.lookup.filter(_SHOULD_LOAD).selectExpr(
            "loaded_file_id AS file_id"
        )
        self._staging[feed].save(
            file_batch.rows(feed).join(selected_ids_df, "file_id", "left_semi"), label
        )

    def _drop_rows(self, candidates: StagedTable, feed: str, label: str) -> None:
        superseded_ids_df = candidates.lookup.filter(_SUPERSEDES).selectExpr(
            "standing_file_id AS file_id"
        )
        self._staging[feed].rewrite(
            label, lambda df: df.join(superseded_ids_df, "file_id", "left_anti")
        )


def ingest_files(
    files: DataFrame, output: StreamOutput, layouts: Mapping[str, Layout] = FEEDS
) -> StreamingTable:
    """Ingest a stream of landed files and return the ledger as a streaming table."""
    ingest = FileIngest(files.sparkSession, output, layouts)
    return StreamingTable(
        ingest.ledger, [output.start("file_ingest", files, ingest.load)]
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    return aggregate(
        entries,
        FILE_KEY,
        deliveries="sum(deliveries)",
        faulty_deliveries="sum(faulty_deliveries)",
        loaded_file_id="min(loaded_file_id)",
        loaded_rows="coalesce(min_by(loaded_rows, loaded_file_id), 0L)",
        loaded_in="min_by(loaded_in, loaded_file_id)",
    )
