"""Shared sources and sinks for the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthmart.runtime.settings import session_settings
from hearthmart.sinks.keyed import KeyedTable, keep_latest
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import schema_ddl

_POLL_SECONDS = 10

# State never expires, so default to RocksDB to keep it off the executor heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, folder: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, using the declared schema of ``source``."""
    reader = spark.readStream.schema(schema_ddl(source)).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamingTable:
    """A stored table and the streaming queries that maintain it. It is readable once the first batch is written."""

    read: Callable[[], DataFrame]
    queries: Sequence[StreamingQuery]

    def wait(self) -> Self:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """The location of a streaming job's tables and checkpoints. Restarting with the same folder resumes the job.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped. Without one, it processes the
    available data and exits, which suits scheduled runs. ``partitions`` overrides the session's shuffle partition
    count, which is usually sized for full tables. Each batch writes one file per partition, and the count cannot
    change after the first run.
    """

    folder: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its ID. Failed batches are replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session's settings when it starts.
        with session_settings(spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{name}"
            ).start()

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        view: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingTable:
        """Upsert the changed rows of a streaming aggregation by ``keys``. ``view`` is applied on every read."""
        table = KeyedTable(
            updates_df.sparkSession, self.folder, name, keep_latest(keys)
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Evaluate the replayed batch anyway: aggregation state only advances when the output is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.apply(batch_id, batch_df)

        query = self.start(name, updates_df, write_batch, mode="update")
        return StreamingTable(
            lambda: view(table.read()) if view else table.read(), [query]
        )

    def batch_run(self, spark: SparkSession, batch_id: int) -> Run:
        """Return a run labelled with the batch ID, which makes its writes idempotent across retries."""
        return Run(spark, self.folder, f"batch-{batch_id:010d}")
