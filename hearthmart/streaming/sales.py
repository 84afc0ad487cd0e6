"""Streaming jobs that aggregate, deduplicate and monitor raw sales rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.dates import utc_date
from hearthmart.functions.parsing import parse_iso_date, parse_region_zip
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.selection import find_new_rows
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.sales import SALES_KEY, malformed_sales, sales_rows, yearly_sales
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import passing_stages, stage
from hearthmart.sinks.snapshots import SnapshotTable, Storage
from hearthmart.sources.tables import SALES_FIGURES
from hearthmart.streaming.output import StreamingTable, StreamOutput

DISTINCT_SALES = "distinct_sales"
LATE_AFTER_DAYS = 31
MERGED_BATCHES = 16


def maintain_yearly_sales(raw: DataFrame, output: StreamOutput) -> StreamingTable:
    """Incrementally update sales per ZIP and year, writing malformed rows to ``quarantine/yearly_sales``."""

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.batch_run(raw.sparkSession, batch_id).quarantine(
            "yearly_sales", batch_df
        )

    table = output.upsert("yearly_sales", yearly_sales(sales_rows(raw)), ZIP_YEAR)
    quarantine_query = output.start(
        "yearly_sales_quarantine", malformed_sales(raw), quarantine_batch
    )
    return StreamingTable(table.read, [*table.queries, quarantine_query])


def maintain_distinct_sales(raw: DataFrame, output: StreamOutput) -> StreamingTable:
    """Deduplicate and append typed sales rows, writing malformed rows to ``quarantine/distinct_sales``.

    Each batch is deduplicated against the stored table. A state store would keep a second copy of every row
    indefinitely, and would shuffle all duplicates of a row to one task before dropping them.

    The table is partitioned by month, and a batch reads only the partitions it has rows for. To limit the file
    count, every 16th batch compacts the previous 15 into its output, every 256th the previous 255, and so on.
    """
    spark = raw.sparkSession

    @passing_stages()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = sales_rows(batch_df).selectExpr(
            *SALES_KEY, *SALES_FIGURES, "year * 100 + month(period_end) AS month"
        )
        run_concurrently(
            spark,
            lambda: _append_new_rows(sales_df, output, batch_id),
            lambda: output.batch_run(spark, batch_id).quarantine(
                DISTINCT_SALES, malformed_sales(batch_df)
            ),
        )

    table = SnapshotTable(spark, output.folder, DISTINCT_SALES)
    return StreamingTable(
        lambda: table.read_all().drop(table.column, "month"),
        [output.start(DISTINCT_SALES, raw, write_batch)],
    )


def weekly_deliveries(raw: DataFrame) -> DataFrame:
    """Count total, malformed and late rows per arrival week, for a table or a stream. Weeks start on Monday, UTC."""
    received_date = utc_date("received_at")
    delay_days = F.when(
        F.isnotnull(parse_region_zip("region")),
        F.datediff(received_date, parse_iso_date("period_end")),
    )
    return aggregate(
        raw.withColumns(
            {"week_start": F.trunc(received_date, "week"), "delay": delay_days}
        ),
        ["week_start"],
        row_count="count(*)",
        unusable_rows="count(*) - count(delay)",
        late_rows=f"count_if(delay > {LATE_AFTER_DAYS})",
        max_delay_days="max(delay)",
    )


def maintain_weekly_deliveries(raw: DataFrame, output: StreamOutput) -> StreamingTable:
    """Monitor the feed's weekly volume, malformed rows and late arrivals."""
    return output.upsert("weekly_deliveries", weekly_deliveries(raw), ["week_start"])


def _append_new_rows(df: DataFrame, output: StreamOutput, batch_id: int) -> None:
    run = output.batch_run(df.sparkSession, batch_id)
    table = run.table(DISTINCT_SALES)
    if table.has(run.label):
        return
    staged_batch = stage(df.distinct(), months="collect_set(month)")
    output_df = staged_batch.rows
    labels = table.labels()
    if labels:
        output_df = find_new_rows(
            output_df,
            table.read_all().filter(
                F.col("month").isin(staged_batch.metrics["months"])
            ),
        )
    compaction_span = 1
    while (batch_id + 1) % (compaction_span * MERGED_BATCHES) == 0:
        compaction_span *= MERGED_BATCHES
    oldest_label = output.batch_run(
        df.sparkSession, batch_id + 1 - compaction_span
    ).label
    if labels_to_compact := [label for label in labels if label >= oldest_label]:
        output_df = output_df.unionByName(
            table.read_all(labels_to_compact).drop(table.column)
        )
    table.save(
        output_df.hint("rebalance", "month"),
        run.label,
        storage=Storage(("month",)),
        supersedes=labels_to_compact,
    )
