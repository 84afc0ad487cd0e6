"""Sales tables that are updated incrementally from each new batch, without rereading earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import (
    aggregate,
    finalize_totals,
    merge_totals,
    compute_partial_totals,
)
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.sales import SALES_KEY, SALES_MEASURES, sales_rows
from hearthmart.sinks.keyed import KeyedTable
from hearthmart.sources.tables import SALES_FIGURES


class YearlySalesTable:
    """Sales per ZIP and year. Means are stored as sums and counts so late-arriving rows are weighted correctly."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str = "yearly_sales"):
        self._table = KeyedTable(spark, base_dir, name, _merge_batch_totals)

    def refresh(self, batch_id: int, raw_sales: DataFrame) -> None:
        """Add a batch of raw sales rows to the totals. Idempotent per batch ID."""
        totals = compute_partial_totals(sales_rows(raw_sales), ZIP_YEAR, SALES_MEASURES)
        self._table.apply(batch_id, totals.withColumn("last_batch", F.lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the yearly aggregates, each with the ``last_batch`` that contributed to it."""
        return finalize_totals(
            self._table.read(), ZIP_YEAR, SALES_MEASURES, "last_batch"
        )


class LatestSalesTable:
    """The latest record per ZIP, period and property type, even when batches arrive out of order."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str = "latest_sales"):
        self._table = KeyedTable(spark, base_dir, name, _get_latest_versions)

    def merge(self, batch_id: int | str, raw_sales: DataFrame) -> None:
        """Upsert a batch of raw sales rows. Idempotent per batch ID."""
        self._table.apply(
            batch_id,
            _get_latest_versions(
                sales_rows(raw_sales).withColumn("versions", F.lit(1))
            ),
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key, with the number of ``versions`` received."""
        return self._table.read()


def _merge_batch_totals(totals: DataFrame) -> DataFrame:
    return merge_totals(totals, ZIP_YEAR, SALES_MEASURES, last_batch="max(last_batch)")


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest row per key, breaking ``received_at`` ties deterministically by measure values."""
    latest_sql = f"max(struct(received_at, {', '.join(SALES_FIGURES)}))"
    deduplicated = aggregate(
        rows, SALES_KEY, latest=latest_sql, versions="sum(versions)"
    )
    return deduplicated.select(
        *SALES_KEY,
        *(f"latest.{name}" for name in (*SALES_FIGURES, "received_at")),
        "versions",
    )
