"""Streaming aggregation of raw appraisal rows."""

from pyspark.sql import DataFrame

from hearthmart.operators.aggregates import merge_totals
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.appraisals import (
    APPRAISAL_MEASURES,
    filter_appraisals,
    finalize_appraisals,
    map_tracts_to_zips,
    aggregate_zip_totals,
)
from hearthmart.runtime.workspace import stage
from hearthmart.sinks.keyed import KeyedTable
from hearthmart.streaming.output import StreamingTable, StreamOutput

YEARLY_APPRAISALS = "yearly_appraisals"


def maintain_yearly_appraisals(
    raw: DataFrame, tract_map: DataFrame, tract_zip: DataFrame, output: StreamOutput
) -> StreamingTable:
    """Incrementally update appraisal metrics per ZIP and year, using crosswalks resolved once at startup.

    A stream cannot be aggregated both before and after a join, and without pre-aggregation a hot tract would
    skew the join. Each micro-batch is therefore aggregated as a static DataFrame and merged into the stored totals.
    """
    zip_lookup_df = stage(map_tracts_to_zips(tract_map, tract_zip)).lookup
    table = KeyedTable(
        raw.sparkSession,
        output.folder,
        YEARLY_APPRAISALS,
        lambda totals_df: merge_totals(totals_df, ZIP_YEAR, APPRAISAL_MEASURES),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, aggregate_zip_totals(batch_df, zip_lookup_df))

    query = output.start(YEARLY_APPRAISALS, filter_appraisals(raw), write_batch)
    return StreamingTable(lambda: finalize_appraisals(table.read()), [query])
