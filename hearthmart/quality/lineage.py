"""File-level lineage for the fact table, used to find the ZIP-years affected by a recalled source file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.jobs.from_files import read_landed_sources
from hearthmart.operators.aggregates import aggregate, drop_null_keys
from hearthmart.operators.joins import attach, union_all
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.appraisals import filter_appraisals, deduplicate_crosswalk
from hearthmart.plans.facts import FACT_SOURCES, Sources
from hearthmart.plans.listings import listing_rows
from hearthmart.plans.sales import sales_rows
from hearthmart.runtime.workspace import stage
from hearthmart.sinks.run import Run
from hearthmart.sources.tables import read_table

_CONTRIBUTION_KEYS = [*ZIP_YEAR, "file_id", "feed"]


def count_file_contributions(sources: Sources) -> DataFrame:
    """Return the ``row_count`` that each source file contributed to each ZIP-year of the fact table.

    ``sources`` must come from landed files. A crosswalk row counts once per ZIP-year, however many appraisals it maps.
    """
    years_sql = "array_distinct(array_compact(zip_with(dates, cells, (day, cell) -> if(cell IS NULL, NULL, year(day)))))"
    dfs_by_feed = {
        "zip_sales": sales_rows(sources["zip_sales"]),
        "listings": listing_rows(sources["listings"]),
        "home_values": drop_null_keys(sources["home_values"], ["zip"]).selectExpr(
            "zip", "pos", f"explode({years_sql}) AS year"
        ),
    }
    direct_dfs = [
        df.selectExpr(*ZIP_YEAR, "pos.file_id", f"'{feed}' AS feed")
        for feed, df in dfs_by_feed.items()
    ]
    mapped_df = _count_mapped_appraisals(sources)
    unpivoted_df = mapped_df.selectExpr(
        *ZIP_YEAR, "stack(2, 'tract_map', map_row, 'tract_zip', zip_row) AS (feed, pos)"
    )
    crosswalks_df = unpivoted_df.distinct().select(*ZIP_YEAR, "pos.file_id", "feed")
    return aggregate(
        union_all([*direct_dfs, crosswalks_df]),
        _CONTRIBUTION_KEYS,
        row_count="count(*)",
    ).union(
        aggregate(
            mapped_df.withColumn("feed", F.lit("appraisals")),
            _CONTRIBUTION_KEYS,
            row_count="sum(row_count)",
        )
    )


def fact_lineage(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Trace every fact row to its source files, including crosswalk files."""
    files_df = read_table(spark, data_dir, "landed_files").filter(
        F.col("feed").isin(*FACT_SOURCES)
    )
    return count_file_contributions(
        read_landed_sources(files_df, run or Run(spark), FACT_SOURCES)
    )


def _count_mapped_appraisals(sources: Sources) -> DataFrame:
    """Count appraisal rows per tract, year and file, and join the crosswalk rows that map them to a ZIP.

    Only ZIP-years that have a ``COUNT`` series are returned.
    """
    tract_map_df = deduplicate_crosswalk(
        sources["tract_map"], "geoid_tract_20", "geoid_tract_10"
    ).toDF("map_row", "tract", "old")
    tract_zip_df = (
        deduplicate_crosswalk(sources["tract_zip"], "tract", "zip")
        .filter("zip IS NOT NULL")
        .toDF("zip_row", "old", "zip")
    )
    tract_counts_df = aggregate(
        filter_appraisals(sources["appraisals"]),
        ["tract", "year", "pos.file_id"],
        row_count="count(*)",
        has_count="any(seriesid = 'COUNT')",
    )
    mapped_df = stage(
        attach(tract_counts_df, attach(tract_map_df, tract_zip_df, ["old"]), ["tract"])
    ).rows
    return attach(
        mapped_df,
        mapped_df.filter("has_count").select(*ZIP_YEAR).distinct(),
        ZIP_YEAR,
        "left_semi",
    )
