"""Join audits: crosswalk losses, source coverage and referential integrity between facts and the ZIP dimension."""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import full_outer_join_all
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.appraisals import (
    APPRAISAL_SOURCES,
    filter_appraisals,
    join_tract_crosswalks,
)
from hearthmart.plans.facts import (
    ALL_SOURCES,
    Sources,
    read_sources,
    build_yearly_facts,
    build_yearly_tables,
)
from hearthmart.plans.postal import filter_us_entries
from hearthmart.sources.tables import read_tables


def count_mapping_outcomes(
    appraisals: DataFrame, tract_map: DataFrame, tract_zip: DataFrame
) -> DataFrame:
    """Count appraisals by year and tract-to-ZIP mapping outcome: ``mapped`` or the lookup step that failed."""
    counts = filter_appraisals(appraisals, series=["COUNT"])
    tract_counts = aggregate(
        counts, ["tract", "year"], rows="count(*)", appraisals="sum(value)"
    )
    crosswalk = join_tract_crosswalks(tract_map, tract_zip).selectExpr(
        "*", "true AS in_tract_map"
    )
    outcomes = tract_counts.join(crosswalk, "tract", "left").selectExpr(
        "*",
        """CASE WHEN tract IS NULL THEN 'no_tract'
                WHEN in_tract_map IS NULL THEN 'not_in_tract_map'
                WHEN tract_10 IS NULL THEN 'null_tract_10'
                WHEN in_tract_zip IS NULL THEN 'not_in_tract_zip'
                WHEN zip IS NULL THEN 'null_zip'
                ELSE 'mapped' END AS outcome""",
    )
    return aggregate(
        outcomes,
        ["year", "outcome"],
        row_count="sum(rows)",
        tract_count="count(tract)",
        appraisal_count="sum(appraisals)",
    )


def crosswalk_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many appraisals are dropped at each step of the tract-to-ZIP mapping."""
    return count_mapping_outcomes(*read_tables(spark, data_dir, *APPRAISAL_SOURCES))


def count_source_combinations(sources: Sources) -> DataFrame:
    """Count ZIPs by year and by the combination of price sources that cover them."""
    tables = build_yearly_tables(sources)
    flags = [f"has_{name}" for name in tables]
    coverage_tables = [
        table.selectExpr(*ZIP_YEAR, f"true AS {flag}")
        for flag, table in zip(flags, tables.values())
    ]
    return aggregate(
        full_outer_join_all(coverage_tables, ZIP_YEAR).fillna(False),
        ["year", *flags],
        zip_count="count(*)",
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each year, the ZIPs covered by each combination of the four price sources."""
    return count_source_combinations(read_sources(spark, data_dir))


def find_join_key_issues(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return ZIPs that are ``missing`` from the dimension, ``conflicting`` or ``repeated`` in it, or ``unused``."""
    distinct_entries = aggregate(dimension, dimension.columns, copies="count(*)")
    counts = [
        aggregate(facts, ["zip"], fact_rows="count(*)"),
        aggregate(
            distinct_entries, ["zip"], dimension_rows="sum(copies)", variants="count(*)"
        ),
    ]
    problem_sql = """CASE WHEN dimension_rows = 0 THEN 'missing'
                      WHEN variants > 1 THEN 'conflicting'
                      WHEN dimension_rows > 1 THEN 'repeated'
                      WHEN fact_rows = 0 THEN 'unused' END AS problem"""
    zip_counts = full_outer_join_all(counts, ["zip"]).fillna(
        0, ["fact_rows", "dimension_rows"]
    )
    return zip_counts.selectExpr(
        "zip", problem_sql, "fact_rows", "dimension_rows"
    ).filter("problem IS NOT NULL")


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs whose fact rows would be dropped or duplicated by a join to the ZIP dimension."""
    sources = read_sources(spark, data_dir, ALL_SOURCES)
    # Skip the metro and county lookup, since both are constant across a ZIP's dimension rows.
    return find_join_key_issues(
        build_yearly_facts(build_yearly_tables(sources)),
        filter_us_entries(sources["postal_codes"]),
    )
