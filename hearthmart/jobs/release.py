"""Quality gate: release a new fact table only if no source's coverage has regressed since the last release."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import full_outer_join_all
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.facts import (
    FACT_TABLE,
    SUFFIXES,
    Sources,
    build_validated_yearly_tables,
    build_yearly_facts,
)
from hearthmart.runtime.workspace import passing_stages
from hearthmart.sinks.run import Run
from hearthmart.sinks.warehouse import Warehouse

# Each run's candidate and check results are retained here. Loads never read this path, so rejected tables stay out.
CANDIDATE_TABLE = f"candidates/{FACT_TABLE}"
CHECK_TABLE = "candidates/coverage_check"

_SOURCE_SUFFIXES = dict(
    zip(("appraisals", "zip_sales", "listings", "home_values"), SUFFIXES.values())
)


def coverage_check(
    candidate: DataFrame, last_release: DataFrame, max_lost_share: float
) -> DataFrame:
    """Count covered and lost ZIP-years per ``source``, and flag whether the loss ``is_acceptable``."""

    def flag_coverage(facts: DataFrame, prefix: str) -> DataFrame:
        flags = (
            f"coalesce({', '.join(c for c in facts.columns if c.endswith(suffix))}) IS NOT NULL AS {prefix}_{source}"
            for source, suffix in _SOURCE_SUFFIXES.items()
        )
        return facts.selectExpr(*ZIP_YEAR, *flags)

    counts_sql = ", ".join(
        f"""struct('{source}' AS source, count_if(new_{source}) AS covered_pairs,
                   count_if(old_{source} AND new_{source} IS NOT TRUE) AS lost_pairs,
                   count_if(old_{source}) AS released_pairs)"""
        for source in _SOURCE_SUFFIXES
    )
    joined = full_outer_join_all(
        [flag_coverage(candidate, "new"), flag_coverage(last_release, "old")],
        ZIP_YEAR,
        spread_by=ZIP_YEAR,
    )
    coverage = aggregate(joined, [], sources=f"array({counts_sql})").selectExpr(
        "inline(sources)"
    )
    return coverage.withColumn(
        "is_acceptable",
        F.expr("lost_pairs / greatest(released_pairs, 1)") <= max_lost_share,
    )


@passing_stages()
def gated_release(
    open_sources: Callable[[], Sources],
    run: Run,
    warehouse: Warehouse,
    max_lost_share: float = 0.01,
) -> DataFrame:
    """Build the fact table and release it unless a source has lost more than ``max_lost_share`` of its ZIP-years.

    A release saves a snapshot and overwrites the warehouse table. Returns each source's ``covered_pairs`` and
    ``lost_pairs``, whether the run was ``released``, and the resulting ``warehouse_rows``. Check results are saved
    before they are acted on, so a resumed run makes the same decision.
    """
    if not run.has(CANDIDATE_TABLE):
        run.save(
            CANDIDATE_TABLE,
            build_yearly_facts(
                build_validated_yearly_tables(open_sources(), run), spread_by=ZIP_YEAR
            ),
        )
    candidate = run.read(CANDIDATE_TABLE)
    if not run.has(CHECK_TABLE):
        last_release = (
            warehouse.read(FACT_TABLE)
            if warehouse.has(FACT_TABLE)
            else candidate.limit(0)
        )
        run.save(CHECK_TABLE, coverage_check(candidate, last_release, max_lost_share))
    check_results = run.read(CHECK_TABLE)
    if released := check_results.filter("NOT is_acceptable").isEmpty():
        warehouse.replace(FACT_TABLE, run.save(FACT_TABLE, candidate), run.label)
    outcome = {
        "released": F.lit(released),
        "warehouse_rows": F.lit(warehouse.read(FACT_TABLE).count()).cast("bigint"),
    }
    return check_results.select("source", "covered_pairs", "lost_pairs").withColumns(
        outcome
    )
