"""Impute missing values in the fact table, with an uncertainty estimate for each."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.columns import get_double_columns
from hearthmart.operators.gaussian import Gaussian, fit_gaussian
from hearthmart.operators.vectors import to_matrix, to_vectors
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.facts import read_facts
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import stage


def impute_facts(facts_df: DataFrame) -> DataFrame:
    """Impute null measures and append ``<measure>_sd``: the imputed value's standard deviation, or null if observed.

    On a log scale, each value is its ZIP's mean (level) plus a yearly deviation (swing). Levels and swings are each
    modeled as multivariate normal across measures. If a ZIP has a measure in other years, it keeps its own level
    and the swing is inferred from the measures observed that year. If the ZIP never has the measure, the level is
    inferred from its levels for the other measures.
    """
    measures = get_double_columns(facts_df)
    logs_df = facts_df.selectExpr(
        *ZIP_YEAR,
        f"array({', '.join(measures)}) AS cells",
        "transform(cells, x -> if(x >= 0 AND x < double('inf'), log1p(x), NULL)) AS logs",
    )
    levels_sql = ", ".join(
        f"avg(logs[{i}]) OVER (PARTITION BY zip)" for i in range(len(measures))
    )
    decomposed_df = logs_df.selectExpr(
        "*", f"array({levels_sql}) AS levels"
    ).selectExpr(
        *ZIP_YEAR,
        "cells",
        "levels",
        "zip_with(logs, levels, (log, level) -> log - level) AS swings",
    )
    staged_df = stage(decomposed_df).rows
    fit_tasks = (
        partial(fit_gaussian, staged_df, column, len(measures))
        for column in ("levels", "swings")
    )
    level_model, swing_model = run_concurrently(facts_df.sparkSession, *fit_tasks)
    estimates_df = staged_df.mapInArrow(
        partial(_impute_batches, level_model=level_model, swing_model=swing_model),
        "zip bigint, year int, cells array<double>, logs array<double>, variances array<double>",
    )
    value_exprs = [
        f"coalesce(cells[{i}], greatest(expm1(logs[{i}]), 0D)) AS {name}"
        for i, name in enumerate(measures)
    ]
    stddev_exprs = [
        f"if(cells[{i}] IS NULL, exp(logs[{i}] + variances[{i}] / 2) * sqrt(expm1(variances[{i}])), NULL) AS {name}_sd"
        for i, name in enumerate(measures)
    ]
    return _with_ordered_quartiles(
        estimates_df.selectExpr(*ZIP_YEAR, *value_exprs, *stddev_exprs)
    )


def fact_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly impute all missing measures in the fact table, with an uncertainty estimate for each imputed value."""
    return impute_facts(read_facts(spark, data_dir))


def _with_ordered_quartiles(imputed_df: DataFrame) -> DataFrame:
    """Clamp an imputed median to the observed quartiles, then clamp imputed quartiles so p25 <= median <= p75."""
    p25 = "VALUE_p25_uad"
    median = "VALUE_median_uad"
    p75 = "VALUE_p75_uad"
    observed_p25, observed_p75 = (
        f"if({name}_sd IS NULL, {name}, NULL)" for name in (p25, p75)
    )
    clamp_exprs = {
        median: f"greatest(least({median}, {observed_p75}), {observed_p25})",
        p25: f"least({p25}, {median}, {observed_p75})",
        p75: f"greatest({p75}, {median}, {observed_p25})",
    }
    for name, clamp_sql in clamp_exprs.items():
        imputed_df = imputed_df.withColumn(
            name, F.expr(f"if({name}_sd IS NULL, {name}, {clamp_sql})")
        )
    return imputed_df


def _impute_batches(
    batches: Iterator[pa.RecordBatch], level_model: Gaussian, swing_model: Gaussian
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        levels, level_variances = level_model.fill(to_matrix(batch["levels"]))
        swings, swing_variances = swing_model.fill(to_matrix(batch["swings"]))
        yield (
            batch.select([*ZIP_YEAR, "cells"])
            .append_column("logs", to_vectors(levels + swings))
            .append_column("variances", to_vectors(level_variances + swing_variances))
        )
