"""Find rows that fail validation."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.operators.columns import with_columns_evaluated_once


def find_invalid_rows(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return rows matching any failure condition, listing the names of all matches in ``malformed_columns``."""
    failed_checks = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    invalid_df = (
        with_columns_evaluated_once(df, _fails=reduce(or_, failure_conditions.values()))
        .filter("_fails")
        .drop("_fails")
    )
    return invalid_df.withColumn("malformed_columns", failed_checks)
