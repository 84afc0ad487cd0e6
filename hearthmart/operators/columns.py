"""Column selection and projection helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.identifiers import quoted


def get_double_columns(df: DataFrame) -> list[str]:
    """Return the names of all double columns, in schema order."""
    return [name for name, dtype in df.dtypes if dtype == "double"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, as Spark propagates NaN through sums and sorts it above every number."""
    columns = ((quoted(name), dtype) for name, dtype in df.dtypes)
    return df.selectExpr(
        *(
            f"nanvl({sql}, NULL) AS {sql}" if dtype == "double" else sql
            for sql, dtype in columns
        )
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines an ordinary derived column into the filter, which evaluates it a second time. The
    output of a single-row generator is not inlined, while filters on other columns are still pushed down to the scan.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def suffix_columns(df: DataFrame, keys: Sequence[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to the name of every non-key column."""
    return df.toDF(*(name if name in keys else name + suffix for name in df.columns))
