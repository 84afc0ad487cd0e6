"""Approximate comparison of computed doubles, whose low-order bits depend on summation order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(old: Column, new: Column, tolerance: float = 1e-9) -> Column:
    """Return true if exactly one value is null, or they differ by over ``tolerance`` times the larger magnitude."""
    is_close = F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * tolerance
    is_diff_finite = F.abs(old - new) < float("inf")
    return ~(old.eqNullSafe(new) | F.coalesce(is_close & is_diff_finite, F.lit(False)))


def quantize_values(columns: Sequence[str], scale: float) -> Column:
    """Return an array of the columns times ``scale``, each rounded to 33 significant bits (about ten digits).

    Nulls become NaN. Rounding uses Veltkamp splitting, which avoids logarithms and string conversion.
    """
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    scaled = f"x * {scale}D"
    shifted = f"{scaled} * {2**20 + 1}D"
    rounded = f"nanvl({shifted} - ({shifted} - {scaled}), x)"
    return F.expr(
        f"transform(array({columns_sql}), x -> coalesce({rounded}, double('NaN')))"
    )
