"""Detect hot keys, whose groups are too large for one task, and process them with a separate plan.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is rare when
one side is an aggregate, and it never splits a window partition.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.identifiers import quoted
from hearthmart.operators.aggregates import aggregate
from hearthmart.runtime.limits import task_limit
from hearthmart.runtime.workspace import stage

Transform = Callable[[DataFrame], DataFrame]


def transform_by_group_size(
    rows: DataFrame, keys: Sequence[str], *, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``hot`` to the rest. The transforms must be equivalent."""
    hot_keys = _hot_keys(rows, keys)
    if hot_keys is None:
        return ordinary(rows)
    ordinary_df, hot_df = (
        join_groups(rows, hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return ordinary(ordinary_df).unionByName(hot(stage(hot_df).rows))


def skew_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting the hot keys of ``rows`` to spread them across tasks."""
    return SaltedRows(rows, keys).join(right, how)


class SaltedRows:
    """The potentially skewed side of a join, with hot keys detected once and reused across joins.

    Detection takes a single pass that reads only the key columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._hot_keys = _hot_keys(rows, keys)

    def join(self, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``right``, salting any hot keys."""
        left, right, join_keys = self.spread(right)
        return left.join(right, join_keys, how).drop("_salt")

    def spread(self, right: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides and the join keys, which may include ``_salt``. Hot-key rows in ``right`` are replicated.

        The salt must be deterministic across task retries, so it is derived from the row's input partition and
        values. It excludes maps, which cannot be hashed, and doubles, whose low-order bits can change.
        """
        if self._hot_keys is None:
            return self._rows, right, self._keys
        hash_args = "".join(
            f", {quoted(name)}"
            for name, dtype in self._rows.dtypes
            if not re.search("double|map<", dtype)
        )
        salted = self._salt(
            self._rows,
            f"pmod(hash(spark_partition_id(){hash_args}), coalesce(_pieces, 1))",
        )
        replicated = self._salt(right, "explode(sequence(0, coalesce(_pieces, 1) - 1))")
        return salted, replicated.hint("merge"), [*self._keys, "_salt"]

    def _salt(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        return (
            join_groups(rows, self._hot_keys, self._keys, "left")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_pieces")
        )


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group table back to its rows, using null-safe equality to match grouping semantics."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
        )
    )
    return rows.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys over the per-task row limit with the number of splits needed (``_pieces``), or None if there are none."""
    split_counts = aggregate(
        rows, keys, _pieces=f"CAST(ceil(count(*) / {task_limit(rows)}) AS int)"
    )
    hot_keys = stage(split_counts.filter("_pieces > 1"))
    if hot_keys.count:
        return hot_keys.lookup
    hot_keys.discard()
    return None
