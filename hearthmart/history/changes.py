"""Diff the measures of two snapshots, and upsert snapshots into a current-state table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.numbers import differs
from hearthmart.operators.columns import get_double_columns
from hearthmart.sinks.keyed import KeyedTable, keep_latest


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and ``measure`` whose value changed beyond floating-point tolerance.

    ``change`` indicates whether the key was ``added``, ``removed`` or ``revised``.
    """
    measures = get_double_columns(new)
    joined = _pack_measures(old, keys, measures, "old").join(
        _pack_measures(new, keys, measures, "new"), list(keys), "full"
    )
    names_sql = ", ".join(f"'{name}'" for name in measures)
    exploded = joined.filter("NOT old <=> new").selectExpr(
        "*", f"posexplode(array({names_sql})) AS (place, measure)"
    )
    return exploded.selectExpr(
        *keys,
        "measure",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'revised' END AS change",
        "old[place] AS old_value",
        "new[place] AS new_value",
    ).filter(differs(F.col("old_value"), F.col("new_value")))


class CurrentTable:
    """A warehouse table with one row per key, tagged with the ``snapshot`` that last changed its measures."""

    def __init__(
        self, spark: SparkSession, base_dir: str, name: str, keys: Sequence[str]
    ):
        self._keys = list(keys)
        self._table = KeyedTable(spark, base_dir, name, keep_latest(keys))

    def merge(self, df: DataFrame, label: str) -> None:
        """Upsert a snapshot, writing only new and changed rows. Idempotent per label."""
        if self._table.exists():
            measures = get_double_columns(df)
            existing = _pack_measures(
                self._table.read(), self._keys, measures, "_stored"
            )
            has_changed = F.array_contains(
                F.zip_with("_stored", F.array(*measures), lambda a, b: differs(a, b)),
                True,
            )
            df = (
                df.join(existing, self._keys, "left")
                .filter(F.isnull("_stored") | has_changed)
                .select(*df.columns)
            )
        self._table.apply(label, df.withColumn("snapshot", F.lit(label)))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read()


def _pack_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], name: str
) -> DataFrame:
    packed = df.selectExpr(
        *keys, f"array({', '.join(f'`{measure}`' for measure in measures)}) AS {name}"
    )
    # Force a sort-merge join: Spark estimates an array's size as one element and would otherwise broadcast.
    return packed.hint("merge")
