"""Helpers for building small synthetic corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting and escaping.
CLASHING_COLUMNS = (
    "row",
    "text_hash",
    "words",
    "lines",
    "start",
    "size",
    "spans",
    "fingerprint",
    "host",
    "found",
    "a.b `c",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuäé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS``, each set to its own name, and a map column, which cannot be sorted or hashed."""
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS}
        | {"tags": F.expr("map('a', 1)")}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of document IDs and text, with the clashing columns added."""
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    )


def clashing_columns_preserved(rows: list) -> bool:
    """Return whether the clashing columns are unchanged in all collected ``rows``."""
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
