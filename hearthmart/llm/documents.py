"""Helpers for processing only the text of a document table and joining the results back to its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate

# Composite key that identifies a document even when ids are null or duplicated.
DOC_KEY = ("doc_id", "text_hash")

# SQL regex literals for a token delimited by ASCII whitespace, and for a word of Unicode letters and digits.
TOKEN_PATTERN = r"r'[^\x20\x09-\x0D]+'"
WORD_PATTERN = r"r'[\p{L}\p{M}\p{N}]+'"

# SQL that tokenizes ``text`` into lowercase words, dropping punctuation.
LOWERCASE_WORDS_SQL = f"regexp_extract_all(lower(text), {WORD_PATTERN}, 0)"


def select_keyed_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``DOC_KEY``, ``text`` with nulls replaced by empty strings, and ``extra_columns``."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "nvl(text, '') AS text",
        *extra_columns,
    )


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct so that their names cannot collide with an operator's columns."""
    return df.select(F.struct("*").alias("row"))


def join_to_documents(
    docs: DataFrame,
    results: DataFrame,
    how: str = "left",
    extra_condition: str = "true",
) -> DataFrame:
    """Pack ``docs`` and join them to ``results`` on ``DOC_KEY`` and the SQL predicate ``extra_condition``."""
    join_condition = F.expr(
        f"row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash AND {extra_condition}"
    )
    return pack_rows(docs).join(results, join_condition, how)


def join_to_deduplicated_documents(
    docs: DataFrame, results: DataFrame, extra_condition: str = "true"
) -> DataFrame:
    """Join each result to one of its document's ``n_rows`` packed rows, choosing the one whose JSON sorts first.

    Only documents with duplicate rows are aggregated.
    """
    unique, duplicates = (
        join_to_documents(docs, results.filter(predicate), "inner", extra_condition)
        for predicate in ("n_rows = 1", "n_rows > 1")
    )
    return unique.unionByName(
        aggregate(duplicates, results.columns, row="min_by(row, to_json(row))")
    )


def unpack_rows(packed_df: DataFrame, **column_exprs: str) -> DataFrame:
    """Restore the original columns, adding or replacing columns with the SQL expressions in ``column_exprs``."""
    row = F.col("row")
    for name, sql in column_exprs.items():
        row = row.withField(name, F.expr(sql))
    return packed_df.select(row.alias("row")).select("row.*")
