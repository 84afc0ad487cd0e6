"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the session, the previous stage's output and the corpus table directory. All stages except the
last preserve their input columns. Null text is treated as empty, null is a valid ID, text is processed without
truncation, and empty input produces empty output. Ties are broken by the lowest ID. Duplicate rows are kept or
dropped together in the filtering stages, and count once in near-deduplication and source mixing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.llm.decontamination import drop_contaminated
from hearthmart.llm.documents import unpack_rows
from hearthmart.llm.line_chunks import drop_repeated_chunks
from hearthmart.llm.mixing import plan_mix
from hearthmart.llm.queries import (
    assign_cyclic_weights,
    read_corpus_table,
    training_examples,
)
from hearthmart.llm.simhash import drop_near_duplicates
from hearthmart.llm.toxicity import drop_toxic
from hearthmart.runtime.workspace import passing_stages, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of at least 0.5, using the labelled documents in ``sf_dir`` for training."""
    return drop_toxic(docs, training_examples(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents that become empty."""
    deduplicated = drop_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    return unpack_rows(
        deduplicated.filter("n_removed_lines = 0 OR text != ''"),
        text="text",
        n_chars="IF(n_removed_lines = 0, row.n_chars, length(text))",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of SimHash fingerprints within Hamming distance 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight to match the input word count, using each document at most three times."""
    return (
        plan_mix(docs, assign_cyclic_weights(docs))
        .arrange(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for _, transform in STAGES:
        with passing_stages():
            stage_output = stage(transform(spark, docs, sf_dir), lasting=True)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
