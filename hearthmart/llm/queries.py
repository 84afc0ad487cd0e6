"""Queries that apply each operator to its tables in a data directory, using the corpus pipeline's settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding), ``conversations`` (conv_id, turn, role, text) and ``pages``
(page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.llm.chat import format_chats
from hearthmart.llm.decontamination import flag_contaminated
from hearthmart.llm.line_chunks import drop_repeated_chunks
from hearthmart.llm.mixing import plan_mix
from hearthmart.llm.neighbours import find_nearest_by_inner_product
from hearthmart.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    build_synthetic_examples,
)
from hearthmart.llm.repeats import remove_repeats
from hearthmart.llm.simhash import group_near_duplicates
from hearthmart.llm.site_templates import extract_main_text
from hearthmart.llm.toxicity import score_toxicity
from hearthmart.operators.joins import attach
from hearthmart.operators.ranking import with_rank
from hearthmart.runtime.workspace import stage

# Hold out 20% of documents from training to evaluate the toxicity model's accuracy.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"

# Brute-force DuckDB reference query for ``embedding_neighbours``.
EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0 AND len([x FOR x IN embedding IF x != 0]) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled documents, excluding the holdout set."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(f"NOT ({_HOLDOUT_CONDITION})")
        .select("doc_id", "toxic")
    )
    return attach(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        labels,
        ["doc_id"],
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 5, 2, 1 to the sources in code point order, nulls last."""
    sources = stage(
        docs.selectExpr("source", "source IS NULL AS unnamed", "0 AS corpus").distinct()
    ).rows
    ranked = with_rank(sources, ["corpus"], ["unnamed", "source"], "rank")
    return ranked.selectExpr("source", "array(5, 2, 1)[int((rank - 1) % 3)] AS weight")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and count the lines removed from each document."""
    return drop_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items, their positions and their similarity."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select("doc_id", "contaminated", "leaks")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining content."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_by_inner_product(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping those that are snapshots of a longer conversation."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document token usage for a corpus-sized mix weighted by ``assign_cyclic_weights``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        plan_mix(docs, assign_cyclic_weights(docs))
        .usage()
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, supporting evidence and holdout flag."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        training_examples(spark, data_dir),
    )
    return scores.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
        "toxic_terms",
        "nearest_examples",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's pattern matches, plus all its spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_personal_data(
        docs, fit_span_model(build_synthetic_examples(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(personal_data, span -> span.by_pattern AND span.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans('filter(personal_data, span -> span.by_pattern)')}, 256) AS base_sha256",
        f"{format_spans('personal_data')} AS spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")
