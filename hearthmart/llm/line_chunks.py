"""Deduplicate runs of lines across a corpus using only Spark SQL.

Texts are split into chunks of lines at the local minima of a rolling hash over the line hashes (Bjørner, Blass and
Gurevich: Content-dependent chunking for differential compression, 2010). A boundary depends only on the surrounding
lines, so the interior of a passage is chunked the same way wherever it appears.

However, the edges of a passage share a chunk with the surrounding text, and a short passage has no interior. To cover
these, the rolling hashes of all pairs of adjacent lines (*seams*) are also counted (after Lu, Jin and Du: Frequency
based chunking for data de-duplication, 2010). A second pass splits each long run of duplicate seams wherever the set
of documents containing them changes. Hashes only generate candidates; chunks are compared byte for byte before removal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.documents import (
    DOC_KEY,
    TOKEN_PATTERN,
    join_to_documents,
    select_keyed_texts,
    unpack_rows,
)
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach
from hearthmart.runtime.workspace import eager_shuffle_cleanup, stage

_SPAN_TEXT = r"array_join(slice(lines, first_line + 1, n_lines), '\n')"


def split_into_line_chunks(
    docs: DataFrame, *, window: int = 2, radius: int = 1
) -> DataFrame:
    """Return one row per chunk: ``DOC_KEY``, the zero-based ``first_line``, ``n_lines`` and the ``chunk`` text.

    A chunk starts at each line whose rolling hash over the last ``window`` lines is lower than those of the ``radius``
    lines on either side. Chunks therefore average ``2 * radius + 1`` lines, and have more than ``radius`` lines
    unless the whole text is shorter. Lines are delimited by line feeds.
    """
    if not 1 <= window <= 64 or radius < 1:
        raise ValueError("window must be between 1 and 64, and radius at least 1")
    neighbors_sql = ", ".join(
        f"get(rolling, at + {offset})"
        for offset in range(-radius, radius + 1)
        if offset
    )
    is_start_sql = f"at > {radius} AND at < size(rolling) - {radius} AND rolling[at] < least({neighbors_sql})"
    starts_sql = (
        f"filter(sequence(0, size(rolling) - 1), at -> at = 0 OR {is_start_sql})"
    )
    return (
        _hash_lines(docs, window)
        .selectExpr(
            *DOC_KEY, "lines", f"array_append({starts_sql}, size(lines)) AS cuts"
        )
        .selectExpr("*", "explode(sequence(0, size(cuts) - 2)) AS number")
        .selectExpr(
            *DOC_KEY,
            "lines",
            "cuts[number] AS first_line",
            "cuts[number + 1] - cuts[number] AS n_lines",
        )
        .selectExpr(*DOC_KEY, "first_line", "n_lines", f"{_SPAN_TEXT} AS chunk")
    )


def drop_repeated_chunks(
    docs: DataFrame, *, window: int = 2, radius: int = 1, passage_words: int = 50
) -> DataFrame:
    """Remove duplicate chunks from the ``text`` of each row in ``docs`` and add ``n_removed_lines``.

    Chunks come from ``split_into_line_chunks`` and from a second pass over each duplicated run of at least
    ``passage_words`` words. A single line counts as a chunk only if it has that many words itself, such as an
    unwrapped paragraph. Whitespace-only chunks are always kept.

    Among byte-identical chunks from the same pass, the first by ``doc_id`` (nulls first) and line number is kept,
    including within a single text. A text with all lines removed becomes empty; null text stays null. Long texts are
    processed in full. Duplicate rows count as one document, extra columns pass through, and empty input returns an
    empty result.

    Identical chunks are aggregated map-side and duplicates are found by position, so frequent chunks do not cause skew.
    """
    if passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = stage(_hash_spans(docs, window, radius, passage_words))
        chunks = stage(
            _build_candidate_chunks(
                docs,
                _merge_adjacent_spans(_find_duplicate_spans(spans.rows)),
                passage_words,
            )
        )
        spans.discard()
        duplicate_lines = stage(_find_duplicate_lines(chunks.rows))
    chunks.discard()
    deduplicated_text_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), gone), at -> lines[at]), '\n')"
    return unpack_rows(
        join_to_documents(docs, duplicate_lines.lookup).withColumn(
            "lines", F.expr(r"IF(gone IS NULL, NULL, split(row.text, '\n'))")
        ),
        text=f"IF(gone IS NULL, row.text, {deduplicated_text_sql})",
        n_removed_lines="nvl(array_size(gone), 0)",
    )


def _hash_lines(docs: DataFrame, window: int) -> DataFrame:
    """Split each text into ``lines`` and add their ``hashes`` and a ``rolling`` hash over the last ``window`` lines."""
    rolling_hash_sql = " ^ ".join(
        [
            "own",
            *(
                _rotate_left_sql(f"nvl(get(hashes, at - {lag}), 0)", lag)
                for lag in range(1, window)
            ),
        ]
    )
    return (
        select_keyed_texts(docs)
        .selectExpr(*DOC_KEY, r"split(text, '\n') AS lines")
        .selectExpr("*", "transform(lines, line -> xxhash64(line)) AS hashes")
        .selectExpr(
            "*", f"transform(hashes, (own, at) -> {rolling_hash_sql}) AS rolling"
        )
    )


def _hash_spans(
    docs: DataFrame, window: int, radius: int, passage_words: int
) -> DataFrame:
    """Return the position, ``kind`` and ``hash`` of every chunk, every seam, and every line long enough to be a passage."""
    chunks = split_into_line_chunks(docs, window=window, radius=radius).filter(
        "n_lines > 1"
    )
    seams_sql = "transform(slice(rolling, 2, size(rolling)), (hash, first_line) -> struct('seam', first_line, 2, hash))"
    lines_sql = (
        "transform(hashes, (hash, first_line) -> struct('line', first_line, 1, hash))"
    )
    long_lines_sql = f"filter({lines_sql}, span -> octet_length(lines[span.first_line]) >= {2 * passage_words - 1})"
    return chunks.selectExpr(
        *DOC_KEY, "'chunk' AS kind", "first_line", "n_lines", "xxhash64(chunk) AS hash"
    ).union(
        _hash_lines(docs, 2).selectExpr(
            *DOC_KEY, f"inline(concat({seams_sql}, {long_lines_sql}))"
        )
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans whose hash occurs at multiple positions, with ``holders``, a checksum of the containing documents."""
    position_hash = "xxhash64(doc_id, text_hash, first_line)"
    hash_stats = aggregate(
        spans,
        ["hash"],
        recurs=f"min({position_hash}) < max({position_hash})",
        holders="sum(hash(doc_id, text_hash))",
    )
    return attach(spans, hash_stats.filter("recurs").drop("recurs"), ["hash"])


def _merge_adjacent_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Merge each document's adjacent seams into ``stretches`` of ``chunks``. Other spans become single-chunk stretches."""

    def run_id_sql(*partition_columns: str) -> str:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join([*DOC_KEY, *partition_columns])} ORDER BY first_line)"
        return f"first_line - IF(kind = 'seam', {rank_sql}, 0)"

    spans_by_doc = duplicate_spans.distinct().repartition(*DOC_KEY)
    runs = spans_by_doc.selectExpr(
        "*",
        f"{run_id_sql('kind')} AS stretch",
        f"{run_id_sql('kind', 'holders')} AS chunk",
    )
    stretch_keys = [*DOC_KEY, "kind", "stretch"]
    n_lines_sql = "max(first_line + n_lines) - min(first_line)"
    chunks = aggregate(
        runs,
        [*stretch_keys, "holders", "chunk"],
        n_lines=n_lines_sql,
        first_line="min(first_line)",
    )
    collect_chunks_sql = "collect_list(struct(first_line, n_lines))"
    stretches = aggregate(
        chunks,
        stretch_keys,
        chunks=collect_chunks_sql,
        n_lines=n_lines_sql,
        first_line="min(first_line)",
    )
    return aggregate(
        stretches,
        DOC_KEY,
        stretches="collect_list(struct(kind, first_line, n_lines, chunks))",
    )


def _build_candidate_chunks(
    docs: DataFrame, merged_spans: DataFrame, passage_words: int
) -> DataFrame:
    """Return the ``chunk`` text, ``kind``, ``hash`` and position (``place``) of each deduplication candidate."""
    return (
        join_to_documents(
            docs.select("doc_id", "text"), merged_spans.hint("merge"), "inner"
        )
        .selectExpr(*DOC_KEY, "stretches", r"split(row.text, '\n') AS lines")
        .selectExpr(*DOC_KEY, "lines", "inline(stretches)")
        .filter(
            f"kind = 'chunk' OR regexp_count({_SPAN_TEXT}, {TOKEN_PATTERN}) >= {passage_words}"
        )
        .selectExpr(*DOC_KEY, "lines", "kind", "inline(chunks)")
        .selectExpr(
            "kind",
            f"{_SPAN_TEXT} AS chunk",
            "struct(doc_id, text_hash, first_line, n_lines) AS place",
        )
        .filter(r"chunk RLIKE r'\S'")
        .withColumn("hash", F.xxhash64("chunk"))
    )


def _find_duplicate_lines(chunks: DataFrame) -> DataFrame:
    """Return each document's line numbers to remove (``gone``) because their chunk duplicates an earlier one."""
    # The hash only speeds up the sort; equality is determined by the chunk's bytes.
    first_occurrences = aggregate(
        chunks, ["hash", "kind", "chunk"], place="min(place)"
    ).select("place")
    duplicates = (
        chunks.select("place")
        .join(first_occurrences.hint("merge"), "place", "left_anti")
        .select("place.*")
    )
    line_numbers_sql = "sequence(first_line, first_line + n_lines - 1)"
    return aggregate(
        duplicates,
        DOC_KEY,
        gone=f"array_distinct(flatten(collect_set({line_numbers_sql})))",
    )


def _rotate_left_sql(value: str, bits: int) -> str:
    return f"(shiftleft({value}, {bits}) | shiftrightunsigned({value}, {64 - bits}))"
