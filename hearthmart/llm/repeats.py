"""Remove all long repeated byte strings from a corpus using suffix arrays.

Implements exact substring deduplication (Lee et al., Deduplicating training data makes language models better,
2022). A suffix array over a large corpus does not fit on one machine, so Spark first shards the corpus such that all
occurrences of a repeat land in the same shard:

1. Each window of the target length gets an *anchor* (a minimizer): the minimum hash of its shorter substrings.
   Identical windows have identical anchors. Consecutive windows with the same anchor form a *fragment*.
2. Fragments with a unique anchor contain no repeats, so their bytes are never shuffled. Identical fragments are
   deduplicated before the shuffle.
3. The remaining fragments are sharded by anchor, and each shard's suffixes are sorted in bounded memory. Adjacent
   suffixes whose longest common prefix (LCP) is at least the target length are repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmart.llm.arrays import get_string_buffers, slices_by_weight, spread
from hearthmart.llm.documents import (
    DOC_KEY,
    join_to_documents,
    select_keyed_texts,
    unpack_rows,
)
from hearthmart.llm.spilling import PriorityQueue, Scratch, Spool
from hearthmart.llm.suffix_sorting import MAX_STRING_LENGTH, sort_suffixes
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach, union_all
from hearthmart.operators.skew import join_groups
from hearthmart.runtime.filesystem import FileSystem
from hearthmart.runtime.limits import shuffle_partitions
from hearthmart.runtime.workspace import (
    StagedTable,
    passing_folder,
    eager_shuffle_cleanup,
    stage,
)

# Texts are split into pieces, each holding the windows that start within _PIECE_WINDOWS bytes of its origin.
_PIECE_KEY = (*DOC_KEY, "origin")
_PIECE_WINDOWS = 1 << 16
_POSITION_MASK = (1 << 20) - 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Shards are hash-partitioned, so each partition needs several to balance the load.
_SHARDS_PER_PARTITION = 3


@dataclass(frozen=True)
class RepeatSearchSettings:
    """Settings for the repeat search. Only ``length`` affects the result; the rest tune performance."""

    length: int = 200
    # Longer anchors are more likely to be unique, but produce more fragments.
    anchor_length: int = 96
    # Target fragment bytes per shard. The suffix sort's tuples take about 60 times as much space.
    shard_bytes: int = 2 << 20
    # Memory budget for a task's queues. The excess spills to files under ``spark.checkpoint.dir``.
    memory_bytes: int = 96 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.length <= MAX_STRING_LENGTH // 4:
            raise ValueError(
                f"lengths must satisfy 1 <= anchor_length <= length <= {MAX_STRING_LENGTH // 4}"
            )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchSettings = RepeatSearchSettings()
) -> DataFrame:
    """Return every row of ``docs`` with ``removed_spans`` (UTF-8 byte ranges) and ``kept`` (the remaining bytes).

    A byte is removed if it is part of a substring of ``search.length`` bytes that also occurs elsewhere in the
    input, either in another row or in the same text, overlaps included. All occurrences are removed. Spans are
    maximal, with a ``start`` and an exclusive ``end``. They may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Duplicate rows count as repeats, so the text is removed from both. Extra columns
    pass through, and empty input produces an empty result.
    """
    pieces = (
        select_keyed_texts(docs)
        .selectExpr(*DOC_KEY, "binary(text) AS data")
        .filter(f"length(data) >= {search.length}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(data) - {search.length}, {_PIECE_WINDOWS})) AS origin",
        )
        .selectExpr(
            *_PIECE_KEY,
            f"substring(data, origin + 1, {_PIECE_WINDOWS + search.length - 1}) AS data",
        )
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = _find_repeated_spans(pieces, search)
        merged_spans = stage(_merge_overlapping_spans(spans.rows))
    spans.discard()
    remaining_text_expr = """transform(array(binary(nvl(row.text, ''))), data -> array_join(zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, length(data)),
        (start, end) -> string(substring(data, start + 1, end - start))), ''))[0]"""
    return unpack_rows(
        join_to_documents(docs, merged_spans.lookup),
        removed_spans="nvl(spans, array())",
        kept=f"binary(IF(spans IS NULL, nvl(row.text, ''), {remaining_text_expr}))",
    )


def _find_repeated_spans(
    pieces: DataFrame, search: RepeatSearchSettings
) -> StagedTable:
    """Return possibly overlapping spans (``DOC_KEY``, ``start``, ``end``) covering all repeated windows."""
    candidates = _find_candidate_fragments(pieces, search)
    occurrences = (
        join_groups(pieces, candidates.rows.hint("merge"), _PIECE_KEY)
        .selectExpr(*_PIECE_KEY, "data", "inline(places)")
        .withColumn("data", F.expr("substring(data, start - origin + 1, end - start)"))
    )
    # Only fragments that occur once need a location; every occurrence of a duplicated fragment is removed in full.
    location_aggs = {
        name: f"IF(count(*) = 1, min({name}), NULL)" for name in (*DOC_KEY, "start")
    }
    fragments = stage(
        aggregate(
            occurrences, ["anchor", "data"], periodic="any(periodic)", **location_aggs
        )
    )
    singletons = fragments.rows.filter("start IS NOT NULL").select(*DOC_KEY, "start")
    locations = candidates.rows.selectExpr(*DOC_KEY, "inline(places)").select(
        *DOC_KEY, "start", "end"
    )
    span_dfs = [
        join_groups(
            locations, singletons.hint("merge"), [*DOC_KEY, "start"], "left_anti"
        )
    ]

    anchor_stats = aggregate(
        fragments.rows,
        ["anchor"],
        bytes="sum(length(data))",
        undecided="count(start) > 0 AND (count(*) > 1 OR any(periodic))",
    )
    is_hot = f"bytes > {search.shard_bytes} AND {search.anchor_length < search.length}"
    anchors = stage(
        anchor_stats.filter("undecided").drop("undecided"),
        hot=f"count_if({is_hot})",
        bytes=f"sum(IF({is_hot}, 0, bytes))",
    )
    unresolved = attach(fragments.rows, anchors, ["anchor"])
    staged_tables = [candidates, fragments, anchors]
    if anchors.metrics["hot"]:
        # A passage that occurs in many contexts causes skew. Re-anchor on the full window to distribute it evenly.
        hot_fragments = unresolved.filter(is_hot).selectExpr(
            "doc_id",
            "nvl(text_hash, xxhash64(anchor, data)) AS text_hash",
            "nvl(start, 0) AS origin",
            "data",
        )
        staged_tables.append(
            _find_repeated_spans(
                hot_fragments, replace(search, anchor_length=search.length)
            )
        )
        span_dfs.append(staged_tables[-1].rows)

    spark = pieces.sparkSession
    min_shards = ceil((anchors.metrics["bytes"] or 0) / search.shard_bytes)
    shard_expr = f"pmod(hash(anchor), {max(min_shards, _SHARDS_PER_PARTITION * shuffle_partitions(pieces))}) AS shard"
    shards = (
        unresolved.filter(f"NOT ({is_hot})")
        .selectExpr(*DOC_KEY, "start", "data", shard_expr)
        .groupBy("shard")
    )
    with passing_folder(spark, "queues") as spill_dir:
        spill_uri = FileSystem(spark.sparkContext, spill_dir).uri(spill_dir)

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _search_shard(batches, search, spill_uri)

        span_dfs.append(
            shards.applyInArrow(
                process_shard, "doc_id bigint, text_hash bigint, start int, end int"
            )
        )
        spans = stage(union_all(span_dfs))
    for table in staged_tables:
        table.discard()
    return spans


def _find_candidate_fragments(
    pieces: DataFrame, search: RepeatSearchSettings
) -> StagedTable:
    """Collect, per piece, the locations (``places``) of fragments whose anchor occurs more than once in the corpus."""
    schema = "doc_id bigint, text_hash bigint, origin int, anchor bigint, start int, end int, periodic boolean"
    locations = stage(
        pieces.mapInArrow(partial(_locate_fragments, search=search), schema)
    )
    anchor_stats = aggregate(
        locations.rows, ["anchor"], recurs="count(*) > 1 OR any(periodic)"
    )
    repeated_anchors = stage(anchor_stats.filter("recurs").select("anchor"))
    matched = attach(locations.rows, repeated_anchors, ["anchor"], "left_semi")
    candidates = stage(
        aggregate(
            matched,
            _PIECE_KEY,
            places="collect_set(struct(anchor, start, end, periodic))",
        )
    )
    locations.discard()
    repeated_anchors.discard()
    return candidates


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        F.when(F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")),
    )
    merged = aggregate(
        flagged.withColumn("start", F.max("opens").over(doc_window)),
        [*DOC_KEY, "start"],
        end="max(end)",
    )
    return aggregate(
        merged, DOC_KEY, spans="sort_array(collect_list(struct(start, end)))"
    )


def _locate_fragments(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for chunk in slices_by_weight(
            np.diff(get_string_buffers(batch["data"])[1]), _PIECE_WINDOWS
        ):
            data, offsets = get_string_buffers(batch["data"][chunk])
            anchor, first, last, periodic = _compute_fragments(data, offsets, search)
            piece_idx = np.searchsorted(offsets, first, "right") - 1
            parts.append(
                (
                    chunk.start + piece_idx,
                    anchor,
                    first - offsets[piece_idx],
                    last - offsets[piece_idx],
                    periodic,
                )
            )
        piece_idx, anchor, first, last, periodic = map(np.concatenate, zip(*parts))
        rows = batch.select(_PIECE_KEY).take(piece_idx)
        start, end = (
            (rows["origin"].to_numpy() + pos).astype(np.int32)
            for pos in (first, last + search.length)
        )
        fragment_columns = {
            "anchor": anchor,
            "start": start,
            "end": end,
            "periodic": periodic,
        }
        yield pa.record_batch(dict(zip(_PIECE_KEY, rows.columns)) | fragment_columns)


def _compute_fragments(
    data: np.ndarray, offsets: np.ndarray, search: RepeatSearchSettings
) -> tuple[np.ndarray, ...]:
    """Return each fragment's anchor, first and last window positions, and whether the anchor repeats within it."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(search.anchor_length):
        hashes = hashes[:-step] * np.uint64(_HASH_MULTIPLIER) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
    hashes = (hashes * np.uint64(_HASH_MULTIPLIER)).view(np.int64)
    hashes_per_window = search.length - search.anchor_length + 1
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    for step in _doubling_steps(hashes_per_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    minimizers &= _POSITION_MASK
    anchors = hashes[minimizers]
    run_starts = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets[:-1]
    )
    # In periodic text a run with the same anchor can be arbitrarily long, so split long runs too.
    split_counts = -(-np.diff(run_starts, append=len(anchors)) // hashes_per_window)
    first = np.repeat(run_starts, split_counts) + hashes_per_window * spread(
        np.zeros_like(split_counts), split_counts
    )
    piece_end = offsets[np.searchsorted(offsets, first, "right")]
    last = np.minimum(np.append(first[1:], len(anchors)) - 1, piece_end - search.length)
    first, last = first[first <= last], last[first <= last]
    return anchors[first], first, last, minimizers[first] != minimizers[last]


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts for combining neighbouring values until each covers ``window_size`` input values."""
    covered = 1
    while covered < window_size:
        yield min(covered, window_size - covered)
        covered *= 2


def _search_shard(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchSettings, spill_uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by repeated windows in the shard's singleton fragments."""
    with Scratch(spill_uri, search.memory_bytes) as scratch:
        locations = Spool(scratch)
        repeat_queue = PriorityQueue(scratch)

        def iter_blocks() -> Iterator[pa.BinaryArray]:
            for batch in batches:
                sizes = np.diff(get_string_buffers(batch["data"])[1]) + 1
                for chunk in slices_by_weight(sizes, 2 * scratch.batch_rows):
                    rows = batch.drop_columns("data").take(
                        np.arange(chunk.start, chunk.stop)
                    )
                    locations.append(rows.append_column("size", pa.array(sizes[chunk])))
                    yield batch["data"][chunk]

        prev_position = 0
        for positions, lcp in sort_suffixes(iter_blocks(), scratch):
            is_repeat, positions = lcp >= search.length, np.append(
                prev_position, positions
            )
            repeat_queue.push(
                pa.record_batch(
                    {
                        "key": positions[
                            np.append(is_repeat, False) | np.append(False, is_repeat)
                        ]
                    }
                )
            )
            prev_position = positions[-1]
        offsets = np.zeros(1, np.int64)
        for rows in locations.drain():
            offsets = np.cumsum(np.append(offsets[-1], rows["size"]))
            if repeats := repeat_queue.pop_below(offsets[-1]):
                yield _merge_windows_into_spans(
                    rows,
                    offsets,
                    pa.concat_batches(repeats)["key"].to_numpy(),
                    search.length,
                )


def _merge_windows_into_spans(
    rows: pa.RecordBatch, offsets: np.ndarray, windows: np.ndarray, length: int
) -> pa.RecordBatch:
    has_gap = np.diff(windows) > 1
    first = windows[np.append(True, has_gap)]
    last = windows[np.append(has_gap, True)]
    fragment_idx = np.searchsorted(offsets, first, "right") - 1
    rows = rows.take(fragment_idx)
    shift = rows["start"].fill_null(0).to_numpy() - offsets[fragment_idx]
    spans = [(pos + shift).astype(np.int32) for pos in (first, last + length)]
    return pa.record_batch(
        [*rows.select(DOC_KEY).columns, *spans], [*DOC_KEY, "start", "end"]
    ).filter(rows["start"].is_valid())
