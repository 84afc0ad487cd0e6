"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Uses the anchor points algorithm, with the codewords of a covering code as anchors (Afrati, Das Sarma, Menestrina,
Parameswaran and Ullman: Fuzzy joins using MapReduce, 2012). Each fingerprint is indexed under its nearest anchor and
probes every anchor within the covering radius plus the distance threshold. By the triangle inequality, the probes
include the nearest anchor of every matching fingerprint.

A radius-1 code over all 64 bits would need ten thousand probes per fingerprint, so each half is covered by the
perfect Hamming code of length 31 instead. Matching fingerprints are within half the threshold in at least one half.
A threshold of 3 then needs 32 probes, distributed over 134 million anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmart.llm.arrays import slices_by_weight, spread
from hearthmart.llm.documents import (
    DOC_KEY,
    TOKEN_PATTERN,
    join_to_deduplicated_documents,
    select_keyed_texts,
    unpack_rows,
)
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.graphs import find_component_roots, connected_components
from hearthmart.operators.joins import attach
from hearthmart.runtime.workspace import stage

_CODE_LENGTH = 31
_PARITY_BITS = 5
_PAIRS_PER_BATCH = 1 << 20


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return one row per document with ``DOC_KEY``, its 64-bit ``fingerprint`` and its input row count ``n_rows``.

    A fingerprint bit is set if it is set in more than half of the XXH64 shingle hashes, counting repeated shingles.
    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    words_expr = f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), {TOKEN_PATTERN}, 0)"
    shingle_args = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    hashes = (
        select_keyed_texts(docs)
        .selectExpr(*DOC_KEY, f"{words_expr} AS words")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS start",
        )
        .selectExpr(
            *DOC_KEY,
            "start",
            f"IF(size(words) = 0, 0L, xxhash64(concat_ws(' ', {shingle_args}))) AS hash",
        )
    )
    # Each sum packs the counters for two bit positions, one in each 32-bit half of a long.
    vote_aggs = {
        f"votes{bit}": f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}L)"
        for bit in range(32)
    }
    bit_counts = aggregate(
        hashes,
        DOC_KEY,
        n_rows="count_if(start = 0)",
        half="count(*) div 2",
        **vote_aggs,
    )
    fingerprint_expr = " | ".join(
        f"shiftleft(bigint(votes{bit} % {1 << 32}L > half) | shiftleft(bigint(votes{bit} >> 32 > half), 32), {bit})"
        for bit in range(32)
    )
    return bit_counts.selectExpr(
        *DOC_KEY, f"{fingerprint_expr} AS fingerprint", "n_rows"
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_side: int = 1024,
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with ``component_id`` and ``is_representative`` columns added.

    Groups are the connected components formed by linking fingerprints that differ in at most ``max_distance`` bits.
    A group's id is its minimum ``doc_id``, which is null only if all its ids are null. That document is the
    representative, with ties broken by text hash. All texts with no words, including nulls, share a group.
    Fingerprints are deduplicated before comparison, so exact copies add no comparison cost.
    """
    if max_distance < 0 or tile_side < 1:
        raise ValueError(
            "max_distance must not be negative, and tile_side must be at least 1"
        )
    fingerprints = stage(compute_fingerprints(docs, shingle_words)).rows
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    distinct_fingerprints = stage(
        aggregate(fingerprints, ["fingerprint"], leader=f"min({sort_key})")
    ).rows
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, tile_side)
    )
    labelled = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    ).selectExpr("fingerprint", "leader", "nvl(component, fingerprint) AS component")
    representatives = aggregate(labelled, ["component"], leader="min(leader)")
    representative_lookup = attach(
        labelled.drop("leader"), representatives, ["component"]
    ).drop("component")
    return attach(fingerprints, representative_lookup, ["fingerprint"]).selectExpr(
        *fingerprints.columns,
        "leader.doc_id AS component_id",
        f"leader = {sort_key} AS is_representative",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one representative row per near-duplicate group, passing ``options`` to ``group_near_duplicates``.

    If the representative appears in several rows, the row whose JSON sorts first is kept. All columns pass through,
    and empty input produces an empty result.
    """
    representatives = stage(
        group_near_duplicates(docs, **options)
        .filter("is_representative")
        .select(*DOC_KEY, "n_rows")
    )
    return unpack_rows(join_to_deduplicated_documents(docs, representatives.lookup))


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all pairs within ``max_distance``.

    Skewed anchors are split into tiles of about ``tile_side`` indexed rows by ``tile_side`` probe rows. Each task
    reduces its matches to a spanning forest to avoid emitting every pair in a dense cluster of fingerprints.
    """
    assignments = _assign_anchors(distinct_fingerprints, max_distance // 2)
    grid_sizes = aggregate(
        assignments,
        ["anchor"],
        down=f"int(ceil(count_if(resident) / {tile_side}))",
        across=f"int(ceil(count_if(NOT resident) / {tile_side}))",
    )
    hot_anchors = stage(
        grid_sizes.filter("across > 1").selectExpr(
            "anchor", "greatest(down, 1) AS down", "across"
        )
    )
    row_offset = "pmod(hash(fingerprint), down) * across"
    column_offset = "pmod(hash(fingerprint), across)"
    tiles_expr = f"""CASE WHEN across IS NULL THEN array(0)
                     WHEN resident THEN sequence({row_offset}, {row_offset} + across - 1)
                     ELSE sequence({column_offset}, down * across - 1, across) END"""
    return (
        assignments.join(hot_anchors.lookup, "anchor", "left")
        .selectExpr("*", f"explode({tiles_expr}) AS piece")
        .selectExpr(
            "shiftleft(bigint(piece), 32) | anchor AS tile", "resident", "fingerprint"
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_tile_edges, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def _assign_anchors(distinct_fingerprints: DataFrame, threshold: int) -> DataFrame:
    """For each fingerprint half, emit one indexed row (``resident``) and a probe row for every ``anchor`` in range.

    A word's syndrome is the XOR of i + 1 over its set bits i. Flipping any set of bits with the same syndrome
    produces a codeword.
    """
    flip_masks: list[list[int]] = [[] for _ in range(1 << _PARITY_BITS)]
    for distance in range(threshold + 2):
        for bits in combinations(range(_CODE_LENGTH), distance):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    # The mask for the nearest anchor comes first, and is repeated to produce the indexed row.
    masks_sql = ", ".join(
        f"array({', '.join(map(str, [masks[0], *masks]))})" for masks in flip_masks
    )
    parity_masks = (
        sum(1 << bit for bit in range(_CODE_LENGTH) if bit + 1 >> i & 1)
        for i in range(_PARITY_BITS)
    )
    syndrome_expr = " + ".join(
        f"bit_count(word & {mask}) % 2 * {1 << i}"
        for i, mask in enumerate(parity_masks)
    )
    return (
        distinct_fingerprints.selectExpr("fingerprint", "explode(array(0, 1)) AS half")
        .selectExpr(
            "*",
            f"shiftrightunsigned(fingerprint, 32 * half) & {(1 << _CODE_LENGTH) - 1} AS word",
        )
        .selectExpr(
            "*", f"posexplode(array({masks_sql})[{syndrome_expr}]) AS (place, flip)"
        )
        .selectExpr(
            f"half * {1 << _CODE_LENGTH}L + (word ^ flip) AS anchor",
            "place = 0 AS resident",
            "fingerprint",
        )
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each tile from batches sorted by tile.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        assignments = pa.concat_batches([*pending, batch])
        tiles = assignments["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield from _build_spanning_forest(assignments[:last_tile_start], max_distance)
        pending = [assignments[last_tile_start:]]
    for assignments in pending:
        yield from _build_spanning_forest(assignments, max_distance)


def _build_spanning_forest(
    assignments: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    tiles, is_indexed, fingerprints = (
        column.to_numpy(zero_copy_only=False) for column in assignments.columns
    )
    indexed = fingerprints[is_indexed]
    probes = fingerprints[~is_indexed]
    starts, ends = (
        np.searchsorted(tiles[~is_indexed], tiles[is_indexed], side)
        for side in ("left", "right")
    )
    for chunk in slices_by_weight(ends - starts, _PAIRS_PER_BATCH):
        a = np.repeat(indexed[chunk], ends[chunk] - starts[chunk])
        b = probes[spread(starts[chunk], ends[chunk])]
        is_match = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        nodes, endpoints = np.unique(
            np.concatenate([a[is_match], b[is_match]]), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
