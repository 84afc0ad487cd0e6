"""Exact maximum inner product search using a block matrix join on 8-bit quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. Within a tile,
multiplying the quantised matrices approximates every inner product with a known error bound. Only pairs whose upper
bound reaches the k-th largest lower bound are rescored with the original vectors, so no true neighbour is lost. The
per-tile top-k lists are then merged for each query.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmart.llm.arrays import slices_by_weight
from hearthmart.operators.aggregates import aggregate
from hearthmart.runtime.workspace import StagedTable, stage

# Up to this many dimensions, an int8 dot product stays below 2^24 and is exact in single precision.
_MAX_EXACT_DIMENSIONS = 1024
_CELLS_PER_BATCH = 1 << 20
_QUERIES_PER_BATCH = 1000


def find_nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the double-precision inner
    product, with ties broken by the smaller id. A query never matches its own id, and gets fewer than ``k`` rows if
    there are too few candidates. Rows are dropped if the id is null, or the vector is null, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Empty input gives an empty result. Each block holds about ``block_values`` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    staged_queries = _stage_valid_vectors(queries)
    staged_candidates = _stage_valid_vectors(candidates)
    n_tile_rows, n_tile_cols = (
        max(ceil(side.count * side.metrics["width"] / block_values), 1)
        for side in (staged_queries, staged_candidates)
    )
    left = staged_queries.rows.selectExpr(
        "*",
        f"int(pmod(xxhash64(id), {n_tile_rows})) AS tile_row",
        f"explode(sequence(0, {n_tile_cols - 1})) AS tile_column",
    )
    right = staged_candidates.rows.selectExpr(
        "*",
        f"explode(sequence(0, {n_tile_rows - 1})) AS tile_row",
        f"int(pmod(xxhash64(id), {n_tile_cols})) AS tile_column",
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k)

    return (
        left.groupBy("tile_row", "tile_column")
        .cogroup(right.groupBy("tile_row", "tile_column"))
        .applyInArrow(
            search, "query_id bigint, losses array<double>, ids array<bigint>"
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge_top_k, k=k),
            "query_id bigint, losses array<double>, ids array<bigint>",
        )
        .selectExpr("query_id", "losses", "posexplode(ids) AS (place, vec_id)")
        .selectExpr(
            "query_id", "place + 1 AS rank", "vec_id", "0D - losses[place] AS score"
        )
    )


class _QuantisedBlock(NamedTuple):
    """Vectors sorted by id. Each equals ``scale * (codes + error)``; the norms are in units of ``scale``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    code_norm: np.ndarray
    error_norm: np.ndarray


def _stage_valid_vectors(df: DataFrame) -> StagedTable:
    finite_condition = "forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    valid_rows = df.filter(
        f"vec_id IS NOT NULL AND {finite_condition} AND exists(embedding, x -> x != 0)"
    )
    embeddings = valid_rows.selectExpr("bigint(vec_id) AS id", "embedding")
    return stage(
        aggregate(embeddings, ["id"], vector="min(embedding)"),
        width="nvl(max(size(vector)), 0)",
    )


def _quantise(table: pa.Table, width: int) -> _QuantisedBlock:
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    list_array = table["vector"].combine_chunks()
    vectors = np.zeros((len(list_array), width))
    vectors[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    codes = np.rint(scaled)
    code_norm = np.linalg.norm(codes, axis=1)
    # The epsilon term covers rounding error in the double-precision products.
    error_norm = np.linalg.norm(scaled - codes, axis=1) + 1e-9 * code_norm
    return _QuantisedBlock(
        ids, vectors, codes.astype(np.int8), max_abs / 127, code_norm, error_norm
    )


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    results = []
    if len(query_table) and len(candidate_table):
        sides = (query_table, candidate_table)
        width = max(
            np.max(side["vector"].combine_chunks().value_lengths()) for side in sides
        )
        queries, candidates = (_quantise(side, width) for side in sides)
        for batch_slice in slices_by_weight(
            np.full(len(queries.ids), len(candidates.ids)), _CELLS_PER_BATCH
        ):
            batch = _QuantisedBlock(*(array[batch_slice] for array in queries))
            for query_id, vector, mask in zip(
                batch.ids, batch.vectors, _compute_candidate_mask(batch, candidates, k)
            ):
                # Sum strictly left to right so that identical vectors get identical scores in every tile.
                neg_scores = -np.cumsum(candidates.vectors[mask] * vector, axis=1)[
                    :, -1
                ]
                top_indices = np.argsort(neg_scores, kind="stable")[:k]
                results.append(
                    (
                        query_id,
                        neg_scores[top_indices],
                        candidates.ids[mask][top_indices],
                    )
                )
    return pa.Table.from_batches([_to_record_batch(results)])


def _compute_candidate_mask(
    queries: _QuantisedBlock, candidates: _QuantisedBlock, k: int
) -> np.ndarray:
    """Return a per-query mask of the candidates that could be in the top ``k`` given the error bounds."""
    products = np.zeros((len(queries.ids), len(candidates.ids)))
    for start in range(0, queries.codes.shape[1], _MAX_EXACT_DIMENSIONS):
        left, right = (
            side.codes[:, start : start + _MAX_EXACT_DIMENSIONS]
            for side in (queries, candidates)
        )
        products += left.astype(np.float32) @ right.astype(np.float32).T
    error_bounds = np.outer(
        queries.code_norm + queries.error_norm, candidates.error_norm
    )
    error_bounds += np.outer(queries.error_norm, candidates.code_norm)
    not_self = queries.ids[:, None] != candidates.ids
    lower_bounds = np.where(
        not_self, (products - error_bounds) * candidates.scale, -np.inf
    )
    kth = max(len(candidates.ids) - k, 0)
    return not_self & (
        (products + error_bounds) * candidates.scale
        >= np.partition(lower_bounds, kth, axis=1)[:, [kth]]
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's sorted per-tile lists into its top ``k``, two lists at a time to bound memory use."""

    def merge_by_query() -> Iterator[tuple]:
        for query_id, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("query_id"),
        ):
            top_k: list[tuple[float, int]] = []
            for row in rows:
                top_k = list(
                    islice(heapq.merge(top_k, zip(row["losses"], row["ids"])), k)
                )
            yield query_id, [neg_score for neg_score, _ in top_k], [
                vec_id for _, vec_id in top_k
            ]

    results = merge_by_query()
    while batch_rows := list(islice(results, _QUERIES_PER_BATCH)):
        yield _to_record_batch(batch_rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "losses": pa.list_(pa.float64()),
            "ids": pa.list_(pa.int64()),
        }
    )
    return pa.record_batch([[row[i] for row in rows] for i in range(3)], schema)
