"""Approximate nearest neighbor search for low-dimensional vectors using an inverted file (IVF) index.

Roughly sqrt(N) of the vectors are sampled as landmarks (cell centers). Each vector is indexed in the cell of its
nearest landmark and probes several of its nearest cells. The probe count is tuned on the data, so recall holds at any
scale. Cells are smaller in dense regions, and reported distances are exact.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.nearest import find_nearest_neighbors
from hearthmart.operators.selection import top_per_key
from hearthmart.operators.vectors import to_matrix, to_vectors
from hearthmart.runtime.limits import task_limit
from hearthmart.runtime.workspace import StagedTable, stage

_MIN_PROBES = 16
_RECALL_SAMPLE_SIZE = 500
_DISTANCES_PER_BATCH = 1_000_000


def find_approximate_neighbors(
    points: DataFrame, k: int, cell_size: int = 400, recall: float = 0.97
) -> DataFrame:
    """Find each point's approximate ``k`` nearest neighbors by Euclidean distance, targeting at least ``recall``.

    Cells hold at least ``cell_size`` points on average.
    """
    return find_nearest_neighbors(
        points, k, partial(_search_cells, cell_size=cell_size, recall=recall)
    )


def tune_search_params(
    candidates: StagedTable, n: int, cell_size: int, recall: float
) -> tuple[np.ndarray, int]:
    """Return the landmarks and the number of probes needed to reach ``recall`` on a sample of query points."""

    def sample_vectors(size: int, seed: int) -> np.ndarray:
        sampled = (
            candidates.rows.filter("is_site")
            .orderBy(F.xxhash64("id", F.lit(seed)))
            .limit(size)
        )
        return np.array([row.position for row in sampled.select("position").collect()])

    landmarks = sample_vectors(
        min(candidates.count // cell_size, 2 * isqrt(candidates.count)) + 1, 0
    )
    queries = sample_vectors(_RECALL_SAMPLE_SIZE, 1)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors in (to_matrix(batch["position"]) for batch in filter(len, batches)):
            indices, distances = _brute_force_knn(queries, vectors, n)
            query_ids = np.repeat(np.arange(len(queries)), indices.shape[1])
            positions = to_vectors(vectors[indices.ravel()])
            yield pa.record_batch(
                {
                    "trial": query_ids,
                    "distance": distances.ravel(),
                    "position": positions,
                }
            )

    batch_neighbors = candidates.rows.mapInArrow(
        search_batches, "trial bigint, distance double, position array<double>"
    )
    ground_truth = top_per_key(batch_neighbors, ["trial"], ["distance"], n, "place")
    required_probes = []
    for row in ground_truth.filter("place > 1").collect():
        neighbor_cell = np.linalg.norm(landmarks - row.position, axis=1).argmin()
        distances = np.linalg.norm(landmarks - queries[row.trial], axis=1)
        required_probes.append(np.count_nonzero(distances <= distances[neighbor_cell]))
    # Every cell holds at least its landmark, so n probes always find n candidates.
    return landmarks, max(
        int(np.quantile(required_probes or [0], recall, method="higher")),
        _MIN_PROBES,
        n,
    )


def _search_cells(
    candidates: StagedTable, n: int, cell_size: int, recall: float
) -> DataFrame:
    df = candidates.rows
    landmarks, probes = tune_search_params(candidates, n, cell_size, recall)
    assign_cells = partial(
        _assign_cells,
        landmarks=df.sparkSession.sparkContext.broadcast(landmarks),
        probes=probes,
    )
    assigned = stage(
        df.mapInArrow(
            assign_cells,
            "id bigint, position array<double>, is_site boolean, cells array<bigint>",
        )
    )
    indexed_points = assigned.rows.selectExpr(
        "id", "position", "true AS resident", "cells[0] AS cell"
    )
    cell_points = indexed_points.union(
        assigned.rows.filter("is_site").selectExpr(
            "id", "position", "false", "explode(cells)"
        )
    )
    # Split oversized cells into tiles, each pairing a subset of the indexed points with a subset of the queries.
    tile_size = task_limit(df) // 2
    tile_counts = {
        "down": f"int(count_if(resident) / {tile_size}) + 1",
        "across": f"int(count_if(NOT resident) / {tile_size}) + 1",
    }
    row_start = "pmod(hash(id), down) * across"
    col_start = "pmod(hash(id), across)"
    tile_ids = f"if(resident, sequence({row_start}, {row_start} + across - 1), sequence({col_start}, down * across - 1, across))"
    neighbors = (
        cell_points.join(
            stage(aggregate(cell_points, ["cell"], **tile_counts)).lookup, "cell"
        )
        .selectExpr(*cell_points.columns, f"explode({tile_ids}) AS tile")
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, n),
            "site bigint, other bigint, distance double",
        )
    )
    return neighbors.selectExpr("*", "distance AS sort_key")


def _assign_cells(
    batches: Iterator[pa.RecordBatch], landmarks: Broadcast, probes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cells, _ = _brute_force_knn(
            to_matrix(batch["position"]), landmarks.value, probes
        )
        yield batch.append_column("cells", to_vectors(cells))


def _search_tile(tile: pa.Table, n: int) -> pa.Table:
    ids = tile["id"].to_numpy()
    vectors = to_matrix(tile["position"])
    is_indexed = tile["resident"].to_numpy()
    indices, distances = _brute_force_knn(vectors[~is_indexed], vectors[is_indexed], n)
    query_ids = np.repeat(ids[~is_indexed], indices.shape[1])
    return pa.table(
        {
            "site": query_ids,
            "other": ids[is_indexed][indices].ravel(),
            "distance": distances.ravel(),
        }
    )


def _brute_force_knn(
    queries: np.ndarray, targets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``n`` nearest targets, nearest first."""
    n = min(n, len(targets))
    indices = np.empty((len(queries), n), dtype=np.int64)
    if n:
        # Centering avoids catastrophic cancellation in the expanded squared distance when vectors are close together.
        center = targets.mean(axis=0)
        batch_size = _DISTANCES_PER_BATCH // len(targets) + 1
        centered = targets - center
        half_norms = (centered**2).sum(axis=1) / 2
        for start in range(0, len(queries), batch_size):
            scores = (
                half_norms - (queries[start : start + batch_size] - center) @ centered.T
            )
            indices[start : start + batch_size] = np.argpartition(
                scores, n - 1, axis=1
            )[:, :n]
    distances = np.linalg.norm(targets[indices] - queries[:, None], axis=2)
    order = np.argsort(distances, axis=1)
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )
