"""Exact distance searches on the sphere, implemented as equi-joins on the cells of a 3D grid.

A chord is never longer than its arc, so the cells that overlap a search ball contain every point within its radius.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    cartesian_km,
    haversine_km,
    z_order,
)
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.columns import with_columns_evaluated_once
from hearthmart.operators.joins import attach
from hearthmart.operators.nearest import find_nearest_neighbors
from hearthmart.operators.skew import skew_join
from hearthmart.operators.vectors import to_matrix, to_vectors
from hearthmart.runtime.limits import shuffle_partitions
from hearthmart.runtime.workspace import StagedTable, stage

_XYZ_COLUMNS = ("x", "y", "z")
_GRID_CELL_KEYS = ["side", *(f"cube_{axis}" for axis in _XYZ_COLUMNS)]
_WITHIN_SEARCH_RADIUS = (
    " + ".join(
        f"({axis} - other_{axis}) * ({axis} - other_{axis})" for axis in _XYZ_COLUMNS
    )
    + " <= reach * reach"
)

# Maps an array of distances in km to their weights.
WeightFunction = Callable[[np.ndarray], np.ndarray]

POINTS_PER_BLOCK = 1_000
# Distances that round to the same meter are tied, so the search must extend slightly past the last candidate.
_TIE_MARGIN_KM = 0.002


def find_nearest_on_sphere(points: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find each point's ``k`` nearest neighbors within the radius, ordered by distance in whole meters, then by id."""
    return find_nearest_neighbors(points, k, partial(_search_grid, radius_km=radius_km))


def sum_within_radius(
    queries: DataFrame,
    sources: DataFrame,
    radius_km: float,
    weight: WeightFunction,
    width: int,
) -> DataFrame:
    """Sum the ``amounts`` of all sources whose ``position`` is within ``radius_km`` of each query ``position``.

    ``amounts`` is an array of ``width`` doubles. The result holds unweighted sums in ``plain`` and distance-weighted
    sums in ``weighted``. Query points must be distinct; those with no source in range are omitted.

    Every source in range contributes, so dense areas produce many pairs. To avoid materializing them as rows, each
    cell's queries and sources are split into blocks, and each pair of blocks is computed as one matrix product.
    """
    grid_cols = {"side": F.lit(2.0 * radius_km), "reach": F.lit(float(radius_km))}
    query_cells = _with_grid_cell(
        queries.select("position").withColumns(grid_cols), "position"
    )
    cell_points = query_cells.unionByName(
        _explode_overlapping_cells(sources.withColumns(grid_cols)),
        allowMissingColumns=True,
    )
    block_counts = aggregate(
        cell_points,
        _GRID_CELL_KEYS,
        across=f"ceil(count_if(amounts IS NULL) / {POINTS_PER_BLOCK})",
        down=f"ceil(count(amounts) / {POINTS_PER_BLOCK})",
    )
    block_points = attach(
        cell_points, block_counts.filter("across > 0 AND down > 0"), _GRID_CELL_KEYS
    )
    for block_col, split_condition in (
        ("across", "amounts IS NULL"),
        ("down", "amounts IS NOT NULL"),
    ):
        block_ids = f"if({split_condition}, array(pmod(xxhash64(position), {block_col})), sequence(0, {block_col} - 1))"
        block_points = block_points.withColumn(block_col, F.explode(F.expr(block_ids)))
    partial_sums = (
        block_points.select(
            *_GRID_CELL_KEYS, "across", "down", "position", *_XYZ_COLUMNS, "amounts"
        )
        # An explicit partition count stops Spark from coalescing partitions that are small but expensive to compute.
        .repartition(
            shuffle_partitions(block_points), *_GRID_CELL_KEYS, "across", "down"
        )
        .groupBy(*_GRID_CELL_KEYS, "across", "down")
        .applyInArrow(
            lambda block: _compute_block_sums(block, radius_km, weight),
            f"position {POSITION}, sums array<double>",
        )
    )
    unweighted, weighted = (
        ", ".join(f"sum(sums[{start + i}])" for i in range(width))
        for start in (0, width)
    )
    return aggregate(
        partial_sums,
        ["position"],
        plain=f"array({unweighted})",
        weighted=f"array({weighted})",
    )


def _compute_block_sums(
    block: pa.Table, radius_km: float, weight: WeightFunction
) -> pa.Table:
    queries = block.filter(block["amounts"].is_null())
    sources = block.filter(block["amounts"].is_valid())
    if not (len(queries) and len(sources)):
        return (
            block.select(["position", "amounts"])
            .rename_columns(["position", "sums"])
            .slice(0, 0)
        )
    query_xyz, source_xyz = (
        np.column_stack([points[axis] for axis in _XYZ_COLUMNS])
        for points in (queries, sources)
    )
    # Move the origin to a nearby point so the expanded squared distance loses negligible precision.
    query_xyz, source_xyz = query_xyz - query_xyz[0], source_xyz - query_xyz[0]
    squared_chords = (
        (query_xyz**2).sum(axis=1)[:, None]
        + (source_xyz**2).sum(axis=1)
        - 2 * query_xyz @ source_xyz.T
    )
    diameter = 2 * EARTH_RADIUS_KM
    in_range = squared_chords <= (diameter * np.sin(radius_km / diameter)) ** 2
    weights = np.zeros(in_range.shape)
    weights[in_range] = weight(
        diameter * np.arcsin(np.sqrt(np.abs(squared_chords[in_range])) / diameter)
    )
    # An infinite amount times a zero weight is NaN, which would corrupt the sums of out-of-range queries.
    amounts = np.nan_to_num(to_matrix(sources["amounts"]))
    sums = to_vectors(np.hstack([in_range @ amounts, weights @ amounts]))
    return pa.table({"position": queries["position"], "sums": sums}).filter(
        in_range.any(axis=1)
    )


def _search_grid(candidates: StagedTable, n: int, radius_km: float) -> DataFrame:
    """Find candidate neighbors within each site's own search radius, using finer grids in denser areas."""
    sites = stage(
        _with_search_radius(candidates.rows, n, radius_km), sides="collect_set(side)"
    )
    cell_sizes = sites.metrics["sides"] or [float(radius_km)]
    replicated = candidates.rows.selectExpr(
        "id AS other", "position AS other_position"
    ).withColumn("side", F.explode(F.lit(list(cell_sizes))))
    indexed_points = _with_grid_cell(replicated, "other_position", "other_")
    pairs = skew_join(
        indexed_points,
        _explode_overlapping_cells(sites.rows).hint("merge"),
        _GRID_CELL_KEYS,
    ).filter(_WITHIN_SEARCH_RADIUS)
    with_distances = with_columns_evaluated_once(
        pairs, distance=haversine_km("position", "other_position")
    )
    in_range = with_distances.filter(f"distance <= {radius_km}D")
    return in_range.selectExpr(
        "site", "other", "distance", "floor(distance * 1000 + 0.5D) AS sort_key"
    )


def _with_search_radius(candidates: DataFrame, n: int, radius_km: float) -> DataFrame:
    """Compute each site's search radius (``reach``) and grid cell size (``side``).

    Any ``n`` points give an upper bound on the n-th nearest distance; points adjacent in Z-order give a good one.
    """
    partitioned = candidates.withColumn(
        "curve", z_order("position")
    ).repartitionByRange("curve", "id")
    with_coords = partitioned.withColumns(
        {"run": F.spark_partition_id(), **cartesian_km("position")}
    )
    window_sql = f"PARTITION BY run ORDER BY curve, id ROWS BETWEEN {2 * n} PRECEDING AND {2 * n} FOLLOWING"
    squared_distance = " + ".join(
        f"({axis} - near.{axis}) * ({axis} - near.{axis})" for axis in _XYZ_COLUMNS
    )
    upper_bound = f"sqrt(get(sort_array(transform(nearby, near -> {squared_distance})), {n - 1})) + {_TIE_MARGIN_KM}D"
    return (
        with_coords.selectExpr(
            "*", f"collect_list(struct(x, y, z)) OVER ({window_sql}) AS nearby"
        )
        .filter("is_site")
        .selectExpr(
            "id AS site", "position", f"least({upper_bound}, {radius_km}D) AS reach"
        )
        .selectExpr(
            "*",
            f"2 * {radius_km}D / pow(4, floor(log(4, {radius_km}D / reach))) AS side",
        )
    )


def _explode_overlapping_cells(rows: DataFrame) -> DataFrame:
    rows = rows.withColumns(cartesian_km("position"))
    for axis in _XYZ_COLUMNS:
        cell_range = (
            f"sequence(floor(({axis} - reach) / side), floor(({axis} + reach) / side))"
        )
        rows = rows.selectExpr("*", f"explode({cell_range}) AS cube_{axis}")
    return rows


def _with_grid_cell(rows: DataFrame, position: str, prefix: str = "") -> DataFrame:
    rows = rows.withColumns(
        {prefix + axis: value for axis, value in cartesian_km(position).items()}
    )
    return rows.selectExpr(
        "*", *(f"floor({prefix}{axis} / side) AS cube_{axis}" for axis in _XYZ_COLUMNS)
    )
