"""Connected components and nearest-seed search on graphs of any size and depth. Each iteration's result is staged."""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach, union_all
from hearthmart.operators.skew import skew_join
from hearthmart.runtime.limits import task_limit
from hearthmart.runtime.workspace import stage

# Small enough to keep all cores busy on a modest graph, large enough to contain most neighborhoods.
_EDGES_PER_RANGE = 100_000
_MAX_RANGES = 32


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by the edges ``a``-``b`` with a ``component`` id, one of its member nodes.

    Each iteration range-partitions the edges by id and contracts each partition's local components to their roots.
    Only nodes assigned multiple roots produce edges for the next iteration, so ids with geographic locality, such as
    tract numbers, produce almost none. Roots are chosen by hash, so any other graph still loses a constant fraction of
    its nodes per iteration (Bögeholz, Brand and Todor: In-database connected component analysis, 2020).
    """
    remaining_edges = stage(_normalize_edges(edges_df))
    contractions: list[DataFrame] = []
    while remaining_edges.count:
        num_partitions = ceil(
            2 * remaining_edges.count / min(_EDGES_PER_RANGE, task_limit(edges_df))
        )
        symmetric_df = remaining_edges.rows.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        partitioned_df = (
            symmetric_df.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else symmetric_df.repartition(1)
        )
        hashed_df = partitioned_df.selectExpr(
            "*",
            *(f"xxhash64({len(contractions)}, {col}) AS {col}_hash" for col in "ab"),
        )
        roots_df = stage(
            hashed_df.mapInArrow(_contract_edges, "node bigint, root bigint")
        ).rows
        remaining_edges.discard()
        contractions.append(aggregate(roots_df, ["node"], leader="min(root)"))
        if num_partitions == 1:
            break
        remaining_edges = stage(
            _normalize_edges(
                roots_df.join(contractions[-1], "node").selectExpr(
                    "root AS a", "leader AS b"
                )
            )
        )
    components_df = (contractions.pop() if contractions else remaining_edges.rows).toDF(
        "node", "component"
    )
    for leaders_df in reversed(contractions):
        joined_df = skew_join(
            leaders_df, components_df.toDF("leader", "component"), ["leader"], "left"
        )
        components_df = stage(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        ).rows
    return components_df


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node connected to each of ``0 .. num_nodes - 1`` by the undirected edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def find_nearest_seeds(memberships_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Find each reachable ``node``'s nearest ``seed`` and its distance in ``hops``, breaking ties by lowest seed.

    ``memberships_df`` must have non-null ``node`` and ``via`` columns; nodes that share a ``via`` are one hop apart.
    The multi-source breadth-first search traverses these groups, so it never materializes node pairs. ``seeds_df``
    must have distinct ``node`` values.

    The memberships are staged once. Each iteration joins the frontier to them and stages only the unvisited nodes,
    which are those absent from the previous two frontiers.
    """
    graph = stage(memberships_df.distinct())
    frontier = stage(
        seeds_df.join(graph.rows.select("node").distinct(), "node").selectExpr(
            "node", "node AS seed"
        )
    )
    result_dfs, recent_frontiers = [], [frontier]
    for hops in count():
        result_dfs.append(frontier.rows.withColumn("hops", F.lit(hops)))
        if not frontier.count:
            break
        if len(result_dfs) == _MAX_RANGES:
            result_dfs = [stage(union_all(result_dfs)).rows]
        group_seeds = stage(
            aggregate(attach(graph.rows, frontier, ["node"]), ["via"], seed="min(seed)")
        )
        neighbors_df = aggregate(
            attach(graph.rows, group_seeds, ["via"]), ["node"], seed="min(seed)"
        )
        for visited in recent_frontiers:
            neighbors_df = neighbors_df.join(visited.lookup, "node", "left_anti")
        frontier = stage(neighbors_df)
        recent_frontiers = [recent_frontiers[-1], frontier]
        group_seeds.discard()
    graph.discard()
    return union_all(result_dfs)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        # The hash is bijective on 64-bit integers, so it uniquely identifies the node.
        hashes = np.concatenate([edges["a_hash"], edges["b_hash"]])
        _, first_indices, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_component_roots(len(nodes), *np.split(endpoints, 2))
                ],
            }
        )
