"""Shared nearest-neighbor logic that caps the candidates per position, so duplicate points add little search cost."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.selection import top_per_key
from hearthmart.operators.skew import skew_join
from hearthmart.runtime.workspace import StagedTable, stage

# Takes candidates (``id``, ``position``, ``is_site``) and a count n. Returns at least the n nearest candidates for
# each site, including the site itself, as rows of ``site``, ``other``, ``distance`` and the distance's ``sort_key``.
Search = Callable[[StagedTable, int], DataFrame]


def find_nearest_neighbors(points_df: DataFrame, k: int, search: Search) -> DataFrame:
    """Find the ``k`` nearest neighbors of each point (``id``, ``position``), excluding the point itself.

    Returns rows of ``id``, ``place`` (the neighbor's rank), ``other`` (its id) and ``distance``.

    Ties are broken by lowest id, so only the ``k + 1`` lowest ids at a position can be returned as neighbors. The
    lowest is the position's *site*: the query point whose results are reused for every point at that position.
    """
    points_df = stage(points_df).rows
    ranked_df = top_per_key(points_df, ["position"], ["id"], k + 1, "twin")
    candidates = stage(ranked_df.selectExpr("id", "position", "twin = 1 AS is_site"))
    nearest_df = top_per_key(
        search(candidates, k + 1), ["site"], ["sort_key", "other"], k + 1, "rank"
    )
    neighbors_df = aggregate(
        nearest_df,
        ["site"],
        nearest="sort_array(collect_list(struct(rank, other, distance)))",
    )
    sites_df = candidates.rows.filter("is_site").selectExpr("id AS site", "position")
    joined_df = skew_join(
        points_df,
        sites_df.join(neighbors_df.hint("merge"), "site").hint("merge"),
        ["position"],
    )
    return joined_df.selectExpr(
        "id",
        f"posexplode(slice(filter(nearest, entry -> entry.other != id), 1, {k})) AS (offset, entry)",
    ).selectExpr("id", "offset + 1 AS place", "entry.other", "entry.distance")
