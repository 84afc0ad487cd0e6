"""Two-hop reachability through shared groups, without materializing every pair in a large group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthmart.operators.aggregates import aggregate, drop_null_keys
from hearthmart.operators.joins import attach, union_all
from hearthmart.operators.skew import SaltedRows, skew_join
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import stage

# Groups with more targets than this are treated as large.
MAX_SMALL_GROUP_SIZE = 32


@dataclass(frozen=True)
class TargetSets:
    """Target sets shared by many sources, mapping ``source`` to ``bundle`` (the set id) and ``bundle`` to ``target``."""

    sources: DataFrame
    targets: DataFrame


@dataclass(frozen=True)
class Reachability:
    """The targets reachable from each source. Each appears once, in one of the source's ``bundles`` or in ``pairs``.

    ``bundles`` is None if there are no large groups.
    """

    bundles: TargetSets | None
    pairs: DataFrame


def compute_two_hop_reachability(
    in_edges: DataFrame,
    out_edges: DataFrame,
    size_threshold: int = MAX_SMALL_GROUP_SIZE,
) -> Reachability:
    """Join distinct ``source`` to ``via`` edges with distinct ``via`` to ``target`` edges. Ids must not be null.

    A source's largest group above ``size_threshold``, its *hub*, forms one target set. Additional targets from its other
    large groups form a second, shared by all sources with the same large groups. Only small groups expand into pairs.
    """
    large_groups = stage(
        aggregate(out_edges, ["via"], width="count(*)").filter(
            f"width > {size_threshold}"
        )
    )
    if not large_groups.count:
        return Reachability(
            None,
            skew_join(in_edges, out_edges, ["via"])
            .select("source", "target")
            .distinct(),
        )

    def find_non_hub_targets(edges: DataFrame) -> DataFrame:
        reachable = stage(
            skew_join(edges, out_edges, ["via"]).drop("via").distinct()
        ).rows
        return skew_join(
            reachable,
            out_edges.withColumnRenamed("via", "hub"),
            ["hub", "target"],
            "left_anti",
        ).drop("hub")

    sized_edges = attach(in_edges, large_groups.rows, ["via"], "left")
    set_hash = _target_set_id_sql(
        "rest", "bit_xor(xxhash64(1, via))", "bit_xor(xxhash64(2, via))"
    )
    source_hubs = aggregate(
        drop_null_keys(sized_edges, ["width"]),
        ["source"],
        hub="max_by(via, (width, via))",
        bundle=set_hash,
    )
    edges = stage(skew_join(sized_edges, source_hubs, ["source"], "left")).rows
    shared_edges = (
        edges.filter("width IS NOT NULL AND via != hub")
        .select("bundle", "hub", "via")
        .distinct()
    )
    shared_targets, small_group_pairs = run_concurrently(
        in_edges.sparkSession,
        lambda: stage(find_non_hub_targets(shared_edges)).rows,
        lambda: find_non_hub_targets(edges.filter("width IS NULL").drop("width")),
    )

    hub_edges = edges.filter("via = hub")
    hub_targets = attach(out_edges, hub_edges.select("via").distinct(), ["via"])
    hub_set_id = f"{_target_set_id_sql('hub', 'via')} AS bundle"
    target_sets = TargetSets(
        sources=hub_edges.selectExpr("source", hub_set_id).unionByName(
            hub_edges.select("source", "bundle")
        ),
        targets=hub_targets.selectExpr(hub_set_id, "target").unionByName(
            shared_targets
        ),
    )
    return Reachability(
        target_sets,
        skew_join(
            small_group_pairs, shared_targets, ["bundle", "target"], "left_anti"
        ).select("source", "target"),
    )


class NeighborAggregator:
    """Precomputes edges for repeated sums over each node's neighbors, the nodes it shares a group with.

    Values are propagated along weighted edges. Large groups are summed once per target set, and each member's own
    contribution is subtracted from its total.
    """

    def __init__(
        self,
        memberships: DataFrame,
        node: str,
        group: str,
        size_threshold: int = MAX_SMALL_GROUP_SIZE,
    ):
        self._node = node
        in_edges = (
            drop_null_keys(memberships, [node, group])
            .selectExpr(f"{node} AS source", f"{group} AS via")
            .distinct()
        )
        reachability = compute_two_hop_reachability(
            in_edges, in_edges.selectExpr("via", "source AS target"), size_threshold
        )
        pairs = reachability.pairs.filter("source != target")
        if reachability.bundles is None:
            hops = [_build_weighted_edges(pairs, "target", "source")]
        else:
            private_set_id = _target_set_id_sql("private", "source")
            node_to_set_edges = [
                _build_weighted_edges(pairs, "target", private_set_id),
                _build_weighted_edges(reachability.bundles.targets, "target", "bundle"),
                _build_weighted_edges(
                    reachability.bundles.sources.select("source").distinct(),
                    "source",
                    private_set_id,
                    weight=-1,
                ),
            ]
            set_to_node_edges = [
                _build_weighted_edges(
                    in_edges.select("source").distinct(), private_set_id, "source"
                ),
                _build_weighted_edges(reachability.bundles.sources, "bundle", "source"),
            ]
            hops = [union_all(node_to_set_edges), union_all(set_to_node_edges)]
        self._hops = [SaltedRows(stage(edges).rows, ["sender"]) for edges in hops]

    def sums(
        self, values: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum ``columns`` over each node's neighbors, grouped by ``by``. Empty sums may be 0, null or absent."""
        sum_exprs = {name: f"sum(weight * {name})" for name in columns}
        messages = values.selectExpr(f"{self._node} AS sender", *by, *columns)
        for edges in self._hops:
            messages = aggregate(
                edges.join(messages), ["receiver", *by], **sum_exprs
            ).withColumnRenamed("receiver", "sender")
        return messages.withColumnRenamed("sender", self._node)


def _target_set_id_sql(kind: str, high: str, low: str = "0L") -> str:
    return f"struct('{kind}' AS kind, bigint({high}) AS high, {low} AS low)"


def _build_weighted_edges(
    df: DataFrame, sender: str, receiver: str, weight: int = 1
) -> DataFrame:
    return df.selectExpr(
        f"{sender} AS sender", f"{receiver} AS receiver", f"{weight} AS weight"
    )
