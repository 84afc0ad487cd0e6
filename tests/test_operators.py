"""Test the generic operators against brute-force reference implementations."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthmart.functions.numbers import quantize_values
from hearthmart.operators import spatial
from hearthmart.operators.gaussian import fit_gaussian
from hearthmart.operators.graphs import connected_components, find_nearest_seeds
from hearthmart.operators.joins import as_of_join, full_outer_join_all
from hearthmart.operators.ranking import aggregate_with_median, with_rank
from hearthmart.operators.reach import NeighborAggregator, compute_two_hop_reachability
from hearthmart.operators.selection import deduplicate_with_tolerance, first_per_key
from hearthmart.operators.similarity import find_approximate_neighbors
from hearthmart.operators.skew import transform_by_group_size, skew_join
from hearthmart.operators.spatial import find_nearest_on_sphere, sum_within_radius
from hearthmart.runtime.limits import TASK_LIMIT_SETTING
from hearthmart.runtime.settings import session_settings
from tests.comparison import assert_same_table, rows_of
from tests.tables import make_df, prices

POINTS_SCHEMA = "id bigint, position struct<latitude: double, longitude: double>"


@pytest.fixture(params=["ordinary", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("tight_limits")


def reference_haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(np.radians, (a, b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def make_scattered_points():
    """Generate clusters from centimetres to kilometres wide, plus coincident, polar and antimeridian points."""
    rng = Random(1)
    spreads = [0, 1e-6, 1e-4, 0.01, 0.5]
    positions = [
        (40 + rng.uniform(-s, s), -100 + rng.uniform(-s, s))
        for s in spreads
        for _ in range(50)
    ]
    positions += [(90 - rng.random() / 5, rng.uniform(-180, 180)) for _ in range(20)]
    positions += [
        (rng.random() / 5, rng.choice([-1, 1]) * (180 - rng.random() / 5))
        for _ in range(20)
    ]
    rng.shuffle(positions)
    return list(enumerate([*positions, (-60.0, 0.0)]))


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_first_per_key_keeps_entire_row_including_nulls(spark, kind):
    df = make_df(
        spark,
        "key int, pos int, value int",
        [(1, 5, 7), (1, 2, None), (None, 4, 8), (None, 9, None)],
    )
    result_df = first_per_key(
        df.withColumn("value", F.col("value").cast(kind)), ["key"], ["pos"]
    )
    assert rows_of(result_df.selectExpr("key", "pos", "int(value)")) == [
        (None, 4, 8),
        (1, 2, None),
    ]


def test_full_outer_join_all_matches_chained_joins(spark):
    a = make_df(spark, "zip int, a double", [(1, 1.0), (2, None)])
    b = make_df(spark, "zip int, b double", [(2, -2.0), (3, 3.0)])
    c = make_df(spark, "zip int, c double", [(3, None), (4, None)])
    assert_same_table(
        full_outer_join_all([a, b, c], ["zip"]),
        a.join(b, "zip", "full").join(c, "zip", "full"),
    )


def test_deduplication_tolerates_float_noise_at_rounding_boundary(spark):
    boundary = math.pi * (1 + 2.0**-33)
    df = prices(
        spark, *((step, boundary * (1 + step * 1e-15)) for step in range(-300, 300))
    )
    assert df.select(quantize_values(["price"], 1 / math.pi)).distinct().count() == 2
    assert rows_of(deduplicate_with_tolerance(df, ["price"], ["zip"]), "zip") == [
        (-300,)
    ]


@pytest.mark.usefixtures("either_plan")
def test_ranks_and_medians(spark):
    rng = Random(2)
    group_sizes = {"hot": 200, "odd": 51, None: 40, "small": 4, "single": 1}
    rows = [
        (key, rng.choice([None, 5, rng.randint(-30, 30)]))
        for key in group_sizes
        for _ in range(group_sizes[key])
    ]
    rows += [("blank", None)] * 20
    values_by_key = {
        key: [v for k, v in rows if k == key and v is not None] for key, _ in rows
    }
    df = make_df(spark, "key string, value double", rows)

    ranked = with_rank(
        df.filter("value IS NOT NULL"), ["key"], ["value"], "rank"
    ).collect()
    assert len(ranked) == sum(map(len, values_by_key.values()))
    assert all(
        row.rank == 1 + sum(value < row.value for value in values_by_key[row.key])
        for row in ranked
    )
    medians = dict(
        aggregate_with_median(df, ["key"], "value", "median", rows="count(*)")
        .drop("rows")
        .collect()
    )
    assert medians == {
        key: statistics.median(group) if group else None
        for key, group in values_by_key.items()
    }


@pytest.mark.usefixtures("tight_limits")
def test_skew_join_spreads_hot_key_across_partitions_and_matches_plain_join(spark):
    left_df = spark.range(3_000).selectExpr(
        "if(id < 2000, 0, nullif(id % 50, 1)) AS key", "id"
    )
    right_df = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    joined_df = skew_join(left_df, right_df, ["key"], "left")
    assert_same_table(joined_df, left_df.join(right_df, "key", "left"))
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.usefixtures("either_plan")
def test_as_of_join_handles_arbitrary_dates(spark):
    rng, start = Random(3), date(2020, 1, 1)
    history = {
        (rng.randrange(3), start + timedelta(rng.randrange(400))) for _ in range(40)
    }
    rows = [
        (key, start + timedelta(days)) for key in range(4) for days in range(-40, 500)
    ]
    joined_df = as_of_join(
        make_df(spark, "key int, day date", rows),
        make_df(spark, "key int, since date", history),
        ["key"],
        at="day",
        since="since",
        latest=max(since for _, since in history),
    )
    expected = [
        (key, day, max((s for k, s in history if k == key and s <= day), default=None))
        for key, day in rows
    ]
    assert rows_of(joined_df) == expected


def test_large_overlapping_groups_are_not_expanded_into_pairs(spark):
    first_df = spark.range(4_000).selectExpr("id", "0L")
    second_df = spark.range(1_000, 5_000).selectExpr("id", "1L")
    memberships_df = first_df.union(second_df).toDF("source", "via")

    reachability = compute_two_hop_reachability(
        memberships_df, memberships_df.selectExpr("via", "source AS target")
    )

    assert reachability.pairs.isEmpty()
    assert reachability.bundles.targets.count() == 4_000 + 4_000 + 1_000
    bundle_sizes_df = reachability.bundles.sources.join(
        reachability.bundles.targets.groupBy("bundle").count(), "bundle"
    )
    target_counts_df = bundle_sizes_df.groupBy("source").agg(
        F.sum("count").alias("targets")
    )
    assert rows_of(target_counts_df.groupBy("targets").count()) == [
        (4_000, 2_000),
        (5_000, 3_000),
    ]


@pytest.mark.parametrize("narrow", [1, 4, 1_000])
def test_each_neighbor_is_summed_once_across_overlapping_groups(spark, narrow):
    rng = Random(4)
    memberships = [
        (rng.randrange(40), rng.choice([0, 1, rng.randrange(25)])) for _ in range(110)
    ]
    groups = defaultdict(set)
    for node, group in memberships:
        groups[node].add(group)
    expected = {
        a: sum(2**b for b in groups if b != a and groups[a] & groups[b]) for a in groups
    }

    df = make_df(spark, "node bigint, area bigint", [*memberships, (1, None)])
    aggregator = NeighborAggregator(df, "node", "area", narrow)
    sums = dict(
        aggregator.sums(
            spark.range(40).selectExpr("id AS node", "1L << int(id) AS bit"), ["bit"]
        ).collect()
    )
    assert {node: sums.get(node) or 0 for node in groups} == expected


@pytest.mark.usefixtures("either_plan")
def test_connected_components_of_long_chain_star_and_pairs(spark):
    nodes = Random(5).sample(range(-(2**40), 2**40), 460)
    chain = nodes[:300]
    star = nodes[300:400]
    pairs = list(zip(nodes[400::2], nodes[401::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
        (None, chain[0]),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == set(
        map(frozenset, [chain, star, *pairs])
    )


@pytest.mark.usefixtures("either_plan")
def test_nearest_seeds_along_a_chain(spark):
    chain = [(node, via) for node in range(13) for via in (node, node + 1)]
    memberships_df = make_df(
        spark, "node bigint, via bigint", [*chain, *chain, (50, 50), (51, 50)]
    )
    result_df = find_nearest_seeds(
        memberships_df, make_df(spark, "node bigint", [(0,), (12,), (99,)])
    )
    assert rows_of(result_df) == [
        (node, 0 if node <= 6 else 12, min(node, 12 - node)) for node in range(13)
    ]


def test_nearest_neighbors_on_sphere_match_brute_force(spark):
    points, expected = make_scattered_points(), []
    for point_id, position in points:
        distances = [
            (reference_haversine_km(position, other_position), other_id)
            for other_id, other_position in points
            if other_id != point_id
        ]
        candidates = sorted(
            (round(km * 1000), other_id, km) for km, other_id in distances if km <= 25
        )
        for rank, (_, other_id, km) in enumerate(candidates[:5], 1):
            expected.append((point_id, rank, other_id, pytest.approx(km, abs=1e-9)))
    assert (
        rows_of(find_nearest_on_sphere(make_df(spark, POINTS_SCHEMA, points), 5, 25))
        == expected
    )


@pytest.mark.parametrize("block", [1_000, 7])
def test_sum_within_radius_counts_each_source_once(spark, monkeypatch, block):
    monkeypatch.setattr(spatial, "POINTS_PER_BLOCK", block)
    points = make_scattered_points()
    points_df = make_df(spark, POINTS_SCHEMA, points)
    sources_df = points_df.filter("id % 2 = 1").selectExpr(
        "position", "array(double(id)) AS amounts"
    )

    sums_df = sum_within_radius(
        points_df.select("position").distinct(),
        sources_df,
        10,
        lambda km: 1 + km**2,
        width=1,
    )

    expected = {}
    for _, center in points:
        neighbors = [
            (source_id, km)
            for source_id, source_position in points[1::2]
            if (km := reference_haversine_km(center, source_position)) <= 10
        ]
        if neighbors:
            amounts, distances = np.transpose(neighbors)
            expected[center] = pytest.approx(
                [amounts.sum(), amounts @ (1 + distances**2)]
            )
    assert {
        tuple(position): unweighted + weighted
        for position, unweighted, weighted in sums_df.collect()
    } == expected


def test_approximate_neighbors_have_high_recall(spark):
    vectors = np.random.default_rng(6).normal(size=(3_000, 12)) * np.geomspace(
        1, 0.1, 12
    )
    vectors[:1_000] = vectors[0]
    df = make_df(
        spark, "id bigint, position array<double>", enumerate(vectors.tolist())
    )

    result = np.array(rows_of(find_approximate_neighbors(df, 5, cell_size=20))).reshape(
        3_000, 5, 4
    )

    neighbor_ids = result[:, :, 2].astype(int)
    distances = result[:, :, 3]
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(vectors[neighbor_ids] - vectors[:, None], axis=2)
    )
    assert all(
        len({vector_id, *neighbors}) == 6
        for vector_id, neighbors in enumerate(neighbor_ids)
    )
    assert (np.diff(distances) >= 0).all()
    assert neighbor_ids[2].tolist() == [0, 1, 3, 4, 5]
    assert (distances <= kth_distances[:, None] + 1e-12)[1_000:].mean() >= 0.95


@pytest.mark.parametrize("in_memory", [100, 1, 0])
def test_fit_gaussian_recovers_parameters_when_large_values_are_missing(
    spark, in_memory
):
    mean, covariance = [1, 5], [[1, 0.8], [0.8, 1]]
    sample = np.random.default_rng(7).multivariate_normal(mean, covariance, 20_000)
    rows = [([a, None if a > 1.7 else b],) for a, b in sample.tolist()]

    model = fit_gaussian(
        make_df(spark, "vector array<double>", rows), "vector", 2, in_memory=in_memory
    )

    np.testing.assert_allclose(model.mean, mean, atol=0.03)
    np.testing.assert_allclose(model.covariance, covariance, atol=0.05)
    np.testing.assert_allclose(
        np.ravel(model.fill(np.array([[2, np.nan]]))), [2, 5.8, 0, 0.36], atol=0.03
    )


def test_hot_key_is_detected_in_highly_compressed_file(spark, tmp_path):
    spark.range(2_000_000).selectExpr("least(id, 1) AS key").write.parquet(
        str(tmp_path / "keys")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "keys").iterdir()) < 100_000
    df = spark.read.parquet(str(tmp_path / "keys"))
    hot_keys_df = transform_by_group_size(
        df,
        ["key"],
        ordinary=lambda small_df: small_df.limit(0),
        hot=lambda large_df: large_df.distinct(),
    )
    assert rows_of(hot_keys_df) == [(1,)]


def test_unreachable_nodes_are_not_written_at_every_hop(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    chain_df = make_df(
        spark,
        "node bigint, via bigint",
        [(node, via) for node in range(5) for via in (node, node + 1)],
    )
    unreachable_df = spark.range(100, 1_000_100).selectExpr(
        "id AS node", "id div 2 AS via"
    )
    existing_dirs = set(checkpoint_dir.glob("*/stage-*"))
    result_df = find_nearest_seeds(
        chain_df.union(unreachable_df), make_df(spark, "node bigint", [(0,)])
    )
    assert rows_of(result_df) == [(node, 0, node) for node in range(5)]
    new_dirs = set(checkpoint_dir.glob("*/stage-*")) - existing_dirs
    assert (
        sum(file.stat().st_size for folder in new_dirs for file in folder.iterdir())
        < 100_000
    )


def test_tiling_dense_cells_preserves_neighbors(spark):
    vectors = np.random.default_rng(8).normal(size=(600, 4))
    df = make_df(
        spark, "id bigint, position array<double>", enumerate(vectors.tolist())
    )
    expected = find_approximate_neighbors(df, 3).toArrow()
    with session_settings(spark, {TASK_LIMIT_SETTING: "200"}):
        assert_same_table(find_approximate_neighbors(df, 3), expected)
