"""Tract-to-ZIP lookups, stable tract zones and metro assignments derived from the crosswalks."""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.aggregates import aggregate, drop_null_keys
from hearthmart.operators.graphs import connected_components, find_nearest_seeds
from hearthmart.operators.joins import attach
from hearthmart.operators.reach import compute_two_hop_reachability
from hearthmart.operators.skew import skew_join
from hearthmart.plans.appraisals import join_tract_crosswalks
from hearthmart.plans.home_values import pack_value_series, map_zips_to_metros
from hearthmart.runtime.workspace import stage
from hearthmart.sources.tables import read_table, read_tables


def resolve_crosswalk(tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Return each 2020 tract's first match in both crosswalks and the number of ZIPs reachable through any match."""
    first_hop = tract_map.selectExpr(
        "geoid_tract_20 AS source", "geoid_tract_10 AS via"
    )
    second_hop = tract_zip.selectExpr("tract AS via", "zip AS target")
    reachability = compute_two_hop_reachability(
        *(
            drop_null_keys(edges, edges.columns).distinct()
            for edges in (first_hop, second_hop)
        )
    )
    reachable = reachability.pairs.selectExpr("source AS tract", "1L AS width")
    if reachability.bundles:
        target_counts = aggregate(
            reachability.bundles.targets, ["bundle"], width="count(*)"
        )
        reachable = reachable.union(
            attach(reachability.bundles.sources, target_counts, ["bundle"]).select(
                "source", "width"
            )
        )
    zip_counts = aggregate(reachable, ["tract"], zips="sum(width)")
    lookup = join_tract_crosswalks(tract_map, tract_zip).join(
        zip_counts, "tract", "left"
    )
    return lookup.selectExpr(
        "tract AS tract_20", "tract_10", "zip", "coalesce(zips, 0L) AS reachable_zips"
    )


def tract_zip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reusable lookup from 2020 tract to ZIP, with a candidate count that shows each mapping's ambiguity."""
    return resolve_crosswalk(*read_tables(spark, data_dir, "tract_map", "tract_zip"))


def build_tract_zones(tract_map: DataFrame) -> DataFrame:
    """Label every 2010 and 2020 tract with the minimum member and size of its zone.

    A zone is a connected component of overlapping tracts. A 2020 tract only links the 2010 tracts that it overlaps,
    so it is represented by the one with the lowest ID, its *anchor*. This leaves a much smaller graph of 2010 tracts.
    """
    overlaps = tract_map.selectExpr(
        "geoid_tract_20 AS tract",
        "if(land_area > 0, geoid_tract_10, NULL) AS old_tract",
    )
    overlaps = drop_null_keys(overlaps, ["tract"])
    anchors = aggregate(overlaps, ["tract"], anchor="min(old_tract)")
    edges = skew_join(overlaps, anchors, ["tract"]).selectExpr(
        "anchor AS a", "old_tract AS b"
    )
    tracts_2010 = drop_null_keys(
        tract_map.selectExpr("geoid_tract_10 AS tract"), ["tract"]
    ).distinct()
    tract_nodes = tracts_2010.selectExpr(
        "2010 AS census_year", "tract", "tract AS node"
    ).union(drop_null_keys(anchors, ["anchor"]).selectExpr("2020", "tract", "anchor"))
    labelled = skew_join(tract_nodes, connected_components(edges), ["node"], "left")
    members = stage(
        labelled.selectExpr("census_year", "tract", "coalesce(component, node) AS zone")
    ).rows
    min_tract_sql = "min(tract) FILTER (WHERE census_year = 2010)"
    zoned = skew_join(
        members,
        aggregate(members, ["zone"], zone_tract=min_tract_sql, zone_size="count(*)"),
        ["zone"],
    )
    isolated = anchors.filter("anchor IS NULL").selectExpr(
        "2020", "tract", "2020", "tract", "1L"
    )
    return zoned.selectExpr(
        "census_year", "tract", "2010 AS zone_year", "zone_tract", "zone_size"
    ).union(isolated)


def stable_tract_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 2010 and 2020 tracts into the smallest zones that can be compared across both censuses."""
    return build_tract_zones(read_table(spark, data_dir, "tract_map"))


def find_nearest_metros(tract_zip: DataFrame, metros: DataFrame) -> DataFrame:
    """Assign each crosswalk ZIP the metro of the nearest ZIP that has one, measured in hops over shared tracts."""
    metros = stage(metros.select("zip", "metro")).rows
    memberships = drop_null_keys(tract_zip, ["zip", "tract"]).selectExpr(
        "zip AS node", "tract AS via"
    )
    nearest_seeds = find_nearest_seeds(
        memberships, metros.selectExpr("zip AS node")
    ).filter("hops > 0")
    inferred = skew_join(nearest_seeds, metros.toDF("seed", "metro"), ["seed"]).select(
        "node", "metro", "seed", "hops"
    )
    assignments = metros.selectExpr(
        "zip", "metro", "zip AS seed_zip", "0 AS hops"
    ).union(inferred)
    return (
        drop_null_keys(tract_zip, ["zip"])
        .select("zip")
        .distinct()
        .join(assignments, "zip", "left")
    )


def metro_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ZIPs without a metro to the nearest one reachable through shared tracts."""
    tract_zip, home_values = read_tables(spark, data_dir, "tract_zip", "home_values")
    return find_nearest_metros(
        tract_zip, map_zips_to_metros(pack_value_series(home_values))
    )
