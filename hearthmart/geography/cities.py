"""Entity resolution for city names in the postal directory and the home-value index."""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.functions.names import normalize_place_name
from hearthmart.operators.aggregates import aggregate, drop_null_keys
from hearthmart.operators.columns import with_columns_evaluated_once
from hearthmart.operators.graphs import connected_components
from hearthmart.operators.selection import last_per_key
from hearthmart.operators.skew import skew_join
from hearthmart.plans.postal import filter_us_entries
from hearthmart.runtime.workspace import stage
from hearthmart.sources.tables import read_tables

# Shorter names are too often a single edit away from a different real name.
MIN_FUZZY_MATCH_LENGTH = 6

# The highest-ranking spelling becomes the canonical city name.
_SPELLING_PRIORITY = """struct(
    postal_rows > 0, spelling != upper(spelling), postal_rows, index_rows, spelling = initcap(spelling), spelling
)"""


def resolve_cities(mentions: DataFrame) -> DataFrame:
    """Cluster mentions (``state``, ``zip``, ``spelling``, ``is_postal``) into cities; one row per state and spelling.

    Within a state, spellings match if they differ only in case, accents, punctuation, abbreviation or legal
    designation, or if one is a single edit away from the primary name of a ZIP where it occurs. ``city`` is the
    most frequent spelling in the postal directory, preferring mixed case. A name with an extra word, such as a
    compass direction, remains a separate city.
    """
    mention_counts = aggregate(
        drop_null_keys(mentions, ["spelling"]),
        ["state", "zip", "spelling"],
        postal_rows="count_if(is_postal)",
        index_rows="count_if(NOT is_postal)",
    )
    normalized = with_columns_evaluated_once(
        mention_counts, name=normalize_place_name("spelling")
    ).filter("name != ''")
    zip_spellings = stage(
        normalized.selectExpr("*", "xxhash64(state, name) AS node")
    ).rows
    spellings = aggregate(
        zip_spellings,
        ["state", "spelling", "node"],
        postal_rows="sum(postal_rows)",
        index_rows="sum(index_rows)",
    )
    members = spellings.join(
        connected_components(_find_fuzzy_matches(zip_spellings)), "node", "left"
    ).selectExpr(
        "coalesce(component, node) AS entity",
        "state",
        "spelling",
        "postal_rows",
        "index_rows",
    )
    cities = aggregate(
        members,
        ["entity"],
        city=f"max_by(spelling, {_SPELLING_PRIORITY})",
        spelling_count="count(*)",
    )
    resolved = skew_join(members, cities, ["entity"])
    return resolved.select(
        "state", "city", "spelling", "spelling_count", "postal_rows", "index_rows"
    )


def city_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every city spelling in the postal directory or the home-value index to a canonical name."""
    postal_codes, home_values = read_tables(
        spark, data_dir, "postal_codes", "home_values"
    )
    postal = filter_us_entries(postal_codes).selectExpr(
        "state", "zip", "city AS spelling", "true AS is_postal"
    )
    return resolve_cities(
        postal.union(home_values.selectExpr("state", "regionname", "city", "false"))
    )


def _find_fuzzy_matches(zip_spellings: DataFrame) -> DataFrame:
    """Fuzzy-match each name against only its ZIP's primary name, avoiding an all-pairs comparison within a ZIP."""
    keys = ["state", "zip"]
    names = drop_null_keys(zip_spellings, keys).select(
        *keys, "name", "node", "postal_rows", "index_rows"
    )
    primary_names = last_per_key(names, keys, ["postal_rows", "index_rows", "node"])
    candidate_pairs = skew_join(
        names, primary_names.selectExpr(*keys, "name AS main", "node AS b"), keys
    )
    return candidate_pairs.filter(
        f"least(length(name), length(main)) >= {MIN_FUZZY_MATCH_LENGTH} AND levenshtein(name, main, 1) = 1 "
        "AND regexp_replace(name, '[^0-9]', '') = regexp_replace(main, '[^0-9]', '')"
    ).selectExpr("node AS a", "b")
