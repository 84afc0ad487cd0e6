"""Test each query against its SQL spec on sample data, on edge-case data and with the plans for large data."""

import pytest

from hearthmart.catalog import find_queries
from hearthmart.specs import spec_names, spec_sql
from tests.comparison import assert_same_table, run_sql

QUERIES = find_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if name in spec_names()]

# These queries choose their plan based on table or group size.
SIZE_DEPENDENT_QUERIES = [
    "listings_zip_year",
    "zipcode_table",
    "appraisals_with_old_tracts",
    "sales_seasonality",
    "sale_price_outliers",
    "market_heat_ranking",
    "price_tier_transitions",
    "region_price_rollup",
    "source_price_agreement",
    "tract_zip_lookup",
    "stable_tract_zones",
    "metro_assignment",
    "nearest_zips",
    "neighbor_value_estimate",
    "spatial_autocorrelation",
    "value_smoothing",
]


def assert_query_matches_spec(spark, name, data_dir):
    expected = run_sql(spec_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(spark, request, name, data):
    assert_query_matches_spec(spark, name, request.getfixturevalue(data))


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_plan_matches_sql_spec(spark, odd_dir, name):
    assert_query_matches_spec(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if not query.__module__.endswith("steps")],
)
def test_empty_sources_give_empty_results(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert (
        [row[2:] for row in rows] == [(0, 0, 0, 0)] * 7
        if name == "full_job"
        else rows == []
    )
