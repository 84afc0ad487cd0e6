"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from hearthmart.analytics.home_values import (
    home_value_drawdown,
    home_value_gap_fill,
    top_appreciating_zips,
)
from hearthmart.analytics.sales import rolling_sale_price, sale_to_index_asof
from hearthmart.models.growth import zip_price_trend
from hearthmart.plans.facts import read_facts
from hearthmart.plans.steps import sales_beside_listings


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


def test_fact_table_runs_in_jvm_and_scans_each_source_once(spark, sample_dir, plan):
    plan_text = plan(read_facts(spark, sample_dir))
    assert not re.search("Python|Arrow|Window|Cartesian|NestedLoop", plan_text)
    for source in (
        "appraisals",
        "tract_map",
        "tract_zip",
        "zip_sales",
        "listings",
        "home_values",
    ):
        assert plan_text.count(f"{source}.parquet") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(purpose,Both\)", plan_text)


def test_unused_measure_columns_are_pruned(spark, sample_dir, plan):
    plan_text = plan(read_facts(spark, sample_dir).select("zip", "homes_sold_redfin"))
    assert "struct<region:string,period_end:string,homes_sold:double>" in plan_text
    assert "median_listing_price" not in plan_text


def test_keys_are_parsed_once_and_other_filters_are_pushed_down(
    spark, sample_dir, plan
):
    plan_text = plan(rolling_sale_price(spark, sample_dir))
    assert plan_text.count("regexp_extract(") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(property_type,All Homes\)", plan_text)


def test_rollups_are_joined_without_extra_shuffle(spark, sample_dir, plan):
    assert (
        count_operators(plan(sales_beside_listings(spark, sample_dir)), "Exchange") == 2
    )


@pytest.mark.parametrize(
    "query", [home_value_drawdown, home_value_gap_fill, zip_price_trend]
)
def test_time_series_report_shuffles_once(spark, sample_dir, plan, query):
    assert count_operators(plan(query(spark, sample_dir)), "Exchange") == 1


def test_top_n_is_limited_before_shuffle_and_reads_only_two_years(
    spark, sample_dir, plan
):
    plan_text = plan(top_appreciating_zips(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan_text
    assert set(re.findall(r"d_(\d{4})_", plan_text)) == {"2017", "2022"}


def test_exploded_index_is_never_broadcast(spark, sample_dir, plan):
    assert "Broadcast" not in plan(sale_to_index_asof(spark, sample_dir))


@pytest.mark.usefixtures("tight_limits")
def test_tables_above_size_limit_are_not_broadcast(spark, sample_dir, plan):
    assert "Broadcast" not in plan(read_facts(spark, sample_dir))
