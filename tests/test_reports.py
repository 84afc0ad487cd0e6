"""Test reports and audits against hand-computed results."""

import math
from datetime import date

import pytest

from hearthmart.analytics.listings import listing_lead_lag
from hearthmart.analytics.sales import settled_sales_zip_year
from hearthmart.catalog import find_queries
from hearthmart.functions.dates import month_end
from hearthmart.plans.postal import unique_zipcode_table
from hearthmart.quality.feeds import partial_year_audit
from tests.comparison import rows_of
from tests.tables import instant, listing, sale, write_tables

FOOTER = listing("all", "Total")
MONTH_ENDS = [month_end(date(2021, 1, 1), step) for step in range(12)]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given source rows and returns its sorted rows."""
    return lambda name, **sources: rows_of(
        find_queries()[name](spark, write_tables(tmp_path, **sources))
    )


def make_home_value_row(zip_code, *values, **fields):
    return {"regionname": zip_code, **fields} | {
        f"d_{day:%Y_%m_%d}": value for day, value in zip(MONTH_ENDS, values)
    }


def make_all_homes_sale(day, price=None, **fields):
    return sale(1, day, price, property_type="All Homes", **fields)


def make_appraisal_row(tract, value, series_id="COUNT"):
    return {
        "seriesid": series_id,
        "purpose": "Both",
        "tract": tract,
        "year": 2020,
        "value": value,
    }


def make_crosswalks(tract_map_rows, tract_zip_rows):
    return {
        "tract_map": [
            dict(zip(("geoid_tract_20", "geoid_tract_10", "land_area"), row))
            for row in tract_map_rows
        ],
        "tract_zip": [
            dict(zip(("tract", "zip", "res_ratio"), row)) for row in tract_zip_rows
        ],
    }


def test_partial_year_audit_reports_month_missing_from_all_zips(spark, tmp_path):
    months = ["2020-11", "2020-12", "2021-01", "2021-03"]
    rows = [
        sale(zip_code, f"{month}-28")
        for zip_code in (1, 2)
        for month in months[zip_code - 1 :]
    ]
    assert rows_of(
        partial_year_audit(spark, write_tables(tmp_path, zip_sales=rows))
    ) == [
        ("zip_sales", 1, 2021, 2, 3, "2"),
        ("zip_sales", 2, 2020, 1, 2, "11"),
        ("zip_sales", 2, 2021, 2, 3, "2"),
    ]


def test_each_sale_is_counted_once(spark, tmp_path):
    def make_sale(day, property_type, homes_sold, price=100, received="2023-01-01"):
        return sale(
            1,
            day,
            price,
            property_type=property_type,
            homes_sold=homes_sold,
            received_at=instant(received),
        )

    rows = [
        make_sale("2021-01-31", "All Homes", 1000),
        make_sale("2021-01-30", "All Homes", 1, received="2023-02-01"),
        make_sale("2021-02-28", " ALL homes ", 2),
        make_sale("2021-02-28", "Condo", 1000),
        *[make_sale("2021-03-31", "Condo", 4)] * 2,
        make_sale("2021-03-31", "Detached", 8, price=410),
        make_sale("2021-03-31", None, 1000),
        make_sale("2021-04-30", None, 16),
    ]
    result_df = settled_sales_zip_year(spark, write_tables(tmp_path, zip_sales=rows))
    assert rows_of(result_df, "periods", "homes_sold", "weighted_price") == [
        (4, 31, 180)
    ]


def test_zip_deduplication_prefers_valid_coordinates(spark, tmp_path):
    entry = {
        "country_code": "US",
        "postal_code": "7",
        "place_name": "A",
        "admin_code1": "AA",
        "longitude": -70.0,
    }
    rows = [
        entry | {"latitude": -999.0, "accuracy": 6.0},
        entry | {"latitude": 40.0, "accuracy": 1.0},
        entry,
    ]
    dimension_df = unique_zipcode_table(
        spark, write_tables(tmp_path, postal_codes=rows)
    )
    assert rows_of(dimension_df, "zip", "latitude", "entries") == [(7, 40, 3)]


def test_leading_signal_correlates_perfectly_at_one_month_lead(spark, tmp_path):
    date_cols = ["d_2020_12_31", "d_2021_01_31", "d_2021_02_28", "d_2021_03_31"]
    index_row = {"regionname": 1, "metro": "M"} | {
        column: math.exp(log_level)
        for column, log_level in zip(date_cols, [1, 1.1, 1.4, 1.6])
    }
    signals = [
        ("202012", 9.0),
        ("202012", 1.0),
        ("202101", 3.0),
        ("202102", 2.0),
        ("202103", math.nan),
    ]
    rows = [
        listing(1, month, pending_ratio=value, median_days_on_market=5.0)
        for month, value in signals
    ]
    result_df = listing_lead_lag(
        spark, write_tables(tmp_path, listings=[*rows, FOOTER], home_values=[index_row])
    )
    assert rows_of(
        result_df.filter("signal = 'pending_ratio'"),
        "lead_months",
        "pair_count",
        "correlation",
    ) == [
        (0, 2, None),
        (1, 3, pytest.approx(1)),
        (2, 2, None),
        (3, 1, None),
    ]
    assert result_df.filter(
        "signal != 'pending_ratio' AND correlation IS NOT NULL"
    ).isEmpty()


def test_supply_uses_last_known_inventory_and_breaks_ties_by_homes_sold(report):
    rows = [
        make_all_homes_sale("2021-01-31", homes_sold=1.0, inventory=99.0),
        make_all_homes_sale("2021-01-31", homes_sold=2.0, inventory=12.0),
        make_all_homes_sale(
            "2021-01-31", homes_sold=50.0, received_at=instant("2021-02-01")
        ),
        make_all_homes_sale("2021-02-28", homes_sold=4.0, inventory=math.nan),
        make_all_homes_sale("2022-01-31", homes_sold=0.0, inventory=5.0),
    ]
    assert report("months_of_supply", zip_sales=rows) == [
        (1, 2021, 12, 3, 4),
        (1, 2022, 5, 0, None),
    ]


def test_streak_spans_year_boundary_and_ends_at_gap_or_nan(report):
    cuts_by_month = {
        "202011": 1,
        "202012": 2,
        "202101": 1,
        "202103": 1,
        "202104": 1,
        "202105": math.nan,
        "202106": 1,
    }
    rows = [
        listing(1, month, active_listing_count=4.0, price_reduced_count=cuts)
        for month, cuts in cuts_by_month.items()
    ]
    assert report("price_cut_streaks", listings=[*rows, FOOTER]) == [
        (1, date(2020, 11, 1), date(2021, 1, 1), 3, 4)
    ]


def test_drawdown_uses_earliest_peak_and_trough_on_ties(report):
    rows = [
        make_home_value_row(1, 10, 10, None, 5, 5, 0, 10),
        make_home_value_row(2, 1, 1, 2),
        make_home_value_row(3, 4, 3),
    ]
    assert report("home_value_drawdown", home_values=rows) == [
        (1, 0.5, MONTH_ENDS[0], MONTH_ENDS[3], MONTH_ENDS[6]),
        (2, 1, None, None, None),
        (3, 0.75, MONTH_ENDS[0], MONTH_ENDS[1], None),
    ]


def test_only_interior_gaps_are_interpolated(report):
    filled = report(
        "home_value_gap_fill",
        home_values=[make_home_value_row(1, None, 10, 0, math.nan, 40, None)],
    )
    assert filled == [
        (1, MONTH_ENDS[step], 10 * step, step in (2, 3)) for step in range(1, 5)
    ]


def test_new_zip_does_not_shift_metro_chained_index(report):
    rows = [
        make_home_value_row(1, 10, 20, None, 5, metro="M"),
        make_home_value_row(2, None, 900, None, 7, metro="M"),
        make_home_value_row(3, 1, 9),
    ]
    index = report("metro_chained_index", home_values=rows)
    assert [row[2:] for row in index] == [(0, 100), (1, 200), (0, 200), (0, 200)]


def test_outliers_must_exceed_six_mads_in_groups_of_at_least_eight(report):
    prices = {
        1: [9, 9, 10, 10, 10, 11, 16, 17, 17, 9],
        2: [9, 9, 10, 10, 11, 11, 99],
        3: [10] * 8 + [99],
    }
    rows = [
        sale(zip_code, "2021-01-31", price)
        for zip_code in prices
        for price in prices[zip_code]
    ]
    assert (
        report("sale_price_outliers", zip_sales=rows)
        == [(1, MONTH_ENDS[0], None, 17, 10, 1)] * 2
    )


def test_gaps_do_not_extend_rolling_twelve_month_window(report):
    sales = [
        ("2020-01-31", 100, 1.0),
        ("2020-12-31", 200, 3.0),
        ("2021-01-31", 600, 1.0),
        ("2021-02-28", 0, 9.0),
    ]
    rolling = report(
        "rolling_sale_price",
        zip_sales=[
            make_all_homes_sale(day, price, homes_sold=n) for day, price, n in sales
        ],
    )
    assert [row[2:] for row in rolling] == [(1, 100, 1), (4, 175, 2), (4, 300, 2)]


def test_yearly_growth_is_null_when_prior_year_is_missing(report):
    prices = {2016: 100, 2017: 150, 2019: 200, 2020: 0, 2021: 50}
    growth = report(
        "yearly_price_growth",
        zip_sales=[sale(1, f"{year}-01-31", prices[year]) for year in prices],
    )
    assert [row[3] for row in growth] == [None, 1.5, None, None, None]


def test_sale_joins_latest_index_on_or_before_sale_date(report):
    rows = [
        sale(1, day, 100)
        for day in ("2021-01-30", "2021-01-31", "2021-03-30", "2030-01-01")
    ]
    matched = report(
        "sale_to_index_asof",
        zip_sales=rows,
        home_values=[make_home_value_row(1, 50, None, 25)],
    )
    assert [row[4:] for row in matched] == [
        (None,) * 3,
        *[(MONTH_ENDS[0], 50, 2)] * 2,
        (MONTH_ENDS[2], 25, 4),
    ]


def test_tied_zips_share_a_heat_rank(report):
    days_by_zip = {1: 10.0, 2: 10.0, 3: 30.0, 4: None}
    rows = [
        listing(
            n, "202101", median_days_on_market=days_by_zip[n], active_listing_count=5.0
        )
        for n in days_by_zip
    ]
    ranks = report(
        "market_heat_ranking",
        listings=[*rows, FOOTER],
        home_values=[make_home_value_row(n, 1, metro="M") for n in days_by_zip],
    )
    assert [row[3:] for row in ranks] == [(1, 1, 1, 1), (1, 1, 1, 1), (3, 1, 1, 3)]


def test_footer_audit_flags_dropped_data_rows(report):
    rows = [
        listing(1, None),
        listing(1, "202101"),
        FOOTER,
        listing(" 1 ", "202102", file_id=2),
    ]
    assert report("footer_audit", listings=rows) == [
        (1, 3, "Total", 2, False, 1),
        (2, 4, "202102", 0, True, 0),
    ]


def test_duplicate_key_audit_treats_null_and_nan_as_equal(report):
    rows = [
        sale(n, "2021-01-31", price)
        for n, price in [(1, None), (1, math.nan), (2, 5), (2, 5), (2, 6), (3, 1)]
    ]
    assert report("repeated_key_audit", zip_sales=rows) == [
        ("zip_sales", 2021, 6, 3, 2, 1, 3)
    ]


def test_sales_reconciliation_tolerates_half_unit_difference(report):
    rows = [
        make_all_homes_sale("2021-01-31", homes_sold=3.5),
        sale(1, "2021-01-31", homes_sold=3.0),
    ]
    rows.append(sale(1, "2021-02-28", homes_sold=1.0, property_type="all homes"))
    assert report("sales_total_reconciliation", zip_sales=rows) == [
        (1, 2021, 3.5, 4, 7.5, 2, 1)
    ]


def test_crosswalk_loss_attributes_unmatched_appraisals_to_failing_join(report):
    crosswalks = make_crosswalks(
        [(2, None), (2, 50), (3, 30), (4, 40), (5, 50)],
        [(40, None), (40, 7), (50, 8), (50, 9)],
    )
    rows = [make_appraisal_row(tract, 10.0) for tract in (None, 1, 2, 3, 4, 5, 5)]
    assert [
        row[1:] for row in report("crosswalk_loss", appraisals=rows, **crosswalks)
    ] == [
        ("mapped", 2, 1, 20),
        ("no_tract", 1, 0, 10),
        *(
            (outcome, 1, 1, 10)
            for outcome in (
                "not_in_tract_map",
                "not_in_tract_zip",
                "null_tract_10",
                "null_zip",
            )
        ),
    ]
    assert report("tract_zip_lookup", **crosswalks) == [
        (2, None, None, 2),
        (3, 30, None, 0),
        (4, 40, None, 1),
        (5, 50, 8, 2),
    ]


def test_allocation_weights_by_land_and_residential_share_and_drops_unmapped(report):
    crosswalks = make_crosswalks(
        [(1, 10, 3), (1, 11, 1), (1, 12, 0)],
        [(10, 7, 0.25), (10, 8, 0.25), (12, 9, 1.0)],
    )
    rows = [make_appraisal_row(1, 80.0), make_appraisal_row(1, 500.0, "MEAN")]
    assert report("appraisal_weighted_allocation", appraisals=rows, **crosswalks) == [
        (7, 2020, 30, 500),
        (8, 2020, 30, 500),
    ]


def test_dimension_integrity_reports_first_matching_issue_per_zip(report):
    places = [(2, "A"), (2, None), (3, None), (3, None), (4, "A"), (5, "A")]
    entries = [
        {"country_code": "US", "postal_code": str(code), "place_name": name}
        for code, name in places
    ]
    issues = report(
        "dimension_integrity",
        postal_codes=entries,
        zip_sales=[sale(n, "2021-01-31") for n in (1, 5)],
    )
    assert issues == [
        (1, "missing", 1, 0),
        (2, "conflicting", 0, 2),
        (3, "repeated", 0, 2),
        (4, "unused", 0, 1),
    ]
