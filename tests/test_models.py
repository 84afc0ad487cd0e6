"""Test models and sketches: exact methods against NumPy, approximate methods by accuracy on held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthmart.analytics.sketches import (
    approx_distinct_zips,
    approx_heavy_zips,
    approx_price_quantiles,
    find_frequent_zips,
)
from hearthmart.functions.dates import month_end
from hearthmart.geography.adjacency import smooth_prices
from hearthmart.geography.cities import city_name_resolution, resolve_cities
from hearthmart.models.cycles import market_turning_points, find_turning_points
from hearthmart.models.growth import (
    LAST_QUARTER_END,
    approx_similar_markets,
    growth_factors,
    quarter_ends,
)
from hearthmart.models.imputation import fact_gap_imputation, impute_facts
from hearthmart.models.outlook import (
    CUT_OFF,
    predict_decline_risk,
    forecast_home_values,
    home_value_forecast,
    price_decline_risk,
)
from hearthmart.models.price_index import (
    fit_fixed_effects_index,
    mix_adjusted_price_index,
)
from hearthmart.models.sale_prices import estimate_sale_prices, sale_price_model
from hearthmart.models.segments import FEATURE_COLUMNS, market_segments
from hearthmart.plans.facts import read_facts
from hearthmart.plans.home_values import date_columns, read_home_values
from hearthmart.plans.listings import listing_rows
from hearthmart.plans.sales import sales_rows
from hearthmart.runtime.workspace import stage
from hearthmart.sources.tables import read_table
from hearthmart.specs import spec_sql
from tests.comparison import assert_same_table, rows_of, run_sql
from tests.tables import make_df, sale, make_source_df, write_tables


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def facts(spark, sample_dir):
    return stage(read_facts(spark, sample_dir)).rows


def collect_to_pandas(df):
    return df.toArrow().to_pandas()


def stated(spec_name, data_dir):
    return run_sql(spec_sql(spec_name), data_dir).to_pandas()


def index_by_zip(data_dir):
    return stated("monthly_index", data_dir).pivot(
        index="zip", columns="date", values="level"
    )


def reference_log_returns(data_dir):
    return (
        np.log(index_by_zip(data_dir)[quarter_ends(LAST_QUARTER_END)].dropna())
        .diff(axis=1)
        .iloc[:, 1:]
    )


def overwrite_values_after_cutoff(wide_df):
    return wide_df.withColumns(
        {
            name: F.lit(1.0)
            for day, name in date_columns(wide_df).items()
            if day > CUT_OFF
        }
    )


def test_mix_adjusted_index_matches_least_squares_fit(spark, odd_dir):
    sales = stated("sales_rows", odd_dir).query("median_sale_price > 0")
    market_dummies = pd.get_dummies(
        sales.groupby(["zip", "property_type"], dropna=False).ngroup()
    )
    month_dummies = pd.get_dummies(sales["month"]).iloc[:, 1:]
    coefs = np.linalg.lstsq(
        np.hstack([month_dummies, market_dummies]).astype(float),
        np.log(sales["median_sale_price"]),
    )[0]

    index = collect_to_pandas(mix_adjusted_price_index(spark, odd_dir)).sort_values(
        "month"
    )

    np.testing.assert_allclose(
        index["index_level"],
        100 * np.exp([0, *coefs[: month_dummies.shape[1]]]),
        rtol=1e-9,
    )
    assert index["row_count"].tolist() == sales.groupby("month").size().tolist()


def test_index_is_null_for_months_not_connected_by_shared_markets(spark):
    rows = [
        sale(1, "2020-01-31", 100),
        sale(1, "2020-02-29", 110),
        sale(2, "2020-02-29", 500),
    ]
    rows += [
        sale(2, "2020-05-31", 1000),
        sale(3, "2020-03-31", 7),
        sale(3, "2020-04-30", 8),
    ]
    index = rows_of(
        fit_fixed_effects_index(sales_rows(make_source_df(spark, "zip_sales", rows)))
    )
    assert [level for _, _, level in index] == [
        100,
        pytest.approx(110),
        None,
        None,
        pytest.approx(220),
    ]


def test_growth_factors_match_principal_components(spark, any_dir):
    log_returns = reference_log_returns(any_dir)
    _, singular_values, components = np.linalg.svd(
        log_returns - log_returns.mean(), full_matrices=False
    )
    expected_loadings = [
        component * np.sign(max(component, key=abs)) for component in components[:3]
    ]

    factors = collect_to_pandas(growth_factors(spark, any_dir)).sort_values(
        ["component", "quarter_end"]
    )

    assert factors["quarter_end"].tolist() == list(log_returns.columns) * 3
    np.testing.assert_allclose(
        factors["loading"], np.ravel(expected_loadings), atol=1e-9
    )
    np.testing.assert_allclose(
        factors["variance_share"][::12],
        singular_values[:3] ** 2 / (singular_values**2).sum(),
    )


def test_identical_series_have_no_factors_and_are_mutual_neighbors(spark, tmp_path):
    levels = {
        f"d_{day:%Y_%m_%d}": 100.0 + step**2
        for step, day in enumerate(quarter_ends(LAST_QUARTER_END))
    }
    data_dir = write_tables(
        tmp_path,
        home_values=[{"regionname": zip_code, **levels} for zip_code in range(4)],
    )
    assert growth_factors(spark, data_dir).isEmpty()
    similar_df = approx_similar_markets(spark, data_dir)
    assert rows_of(similar_df.where("zip = 1")) == [
        (1, 1, 0, 0),
        (1, 2, 2, 0),
        (1, 3, 3, 0),
    ]


def test_similar_markets_match_exact_nearest_neighbors(spark, any_dir):
    log_returns = reference_log_returns(any_dir).to_numpy()
    expected_distances = np.sort(
        np.linalg.norm(log_returns[:, None] - log_returns, axis=2)
    )[:, 1:6]
    neighbors = collect_to_pandas(approx_similar_markets(spark, any_dir)).sort_values(
        ["zip", "place"]
    )
    np.testing.assert_allclose(
        neighbors["distance"], expected_distances.ravel(), atol=1e-12
    )


def test_sale_price_model_predicts_test_years_without_leakage(facts):
    result_df = estimate_sale_prices(facts, 2021)
    test_set = collect_to_pandas(result_df.where("split = 'test'"))
    assert len(test_set) >= 100
    assert (
        test_set["predicted_price"] / test_set["actual_price"] - 1
    ).abs().median() <= 0.05

    perturbed_df = facts.withColumn(
        "median_sale_price_redfin",
        F.expr("median_sale_price_redfin * if(year < 2021, 1, 3)"),
    )
    assert_same_table(
        estimate_sale_prices(perturbed_df, 2021).drop("actual_price"),
        result_df.drop("actual_price"),
        0,
    )


@pytest.mark.parametrize("first_test_year", [2021, 1900])
def test_predicts_every_zip_year_with_features_even_without_training_rows(
    spark, odd_dir, first_test_year
):
    result = collect_to_pandas(sale_price_model(spark, odd_dir, first_test_year))
    assert (
        len(result)
        == stated("source_prices", odd_dir)
        .query("source != 'sale'")
        .groupby(["zip", "year"])
        .ngroups
    )
    assert result["predicted_price"].between(0, math.inf, inclusive="neither").all()


def test_forecast_beats_naive_baseline_without_leakage(spark, sample_dir):
    wide_df = read_home_values(spark, sample_dir)
    result_df = forecast_home_values(wide_df, CUT_OFF)
    labeled = collect_to_pandas(result_df).dropna()
    mape = (
        labeled[["forecast_value", "base_value"]]
        .div(labeled["actual_value"], axis=0)
        .sub(1)
        .abs()
        .mean()
    )
    assert mape["forecast_value"] <= 0.6 * mape["base_value"]
    assert_same_table(
        forecast_home_values(overwrite_values_after_cutoff(wide_df), CUT_OFF).drop(
            "actual_value"
        ),
        result_df.drop("actual_value"),
    )


def test_decline_risk_meets_auc_threshold_without_leakage(spark, sample_dir):
    result_df = price_decline_risk(spark, sample_dir)
    positive_scores, negative_scores = (
        collect_to_pandas(result_df.where(outcome))["risk"].to_numpy()
        for outcome in ("declined", "NOT declined")
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.85

    pre_cutoff_df = read_table(spark, sample_dir, "listings").where(
        "received_at < TIMESTAMP '2022-01-01 00:00:00Z'"
    )
    perturbed_df = predict_decline_risk(
        overwrite_values_after_cutoff(read_home_values(spark, sample_dir)),
        listing_rows(pre_cutoff_df),
        CUT_OFF,
    )
    assert_same_table(perturbed_df.drop("declined"), result_df.drop("declined"))


def test_every_zip_with_index_at_cutoff_has_forecast_and_risk(spark, odd_dir):
    zips = index_by_zip(odd_dir)[CUT_OFF].dropna().index.tolist()
    forecast = collect_to_pandas(home_value_forecast(spark, odd_dir))
    risk = collect_to_pandas(price_decline_risk(spark, odd_dir))
    assert sorted(forecast["zip"]) == sorted(zips * 12)
    assert forecast["forecast_value"].between(0, math.inf, inclusive="neither").all()
    assert sorted(risk["zip"]) == zips
    assert risk["risk"].between(0, 1).all()


def test_segments_are_compact_and_numbered_by_their_lowest_zip(spark, any_dir):
    markets = collect_to_pandas(market_segments(spark, any_dir)).sort_values("zip")
    log_features = np.log(markets[list(FEATURE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(markets["segment"]).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )

    assert markets["segment"].unique().tolist() == [1, 2, 3, 4, 5]
    assert (squared_distances.argmin(axis=1) + 1 == markets["segment"]).mean() >= 0.98
    assert (
        squared_distances[range(len(markets)), markets["segment"] - 1].sum()
        <= 0.45 * scaled_features.size
    )


def test_masked_values_are_imputed_accurately_with_calibrated_uncertainty(facts):
    mask_exprs = {
        "median_sale_price_redfin": "hash(zip, year)",
        "median_list_price_realtor": "hash(zip)",
    }
    masked_df = facts.withColumns(
        {
            name: F.expr(f"if(pmod({hash_expr}, 5) = 0, NULL, {name})")
            for name, hash_expr in mask_exprs.items()
        }
    )
    truth, imputed = (
        collect_to_pandas(df).set_index(["zip", "year"]).sort_index()
        for df in (facts, impute_facts(masked_df))
    )
    for name in mask_exprs:
        held_out = truth[name].notna() & imputed[f"{name}_sd"].notna()
        error = (imputed[name] - truth[name]).abs()[held_out]
        assert len(error) >= 100
        assert (error / truth[name]).median() <= 0.08
        assert (error <= 2 * imputed[f"{name}_sd"][held_out]).mean() >= 0.85
        assert (imputed[f"{name}_sd"] / truth[name]).median() <= 0.25


def test_imputation_beats_median_baseline_and_preserves_quartile_order(facts):
    measures = facts.columns[2:]
    mask_bucket = F.expr("pmod(hash(zip, year), 26)")
    masked_df = facts.withColumns(
        {name: F.when(mask_bucket != i, F.col(name)) for i, name in enumerate(measures)}
    )
    truth, imputed = (
        collect_to_pandas(df).set_index(["zip", "year"]).sort_index()
        for df in (facts, impute_facts(masked_df))
    )
    for name in measures:
        actual = truth[name][imputed[f"{name}_sd"].notna()].dropna()
        assert (imputed[name] - actual).abs().median() < (
            actual.median() - actual
        ).abs().median(), name
    for lower, upper in (
        ("VALUE_p25_uad", "VALUE_median_uad"),
        ("VALUE_median_uad", "VALUE_p75_uad"),
    ):
        affected_rows = imputed[
            imputed[f"{lower}_sd"].notna() | imputed[f"{upper}_sd"].notna()
        ]
        assert (affected_rows[lower] <= affected_rows[upper]).all()


def test_imputation_fills_all_missing_values_and_preserves_observed_values(
    spark, odd_dir
):
    facts = stated("house_price_table", odd_dir).set_index(["zip", "year"]).sort_index()
    result = (
        collect_to_pandas(fact_gap_imputation(spark, odd_dir))
        .set_index(["zip", "year"])
        .sort_index()
    )
    imputed = result[facts.columns]
    stddevs = result[facts.columns + "_sd"]
    assert np.isfinite(imputed).all(axis=None)
    np.testing.assert_allclose(imputed.where(facts.notna()), facts)
    assert np.array_equal(np.isfinite(stddevs), facts.isna())


def test_turning_points_are_robust_to_noise_spikes_and_gaps(spark):
    def make_series(metro, rates, sales=None):
        return [
            (metro, month_end(date(2018, 1, 1), step), rate, sales, None)
            for step, rate in enumerate(rates)
        ]

    cycle_rates = [0.09, 0.07] * 6 + [0.01, 0.02] * 6 + [-0.06, None, -0.08] * 4
    rows = make_series("cycle", cycle_rates) + make_series(
        "spike", [0.02] * 10 + [2.0, -2.0] + [0.02] * 10
    )
    rows += make_series("busy", [-0.02] * 12 + [0.035] * 12, sales=0.5)
    schema = "metro string, date date, price_growth double, sales_growth double, inventory_growth double"

    turning_points_df = find_turning_points(make_df(spark, schema, rows))

    assert rows_of(
        turning_points_df,
        "metro",
        "turn_date",
        "from_phase",
        "to_phase",
        "phase_months",
    ) == [
        ("busy", date(2019, 1, 31), "plateau", "boom", 12),
        ("cycle", date(2019, 1, 31), "boom", "plateau", 12),
        ("cycle", date(2020, 1, 31), "plateau", "decline", 12),
    ]


def test_phase_transitions_are_contiguous_and_match_growth_sign(spark, any_dir):
    turning_points = collect_to_pandas(
        market_turning_points(spark, any_dir)
    ).sort_values(["metro", "turn_date"])
    previous_phase = turning_points.groupby("metro")["to_phase"].shift()
    assert (
        previous_phase.isna() | (previous_phase == turning_points["from_phase"])
    ).all()
    median_growth = turning_points.groupby("to_phase")["price_growth"].median()
    assert median_growth["decline"] < 0 < median_growth["boom"]


def test_smoothing_is_precise_across_price_magnitudes(spark):
    own_prices = np.array([1e4] + [1.0] * 29)
    chain_df = make_df(
        spark,
        "zip bigint, tract bigint",
        [(zip_code, zip_code + step) for zip_code in range(30) for step in (0, 1)],
    )
    adjacency = np.eye(30, k=1) + np.eye(30, k=-1)
    expected = np.linalg.solve(
        2 * np.eye(30) - adjacency / adjacency.sum(axis=1, keepdims=True), own_prices
    )

    prices_df = make_df(
        spark,
        "zip bigint, year int, own_price double",
        [(zip_code, 2020, own_prices[zip_code]) for zip_code in range(30)],
    )

    np.testing.assert_allclose(
        collect_to_pandas(smooth_prices(prices_df, chain_df)).sort_values("zip")[
            "smoothed_price"
        ],
        expected,
        1e-9,
    )


def test_spelling_variants_resolve_to_canonical_cities(spark):
    mentions = [
        ("AA", 1, "Saint Olmere", True),
        ("AA", 1, "Saint Olmere", True),
        ("AA", 2, "SAINT OLMERE", True),
        ("AA", None, "Town of St. Olmere", False),
        ("AA", 1, "Saint Olmre", False),
        ("AA", 1, "Saint Olmere East", True),
        ("AA", 9, "Saint Elmere", True),
        ("BB", 3, "St. Olmere", False),
        ("AA", 4, "District 11", True),
        ("AA", 4, "District 12", True),
        ("AA", 5, None, True),
        ("AA", 5, " - ", True),
    ]
    cities_df = resolve_cities(
        make_df(
            spark,
            "state string, zip bigint, spelling string, is_postal boolean",
            mentions,
        )
    )
    assert rows_of(cities_df, "state", "city", "spelling") == [
        ("AA", "District 11", "District 11"),
        ("AA", "District 12", "District 12"),
        ("AA", "Saint Elmere", "Saint Elmere"),
        ("AA", "Saint Olmere", "SAINT OLMERE"),
        ("AA", "Saint Olmere", "Saint Olmere"),
        ("AA", "Saint Olmere", "Saint Olmre"),
        ("AA", "Saint Olmere", "Town of St. Olmere"),
        ("AA", "Saint Olmere East", "Saint Olmere East"),
        ("BB", "St. Olmere", "St. Olmere"),
    ]


def test_index_spellings_resolve_to_postal_directory_cities(spark, sample_dir):
    spellings = collect_to_pandas(city_name_resolution(spark, sample_dir))
    cities = spellings.groupby(["state", "city"])[["postal_rows", "index_rows"]].sum()
    assert not spellings.duplicated(["state", "spelling"]).any()
    assert (
        cities.query("postal_rows > 0")["index_rows"].sum()
        >= 0.95 * cities["index_rows"].sum()
    )
    assert len(cities) < len(spellings)


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    sales = (
        stated("sales_rows", any_dir)
        .query("median_sale_price > 0")
        .merge(stated("zip_states", any_dir))
    )
    groups = sales.groupby(["state", "year"])["median_sale_price"]
    result = approx_price_quantiles(spark, any_dir).collect()
    assert len(result) == groups.ngroups
    for state, year, count, *quantiles in result:
        values = groups.get_group((state, year))
        assert count == len(values)
        for probability, price in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            ranks = np.arange((values < price).sum(), (values <= price).sum()) + 1
            assert np.abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_distinct_zips_are_estimated_for_every_period(spark, any_dir):
    sales = stated("sales_rows", any_dir).query("homes_sold > 0")
    months = pd.PeriodIndex(sales["month"], freq="M")
    period_formats = ("%Y-%m", "%Y-Q%q", "%Y", "all")
    expected = pd.concat(
        sales.groupby(months.strftime(fmt))["zip"].agg(["size", "nunique"])
        for fmt in period_formats
    )
    result = collect_to_pandas(approx_distinct_zips(spark, any_dir)).set_index("period")
    assert result["row_count"].to_dict() == expected["size"].to_dict()
    np.testing.assert_allclose(
        result["approx_zips"][expected.index], expected["nunique"], rtol=0.03
    )


def test_heavy_hitters_respect_frequency_thresholds(spark, any_dir):
    shares = (
        stated("sales_rows", any_dir)
        .groupby("year")["zip"]
        .value_counts(normalize=True)
    )
    result = collect_to_pandas(approx_heavy_zips(spark, any_dir)).set_index(
        ["year", "zip"]
    )
    assert (
        set(shares[shares >= 0.01].index)
        <= set(result.index)
        <= set(shares[shares >= 0.005].index)
    )
    np.testing.assert_allclose(
        result["approx_rows"] / result["year_rows"], shares[result.index], atol=0.001
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    zip_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS zip"
    )
    [(_, frequent_zip, total, estimate)] = find_frequent_zips(
        spark.range(400_000).selectExpr("2020 AS year", zip_expr)
    ).collect()
    assert (frequent_zip, total, estimate) == (
        -1,
        400_000,
        pytest.approx(4_000, abs=400),
    )
