"""Tests that compare column expressions with pure-Python reference implementations."""

import math
import re
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthmart.functions.dates import month_ends, utc_date
from hearthmart.functions.geo import haversine_km
from hearthmart.functions.names import normalize_place_name
from hearthmart.functions.numbers import differs
from hearthmart.functions.parsing import (
    parse_iso_date,
    parse_region_zip,
    cast_field_sql,
    parse_year_month,
    parse_zip_code,
)
from hearthmart.runtime.settings import session_settings
from tests.tables import instant


def evaluate_column(spark, column, **inputs):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(inputs)).select(column).collect()
    ]


def plain_zip(text):
    return int(text) if re.fullmatch(r"[0-9]{1,18}", text.strip(" ")) else None


def plain_region_zip(text):
    return plain_zip([*text.split(": "), ""][1])


def reference_parse_date(text, date_format):
    try:
        parsed = datetime.strptime(text, date_format).date()
    except ValueError:
        return None
    return (
        parsed
        if parsed.strftime(date_format.replace("%Y", f"{parsed.year:04d}")) == text
        else None
    )


def text_list_strategy(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=6).map("".join),
        min_size=200,
        max_size=200,
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(text_list_strategy("Zip", ": ", ":", " ", "0", "417", "9" * 9, "\n", "-", "٣"))
def test_zip_code_parsing_matches_python_reference(spark, values):
    assert evaluate_column(spark, parse_zip_code("text"), text=values) == list(
        map(plain_zip, values)
    )
    assert evaluate_column(spark, parse_region_zip("text"), text=values) == list(
        map(plain_region_zip, values)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_and_month_parsing_requires_exact_format_and_valid_date(spark, ansi):
    years = ["2020", "2100", "0000", "0999", "202", " 202", "+2020"]
    months = ["02", "12", "13", "00", "2", " 2"]
    dates = [
        f"{y}-{m}-{d}"
        for y in years
        for m in months
        for d in ("29", "31", "00", "1", "1 ", "1T", "01\n")
    ]
    year_months = [
        y + m + suffix for y in years for m in months for suffix in ("", "\n")
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column(spark, parse_iso_date("text"), text=dates) == [
            reference_parse_date(text, "%Y-%m-%d") for text in dates
        ]
        assert evaluate_column(spark, parse_year_month("text"), text=year_months) == [
            reference_parse_date(text, "%Y%m") for text in year_months
        ]


@pytest.mark.parametrize(
    ("data_type", "readings"),
    [
        ("double", {"007": 7, "-.5": -0.5, " 1e3 ": 1000}),
        ("double", {"1d": None, "nan": None, "1,5": None, "": None, "0x1p1": None}),
        ("bigint", {"007": 7, "-3": -3, "12.0": 12, "1.2E1": 12}),
        ("bigint", {"1.5": None, "9" * 19: None, "1e999": None, "NA": None}),
        ("int", {"2020": 2020, "3000000000": None, "3e9": None}),
    ],
)
def test_invalid_numbers_cast_to_null(spark, data_type, readings):
    assert evaluate_column(
        spark, F.expr(cast_field_sql("text", data_type)), text=list(readings)
    ) == list(readings.values())


def test_utc_date_ignores_session_time_zone(spark):
    times = [
        "2021-12-31T23:59:59.999999",
        "2022-01-01T00:00:00",
        "1969-12-31T23:59:59.5",
    ]
    assert evaluate_column(spark, utc_date("at"), at=list(map(instant, times))) == [
        date.fromisoformat(t[:10]) for t in times
    ]


def test_month_ends_covers_every_month_in_range():
    dates = month_ends([date(2020, 2, 3), date(2019, 12, 31)])
    assert dates == [date(2019, 12, 31), date(2020, 1, 31), date(2020, 2, 29)]


def test_differs_ignores_floating_point_error(spark):
    same = [(None, None), (0.0, -0.0), (0.1 + 0.2, 0.3), (math.inf, math.inf)]
    different = [
        (None, 0.0),
        (1.0, None),
        (1.0, 1.000001),
        (1e-300, 0.0),
        (1.0, math.inf),
    ]
    old, new = zip(*same, *different)
    assert (
        evaluate_column(spark, differs(F.col("old"), F.col("new")), old=old, new=new)
        == [False] * 4 + [True] * 5
    )


def test_great_circle_distances(spark):
    def make_coordinates(*points):
        return [
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in points
        ]

    a = make_coordinates((0, 179.5), (90, 0), (1.1, 2.2))
    b = make_coordinates((0, -179.5), (-90, 0), (1.1, 2.2))
    km_per_degree = math.radians(6371)
    assert evaluate_column(spark, haversine_km("a", "b"), a=a, b=b) == pytest.approx(
        [km_per_degree, 180 * km_per_degree, 0], 1e-9, 0
    )


def test_place_name_normalization(spark):
    cases = {
        "Town of St. Olm": "saint olm",
        "FT. ÉLAN  Township": "fort elan",
        "Élan": "elan",
        "L'Anse-Vale": "lanse vale",
        "Township": "township",
        "Stone City": "stone city",
        "Город": "город",
    }
    assert evaluate_column(
        spark, normalize_place_name("name"), name=list(cases)
    ) == list(cases.values())
