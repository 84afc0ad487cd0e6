"""Random synthetic source tables for tests, with a high rate of invalid values and edge cases."""

import math
from collections.abc import Callable
from datetime import date, timedelta
from random import Random
from typing import Any

from hearthmart.functions.dates import month_end, month_ends
from hearthmart.sources.tables import LISTING_FIGURES, SALES_FIGURES
from tests.tables import Rows, instant

HOT_ZIP, HOT_TRACT = 7, 5_000
ZIPS = [0, *range(100, 170), 10**18 - 1]
TRACTS = [-3, *range(1_000, 1_090), 2**63 - 1]

_BAD_ZIPS = [
    None,
    "",
    " ",
    "12a",
    "+12",
    "-12",
    "1 2",
    "12\n",
    "\t12",
    "12.0",
    "١٢",
    "1" * 19,
    "120-0001",
]
_BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-1-31",
    "2021-01-31 ",
    "2021-01-31\n",
    "2021-01-31T00",
    "20210131",
    "2021",
]
_EDGE_CASE_PROPERTY_TYPES = [None, "", "all homes", "CONDO ", "Ökohaus"]
_BAD_MONTHS = [
    None,
    "",
    "202100",
    "202113",
    "20211",
    " 202101",
    "202101\n",
    "2021-1",
    "Total",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    """Generate seven skewed source tables. One ZIP, tract, file, metro and location each get about 1/3 of the rows."""
    generator = _RowGenerator(Random(seed))
    return {
        "zip_sales": generator.rows(generator.sale, 5_000),
        "listings": generator.rows(generator.listing, 3_000),
        "appraisals": generator.rows(generator.appraisal, 3_000),
        "tract_map": generator.rows(generator.tract_overlap, 160),
        "tract_zip": generator.rows(generator.zip_overlap, 330),
        "home_values": generator.rows(generator.home_value, 110),
        "postal_codes": generator.rows(generator.postal_code, 260),
    }


class _RowGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.pick = rng.choice

    def rows(self, make_row: Callable[[], dict[str, Any]], count: int) -> Rows:
        rows = [make_row() for _ in range(count)]
        rows += self.random.sample(rows, count // 10)
        positions = self.random.sample(range(-50, 10 * count), len(rows))
        return (
            [{**row, "pos": pos} for row, pos in zip(rows, positions)]
            if "pos" in rows[0]
            else rows
        )

    def mostly(self, default: Any, edge_cases: list[Any], rate: float = 0.1) -> Any:
        return self.pick(edge_cases) if self.random.random() < rate else default

    def zip(self) -> int:
        return self.mostly(self.pick(ZIPS), [HOT_ZIP], 1 / 3)

    def tract(self) -> int | None:
        return self.mostly(
            self.mostly(self.pick(TRACTS), [HOT_TRACT], 1 / 3), [None], 0.05
        )

    def zip_text(self) -> str | None:
        return self.mostly(
            self.pick(["{}", "{:05d}", " {}  "]).format(self.zip()), _BAD_ZIPS
        )

    def figure(self) -> float | None:
        return self.mostly(
            float(self.random.randint(1, 40)),
            [None, math.nan, 0.0, -2.0, 4000.0, 0.5],
            0.25,
        )

    def month(self) -> date:
        return month_end(date(2020, 1, 1), self.random.randrange(36))

    def arrival(self, month: date) -> Any:
        received_at = instant(month.isoformat()) + timedelta(
            days=self.pick([-3, 5, 31, 32, 400]), hours=self.pick([0, 23])
        )
        return self.mostly(
            received_at,
            [
                instant("2022-01-01"),
                instant("2021-12-31T23:59:59.999999"),
                instant("2023-01-01"),
            ],
        )

    def sale(self) -> dict[str, Any]:
        month = self.month()
        region_format = self.mostly(
            "Zip Code: {}",
            ["a:b: {}", ": {}: north", "Zip Code:{}", "x\n: {}", "Zip: x: {}", "{}"],
        )
        return {
            "region": self.mostly(region_format.format(self.zip_text()), [None], 0.02),
            "period_end": self.mostly(
                str(self.mostly(month, [month.replace(day=15), date(2024, 2, 29)])),
                _BAD_DATES,
            ),
            "property_type": self.mostly(
                self.pick(["All Homes", "Condo"]), _EDGE_CASE_PROPERTY_TYPES
            ),
            **{name: self.figure() for name in SALES_FIGURES},
            "received_at": self.arrival(month),
        }

    def listing(self) -> dict[str, Any]:
        month = self.month()
        return {
            "pos": None,
            "file_id": self.mostly(self.random.randrange(600), [0], 1 / 3),
            "month_date_yyyymm": self.mostly(f"{month:%Y%m}", _BAD_MONTHS),
            "postal_code": self.zip_text(),
            **{name: self.figure() for name in LISTING_FIGURES},
            "received_at": self.arrival(month),
        }

    def appraisal(self) -> dict[str, Any]:
        return {
            "seriesid": self.mostly(
                self.pick(["COUNT", "MEAN", "MEDIAN", "P25", "P75"]),
                [None, "count", "OTHER"],
            ),
            "purpose": self.mostly(
                self.pick(["Both", "Purchase", "Refinance"]), [None, "both", "Both "]
            ),
            "tract": self.tract(),
            "year": self.mostly(self.pick([2017, 2019, 2020, 2021]), [None]),
            "value": self.figure(),
        }

    def tract_overlap(self) -> dict[str, Any]:
        area = self.mostly(self.random.randint(1, 10**6), [None, 0, -1, 2**62], 0.2)
        return {
            "pos": None,
            "geoid_tract_20": self.tract(),
            "geoid_tract_10": self.tract(),
            "land_area": area,
        }

    def zip_overlap(self) -> dict[str, Any]:
        ratio = self.mostly(self.random.random(), [None, math.nan, 0.0])
        return {
            "pos": None,
            "tract": self.tract(),
            "zip": self.mostly(self.zip(), [None, 999]),
            "res_ratio": ratio,
        }

    def home_value(self) -> dict[str, Any]:
        days = [
            day
            for day in month_ends([date(2017, 6, 30), date(2022, 12, 31)])
            if day != date(2018, 4, 30)
        ]
        start, stop = self.mostly(
            (0, len(days)), [(0, 0), (40, len(days)), (0, 45), (20, 21)], 0.3
        )
        level = self.pick([100, 200, 300, 400])
        max_step = self.mostly(5, [0])
        monthly_values = {}
        for index, day in enumerate(days):
            level += self.random.randint(-max_step, max_step)
            value = self.mostly(float(level), [None, math.nan, 0.0, -1.0], 0.03)
            monthly_values[f"d_{day:%Y_%m_%d}"] = (
                value if start <= index < stop else None
            )
        return {
            "pos": None,
            "regionname": self.mostly(self.zip(), [None], 0.05),
            "state": self.pick(["AA", "BB", None]),
            "city": self.pick(["St. Olm", "Vale", None]),
            "metro": self.pick(
                ["Olm, AA", "Olm, AA", "olm, AA", "Vale, BB", None, None]
            ),
            "countyname": self.pick(["Elm County", "Oak County", None]),
            **monthly_values,
        }

    def postal_code(self) -> dict[str, Any]:
        jitter = self.pick([0, 0.0001, 0.02, 0.4])
        nearby_coords = tuple(
            round(center + self.random.uniform(-jitter, jitter), 6)
            for center in (40, -100)
        )
        edge_case_coords = [
            (90, 10),
            (89.99, -170),
            (5, 179.99),
            (5, -179.98),
            (91, 0),
            (None, 0),
            (0, math.nan),
        ]
        latitude, longitude = self.mostly(nearby_coords, edge_case_coords, 0.25)
        return {
            "country_code": self.mostly("US", ["us", "US ", "CA", None]),
            "postal_code": self.zip_text(),
            "place_name": self.pick(
                ["Saint Olm", 'Vale "Old Town"', "Ünter\nVale", None]
            ),
            "admin_code1": self.mostly(self.pick(["AA", "BB"]), ["aa", "É", None]),
            "latitude": latitude,
            "longitude": longitude,
            "accuracy": self.mostly(4.0, [None, math.nan]),
        }
