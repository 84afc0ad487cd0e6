"""A small synthetic dataset covering all seven sources, with hand-calculated expected results."""

from hearthmart.sources.tables import LISTING_FIGURES, SALES_FIGURES
from tests.tables import (
    make_gzip,
    make_landed_file,
    make_sheet_rows_xml,
    workbook,
    make_zip_archive,
)

# Tract 300's first ZIP is null, tract 400 is unmapped, and 2022 has no count.
APPRAISALS = """SERIESID,PURPOSE,TRACT,YEAR,VALUE
COUNT,Both,01001000100,2020,10
COUNT,Both,56001000200,2020,30
MEAN,Both,01001000100,2020,100
MEAN,Both,56001000200,2020,200
MEDIAN,Both,01001000100,2020,90
MEDIAN,Both,56001000200,2020,
P25,Both,01001000100,2020,70
P75,Both,56001000200,2020,240
COUNT,Other,01001000100,2020,999
OTHER,Both,01001000100,2020,999
COUNT,Both,01001000100,2021,5
MEAN,Both,01001000100,2022,300
COUNT,Both,01001000300,2020,7
COUNT,Both,01001000400,2020,8
"""

# Both crosswalks contain a tract whose first match in file order is not its minimum value.
TRACT_MAP = """GEOID_TRACT_20|GEOID_TRACT_10
01001000100|01001009200
01001000100|01001009100
56001000200|56001009300
01001000300|01001009400
"""

TRACT_ZIP = [
    ["tract", "zip"],
    ["01001009200", "00602"],
    ["01001009200", "00501"],
    ["01001009200", "00703"],
    ["01001009100", "00999"],
    ["56001009300", "00602"],
    ["01001009400", ""],
    ["01001009400", "00777"],
]

LISTINGS_HEADER = ",".join(["month_date_yyyymm", "postal_code", *LISTING_FIGURES])
LISTINGS = f"""{LISTINGS_HEADER}
202001,00602,100,110,4,30,2,0,1,,10,1000,5,,0
202002,00602,200,230,6,50,3,1,2,,20,1200,7,,1
202101,10001,500,520,1,10,1,0,0,2,50,900,3,2,0
Total,all,,,,,,,,,,,,,
"""

SALES = f"""period_end,region,{",".join(SALES_FIGURES)},property_type
2020-03-31,Zip Code: 00602,100,120,10,3,,2,8,1.0,A
2020-03-31,Zip Code: 00602,300,,30,1,,4,6,0.5,B
2021-12-31,Zip Code: 10001,400,410,40,2,1,1,3,1.25,A
,Zip Code: 10001,999,999,999,999,999,999,999,999,A
""".replace(",", "\t")

# ZIPs 20002 and 30003 have identical home values, and all values for 10001 are null.
HOME_VALUES = """RegionID,RegionName,RegionType,State,City,Metro,CountyName,2020-01-31,2020-02-29,2021-01-31
1,00602,zip,AA,Alpha,"Alpha-Beta, AA",Alpha County,100,200,
2,20002,zip,BB,Gamma,,Gamma County,,,300
3,30003,zip,CC,Delta,Delta Metro,Delta County,,,300
4,10001,zip,DD,Omega,Omega Metro,Omega County,,,
"""

POSTAL_CODES = """US,00602,Alpha,State A,AA,,,,,18.5,-67.25,4
US,00602,Alpha East,State A,AA,,,,,18.5,-67.0,
US,10001,Omega,State D,DD,,,,,40.75,-74.0,4
US,20002,Gamma,State B,BB,,,,,39.0,-77.0,1
US,20002,Gamma,State B,BB,,,,,39.0,-77.0,1
CA,K1A 0B1,Elsewhere,Province,ON,,,,,45.5,-75.75,6
""".replace(",", "\t")

FILES = [
    make_landed_file("appraisals", make_zip_archive(APPRAISALS), "appraisals.zip"),
    make_landed_file("tract_map", TRACT_MAP, "tracts.txt"),
    make_landed_file(
        "tract_zip", workbook(make_sheet_rows_xml(TRACT_ZIP)), "crosswalk.xlsx"
    ),
    make_landed_file("listings", LISTINGS, "listings.csv"),
    make_landed_file("zip_sales", make_gzip(SALES), "sales.tsv.gz"),
    make_landed_file("home_values", HOME_VALUES, "values.csv"),
    make_landed_file("postal_codes", make_zip_archive(POSTAL_CODES), "world.zip"),
]

EXPECTED_YEARLY_APPRAISALS = {
    (602, 2020): (40, 150, 90, 70, 240),
    (602, 2021): (5, None, None, None, None),
}
_EXPECTED_YEARLY_SALES = {
    (602, 2020): (200, 120, 20, 4, 0, 6, 14, 0.75),
    (10001, 2021): (400, 410, 40, 2, 1, 1, 3, 1.25),
}
_EXPECTED_YEARLY_LISTINGS = {
    (602, 2020): (150, 170, 10, 40, 5, 1, 3, 0, 15, 1100, 12, None),
    (10001, 2021): (500, 520, 1, 10, 1, 0, 0, 2, 50, 900, 3, 2),
}
_EXPECTED_YEARLY_VALUES = {
    (602, 2020): (150,),
    (20002, 2021): (300,),
    (30003, 2021): (300,),
}

EXPECTED_FACT_ROWS = [
    (
        *key,
        *EXPECTED_YEARLY_APPRAISALS.get(key, [None] * 5),
        *_EXPECTED_YEARLY_SALES.get(key, [None] * 8),
        *_EXPECTED_YEARLY_LISTINGS.get(key, [None] * 12),
        *_EXPECTED_YEARLY_VALUES.get(key, [None]),
    )
    for key in [(602, 2020), (602, 2021), (10001, 2021), (20002, 2021), (30003, 2021)]
]

EXPECTED_DIMENSION_ROWS = [
    (602, "Alpha", "AA", 18.5, -67.25, 4, "Alpha-Beta, AA", "Alpha County"),
    (602, "Alpha East", "AA", 18.5, -67.0, None, "Alpha-Beta, AA", "Alpha County"),
    (10001, "Omega", "DD", 40.75, -74.0, 4, None, None),
    (20002, "Gamma", "BB", 39.0, -77.0, 1, None, "Gamma County"),
    (20002, "Gamma", "BB", 39.0, -77.0, 1, None, "Gamma County"),
]
