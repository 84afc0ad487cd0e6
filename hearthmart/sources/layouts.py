"""File formats and column schemas for each feed."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from hearthmart.sources.tables import (
    LISTING_FIGURES,
    OPTIONAL_COLUMNS,
    SALES_FIGURES,
    SCHEMAS,
)


@dataclass(frozen=True)
class Layout:
    """The expected format and schema of a file.

    Attributes:
        columns: Names and Spark types of the columns to read. Headers are matched case-insensitively, in any
            order, and may have extra columns. For a file without a header, this must list every field in order.
        container: Plain text, gzipped text, a ZIP archive containing one text file, or an XLSX workbook.
        optional: Columns that are filled with nulls if missing from a file.
        footer: Whether the last row is a summary, which is dropped regardless of its contents.
        dated: Whether to also read columns named ``yyyy-MM-dd`` into the ``dates`` and ``cells`` arrays. Values in
            any other undeclared column not in ``ignored`` invalidate the file, as its name could be a malformed date.
    """

    columns: Mapping[str, str]
    container: Literal["text", "gzip", "zip", "workbook"] = "text"
    separator: str = ","
    header: bool = True
    optional: tuple[str, ...] = ()
    footer: bool = False
    dated: bool = False
    ignored: tuple[str, ...] = ()


def _get_column_types(source: str, *names: str) -> dict[str, str]:
    return {name: SCHEMAS[source][name] for name in names}


FEEDS: dict[str, Layout] = {
    "appraisals": Layout(SCHEMAS["appraisals"], container="zip"),
    "tract_map": Layout(
        _get_column_types("tract_map", "geoid_tract_20", "geoid_tract_10"),
        separator="|",
    ),
    "tract_zip": Layout(
        _get_column_types("tract_zip", "tract", "zip"), container="workbook"
    ),
    "zip_sales": Layout(
        _get_column_types(
            "zip_sales", "region", "period_end", "property_type", *SALES_FIGURES
        ),
        container="gzip",
        separator="\t",
        optional=("property_type",),
    ),
    "listings": Layout(
        _get_column_types(
            "listings", "month_date_yyyymm", "postal_code", *LISTING_FIGURES
        ),
        footer=True,
    ),
    "home_values": Layout(
        _get_column_types("home_values", "regionname", "city", "metro", "countyname"),
        dated=True,
        ignored=OPTIONAL_COLUMNS["home_values"],
    ),
    "postal_codes": Layout(
        SCHEMAS["postal_codes"], container="zip", separator="\t", header=False
    ),
}
