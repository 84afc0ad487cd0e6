"""Parse strings into typed values. Malformed input returns null, so the caller can choose to quarantine or fail."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used in the source data.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

_ZIP_PATTERN = r" *([0-9]{1,18}) *"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})? *\z"


def parse_zip_code(text: Column | str) -> Column:
    """Parse a ZIP code of 1 to 18 ASCII digits, ignoring leading and trailing spaces."""
    return _extract_number(text, rf"\A{_ZIP_PATTERN}\z")


def parse_region_zip(label: Column | str) -> Column:
    """Extract the ZIP code from the second ``': '``-separated field of a label such as ``Zip Code: 00417``.

    A single anchored regex is twice as fast as splitting, trimming and then validating the field.
    """
    return _extract_number(label, rf"(?s)\A[^:]*+(?>.*?: ){_ZIP_PATTERN}(?:: |\z)")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return _null_unless_matches(
        text, rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"
    ).try_cast("date")


def parse_year_month(text: Column | str) -> Column:
    """Parse a month in strict ``yyyyMM`` format and return its first day."""
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 5, 2).try_cast("int")
    return F.when(
        F.rlike(text, F.lit(rf"\A{_YEAR_PATTERN}(?:0[1-9]|1[0-2])\z")),
        F.make_date(year, month, F.lit(1)),
    )


def cast_field_sql(field: str, data_type: str) -> str:
    """Build SQL that casts the string expression ``field`` to ``data_type``; missing or invalid values become null.

    Integer types also accept whole numbers in decimal notation, which is how workbooks store them.
    """
    if data_type == "string":
        tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
        return f"CASE WHEN {field} NOT IN ({tokens}) THEN {field} END"
    if data_type == "double":
        return f"CASE WHEN {field} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({field} AS double) END"
    if data_type in ("int", "bigint"):
        decimal = f"try_cast({field} AS decimal(38, 18))"
        return (
            rf"CASE WHEN {field} RLIKE r'\A[0-9]+\z' THEN try_cast({field} AS {data_type}) "
            f"WHEN {field} RLIKE r'{_DECIMAL_PATTERN}' AND {decimal} % 1 = 0 THEN try_cast({decimal} AS {data_type}) END"
        )
    return f"try_cast({field} AS {data_type})"


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.when(F.rlike(column, F.lit(pattern)), column)


def _extract_number(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("bigint")
