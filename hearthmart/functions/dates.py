"""Calendar arithmetic."""

import calendar
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col``, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS int))"
    )


def month_number(date_col: str) -> Column:
    """Convert ``date_col`` to months since year 0, so consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def month_ends(days: Collection[date]) -> list[date]:
    """Return the month-end dates from the earliest to the latest month in ``days``, inclusive."""
    if not days:
        return []
    first, last = min(days), max(days)
    return [
        month_end(first, offset)
        for offset in range(
            (last.year - first.year) * 12 + last.month - first.month + 1
        )
    ]


def date_array(days: Sequence[date]) -> Column:
    """Return ``days`` as a literal ``array<date>`` column."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"CAST(array({literals}) AS array<date>)")
