"""Period parsing and date arithmetic."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    isnull,
    lit,
    lower,
    ltrim,
    month,
    replace,
    substring,
    try_element_at,
    unix_seconds,
    upper,
    year,
)

from macroseries.functions import ColumnOrName, as_column
from macroseries.functions.cases import case_when
from macroseries.functions.text import strip, strip_and_match

# Matches 2025, 2025Q3, 2025M07, 2025-07 or 2025-07-15. Year 0000 is excluded.
_PERIOD_PATTERN = r"(?!0000)[0-9]{4}(?:[Qq][1-4]|[Mm-][0-9]{2}|-[0-9]{2}-[0-9]{2})?"
_ISO_REPLACEMENTS = {"Q1": "-01", "Q2": "-04", "Q3": "-07", "Q4": "-10", "M": "-"}

# English month names. Sheets may also use three-letter abbreviations.
_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

_SECONDS_PER_DAY = 86_400


def parse_period(text: ColumnOrName) -> Column:
    """Parse a year, quarter, month or full date to the period's start date. Null if invalid."""
    iso_text = upper(strip_and_match(text, _PERIOD_PATTERN))
    for token, replacement in _ISO_REPLACEMENTS.items():
        iso_text = replace(iso_text, lit(token), lit(replacement))
    return iso_text.try_cast("date")


def period_form(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Classify the granularity of a period string, given its :func:`parse_period` result."""
    length = F.length(strip(text))
    return case_when(
        {
            "unreadable": isnull(parsed),
            "year": length == len("2025"),
            "quarter": length == len("2025Q3"),
            "month": length == len("2025-07"),
        },
        otherwise="day",
    )


def parse_four_digit_year(text: ColumnOrName) -> Column:
    """Parse a four-digit year to 1 January of that year. Null if invalid."""
    return strip_and_match(text, r"(?!0000)[0-9]{4}").try_cast("date")


def parse_year_number(text: ColumnOrName) -> Column:
    """Parse a year from 1 to 9999 as an integer. Null if invalid."""
    return strip_and_match(text, r"0*+[1-9][0-9]{0,3}").try_cast("int")


def parse_month_number(text: ColumnOrName) -> Column:
    """Parse a month number, English name or three-letter abbreviation to 1-12. Null if invalid."""
    map_entries = ", ".join(
        f"'{token}', {number}"
        for number, name in enumerate(_MONTH_NAMES, start=1)
        for token in dict.fromkeys((str(number), name[:3], name))
    )
    token = lower(strip_and_match(text, r"[0-9]++|[A-Za-z]++"))
    return try_element_at(expr(f"map({map_entries})"), ltrim(token, lit("0")))


def period_label(date_col: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. ``2023-01``."""
    return substring(as_column(date_col).cast("string"), 1, len("2023-01"))


def month_index(date_col: ColumnOrName) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def is_before_utc_date(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp is before the given UTC day. Supports Parquet predicate pushdown."""
    return as_column(timestamp) < datetime.combine(day, time.min, UTC)


def is_on_utc_date(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp falls on the given UTC day."""
    return ~is_before_utc_date(timestamp, day) & is_before_utc_date(
        timestamp, day + timedelta(days=1)
    )
