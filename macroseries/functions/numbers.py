"""Parse exact numeric values from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, regexp_replace, replace, when

from macroseries.functions import ColumnOrName, as_column
from macroseries.functions.cases import case_when
from macroseries.functions.text import strip, strip_and_match
from macroseries.schemas import USD_TYPE

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?"
_NON_FINITE_PATTERN = r"[+-]?(?i:nan|inf|infinity)"

# Smaller magnitudes round to zero in every decimal type.
_ZERO_THRESHOLD = 1e-40

# Millions at scale 8 have cent precision and overflow at the same amount as USD_TYPE.
_MILLIONS_TYPE = "decimal(20,8)"


def parse_decimal(text: ColumnOrName, decimal_type: str) -> Column:
    """Parse a decimal, rounding once, half away from zero. Null if non-numeric or out of range.

    Surrounding whitespace and underscores are ignored, and scientific notation is supported.
    """
    text = as_column(text)
    cleaned = _clean_number_text(text)
    # The decimal cast rejects 0e99 and would try to expand 1e-999999999 digit by digit.
    is_near_zero = F.abs(cleaned.try_cast("double")) < _ZERO_THRESHOLD
    normalized = when(is_near_zero, "0").otherwise(cleaned)
    number = when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), text).when(
        cleaned.rlike(rf"\A{_NUMBER_PATTERN}\z"), normalized
    )
    return number.try_cast(decimal_type)


def is_invalid_number(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether the text is a number that cannot be stored: NaN, infinite or out of range.

    Such a value causes its record to be rejected, while a placeholder like ``..`` just becomes null.
    """
    return isnull(parsed) & _clean_number_text(text).rlike(
        rf"\A(?:{_NUMBER_PATTERN}|{_NON_FINITE_PATTERN})\z"
    )


def number_status(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Classify a :func:`parse_decimal` result as ``ok``, ``missing``, ``invalid`` or ``unreadable``."""
    return case_when(
        {
            "ok": isnotnull(parsed),
            "missing": isnull(text),
            "invalid": is_invalid_number(text, parsed),
        },
        otherwise="unreadable",
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed 32-bit integer. Null if invalid."""
    return strip_and_match(text, r"[+-]?[0-9]++").try_cast("int")


def parse_millions(text: ColumnOrName) -> Column:
    """Parse an amount in millions as dollars, ignoring commas and spaces. Null if invalid."""
    millions = parse_decimal(regexp_replace(text, "[, ]", ""), _MILLIONS_TYPE)
    return (millions * 1_000_000).cast(USD_TYPE)


def _clean_number_text(text: ColumnOrName) -> Column:
    return replace(strip(text), lit("_"))
