"""String cleaning and normalization for raw source data."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_extract, upper

from macroseries.functions import ColumnOrName

# The characters with Unicode's White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_and_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the stripped text if it fully matches ``pattern``, otherwise null."""
    anchored_pattern = rf"\A{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}\z"
    return nullif(regexp_extract(text, anchored_pattern, 1), lit(""))


def normalize_code(code: ColumnOrName) -> Column:
    """Normalize a raw series code to its stored form: stripped and uppercased."""
    return upper(strip(code))


def sql_string(value: str) -> str:
    """Quote and escape a Python string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
