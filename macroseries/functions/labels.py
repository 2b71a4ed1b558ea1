"""Format numbers for display. Values are rounded as doubles, using half-even rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, concat, lit, when

from macroseries.functions import ColumnOrName, as_column
from macroseries.functions.cases import case_when

NULL_LABEL = "—"


def billions_label(value: ColumnOrName) -> Column:
    """Format an amount in billions, e.g. ``$1,234.5B``."""
    return _format_label(lit("$"), value, "#,##0.0", "B")


def dollars_label(value: ColumnOrName) -> Column:
    """Format an amount in whole dollars, e.g. ``$3,726``."""
    return _format_label(lit("$"), value, "#,##0", "")


def percent_label(value: ColumnOrName) -> Column:
    """Format a percentage, e.g. ``+5.6%``. Only positive values get a plus sign."""
    return _format_label(
        when(as_column(value) > 0, "+").otherwise(""), value, "0.0", "%"
    )


def direction(growth: ColumnOrName) -> Column:
    """Return ``up`` for non-negative growth, ``down`` for negative growth, and null for null."""
    growth = as_column(growth)
    return case_when({"up": growth >= 0, "down": growth < 0})


def _format_label(
    prefix: Column, value: ColumnOrName, pattern: str, suffix: str
) -> Column:
    formatted = call_function(
        "format_number", as_column(value).cast("double"), lit(pattern)
    )
    return coalesce(concat(prefix, formatted, lit(suffix)), lit(NULL_LABEL))
