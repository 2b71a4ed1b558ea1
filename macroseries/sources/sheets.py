"""Parse the central bank's monthly CSV sheets. Columns are positional: year, month, total in millions.

Each sheet is stored as a single column value, which Spark's CSV source cannot split, and a quoted
cell may span lines. Rows and cells are therefore extracted with non-backtracking regexes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    when,
)

from macroseries.functions.numbers import parse_millions
from macroseries.functions.periods import parse_month_number, parse_year_number
from macroseries.sources import items
from macroseries.vocabulary import ALL_DESTINATIONS, BSP, MONTHLY, START_YEAR

# The note stored with every monthly record.
MONTHLY_NOTE = "BSP monthly remittances (land-based + sea-based)"

# Sheets have no series code, so reports list them under this placeholder.
SHEET_SERIES = "MONTHLY_SHEET"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,\r\n]*+'
_ROW_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def read_rows(files_df: DataFrame) -> DataFrame:
    """Return each non-empty CSV row with the raw and parsed values of its first three cells.

    A file with no rows yields one row with a null ``pos``.
    """
    text = regexp_replace("body", rf"\A{_BYTE_ORDER_MARK}", "")
    lines = regexp_extract_all(text, lit(_ROW_PATTERN), 0)
    cells = regexp_extract_all(expr("concat(',', line)"), lit(f",({_CELL_PATTERN})"), 1)
    return (
        files_df.select(
            "file_id", "area_id", posexplode_outer(lines).alias("pos", "line")
        )
        .withColumn("cells", cells)
        .withColumns(
            {
                "year_text": _extract_cell(0),
                "month_text": _extract_cell(1),
                "value_text": _extract_cell(2),
            }
        )
        .withColumns(
            {
                "year": parse_year_number("year_text"),
                "month": parse_month_number("month_text"),
                "remittance_usd": parse_millions("value_text"),
            }
        )
        .withColumn("period_date", expr("make_date(year, month, 1)"))
        .drop("line", "cells")
    )


def validate_rows(files_df: DataFrame, start_year: int = START_YEAR) -> DataFrame:
    """Parse and validate sheet rows. Titles, headers and footnotes are rejected like any invalid row."""
    validated_df = items.with_reject_reason(
        read_rows(files_df),
        {
            "empty_file": "pos IS NULL",
            "short_row": "value_text IS NULL",
            "bad_year": "year IS NULL",
            "bad_month": "month IS NULL",
            "early_year": col("year") < start_year,
            "bad_amount": "remittance_usd IS NULL",
        },
    )
    return validated_df.selectExpr(
        "file_id",
        "pos",
        "area_id",
        "period_date",
        "remittance_usd",
        f"'{BSP}' AS source",
        f"'{SHEET_SERIES}' AS series_code",
        "concat_ws(',', year_text, month_text) AS period_text",
        "value_text",
        "reject_reason",
    )


def remittance_records(validated_df: DataFrame) -> DataFrame:
    """Convert accepted rows to monthly remittance totals in US dollars."""
    return items.accepted(validated_df).select(
        "file_id",
        "pos",
        "area_id",
        "source",
        "period_date",
        lit(MONTHLY).alias("frequency"),
        "remittance_usd",
        lit(ALL_DESTINATIONS).alias("country_destination"),
        lit(MONTHLY_NOTE).alias("notes"),
    )


def number_records(records_df: DataFrame) -> DataFrame:
    """Replace ``pos`` with ``row_no``, a 1-based row number over each file's accepted rows."""
    row_no = row_number().over(Window.partitionBy("file_id").orderBy("pos"))
    return records_df.withColumn("pos", row_no).withColumnRenamed("pos", "row_no")


def audit_rows(validated_df: DataFrame) -> DataFrame:
    """Count each file's accepted rows, duplicate months and rejected rows by reason."""
    reject_reasons = {
        "short_rows": "short_row",
        "bad_year": "bad_year",
        "bad_month": "bad_month",
        "early_year": "early_year",
        "bad_amount": "bad_amount",
    }
    accepted_count = "count_if(reject_reason IS NULL)"
    distinct_month_count = (
        "count(DISTINCT IF(reject_reason IS NULL, period_date, NULL))"
    )
    return validated_df.groupBy("file_id", "area_id").agg(
        *(
            expr(f"count_if(reject_reason = '{reason}') AS {name}")
            for name, reason in reject_reasons.items()
        ),
        expr(f"{accepted_count} AS accepted"),
        expr(f"{accepted_count} - {distinct_month_count} AS repeated_months"),
    )


def _extract_cell(position: int) -> Column:
    cell = get("cells", position)
    quoted, suffix = (
        regexp_extract(cell, rf'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)', n) for n in (1, 2)
    )
    unquoted = concat(regexp_replace(quoted, '""', '"'), suffix)
    return when(cell.startswith('"'), unquoted).otherwise(cell)
