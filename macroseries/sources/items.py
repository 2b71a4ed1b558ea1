"""Validation helpers for items: the points, cells and rows of landed files.

Every reader returns one row per item with its ``reject_reason``. A file without items yields one
row with a null ``pos``, so that every landed file is accounted for.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from macroseries.functions.cases import case_when
from macroseries.operators.layout import prevent_filter_pushdown
from macroseries.schemas import INDICATOR_FIELDS, REJECTED_FILE_ITEMS_SCHEMA

# Deduplication order: for each key, keep the item from the latest file, then the last in that file.
FILE_ORDER = ("file_id", "pos")

# Feed name for rows from landed files, used by both batch and streaming loads.
FILE_FEED = "landed_files"

# File-level reject rules for JSON files.
FILE_REJECT_RULES = {"unreadable_file": "NOT readable", "empty_file": "pos IS NULL"}


def with_reject_reason(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Add ``reject_reason``: the name of the first matching reject rule, or null if none match."""
    return prevent_filter_pushdown(
        df.withColumn("reject_reason", case_when(rules)), "reject_reason"
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked.filter("reject_reason IS NULL")


def rejected_items(checked: DataFrame) -> DataFrame:
    """Return the items and files that failed validation, with their raw text."""
    return checked.filter("reject_reason IS NOT NULL").selectExpr(
        *REJECTED_FILE_ITEMS_SCHEMA
    )


def indicator_records(checked: DataFrame) -> DataFrame:
    """Convert accepted items to indicator records, omitting ``notes``, which files don't have."""
    fields = [name for name in INDICATOR_FIELDS if name != "notes"]
    return accepted(checked).selectExpr(*FILE_ORDER, "area_id", *fields)
