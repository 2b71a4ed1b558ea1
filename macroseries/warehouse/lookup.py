"""Look up raw rows by source, series and date without a full table scan.

Source and date filters prune partitions. Files are sorted by series or destination, so Parquet
statistics let the reader skip non-matching row groups and pages.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from macroseries import schemas
from macroseries.operators.frames import add_missing_columns, union_all
from macroseries.operators.upsert import INDICATOR_MERGE_RULE, REMITTANCE_MERGE_RULE
from macroseries.plans.staging import CLEAN_CODE_COLUMN, clean_code
from macroseries.warehouse.store import RAW_TABLES, Warehouse

_ITEM_COLUMNS = {
    INDICATOR_MERGE_RULE.table: "series_code",
    REMITTANCE_MERGE_RULE.table: "country_destination",
}
_MEASURE_TYPES = {
    "value": schemas.VALUE,
    "remittance_usd": schemas.USD_TYPE,
    "remittance_pct_gdp": schemas.GDP_SHARE_TYPE,
}


@dataclass(frozen=True)
class Lookup:
    """Filter criteria for a raw table. A row must match every criterion that is set.

    ``item`` is a series code or a destination. Strings must match the stored value exactly.
    ``first`` and ``last`` are inclusive bounds on ``period_date``. Unknown values and reversed
    ranges match no rows.
    """

    table: str
    source: str | None = None
    item: str | None = None
    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.table not in RAW_TABLES:
            raise ValueError(f"Choose from {', '.join(RAW_TABLES)}; got {self.table}.")

    def condition(self) -> Column:
        """Build the filter predicate, including implied filters on the partition and sort columns."""
        predicate = lit(True)
        if self.source is not None:
            predicate &= col("source") == self.source
        if self.item is not None:
            predicate &= col(_ITEM_COLUMNS[self.table]) == self.item
            if self.table == INDICATOR_MERGE_RULE.table:
                predicate &= col(CLEAN_CODE_COLUMN) == clean_code(lit(self.item))
        if self.first is not None:
            predicate &= (col("period_date") >= self.first) & (
                col("year") >= self.first.year
            )
        if self.last is not None:
            predicate &= (col("period_date") <= self.last) & (
                col("year") <= self.last.year
            )
        return predicate


def find_rows(warehouse: Warehouse, lookup: Lookup) -> DataFrame:
    """Return the matching rows as stored, including null values and duplicate periods."""
    matched_df = warehouse.raw(lookup.table).read_where(lookup.condition())
    return matched_df.select(*schemas.INPUT_TABLE_SCHEMAS[lookup.table])


def run_lookups(warehouse: Warehouse, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Run one or more lookups and union the results, labeling each row with its ``lookup_name``."""

    def run_lookup(name: str, lookup: Lookup) -> DataFrame:
        result_df = to_common_schema(find_rows(warehouse, lookup), lookup.table)
        return result_df.select(lit(name).alias("lookup_name"), "*")

    return union_all(run_lookup(name, lookup) for name, lookup in lookups.items())


def to_common_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Project rows onto a schema shared by both raw tables. The other table's measures are null."""
    return add_missing_columns(df, _MEASURE_TYPES).selectExpr(
        "id",
        "area_id",
        "source",
        f"{_ITEM_COLUMNS[table_name]} AS item",
        "period_date",
        "frequency",
        *_MEASURE_TYPES,
        "loaded_at",
    )
