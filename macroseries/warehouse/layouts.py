"""Partitioning and sort order of warehouse tables. A table's layout is fixed once it is created."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit

AREA_BUCKETS = 8
PATH_BUCKETS = 8

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns, their SQL expressions and the sort order within each file.

    If ``gathered`` is set, rows are rebalanced by partition before a write, splitting large
    partitions. This costs a shuffle, but avoids many small files in tables with many partitions.
    """

    partitions: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    gathered: bool = False

    def columns(self) -> dict[str, Column]:
        """Return the partition column expressions by name."""
        return {name: expr(sql_expr) for name, sql_expr in self.partitions.items()}

    def folder(self) -> Column:
        """Return a row's partition path. Assumes that the partition values need no escaping."""
        path_segments = (
            concat(
                lit(f"/{name}="),
                coalesce(value.cast("string"), lit(_NULL_PARTITION_NAME)),
            )
            for name, value in self.columns().items()
        )
        return concat(lit(""), *path_segments)


def by_source_and_year(*sort_columns: str) -> TableLayout:
    """Partition observations by source and year, so a load touches only the partitions it revises."""
    return TableLayout(
        {"source": "source", "year": "year(period_date)"}, sort_columns, gathered=True
    )


UNPARTITIONED = TableLayout()
BY_AREA = TableLayout(
    {"area_bucket": f"pmod(hash(area_id), {AREA_BUCKETS})"}, ["area_id"]
)
BY_PATH = TableLayout(
    {"path_bucket": f"pmod(hash(path), {PATH_BUCKETS})"}, ["path"], gathered=True
)
BY_LANDED_DAY = TableLayout({"landed_day": "landed_day"}, gathered=True)
BY_LANDED_MONTH = TableLayout(
    {
        "landed_month": "trunc(date_from_unix_date(int(unix_seconds(landed_at) DIV 86400)), 'month')"
    },
    ["seq"],
)
