"""Read input tables from a directory with one ``<name>.parquet`` file or subdirectory per table.

In an archive, each table is partitioned by UTC arrival date, e.g. ``landed_day=2026-03-01``.
"""

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from macroseries.functions.periods import is_before_utc_date
from macroseries.operators.frames import create_empty_df
from macroseries.operators.layout import scan_in_small_splits
from macroseries.schemas import INPUT_TABLE_SCHEMAS, to_ddl
from macroseries.warehouse.filesystem import FileSystem

log = logging.getLogger(__name__)

LANDED_DAY_COLUMN = "landed_day"

# These tables compress so well that a default-sized input split holds over ten million rows.
_DENSE_TABLES = ("raw_indicators", "raw_remittances")


class DayRange(NamedTuple):
    """An inclusive range of UTC arrival dates. An omitted bound leaves that end open."""

    first: date = date.min
    last: date = date.max

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows that landed in this range, using partition pruning for archives."""

        def landed_before(day: date) -> Column:
            is_archive = LANDED_DAY_COLUMN in df.columns
            return (
                col(LANDED_DAY_COLUMN) < day
                if is_archive
                else is_before_utc_date("landed_at", day)
            )

        if self.first > date.min:
            df = df.filter(~landed_before(self.first))
        if self.last < date.max:
            df = df.filter(landed_before(self.last + timedelta(days=1)))
        return df


ALL_DAYS = DayRange()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, day_range: DayRange = ALL_DAYS
) -> DataFrame:
    """Read an input table with its declared schema, optionally filtered by arrival date."""

    def scan(session: SparkSession) -> DataFrame:
        return session.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).parquet(
            table_path(data_dir, name)
        )

    df = scan_in_small_splits(spark, scan) if name in _DENSE_TABLES else scan(spark)
    return day_range.select(df).drop(LANDED_DAY_COLUMN)


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, day_range: DayRange = ALL_DAYS
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist."""
    if FileSystem(spark, data_dir).exists(table_path(data_dir, name)):
        return read_table(spark, data_dir, name, day_range)
    log.warning("There is no %s; taking it as empty", table_path(data_dir, name))
    return create_empty_df(spark, INPUT_TABLE_SCHEMAS[name])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Stream the Parquet files added to an input table, or to one ``day`` partition of an archive."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLE_SCHEMAS[name]))
    reader = reader.options(
        recursiveFileLookup=True, **file_stream_options(files_per_batch)
    )
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    path_glob = table_path(data_dir, f"{{{name}}}")
    return reader.parquet(
        f"{path_glob}/{LANDED_DAY_COLUMN}={day}" if day else path_glob
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return the reader options shared by all file streams.

    By default Spark ignores a new file that is over a week older than the newest one it has seen.
    ``maxFileAge`` is raised so that late-arriving files are always processed.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}
