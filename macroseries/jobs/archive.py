"""Archive all landed data unchanged, partitioned by table and UTC landing date.

The archive is itself a directory of input tables, so a batch load can read any date range from it,
and a stream can replay it one day at a time.
"""

import re
import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from macroseries.functions.periods import to_utc_date
from macroseries.operators.frames import union_all
from macroseries.schemas import INPUT_TABLE_SCHEMAS, to_ddl
from macroseries.session import run_concurrently
from macroseries.sources.tables import (
    ALL_DAYS,
    LANDED_DAY_COLUMN,
    DayRange,
    read_optional_table,
    read_table,
    table_path,
)
from macroseries.warehouse.filesystem import FileSystem

# Maps each archived table to the sequence column that orders its rows.
SEQUENCE_COLUMNS = {
    "indicator_records": "seq",
    "remittance_records": "seq",
    "indicator_pages": "file_id",
    "stat_cubes": "file_id",
    "remittance_sheets": "file_id",
}

_CATALOG_TABLE = "series_catalog"
_DAY_PARTITION_PATTERN = re.compile(rf"{LANDED_DAY_COLUMN}=(\d{{4}}-\d\d-\d\d)")


def archive_days(
    spark: SparkSession, data_dir: str, target: str, days: DayRange = ALL_DAYS
) -> None:
    """Copy the data that landed on ``days`` to ``target``, along with the catalog a load needs.

    Only day partitions with source rows are overwritten. Each is written to a staging directory and
    then moved into place, so it is never partially written. Rerun the job after an interruption.
    Overwritten data is backed up under ``_replaced``. A stream that has already processed a day
    sees the new partition as a redelivery.
    """
    fs = FileSystem(spark, target)
    backup_dir = f"{target}/_replaced/{uuid.uuid4().hex}"

    def publish(staging_dir: str, table_name: str, partition_suffix: str = "") -> None:
        staging_path, target_path, backup_path = (
            table_path(root, table_name) + partition_suffix
            for root in (staging_dir, target, backup_dir)
        )
        if fs.exists(target_path):
            fs.move(target_path, backup_path)
        fs.move(staging_path, target_path)

    def archive_table(staging_dir: str, table_name: str) -> None:
        df = _repartition_by_day(
            read_optional_table(spark, data_dir, table_name, days),
            SEQUENCE_COLUMNS[table_name],
        )
        df.write.partitionBy(LANDED_DAY_COLUMN).parquet(
            table_path(staging_dir, table_name)
        )
        fs.make_folder(table_path(target, table_name))
        for entry in fs.names_in(table_path(staging_dir, table_name)):
            if entry.startswith(f"{LANDED_DAY_COLUMN}="):
                publish(staging_dir, table_name, f"/{entry}")

    with fs.temporary_folder(f"{target}/_drafts") as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(archive_table, staging_dir, table_name)
                for table_name in SEQUENCE_COLUMNS
            ),
        )
        if FileSystem(spark, data_dir).exists(table_path(data_dir, _CATALOG_TABLE)):
            read_table(spark, data_dir, _CATALOG_TABLE).write.parquet(
                table_path(staging_dir, _CATALOG_TABLE)
            )
            publish(staging_dir, _CATALOG_TABLE)


def list_archived_days(
    spark: SparkSession, archive_dir: str, days: DayRange = ALL_DAYS
) -> list[date]:
    """Return the sorted dates in ``days`` on which any table has rows. Only lists directories."""
    fs = FileSystem(spark, archive_dir)
    archived_days = {
        date.fromisoformat(match[1])
        for table_name in SEQUENCE_COLUMNS
        for match in map(
            _DAY_PARTITION_PATTERN.fullmatch,
            fs.names_in(table_path(archive_dir, table_name)),
        )
        if match
    }
    return sorted(day for day in archived_days if days.first <= day <= days.last)


def build_manifest(
    spark: SparkSession, archive_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the row count, area count, id range and UTF-8 body bytes per table and archived day."""

    def read_row_metadata(table_name: str) -> DataFrame:
        schema = {**INPUT_TABLE_SCHEMAS[table_name], LANDED_DAY_COLUMN: "date"}
        df = days.select(
            spark.read.schema(to_ddl(schema)).parquet(
                table_path(archive_dir, table_name)
            )
        )
        size_expr = "coalesce(octet_length(body), 0)" if "body" in schema else "0"
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            LANDED_DAY_COLUMN,
            "area_id",
            f"{SEQUENCE_COLUMNS[table_name]} AS id",
            f"{size_expr} AS bytes",
        )

    return (
        union_all(map(read_row_metadata, SEQUENCE_COLUMNS))
        .groupBy("table_name", LANDED_DAY_COLUMN)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT area_id) AS areas"),
            expr("min(id) AS min_id"),
            expr("max(id) AS max_id"),
            expr("sum(bytes) AS body_bytes"),
        )
    )


def _repartition_by_day(df: DataFrame, sort_column: str) -> DataFrame:
    """Rebalance by landing date, so a small day writes one file and a large one spans many tasks."""
    dated_df = df.withColumn(LANDED_DAY_COLUMN, to_utc_date("landed_at"))
    return dated_df.hint("rebalance", LANDED_DAY_COLUMN).sortWithinPartitions(
        LANDED_DAY_COLUMN, sort_column
    )
