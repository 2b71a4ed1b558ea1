"""Entry points that run each stream until all available input in a directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from macroseries.jobs.queries import LOAD_TIME
from macroseries.jobs.results import read_stored_rows
from macroseries.operators.upsert import INDICATOR_MERGE_RULE, REMITTANCE_MERGE_RULE
from macroseries.records.validation import RECORD_FEEDS
from macroseries.sources.tables import read_table, stream_table
from macroseries.streaming import alerts, indicators, monitor, remittances
from macroseries.warehouse.store import Warehouse


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert indicator records as they arrive and return the final table."""
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    records_df = stream_table(spark, data_dir, "indicator_records")
    indicators.ingest_record_stream(warehouse, records_df, LOAD_TIME)
    return read_stored_rows(warehouse, INDICATOR_MERGE_RULE)


def stream_cpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the CPI mart as cubes arrive and return the final mart."""
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    files_df = stream_table(spark, data_dir, "stat_cubes")
    catalog_df = read_table(spark, data_dir, "series_catalog")
    indicators.ingest_cube_stream(warehouse, files_df, catalog_df, LOAD_TIME)
    return warehouse.mart("cpi_trend").read()


def stream_remittance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert remittance pages and sheets as they arrive and return the final table."""
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    pages_df = stream_table(spark, data_dir, "indicator_pages")
    sheets_df = stream_table(spark, data_dir, "remittance_sheets")
    remittances.ingest_remittance_streams(warehouse, pages_df, sheets_df, LOAD_TIME)
    return read_stored_rows(warehouse, REMITTANCE_MERGE_RULE)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both feeds' records by day and outcome as they arrive and return the final counts."""
    warehouse = Warehouse.scratch(spark)
    streams = {feed: stream_table(spark, data_dir, feed.name) for feed in RECORD_FEEDS}
    monitor.stream_load_counts(warehouse, streams)
    return monitor.load_counts(warehouse).read()


def stream_inflation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each area against the inflation target and return the final alert states."""
    warehouse = Warehouse.scratch(spark)
    alerts.follow_inflation(
        warehouse, stream_table(spark, data_dir, "indicator_records")
    )
    return alerts.inflation_alerts(warehouse).read()
