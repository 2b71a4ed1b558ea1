"""Validation and revision queries that run against a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroseries.functions.numbers import number_status, parse_decimal
from macroseries.functions.periods import parse_period, period_form
from macroseries.jobs.queries import LOAD_TIME
from macroseries.jobs.records import validate_records
from macroseries.operators import latest
from macroseries.operators.frames import create_empty_df
from macroseries.operators.upsert import INDICATOR_MERGE_RULE
from macroseries.plans.tables import Tables
from macroseries.records import revisions, validation
from macroseries.records.validation import (
    INDICATOR_FEED,
    RECORD_FEEDS,
    REMITTANCE_FEED,
    RecordFeed,
)
from macroseries.schemas import RAW_INDICATORS_SCHEMA, VALUE
from macroseries.sources.catalog import enrich_records
from macroseries.sources.tables import read_table
from macroseries.warehouse.store import Warehouse

AS_OF_DATES = tuple(date(2026, month, 1) for month in (3, 4, 5, 6))


def normalize_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each indicator record's period as a date and report its input format."""
    return (
        validation.once_each(read_table(spark, data_dir, "indicator_records"))
        .selectExpr("seq", "period_date AS text")
        .withColumn("period_date", parse_period("text"))
        .withColumn("period_form", period_form("text", "period_date"))
        .drop("text")
    )


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each indicator record's value as an exact decimal and report its parse status."""
    return (
        validation.once_each(read_table(spark, data_dir, "indicator_records"))
        .selectExpr("seq", "value AS text")
        .withColumn("value", parse_decimal("text", VALUE))
        .withColumn("value_status", number_status("text", "value"))
        .drop("text")
    )


def validate_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator record with its typed fields, or its reject reason if quarantined."""
    return _validate_feed(spark, data_dir, INDICATOR_FEED)


def validate_remittances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each remittance record with its typed fields, or its reject reason if quarantined."""
    return _validate_feed(spark, data_dir, REMITTANCE_FEED)


def attach_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich indicator records from the series catalog and quarantine those of unknown series."""
    records = read_table(spark, data_dir, "indicator_records")
    catalog = read_table(spark, data_dir, "series_catalog")
    unmatched_df = validation.unknown_series(records, catalog)
    Warehouse.scratch(spark).rejected_records(INDICATOR_FEED.name).update(unmatched_df)
    return enrich_records(validation.once_each(records), catalog).select(
        "seq",
        "area_id",
        "source",
        "series_code",
        "known",
        "catalog_name",
        "catalog_unit",
        "catalog_frequency",
        "frequency_agrees",
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the invalid values that cause rejections, with record and area counts."""
    rejected_by_feed = {
        feed: validation.rejected_records(
            feed.check(read_table(spark, data_dir, feed.name))
        )
        for feed in RECORD_FEEDS
    }
    return validation.summarize_rejections(rejected_by_feed)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted indicator record for each merge key, by ``seq``."""
    records = validation.get_accepted_indicators(
        read_table(spark, data_dir, "indicator_records")
    )
    return latest.get_latest_per_key(records, INDICATOR_MERGE_RULE.key, ["seq"])


def conform_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted indicator records into an empty raw table and return the rows without IDs."""
    records = validation.get_accepted_indicators(
        read_table(spark, data_dir, "indicator_records")
    )
    empty_df = create_empty_df(spark, RAW_INDICATORS_SCHEMA)
    return revisions.build_merged_table(
        empty_df, records, INDICATOR_MERGE_RULE, LOAD_TIME
    ).drop("id")


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the indicator upsert and count the outcomes per series."""
    return revisions.preview_upsert(
        *_read_stored_and_incoming(spark, data_dir, INDICATOR_FEED)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each incoming key, which the merge itself does not retain."""
    return revisions.build_revision_history(
        *_read_stored_and_incoming(spark, data_dir, INDICATOR_FEED)
    )


def series_as_of(
    spark: SparkSession, data_dir: str, as_of: Sequence[date] = AS_OF_DATES
) -> DataFrame:
    """Return the latest value of each series as known on each ``as_of`` date."""
    return revisions.series_as_of(
        *_read_stored_and_incoming(spark, data_dir, INDICATOR_FEED), as_of
    )


def dashboard_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard values that would change if the incoming records were merged."""
    incoming_dfs = (read_table(spark, data_dir, feed.name) for feed in RECORD_FEEDS)
    return revisions.preview_dashboard_revisions(
        Tables.read(spark, data_dir), *incoming_dfs, LOAD_TIME
    )


def _validate_feed(spark: SparkSession, data_dir: str, feed: RecordFeed) -> DataFrame:
    return validate_records(
        Warehouse.scratch(spark), feed, read_table(spark, data_dir, feed.name)
    )


def _read_stored_and_incoming(
    spark: SparkSession, data_dir: str, feed: RecordFeed
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, feed.rule.table), read_table(
        spark, data_dir, feed.name
    )
