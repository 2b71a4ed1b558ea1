"""Entry points that run each batch job once over a directory of input tables.

Every run creates a new warehouse in the shared working directory, seeds it with the input's raw
tables, and returns what it wrote. The input tables are never modified.
"""

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from macroseries.functions.periods import (
    is_before_utc_date,
    is_on_utc_date,
    to_utc_date,
)
from macroseries.jobs import archive, export, ingest, prune, records, results
from macroseries.jobs.ingest import LoadOptions
from macroseries.jobs.transform import DASHBOARD, load_tables_with_marts, transform
from macroseries.operators.frames import union_all
from macroseries.operators.upsert import INDICATOR_MERGE_RULE, REMITTANCE_MERGE_RULE
from macroseries.records.validation import (
    INDICATOR_FEED,
    RECORD_FEEDS,
    REMITTANCE_FEED,
    RecordFeed,
)
from macroseries.reports.views import REPORT_YEARS, YearRange
from macroseries.sources.landing import LandedFiles
from macroseries.sources.tables import ALL_DAYS, DayRange, read_table
from macroseries.vocabulary import BSP, PRICE_INDEX, PSA, START_YEAR, WORLD_BANK
from macroseries.warehouse.lookup import Lookup, run_lookups
from macroseries.warehouse.scratch import new_scratch_dir
from macroseries.warehouse.store import Warehouse

# One-off runs use a fixed load timestamp so that their output is reproducible.
LOAD_TIME = datetime(2026, 6, 1, 8, tzinfo=UTC)
FULL_LOAD_OPTIONS = LoadOptions(LOAD_TIME)

_DATE_RANGE_2024 = {"first": date(2024, 1, 1), "last": date(2024, 12, 31)}
COMMON_LOOKUPS = {
    "indicator_series": Lookup(
        INDICATOR_MERGE_RULE.table, item=PRICE_INDEX.code, **_DATE_RANGE_2024
    ),
    "indicator_source": Lookup(INDICATOR_MERGE_RULE.table, source=WORLD_BANK),
    "remittance_dates": Lookup(REMITTANCE_MERGE_RULE.table, **_DATE_RANGE_2024),
    "remittance_source": Lookup(REMITTANCE_MERGE_RULE.table, source=BSP),
}


def ingest_all_sources(
    spark: SparkSession, data_dir: str, options: LoadOptions = FULL_LOAD_OPTIONS
) -> DataFrame:
    """Run the full daily pipeline, from landed files to validated marts. Returns the dashboard."""
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    ingest.ingest(warehouse, LandedFiles.from_tables(spark, data_dir), options)
    return warehouse.mart(DASHBOARD).read()


def ingest_load_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files without building marts. Returns a load summary per table and source."""
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    counts = ingest.load(
        warehouse, LandedFiles.from_tables(spark, data_dir), FULL_LOAD_OPTIONS
    )
    return results.summarize_load(warehouse, counts)


def ingest_stat_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the statistics office's (PSA) cubes. Returns the indicator table."""
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    ingest.load(
        warehouse,
        LandedFiles.from_tables(spark, data_dir),
        LoadOptions(LOAD_TIME, [PSA]),
    )
    return results.read_stored_rows(warehouse, INDICATOR_MERGE_RULE)


def ingest_indicator_pages(
    spark: SparkSession, data_dir: str, start_year: int = START_YEAR
) -> DataFrame:
    """Load only the World Bank's pages. Returns the observations from both raw tables."""
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    options = LoadOptions(LOAD_TIME, [WORLD_BANK], start_year=start_year)
    ingest.load(warehouse, LandedFiles.from_tables(spark, data_dir), options)
    return results.read_stored_observations(warehouse)


def ingest_remittance_sheets(
    spark: SparkSession, data_dir: str, sheet_folder: str | None = None
) -> DataFrame:
    """Load only the central bank's (BSP) sheets, from their input table or a directory tree.

    Returns the remittance table.
    """
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    files = LandedFiles.from_tables(spark, data_dir).with_sheets_from(sheet_folder)
    ingest.load(warehouse, files, LoadOptions(LOAD_TIME, [BSP]))
    return results.read_stored_rows(warehouse, REMITTANCE_MERGE_RULE)


def rebuild_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both raw tables from the landed files alone. Returns their observations."""
    warehouse = Warehouse.scratch(spark)
    ingest.rebuild(
        warehouse, LandedFiles.from_tables(spark, data_dir), FULL_LOAD_OPTIONS
    )
    return results.read_stored_observations(warehouse)


def resume_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after the indicators are committed, then resume it from its checkpoint.

    Returns the observations from both raw tables, which match those of an uninterrupted load.
    """
    files = LandedFiles.from_tables(spark, data_dir)
    interrupted_warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    ingest.load(
        interrupted_warehouse,
        files,
        LoadOptions(LOAD_TIME, name="daily", tables=[INDICATOR_MERGE_RULE.table]),
    )
    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root, seed_dir=data_dir)
    ingest.load(resumed_warehouse, files, LoadOptions(LOAD_TIME, name="daily"))
    return results.read_stored_observations(resumed_warehouse)


def upsert_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the incoming indicator records. Returns the full table."""
    return _upsert(spark, data_dir, INDICATOR_FEED)


def upsert_remittances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the incoming remittance records. Returns the full table."""
    return _upsert(spark, data_dir, REMITTANCE_FEED)


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate all four marts. Returns their row counts and years per area."""
    return results.summarize_marts(
        transform(Warehouse.scratch(spark, seed_dir=data_dir))
    )


def refresh_changed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the latest day's records into a warehouse holding all earlier records.

    Returns the dashboard, with ``refreshed`` flagging the areas affected by that day's records.
    """
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    dfs_by_feed = {
        feed: read_table(spark, data_dir, feed.name) for feed in RECORD_FEEDS
    }
    landed_at_df = union_all(df.select("landed_at") for df in dfs_by_feed.values())
    latest_day = (
        landed_at_df.select(to_utc_date(F.max("landed_at"))).first()[0]
        or LOAD_TIME.date()
    )

    def load_increment(predicate: Column) -> DataFrame:
        batches = {feed: df.filter(predicate) for feed, df in dfs_by_feed.items()}
        return records.top_up(warehouse, batches, LOAD_TIME)

    load_increment(is_before_utc_date("landed_at", latest_day))
    refreshed_areas_df = load_increment(
        is_on_utc_date("landed_at", latest_day)
    ).withColumn("refreshed", lit(True))
    dashboard_df = warehouse.mart(DASHBOARD).read()
    return dashboard_df.join(refreshed_areas_df, "area_id", "left").fillna(
        {"refreshed": False}
    )


def export_csv(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Export a year range of all four marts as CSV. Returns the dashboard read from its export."""
    target = new_scratch_dir(spark, "export")
    export.export_marts(load_tables_with_marts(spark, data_dir), target, years)
    return export.read_export(spark, target, DASHBOARD, years)


def lookup_stored_rows(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, Lookup] = COMMON_LOOKUPS
) -> DataFrame:
    """Write both raw tables to the warehouse. Returns the stored rows matching each named lookup."""
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    warehouse.adopt_seed()
    return run_lookups(warehouse, lookups)


def archive_by_landing_day(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Archive all landed records and files by day. Returns a manifest per table and day."""
    target = new_scratch_dir(spark, "archive")
    archive.archive_days(spark, data_dir, target, days)
    return archive.build_manifest(spark, target)


def prune_landed_files(
    spark: SparkSession, data_dir: str, start_year: int = START_YEAR
) -> DataFrame:
    """Copy the landed files required for a full reload. Returns each file's classification."""
    target = new_scratch_dir(spark, "pruned")
    return prune.prune_files(
        LandedFiles.from_tables(spark, data_dir), target, start_year
    )


def _upsert(spark: SparkSession, data_dir: str, feed: RecordFeed) -> DataFrame:
    warehouse = Warehouse.scratch(spark, seed_dir=data_dir)
    records.upsert_records(
        warehouse, feed, read_table(spark, data_dir, feed.name), LOAD_TIME
    )
    return results.read_stored_rows(warehouse, feed.rule)
