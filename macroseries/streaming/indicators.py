"""Streaming ingestion into the raw indicators table, with incremental refresh of the CPI mart."""

from functools import partial

from pyspark.sql import DataFrame

from macroseries.jobs.ingest import quarantine_strays
from macroseries.jobs.merge import merge
from macroseries.jobs.records import continue_feed
from macroseries.jobs.transform import refresh_mart
from macroseries.operators.areas import AreaSet
from macroseries.operators.layout import spread
from macroseries.operators.upsert import INDICATOR_MERGE_RULE, Batch, LoadTime
from macroseries.plans.marts import cpi_trend
from macroseries.plans.staging import stage_indicators
from macroseries.records.validation import INDICATOR_FEED
from macroseries.session import run_concurrently
from macroseries.sources import cubes, items
from macroseries.sources.landing import identified
from macroseries.streaming.runner import MicroBatch, run_stream
from macroseries.warehouse.scratch import write_through
from macroseries.warehouse.store import Warehouse


def ingest_record_stream(
    warehouse: Warehouse,
    records_df: DataFrame,
    loaded_at: LoadTime = None,
    every: str | None = None,
) -> None:
    """Upsert a stream of indicator records, producing the same result as a single batch load."""

    def process_batch(batch: MicroBatch) -> None:
        continue_feed(warehouse, INDICATOR_FEED, batch.rows, loaded_at, batch.folder)

    run_stream(
        records_df, warehouse.checkpoint("indicator_records"), process_batch, every
    )


def ingest_cube_stream(
    warehouse: Warehouse,
    files_df: DataFrame,
    catalog_df: DataFrame,
    loaded_at: LoadTime = None,
    every: str | None = None,
) -> None:
    """Upsert a stream of cubes and refresh the CPI mart for the affected areas.

    All of an area's months are recomputed, not just the revised ones. This also corrects the
    period-over-period changes after a revision and removes months whose values were retracted.
    """
    raw_table = warehouse.raw(INDICATOR_MERGE_RULE.table)
    mart = warehouse.mart("cpi_trend")

    def build_full_mart() -> None:
        mart.replace(cpi_trend(stage_indicators(raw_table.read())))

    def merge_and_refresh(records_df: DataFrame, work_dir: str) -> None:
        batch = Batch(
            INDICATOR_MERGE_RULE,
            records_df,
            items.FILE_ORDER,
            items.FILE_FEED,
            continues=True,
        )
        merge(warehouse, batch, loaded_at)
        if mart.exists():
            areas = AreaSet(records_df, work_dir)
            trend_df = cpi_trend(stage_indicators(areas.restrict(raw_table.read())))
            refresh_mart(warehouse, areas, work_dir, "cpi_trend", trend_df)
        else:
            build_full_mart()

    def process_batch(batch: MicroBatch) -> None:
        validated_df = cubes.validate_series(spread(identified(batch.rows)), catalog_df)
        validated_df = write_through(validated_df, batch.folder)
        run_concurrently(
            warehouse.spark,
            partial(
                merge_and_refresh, items.indicator_records(validated_df), batch.folder
            ),
            partial(
                warehouse.rejected_items().update, items.rejected_items(validated_df)
            ),
            partial(quarantine_strays, warehouse, batch.rows),
        )

    run_stream(files_df, warehouse.checkpoint("stat_cubes"), process_batch, every)
    if not mart.exists():
        build_full_mart()
