"""Streaming ingestion of pages and sheets into the raw remittances table.

An amount and its share of GDP arrive in different files, possibly weeks apart, and a later data
point can invalidate a year that was already merged. The ``remittance_measures`` state table
therefore stores each year's latest amount and share, along with the raw row that existed before
the year's first data point arrived, so that the year can be rolled back.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from macroseries.jobs.ingest import quarantine_strays
from macroseries.jobs.merge import merge
from macroseries.operators.areas import AreaSet
from macroseries.operators.frames import union_all
from macroseries.operators.layout import spread
from macroseries.operators.upsert import REMITTANCE_MERGE_RULE, Batch, LoadTime
from macroseries.schemas import to_ddl
from macroseries.session import run_concurrently
from macroseries.sources import items, pages, sheets
from macroseries.sources.landing import identified
from macroseries.streaming.runner import MicroBatch, run_stream
from macroseries.vocabulary import ALL_DESTINATIONS, START_YEAR, WORLD_BANK
from macroseries.warehouse.layouts import BY_AREA
from macroseries.warehouse.scratch import write_through
from macroseries.warehouse.store import Warehouse

_AREA_YEAR_KEY = ["area_id", "period_date"]
_POINT_TYPE = "struct<file_id bigint, pos int, value_text string>"


def ingest_remittance_streams(
    warehouse: Warehouse,
    page_files_df: DataFrame,
    sheet_files_df: DataFrame,
    loaded_at: LoadTime = None,
    start_year: int = START_YEAR,
    every: str | None = None,
) -> None:
    """Upsert streams of pages and sheets, producing the same result as a single batch load."""

    def process_batch(batch: MicroBatch) -> None:
        files_df = spread(identified(batch.rows))
        materialize = partial(write_through, inside=batch.folder)
        points_df, sheet_rows_df = run_concurrently(
            warehouse.spark,
            lambda: materialize(pages.validate_remittance_points(files_df, start_year)),
            lambda: materialize(
                sheets.validate_rows(files_df.filter("is_sheet"), start_year)
            ),
        )
        measures_df = materialize(pages.get_latest_measures(points_df, start_year))
        annual_df = pages.validate_annual_remittances(
            _update_measure_state(warehouse, measures_df, batch.folder)
        )
        rejected_dfs = [
            *map(items.rejected_items, (points_df, sheet_rows_df)),
            pages.get_rejected_years(annual_df),
        ]
        run_concurrently(
            warehouse.spark,
            partial(
                _upsert_remittances,
                warehouse,
                annual_df,
                sheets.remittance_records(sheet_rows_df),
                loaded_at,
            ),
            partial(warehouse.rejected_items().update, union_all(rejected_dfs)),
            partial(quarantine_strays, warehouse, batch.rows),
        )

    # Union both streams into one query so that the table has a single writer.
    all_files_df = union_all(
        [page_files_df, sheet_files_df.withColumn("is_sheet", lit(True))]
    )
    run_stream(
        all_files_df, warehouse.checkpoint("remittance_files"), process_batch, every
    )


def _update_measure_state(
    warehouse: Warehouse, measures_df: DataFrame, work_dir: str
) -> DataFrame:
    """Merge a micro-batch's measures into the state table and return the updated state rows."""
    raw_table = warehouse.raw(REMITTANCE_MERGE_RULE.table)
    state_schema = {
        "area_id": "bigint",
        "period_date": "date",
        "amount": _POINT_TYPE,
        "share": _POINT_TYPE,
        "came_again": "boolean",
        "first_stored": f"struct<{to_ddl(raw_table.schema)}>",
    }
    state_table = warehouse.table(
        "remittance_measures", state_schema, tuple(_AREA_YEAR_KEY), BY_AREA
    )
    areas = AreaSet(measures_df, work_dir)
    old_state_df = areas.restrict(
        state_table.read(state_table.partitions_of(areas.ids))
    )
    affected_partitions = raw_table.partitions_of(
        measures_df.withColumn("source", lit(WORLD_BANK))
    )
    existing_totals_df = (
        areas.restrict(raw_table.read(affected_partitions))
        .filter(
            f"source = '{WORLD_BANK}' AND country_destination = '{ALL_DESTINATIONS}'"
        )
        .select(*_AREA_YEAR_KEY, struct(*raw_table.schema).alias("stored_row"))
    )
    new_state_df = (
        measures_df.alias("new")
        .join(old_state_df.hint("merge").alias("old"), _AREA_YEAR_KEY, "left")
        .join(existing_totals_df.hint("merge"), _AREA_YEAR_KEY, "left")
        .selectExpr(
            *_AREA_YEAR_KEY,
            "greatest(old.amount, new.amount) AS amount",
            "greatest(old.share, new.share) AS share",
            "old.came_again IS NOT NULL AS came_again",
            "IF(old.came_again IS NULL, stored_row, first_stored) AS first_stored",
        )
    )
    new_state_df = write_through(new_state_df, work_dir)
    state_table.update(new_state_df)
    return new_state_df


def _upsert_remittances(
    warehouse: Warehouse, years: DataFrame, months: DataFrame, loaded_at: LoadTime
) -> None:
    """Upsert accepted annual and monthly records, and roll back invalidated years to their original state."""
    records_df = union_all([pages.remittance_records(years), months])
    batch = Batch(
        REMITTANCE_MERGE_RULE,
        records_df,
        items.FILE_ORDER,
        items.FILE_FEED,
        continues=True,
    )
    merge(warehouse, batch, loaded_at)
    invalidated_df = years.filter("reject_reason IS NOT NULL AND came_again")
    if not invalidated_df.isEmpty():
        restored_df = invalidated_df.filter("first_stored IS NOT NULL").select(
            "first_stored.*"
        )
        warehouse.raw(REMITTANCE_MERGE_RULE.table).update(
            restored_df, clear=invalidated_df
        )
