"""Load delivered records as a standalone batch or as a daily incremental load of affected areas.

Records are read and validated once, then materialized in a table shared by all downstream steps.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from macroseries.jobs.merge import merge
from macroseries.jobs.transform import DASHBOARD, build_marts, refresh_marts
from macroseries.operators.areas import AreaSet
from macroseries.operators.frames import union_all
from macroseries.operators.layout import spread
from macroseries.operators.upsert import Batch, LoadTime
from macroseries.plans.tables import Tables
from macroseries.records.validation import (
    RecordFeed,
    once_each,
    rejected_records,
    mask_fields_by_outcome,
)
from macroseries.session import run_concurrently
from macroseries.sources.items import accepted
from macroseries.warehouse.scratch import temporary_working_dir, write_through
from macroseries.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def validate_records(
    warehouse: Warehouse, feed: RecordFeed, records: DataFrame
) -> DataFrame:
    """Validate records without merging them: store the valid ones and quarantine the rest.

    Returns one row per record in either table, with its typed values or its ``reject_reason``.
    """
    accepted_table = warehouse.accepted_records(feed.name, feed.rule)
    with temporary_working_dir(warehouse.spark) as folder:
        checked = _check_records(feed, records, folder)
        run_concurrently(
            warehouse.spark,
            partial(
                accepted_table.update,
                once_each(accepted(checked).select(*accepted_table.schema)),
            ),
            partial(_quarantine_rejected_records, warehouse, feed, checked),
        )
    rejected_df = (
        warehouse.rejected_records(feed.name)
        .read()
        .select("seq", "area_id", "reject_reason")
    )
    return union_all([accepted_table.read().drop("landed_at"), rejected_df])


def upsert_records(
    warehouse: Warehouse,
    feed: RecordFeed,
    records: DataFrame,
    loaded_at: LoadTime = None,
) -> int:
    """Validate the records, upsert them as a standalone batch, and return the accepted count."""
    with temporary_working_dir(warehouse.spark) as folder:
        checked = _check_records(feed, records, folder)
        _, accepted_count = run_concurrently(
            warehouse.spark,
            partial(
                _merge_valid_records,
                warehouse,
                feed,
                checked,
                loaded_at,
                folder,
                continues=False,
            ),
            accepted(checked).select("seq").distinct().count,
        )
    log.info("Accepted %d %s", accepted_count, feed.name)
    return accepted_count


def continue_feed(
    warehouse: Warehouse,
    feed: RecordFeed,
    records: DataFrame,
    loaded_at: LoadTime,
    folder: str,
) -> DataFrame:
    """Merge records incrementally, as a continuation of the feed's earlier deliveries.

    Returns the area ids of the accepted records, materialized in the working directory ``folder``.
    """
    checked = _check_records(feed, records, folder)
    return _merge_valid_records(
        warehouse, feed, checked, loaded_at, folder, continues=True
    ).ids


def top_up(
    warehouse: Warehouse,
    records_by_feed: Mapping[RecordFeed, DataFrame],
    loaded_at: LoadTime = None,
) -> DataFrame:
    """Merge each feed's new records, refresh the marts, and return the affected areas.

    The final tables match a single-batch load regardless of how the records are split into
    increments. Only areas with an accepted record are refreshed, unless the warehouse has no marts
    yet. The affected areas are saved to the ``refreshed_areas`` table.
    """
    with temporary_working_dir(warehouse.spark) as folder:
        merge_tasks = (
            partial(continue_feed, warehouse, feed, records, loaded_at, folder)
            for feed, records in records_by_feed.items()
        )
        areas = AreaSet(
            union_all(run_concurrently(warehouse.spark, *merge_tasks)), folder
        )
        if warehouse.mart(DASHBOARD).exists():
            refresh_marts(warehouse, areas, folder)
        else:
            build_marts(Tables(*warehouse.read_raw()), warehouse)
        return warehouse.table("refreshed_areas", {"area_id": "bigint"}).replace(
            areas.ids
        )


def _check_records(feed: RecordFeed, records: DataFrame, folder: str) -> DataFrame:
    return write_through(
        mask_fields_by_outcome(feed.check(spread(records, "seq")), feed), folder
    )


def _merge_valid_records(
    warehouse: Warehouse,
    feed: RecordFeed,
    checked: DataFrame,
    loaded_at: LoadTime,
    folder: str,
    continues: bool,
) -> AreaSet:
    batch = Batch(feed.rule, accepted(checked), ["seq"], feed.name, continues)
    areas = AreaSet(batch.records, folder)
    run_concurrently(
        warehouse.spark,
        partial(merge, warehouse, batch, loaded_at, areas),
        partial(_quarantine_rejected_records, warehouse, feed, checked),
    )
    return areas


def _quarantine_rejected_records(
    warehouse: Warehouse, feed: RecordFeed, checked: DataFrame
) -> None:
    warehouse.rejected_records(feed.name).update(rejected_records(checked))
