"""Upsert a batch into a raw table."""

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import count, expr

from macroseries.operators.areas import AreaSet
from macroseries.operators.layout import SLICE_COLUMN
from macroseries.operators.upsert import (
    ShuffleStrategy,
    Batch,
    LoadTime,
    MergeRule,
    get_first_free_id,
    upsert,
)
from macroseries.plans.staging import with_clean_code
from macroseries.session import run_concurrently
from macroseries.vocabulary import PUBLISHERS
from macroseries.warehouse.scratch import temporary_working_dir
from macroseries.warehouse.store import Warehouse
from macroseries.warehouse.table import ObservedMetrics, Table

log = logging.getLogger(__name__)


class MergeCounts(NamedTuple):
    """One publisher's counts for a batch: input records, and distinct keys inserted or updated."""

    batch_rows: int = 0
    inserted: int = 0
    updated: int = 0


class Extent(NamedTuple):
    """A raw table's row count and id bounds. The bounds always include 0."""

    rows: int
    min_id: int
    max_id: int

    @classmethod
    def of(
        cls, table: Table, partition_stats: Collection[ObservedMetrics] | None = None
    ) -> "Extent":
        """Read the extent from the last merge's metadata, or derive it from ``partition_stats``.

        The stats must cover all partitions. The table's ids are scanned only if neither is available.
        """
        if metadata := table.notes():
            return cls(**metadata)
        if partition_stats is None:
            return cls(*table.read().agg(count("*"), *_id_range_aggregates()).first())
        return cls(
            sum(stats["rows"] for stats in partition_stats),
            min((stats["min_id"] for stats in partition_stats), default=0),
            max((stats["max_id"] for stats in partition_stats), default=0),
        )

    def after(self, write_metrics: ObservedMetrics) -> dict[str, int]:
        """Return the extent updated with a merge's write metrics, to store as commit metadata."""
        return Extent(
            self.rows
            + sum(
                MergeCounts(*write_metrics[source]).inserted for source in PUBLISHERS
            ),
            min(self.min_id, write_metrics["min_id"]),
            max(self.max_id, write_metrics["max_id"]),
        )._asdict()


def merge(
    warehouse: Warehouse,
    batch: Batch,
    loaded_at: LoadTime,
    areas: AreaSet | None = None,
) -> dict[str, MergeCounts]:
    """Upsert the batch into its table and return per-publisher counts observed during the write.

    Only the batch's source and year partitions are read and rewritten, regardless of batch size.
    Within them, rows in the batch's areas are shuffled once with the batch, and the rest are copied
    unchanged. An empty batch only creates the table if it is missing. The batch's records should be
    cheap to re-read. Pass their ``areas`` if already known.
    """
    table = warehouse.raw(batch.rule.table)
    with temporary_working_dir(warehouse.spark) as temp_dir:
        areas = areas or AreaSet(batch.records, temp_dir)
        batch = batch.with_crowd_winners(areas, temp_dir)
        affected_partitions = table.partitions_of(batch.contenders(areas))
        if not affected_partitions and table.is_written():
            return dict.fromkeys(PUBLISHERS, MergeCounts())
        existing_df, passthrough_df = table.read(affected_partitions), None
        if table.is_written():
            existing_df, passthrough_df = areas.restrict(existing_df), areas.exclude(
                existing_df
            )
            existing_partitions, extent = run_concurrently(
                warehouse.spark,
                partial(table.partitions_of, existing_df),
                partial(Extent.of, table),
            )
        else:
            # Seed rows aren't in the table's layout yet, so none pass through and all are counted.
            existing_partitions = table.partitions_of(
                existing_df, *_id_range_aggregates()
            )
            extent = Extent.of(table, existing_partitions.values())
        first_id = get_first_free_id(extent.min_id, extent.max_id)
        shuffle_strategy = _get_key_layout(
            table,
            batch.rule,
            [*existing_partitions.values(), *affected_partitions.values()],
        )
        write_metrics = table.rewrite(
            affected_partitions,
            upsert(existing_df, batch, loaded_at, first_id, shuffle_strategy, areas),
            passthrough_df,
            measures=[*map(_count_merge_actions, PUBLISHERS), *_id_range_aggregates()],
            notes=extent.after,
            arranged=True,
        )
    counts_by_source = {
        source: MergeCounts(*write_metrics[source]) for source in PUBLISHERS
    }
    log.info("Merged into %s: %s", batch.rule.table, counts_by_source)
    return counts_by_source


def _get_key_layout(
    table: Table, rule: MergeRule, partition_stats: Collection[ObservedMetrics]
) -> ShuffleStrategy:
    """Return the table's layout on key-derived columns only, as others can differ within a key."""
    sort_columns = [
        name for name in table.order if name not in (*rule.kept, *rule.replaced)
    ]
    series_key = [name for name in rule.key if name != "period_date"]
    return ShuffleStrategy(
        lambda df: table.arrange(with_clean_code(df), series_key, partition_stats),
        [*sort_columns, SLICE_COLUMN],
    )


def _id_range_aggregates() -> list[Column]:
    return [expr("least(min(id), 0) AS min_id"), expr("greatest(max(id), 0) AS max_id")]


def _count_merge_actions(source: str) -> Column:
    return expr(f"""array(coalesce(sum(IF(source = '{source}', batch_rows, 0)), 0),
                  count_if(source = '{source}' AND action = 'inserted'),
                  count_if(source = '{source}' AND action = 'updated')) AS {source}""")
