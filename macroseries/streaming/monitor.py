"""Daily counts of accepted, rejected and redelivered records, updated as records arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from macroseries.functions.periods import to_utc_date
from macroseries.operators.frames import union_all
from macroseries.records.validation import RecordFeed
from macroseries.streaming.runner import MicroBatch, run_stream
from macroseries.warehouse.layouts import BY_LANDED_DAY
from macroseries.warehouse.scratch import write_through
from macroseries.warehouse.store import Warehouse
from macroseries.warehouse.table import Table

_GROUP_KEY_SCHEMA = {"table_name": "string", "landed_day": "date", "outcome": "string"}
_COUNTS_SCHEMA = {
    **_GROUP_KEY_SCHEMA,
    "deliveries": "bigint",
    "records": "bigint",
    "last_seq": "bigint",
}
_DELIVERY_LOG_SCHEMA = {"micro_batch": "bigint", **_GROUP_KEY_SCHEMA, "seq": "bigint"}


def load_counts(warehouse: Warehouse) -> Table:
    """Return the table of counts per feed, UTC arrival date and validation outcome."""
    return warehouse.table("load_counts", _COUNTS_SCHEMA, tuple(_GROUP_KEY_SCHEMA))


def stream_load_counts(
    warehouse: Warehouse,
    streams: Mapping[RecordFeed, DataFrame],
    every: str | None = None,
) -> None:
    """Incrementally update :func:`load_counts` from the given streams.

    Duplicates can arrive in any later micro-batch, so each delivery's ``seq`` is logged. A replayed
    micro-batch overwrites its own log entries. The log is partitioned by day, and a micro-batch
    reads and aggregates only the days on which its records landed.
    """
    delivery_log = warehouse.table(
        "record_sightings", _DELIVERY_LOG_SCHEMA, layout=BY_LANDED_DAY
    )

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = write_through(
            batch.rows.withColumn("micro_batch", lit(batch.number)), batch.folder
        )
        affected_partitions = delivery_log.partitions_of(incoming_df)
        existing_df = delivery_log.read(affected_partitions).filter(
            col("micro_batch") != batch.number
        )
        delivery_log.rewrite(affected_partitions, existing_df.unionByName(incoming_df))
        counts_df = (
            delivery_log.read(affected_partitions)
            .groupBy(*_GROUP_KEY_SCHEMA)
            .agg(
                expr("count(*) AS deliveries"),
                expr("count(DISTINCT seq) AS records"),
                expr("max(seq) AS last_seq"),
            )
        )
        load_counts(warehouse).update(write_through(counts_df, batch.folder))

    outcomes_df = union_all(
        _get_validation_outcomes(feed, records_df)
        for feed, records_df in streams.items()
    )
    run_stream(outcomes_df, warehouse.checkpoint("load_counts"), process_batch, every)


def _get_validation_outcomes(feed: RecordFeed, records_df: DataFrame) -> DataFrame:
    return feed.check(records_df).select(
        lit(feed.name).alias("table_name"),
        to_utc_date("landed_at").alias("landed_day"),
        expr("coalesce(reject_reason, 'accepted') AS outcome"),
        "seq",
    )
