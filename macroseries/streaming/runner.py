"""Run streaming queries that write to the warehouse through ``foreachBatch``."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from macroseries.warehouse.scratch import temporary_working_dir


class MicroBatch(NamedTuple):
    """A micro-batch's new rows, its batch ID and a working directory that is deleted after processing."""

    rows: DataFrame
    number: int
    folder: str


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[MicroBatch], object],
    every: str | None = None,
) -> None:
    """Call ``process_batch``, which must be idempotent, on each micro-batch.

    By default, returns once all available input is processed. If ``every`` is set to a trigger
    interval such as ``"10 minutes"``, the query runs until it is stopped.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_working_dir(stream_df.sparkSession) as work_dir:
            process_batch(MicroBatch(batch_df, batch_id, work_dir))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
