"""Streaming alerts for areas whose inflation breaches the target or recovers from a breach."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lead, row_number

from macroseries.functions.arithmetic import decimal_literal
from macroseries.functions.cases import case_when
from macroseries.operators.areas import AreaSet
from macroseries.operators.latest import get_latest_per_key
from macroseries.plans.series import filter_series
from macroseries.records.validation import get_accepted_indicators
from macroseries.schemas import VALUE
from macroseries.streaming.runner import MicroBatch, run_stream
from macroseries.vocabulary import INFLATION, INFLATION_TARGET
from macroseries.warehouse.layouts import BY_AREA
from macroseries.warehouse.scratch import write_through
from macroseries.warehouse.store import Warehouse
from macroseries.warehouse.table import Table

_READING_KEY = ["area_id", "period_date"]
_READINGS_SCHEMA = {
    "area_id": "bigint",
    "period_date": "date",
    "seq": "bigint",
    "value": VALUE,
}
_ALERTS_SCHEMA = {
    "area_id": "bigint",
    "latest_period": "date",
    "inflation_pct": VALUE,
    "prev_inflation_pct": VALUE,
    "alert_state": "string",
}


def inflation_alerts(warehouse: Warehouse) -> Table:
    """Return the table of alert states per area. It is written only when a state changes."""
    return warehouse.table("inflation_alerts", _ALERTS_SCHEMA, ("area_id",), BY_AREA)


def compute_alert_states(
    readings_df: DataFrame, target: float | Decimal = INFLATION_TARGET
) -> DataFrame:
    """Compute each area's alert state from its latest two readings. A null value retracts its period."""
    latest_first_window = Window.partitionBy("area_id").orderBy(desc("period_date"))
    is_above_target = col("inflation_pct") > decimal_literal(target)
    was_above_target = col("prev_inflation_pct") > decimal_literal(target)
    alert_state = case_when(
        {
            "still_above": is_above_target & was_above_target,
            "breached": is_above_target,
            "recovered": was_above_target,
        },
        otherwise="calm",
    )
    return (
        readings_df.filter("value IS NOT NULL")
        .select(
            "area_id",
            col("period_date").alias("latest_period"),
            col("value").alias("inflation_pct"),
            lead("value").over(latest_first_window).alias("prev_inflation_pct"),
            row_number().over(latest_first_window).alias("place"),
        )
        .filter("place = 1")
        .drop("place")
        .withColumn("alert_state", alert_state)
    )


def follow_inflation(
    warehouse: Warehouse,
    records_df: DataFrame,
    target: float | Decimal = INFLATION_TARGET,
    every: str | None = None,
) -> None:
    """Incrementally update :func:`inflation_alerts` from a stream of indicator records.

    The latest reading of every period is stored, because retractions can make any earlier period
    relevant again. A micro-batch reads only the partitions of the affected areas, and shuffles
    only those areas' readings.
    """
    readings_table = warehouse.table(
        "inflation_readings", _READINGS_SCHEMA, layout=BY_AREA
    )
    alerts_table = inflation_alerts(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = write_through(batch.rows, batch.folder)
        affected_partitions = readings_table.partitions_of(incoming_df)
        if not affected_partitions:
            return
        areas = AreaSet(incoming_df, batch.folder)
        existing_df = readings_table.read(affected_partitions)
        latest_df = get_latest_per_key(
            areas.restrict(existing_df).union(incoming_df), _READING_KEY, ["seq"]
        )
        latest_df = write_through(latest_df, batch.folder)
        readings_table.rewrite(
            affected_partitions, latest_df, carried=areas.exclude(existing_df)
        )

        new_states_df = compute_alert_states(latest_df, target).selectExpr(
            "area_id", "struct(*) AS state"
        )
        old_states_df = areas.restrict(
            alerts_table.read(affected_partitions)
        ).selectExpr("area_id", "struct(*) AS old")
        changes_df = new_states_df.join(old_states_df, "area_id", "full").filter(
            "NOT state <=> old"
        )
        changes_df = write_through(changes_df.drop("old"), batch.folder)
        alerts_table.update(
            changes_df.filter("state IS NOT NULL").select("state.*"), clear=changes_df
        )

    inflation_df = filter_series(get_accepted_indicators(records_df), INFLATION).select(
        *_READINGS_SCHEMA
    )
    run_stream(
        inflation_df, warehouse.checkpoint("inflation_alerts"), process_batch, every
    )
