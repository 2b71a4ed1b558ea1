"""Upsert a batch of records into a target table as a DataFrame transformation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from macroseries.operators.areas import AreaSet
from macroseries.operators.frames import add_missing_columns, union_all
from macroseries.operators.latest import get_latest_per_key
from macroseries.schemas import INDICATOR_FIELDS, REMITTANCE_FIELDS, Schema
from macroseries.warehouse.scratch import write_through

LoadTime = datetime | None
"""The ``loaded_at`` timestamp for merged rows. None means the current time at merge."""

# Id range reserved for a single merge, which consumes 2^33 ids per partition.
_ID_HEADROOM = 2**53

# The feed that inserted a row, the feed that last wrote it, and that write's sequence number.
FEED_AUDIT_COLUMNS = {
    "inserted_by": "string",
    "updated_by": "string",
    "update_seq": "bigint",
}


@dataclass(frozen=True, eq=False)
class MergeRule:
    """Merge settings for a table. A key match updates all ``fields`` except those in ``kept``."""

    table: str
    fields: Schema
    key: tuple[str, ...]
    kept: tuple[str, ...]

    @property
    def replaced(self) -> list[str]:
        """The fields that a matching record overwrites, even with null."""
        return [name for name in self.fields if name not in (*self.key, *self.kept)]


INDICATOR_MERGE_RULE = MergeRule(
    table="raw_indicators",
    fields=INDICATOR_FIELDS,
    key=("area_id", "source", "series_code", "period_date"),
    kept=("frequency", "country_code"),
)
REMITTANCE_MERGE_RULE = MergeRule(
    table="raw_remittances",
    fields=REMITTANCE_FIELDS,
    key=("area_id", "source", "period_date", "country_destination"),
    kept=("frequency",),
)


@dataclass(frozen=True)
class Batch:
    """Validated records to upsert into one table.

    The record with the highest ``order`` is kept for each key, and missing fields are null. Every
    written row stores its ``feed`` and sequence number. A batch overwrites existing rows unless
    ``continues`` is set, which treats it as the next increment of one logical batch: a late record
    never overwrites a newer one from the same feed, and a key inserted by that feed also takes its
    ``kept`` fields from the latest record.
    """

    rule: MergeRule
    records: DataFrame
    order: Sequence[str]
    feed: str | None = None
    continues: bool = False
    crowd_winners: DataFrame | None = None

    def winners(self) -> DataFrame:
        """Return the latest record per key, with the key's record count in ``batch_rows``."""
        return get_latest_per_key(
            self._padded(), self.rule.key, self.order, count_as="batch_rows"
        )

    def contenders(self, areas: AreaSet) -> DataFrame:
        """Return the records, deduplicated with :meth:`winners` only in the skewed ``areas``.

        This keeps every key small enough for one task and avoids a shuffle for most records.
        """
        records_df = self._padded().selectExpr("*", "1L AS batch_rows")
        if areas.crowded is None:
            return records_df
        deduplicated_df = self._winners_in(areas.crowded)
        return records_df.join(areas.crowded, "area_id", "left_anti").unionByName(
            deduplicated_df
        )

    def with_crowd_winners(self, areas: AreaSet, output_dir: str) -> "Batch":
        """Return the batch with skewed areas' latest records materialized to avoid recomputation."""
        if areas.crowded is None:
            return self
        return replace(
            self,
            crowd_winners=write_through(self._winners_in(areas.crowded), output_dir),
        )

    def _winners_in(self, skewed_df: DataFrame) -> DataFrame:
        if self.crowd_winners is not None:
            return self.crowd_winners
        return replace(
            self, records=self.records.join(skewed_df, "area_id", "left_semi")
        ).winners()

    def _padded(self) -> DataFrame:
        fields = self.rule.fields
        return add_missing_columns(self.records, fields).selectExpr(
            "area_id", *fields, *self.order
        )


class ShuffleStrategy(NamedTuple):
    """How a merge repartitions its rows, and the sort ``order`` within each partition.

    ``shuffle`` must co-locate rows with the same key. It may add ``order`` columns that are
    derived from the key.
    """

    shuffle: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()


def get_first_free_id(min_id: int, max_id: int) -> int:
    """Return the first id for new rows: above the existing ids, or below them to avoid overflow."""
    may_overflow = max_id > 2**63 - _ID_HEADROOM and min_id > _ID_HEADROOM - 2**63
    return min_id - _ID_HEADROOM if may_overflow else max_id + 1


def upsert(
    target_df: DataFrame,
    batch: Batch,
    loaded_at: LoadTime,
    first_id: int,
    strategy: ShuffleStrategy | None = None,
    areas: AreaSet | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``target_df`` and return the merged rows.

    ``target_df`` may be any subset of the table that contains every matching row. Existing rows
    keep their ids, and new rows get non-consecutive ids starting from ``first_id``. Two extra
    columns describe the outcome: ``action`` (``inserted``, ``updated`` or null) and ``batch_rows``.

    Existing rows and records are unioned rather than joined, so a single shuffle and sort both
    matches them and produces the layout the writer requests through ``strategy``. Pass the batch's
    ``areas``, if known, to deduplicate only the skewed areas beforehand.
    """
    rule, sequence_col = batch.rule, batch.order[0]
    existing_df = add_missing_columns(target_df, FEED_AUDIT_COLUMNS).select(
        "id", "area_id", *rule.fields, "loaded_at", *FEED_AUDIT_COLUMNS
    )
    unioned_df = union_all(
        [existing_df, batch.contenders(areas) if areas else batch.winners()]
    )
    sort_cols = strategy.order if strategy else ()
    matched_df = _with_latest_record(
        strategy.shuffle(unioned_df) if strategy else unioned_df, batch, sort_cols
    )

    action = expr(f"""CASE WHEN batch_rows IS NULL THEN NULL
                 WHEN id IS NULL THEN 'inserted'
                 WHEN updated_by = continued AND update_seq > new.{sequence_col} THEN NULL
                 ELSE 'updated' END""")
    # The shuffle partitions keys deterministically, so ids stay unique when a task is retried.
    new_id = monotonically_increasing_id() + first_id
    load_time = lit(loaded_at or datetime.now(UTC))
    feed = lit(batch.feed).cast("string")
    continued_feed = when(lit(batch.continues), feed)
    is_written = "action IS NOT NULL"
    # The ``kept`` fields are set only on insert, or when the continued feed inserted the row.
    is_feed_insert = (
        "action = 'inserted' OR action = 'updated' AND inserted_by = continued"
    )
    return (
        matched_df.withColumns(
            {"stamp": load_time, "feed": feed, "continued": continued_feed}
        )
        .withColumns({"action": action, "unused_id": new_id})
        .selectExpr(
            "coalesce(id, unused_id) AS id",
            *dict.fromkeys((*rule.key, *sort_cols)),
            *(
                f"IF({is_feed_insert}, new.{name}, {name}) AS {name}"
                for name in rule.kept
            ),
            *(
                f"IF({is_written}, new.{name}, {name}) AS {name}"
                for name in rule.replaced
            ),
            f"IF({is_written}, stamp, loaded_at) AS loaded_at",
            f"IF({is_feed_insert}, feed, inserted_by) AS inserted_by",
            f"IF({is_written}, feed, updated_by) AS updated_by",
            f"IF({is_written}, new.{sequence_col}, update_seq) AS update_seq",
            "action",
            "batch_rows",
        )
    )


def _with_latest_record(
    df: DataFrame, batch: Batch, sort_cols: Sequence[str]
) -> DataFrame:
    """Return existing rows and one row per new key, with the key's latest record as ``new``."""
    key_cols = batch.rule.key
    value_cols = [name for name in batch.rule.fields if name not in key_cols]
    record = expr(
        f"IF(batch_rows IS NULL, NULL, struct({', '.join([*batch.order, *value_cols])}))"
    )
    # An existing row with a null in its key never matches a record.
    has_null_key = f"batch_rows IS NULL AND ({' OR '.join(f'{name} IS NULL' for name in key_cols)})"
    key_window = Window.partitionBy(
        *dict.fromkeys((*sort_cols, *key_cols)), expr(has_null_key)
    ).orderBy(asc_nulls_last("batch_rows"))
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            "is_stored": isnull("batch_rows"),
            "is_followed": lead(lit(True), 1, False).over(key_window),
            "new": F.max(record).over(running_window),
            "batch_rows": F.sum("batch_rows").over(running_window),
        }
    ).filter("is_stored OR NOT is_followed")
