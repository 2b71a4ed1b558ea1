"""Deduplication by key, using aggregates so that hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

_PRECEDENCE_ORDER = ("-unix_date(period_date)", "loaded_at", "id")


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_cols`` per key, preserving nulls in other columns.

    If given, ``count_as`` names an extra column with the key's row count before deduplication.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    aggregates = [
        expr(f"max(struct({', '.join([*order_cols, *value_cols])})) AS latest")
    ]
    if count_as:
        aggregates.append(expr(f"count(*) AS {count_as}"))
    return df.groupBy(*key_cols).agg(*aggregates).select("*", "latest.*").drop("latest")


def standing(*columns: str, where: Column | None = None) -> Column:
    """Aggregate a group to a struct with the ``columns`` of its highest-precedence stored row.

    Cleaning can leave duplicate rows for one observation. Precedence is by earliest
    ``period_date``, then latest ``loaded_at``, then highest ``id``. ``where`` filters the
    candidate rows.
    """
    row_struct = expr(f"struct({', '.join((*_PRECEDENCE_ORDER, *columns))})")
    return F.max(row_struct if where is None else when(where, row_struct))


def deduplicate_by_precedence(
    df: DataFrame, key_cols: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the ``columns`` of the row selected by :func:`standing`."""
    deduped_df = df.groupBy(*key_cols).agg(standing(*columns).alias("standing"))
    return deduped_df.select("*", *(f"standing.{name}" for name in columns)).drop(
        "standing"
    )
