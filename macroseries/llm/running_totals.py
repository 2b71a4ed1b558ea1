"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import write_through


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    inside: str | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each group.

    Rows are range-partitioned, so a large group spans many tasks. Each partition is summed
    independently, and only one subtotal per partition is combined with the rest of its group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "part", spark_partition_id()
    )
    partitioned = write_through(partitioned, inside)
    part_cols = [*group_cols, "part"]
    subtotals = partitioned.groupBy(*part_cols).agg(F.sum(value_col).alias(value_col))
    offsets = subtotals.select(
        *part_cols, _sum_preceding(value_col, group_cols, ["part"]).alias("carried")
    )
    return (
        Saved(offsets, inside)
        .join_to(partitioned, part_cols)
        .withColumn(
            "before", col("carried") + _sum_preceding(value_col, part_cols, order_cols)
        )
        .drop("part", "carried")
    )


def _sum_preceding(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))
