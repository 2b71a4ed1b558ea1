"""Ordered window calculations over groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from macroseries.operators.layout import estimate_task_count


def with_lookback_measures(
    df: DataFrame,
    entity: str,
    chunk: str,
    order: Sequence[str],
    reach: int,
    measures: Callable[[WindowSpec], Mapping[str, Column]],
    tasks: int | None = None,
) -> DataFrame:
    """Add window ``measures`` that look back at most ``reach`` rows within the same entity.

    An entity's rows are ordered by ``chunk``, then ``order``. The first pass windows each chunk
    independently. The second combines only the first and last ``reach`` rows of the entity's
    chunks, to recompute the rows whose frame starts in an earlier chunk.

    Both passes use ``tasks`` partitions, by default one per few megabytes of input files. Otherwise
    Spark would coalesce partitions by compressed size, a fraction of the memory their sorts need.
    """
    tasks = tasks or estimate_task_count(df)
    base_window = Window.partitionBy(entity, "_part")

    def repartition_by_part(input_df: DataFrame, part_col: Column) -> DataFrame:
        return input_df.withColumn("_part", part_col).repartition(
            tasks, entity, "_part"
        )

    chunk_window = base_window.orderBy(*order)
    first_pass_df = repartition_by_part(df, col(chunk)).withColumns(
        {
            **measures(chunk_window),
            "_place": row_number().over(chunk_window),
            "_followed": lead(lit(True), reach, False).over(chunk_window),
        }
    )
    interior_chunk = expr(f"CASE WHEN _place > {reach} AND _followed THEN {chunk} END")
    boundary_window = base_window.orderBy(chunk, "_place")
    has_full_lookback = expr(f"_place > {reach}")
    return (
        repartition_by_part(first_pass_df, interior_chunk)
        .withColumns(
            {
                name: when(has_full_lookback, col(name)).otherwise(measure)
                for name, measure in measures(boundary_window).items()
            }
        )
        .drop("_place", "_followed", "_part")
    )


def with_range_bucket(
    df: DataFrame, order: str, output_col: str, num_buckets: int
) -> DataFrame:
    """Add a bucket index that splits ``order`` into ``num_buckets`` approximate quantile ranges."""
    probabilities = [i / num_buckets for i in range(num_buckets)]
    quantiles = df.approxQuantile(order, probabilities, 0.1 / num_buckets) or [0.0]
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    return Bucketizer(splits=splits, inputCol=order, outputCol=output_col).transform(df)


def run_length_encode(
    df: DataFrame, key_cols: Sequence[str], chunk: str, order: str, value: str
) -> DataFrame:
    """Return one row per run of consecutive equal values per key, using null-safe equality.

    The result has the key columns, a 1-based ``run_no``, the value, ``run_start`` (the ``order`` of
    the run's first row) and ``next_start``. ``chunk`` must be non-decreasing in ``order``. Runs are
    detected within chunks, then merged across chunk boundaries using one summary row per chunk.
    """
    chunk_window = Window.partitionBy(*key_cols, chunk).orderBy(order)
    value_struct = struct(value)
    runs_df = (
        df.withColumn(
            "repeats", lag(value_struct).over(chunk_window).eqNullSafe(value_struct)
        )
        .filter("NOT repeats")
        .withColumns(
            {
                "place": row_number().over(chunk_window),
                "next": lead(order).over(chunk_window),
            }
        )
    )
    summary_df = runs_df.groupBy(*key_cols, chunk).agg(
        expr("count(*) AS runs"),
        expr(f"min_by({value}, place) AS first_value"),
        expr(f"max_by({value}, place) AS last_value"),
        expr(f"min_by({order}, place) AS first_start"),
        expr("min_by(next, place) AS second_start"),
    )
    return (
        runs_df.join(
            _compute_chunk_boundaries(summary_df, key_cols, chunk).hint("merge"),
            [*key_cols, chunk],
        )
        .filter("place > continued")
        .selectExpr(
            *key_cols,
            "runs_before + place - continued AS run_no",
            value,
            f"{order} AS run_start",
            "coalesce(next, start_after) AS next_start",
        )
    )


def _compute_chunk_boundaries(
    summary_df: DataFrame, key_cols: Sequence[str], chunk: str
) -> DataFrame:
    """Return each chunk's run continuation flag (0 or 1), prior run count and next run start."""
    key_window = Window.partitionBy(*key_cols).orderBy(chunk)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(*key_cols)
        .orderBy(desc(chunk))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = (
        lag(array("last_value")).over(key_window).eqNullSafe(array("first_value"))
    )
    new_run_start = expr("IF(continued = 1, second_start, first_start)")
    return summary_df.withColumn("continued", continues_run.cast("int")).select(
        *key_cols,
        chunk,
        "continued",
        zeroifnull(expr("sum(runs - continued)").over(preceding_window)).alias(
            "runs_before"
        ),
        last(new_run_start, ignorenulls=True)
        .over(following_window)
        .alias("start_after"),
    )
