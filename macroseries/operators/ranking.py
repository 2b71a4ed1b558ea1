"""Exact ranks and medians for groups that span all areas, without sorting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr

from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import write_through

# Values are bucketed into bands on a log scale. Each band spans less than 0.5%, and the full
# decimal range maps to fewer than 50,000 bands.
_BANDS_PER_LOG_UNIT = 256


def build_cumulative_value_counts(
    rows: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return each group's distinct non-null values with the number of rows equal to the value
    (``tied``), greater than it (``above``) and in the group (``total``).

    Ties are aggregated before the first shuffle. Running counts are then computed within narrow
    bands, so only the band totals go through a per-group window.
    """
    band = expr(f"floor(signum({value}) * log1p(abs({value})) * {_BANDS_PER_LOG_UNIT})")
    value_counts = (
        rows.withColumn("band", band)
        .dropna(subset=[*group_cols, value])
        .groupBy(*group_cols, "band", value)
        .agg(expr("count(*) AS tied"))
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(desc(value))
    running_counts = value_counts.withColumn("reached", F.sum("tied").over(band_window))

    group_window = Window.partitionBy(*group_cols)
    ordered_group_window = group_window.orderBy(desc("band"))
    band_totals = (
        running_counts.groupBy(*group_cols, "band")
        .agg(expr("max(reached) AS size"))
        .withColumns(
            {
                "band_end": F.sum("size").over(ordered_group_window),
                "total": F.sum("size").over(group_window),
            }
        )
    )
    return running_counts.join(band_totals, [*group_cols, "band"]).selectExpr(
        *group_cols, value, "tied", "band_end - size + reached - tied AS above", "total"
    )


def rank_descending(
    rows: DataFrame, group_cols: Sequence[str], value: str, id_col: str
) -> DataFrame:
    """Add ``rank_no`` (shared by ties) and the group's ``total``, dropping rows with a null value.

    ``id_col`` identifies rows within a group and is used to salt the join on heavily tied values.
    """
    rows = write_through(rows.dropna(subset=[*group_cols, value]))
    ranks = build_cumulative_value_counts(rows, group_cols, value).selectExpr(
        *group_cols, value, "above + 1 AS rank_no", "total"
    )
    return Saved(ranks).join_to(rows, [*group_cols, value], spread_by=id_col)


def compute_exact_median(
    rows: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for an even count."""
    return (
        build_cumulative_value_counts(rows, group_cols, value)
        .filter("2 * above <= total AND total <= 2 * (above + tied)")
        .groupBy(*group_cols)
        .agg(avg(value).alias("median"))
    )
