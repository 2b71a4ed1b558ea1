"""Calculations that apply to every stored indicator series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag

from macroseries.functions.arithmetic import percent, rounded_mean
from macroseries.plans.series import SERIES_KEY, dated_values, get_monthly_values
from macroseries.vocabulary import ANNUAL, QUARTERLY


def period_over_period(indicators: DataFrame) -> DataFrame:
    """Compute each observation's change from the previous one in its series, regardless of gaps."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period_date")
    return (
        dated_values(indicators)
        .withColumns(
            {
                "prev_period_date": lag("period_date").over(series_window),
                "prev_value": lag("value").over(series_window),
            }
        )
        .selectExpr("*", "value - prev_value AS value_change")
        .withColumn("change_pct", percent("value_change", "prev_value"))
    )


def resample(indicators: DataFrame) -> DataFrame:
    """Resample monthly series to quarters and years, with the mean and last available value."""
    grains_expr = f"""stack(2, '{QUARTERLY}', trunc(month_start, 'quarter'),
                          '{ANNUAL}', trunc(month_start, 'year')) AS (grain, period_start)"""
    # Repartition before stack() doubles the rows: one shuffle of half the size serves both grains.
    return (
        get_monthly_values(indicators)
        .repartition(*SERIES_KEY)
        .selectExpr("*", grains_expr)
        .groupBy(*SERIES_KEY, "grain", "period_start")
        .agg(
            expr("int(count(*)) AS months_present"),
            rounded_mean("value").alias("mean_value"),
            expr("max_by(value, month_start) AS end_value"),
        )
    )
