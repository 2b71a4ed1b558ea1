"""Remittance analysis: monthly trends, seasonality and breakdowns by work destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    month,
    row_number,
    when,
    year,
)

from macroseries.functions.arithmetic import percent, percent_change, ratio
from macroseries.operators.latest import deduplicate_by_precedence
from macroseries.plans.series import get_monthly_amounts, month_range_window
from macroseries.schemas import BILLIONS_TYPE, USD_TYPE
from macroseries.vocabulary import ALL_DESTINATIONS, ANNUAL


def rolling_average(remittances: DataFrame, length: int = 3) -> DataFrame:
    """Compute a trailing moving average over ``length`` rows for every series.

    The window frame is row-based, so it spans date gaps. Null amounts count towards the frame
    size but are excluded from the average.
    """
    if length < 1:
        raise ValueError("A moving average needs a length of at least 1.")
    series_key = ("area_id", "source", "frequency", "country_destination")
    window = (
        Window.partitionBy(*series_key)
        .orderBy("period_date")
        .rowsBetween(1 - length, 0)
    )
    return (
        deduplicate_by_precedence(
            remittances, [*series_key, "period_date"], ["remittance_usd"]
        )
        .withColumns(
            {
                "amounts_used": count("remittance_usd").over(window).cast("int"),
                "total": F.sum("remittance_usd").over(window),
            }
        )
        .withColumns(
            {
                "rolling_avg_usd": ratio("total", "amounts_used", 2).cast(USD_TYPE),
                "rolling_avg_bn": ratio("total", expr("amounts_used * 1E9BD"), 3).cast(
                    BILLIONS_TYPE
                ),
            }
        )
        .drop("total")
    )


def compute_monthly_trend(remittances: DataFrame) -> DataFrame:
    """Return monthly totals with YoY growth, year-to-date and trailing 12-month totals."""
    amount_col = "remittance_usd"
    trailing_window = month_range_window(-11, 0)
    ytd_window = Window.partitionBy("area_id", year("month_start")).orderBy(
        "month_start"
    )
    return (
        get_monthly_amounts(remittances)
        .withColumns(
            {
                "year_before": F.max(amount_col).over(month_range_window(-12, -12)),
                "trailing_months": count(amount_col).over(trailing_window),
                "trailing_usd": F.sum(amount_col).over(trailing_window),
            }
        )
        .select(
            "area_id",
            "month_start",
            amount_col,
            percent_change(amount_col, "year_before").alias("yoy_pct"),
            F.sum(amount_col).over(ytd_window).alias("ytd_usd"),
            expr("IF(trailing_months = 12, trailing_usd, NULL) AS trailing_12m_usd"),
        )
    )


def seasonal_decomposition(remittances: DataFrame) -> DataFrame:
    """Apply classical multiplicative seasonal decomposition to the positive monthly totals."""
    amount = expr("double(remittance_usd)")
    window_13m = month_range_window(-6, 6)
    window_11m = month_range_window(-5, 5)
    # 2x12 centred moving average: adding the 13- and 11-month sums half-weights the outer months.
    trend = (F.sum(amount).over(window_13m) + F.sum(amount).over(window_11m)) / 24
    month_window = Window.partitionBy("area_id", month("month_start"))
    area_window = Window.partitionBy("area_id")
    deduped_factor = expr("IF(month_start = first_of_kind, raw_factor, NULL)")
    factor = col("raw_factor") / avg(deduped_factor).over(area_window)
    return (
        get_monthly_amounts(remittances.filter("remittance_usd > 0"))
        .withColumn("trend_usd", when(count(amount).over(window_13m) == 13, trend))
        .withColumns(
            {
                "raw_factor": avg(amount / col("trend_usd")).over(month_window),
                "first_of_kind": F.min("month_start").over(month_window),
            }
        )
        .withColumn(
            "seasonal_factor",
            when(count(deduped_factor).over(area_window) == 12, factor),
        )
        .withColumn("adjusted_usd", amount / col("seasonal_factor"))
        .drop("raw_factor", "first_of_kind")
    )


def top_destinations(remittances: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` destinations by amount per area, source and year, with their shares."""
    keys = ["area_id", "source", "period_year"]
    destinations_df = remittances.filter(
        f"""frequency = '{ANNUAL}' AND remittance_usd IS NOT NULL
            AND country_destination != '{ALL_DESTINATIONS}'"""
    )
    amounts = deduplicate_by_precedence(
        destinations_df, [*keys, "country_destination"], ["remittance_usd", "ofw_count"]
    )
    # Compute totals with an aggregate rather than a window, so that Spark can apply the top-N
    # limit within each task before shuffling for the ranking.
    totals = amounts.groupBy(*keys).agg(expr("sum(remittance_usd) AS total"))
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("remittance_usd"), "country_destination"
    )
    worker_count = expr("IF(ofw_count > 0, ofw_count, NULL)")
    return (
        amounts.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .join(totals, keys)
        .select(
            *keys,
            "rank_no",
            "country_destination",
            "remittance_usd",
            percent("remittance_usd", "total").alias("share_pct"),
            ratio("remittance_usd", worker_count, 2)
            .cast(USD_TYPE)
            .alias("usd_per_worker"),
        )
    )
