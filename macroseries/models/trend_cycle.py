"""Trend-cycle decomposition of GDP."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, ln, pandas_udf, transform

from macroseries.models import smoothing

# Pickle the smoothing module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(smoothing)

_MIN_YEARS = 5


def decompose_trend_cycle(gdp: DataFrame, penalty: float = 100) -> DataFrame:
    """Compute the Hodrick-Prescott trend of log GDP and the ratio of GDP to its trend.

    Areas need at least five years of data. Missing years remain as gaps on the time axis. The mart
    has one row per area and year, so each area's collected list is bounded by the number of years.
    """
    if penalty <= 0:
        raise ValueError("The smoothing penalty must be positive.")

    @pandas_udf("array<double>")
    def hp_trend_udf(years: pd.Series, values: pd.Series) -> pd.Series:
        return smoothing.fit_trends(years, values, penalty)

    return (
        gdp.where("gdp_usd > 0")
        .groupBy("area_id")
        .agg(expr("sort_array(collect_list(struct(period_year, gdp_usd))) AS years"))
        .where(f"size(years) >= {_MIN_YEARS}")
        .withColumn(
            "trend", hp_trend_udf("years.period_year", transform("years.gdp_usd", ln))
        )
        .selectExpr("area_id", "inline(arrays_zip(years, trend))")
        .selectExpr(
            "area_id",
            "years.period_year",
            "years.gdp_usd",
            "exp(trend) AS trend_usd",
            "years.gdp_usd / exp(trend) AS cycle_ratio",
        )
    )
