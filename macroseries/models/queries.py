"""Entry points that run each model on a directory of input tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroseries.models import (
    anomalies,
    forecast,
    growth_effects,
    nowcast,
    peers,
    trend_cycle,
)
from macroseries.plans import marts
from macroseries.plans.tables import (
    Tables,
    read_staged_indicators,
    read_staged_remittances,
)
from macroseries.sources.tables import read_table

log = logging.getLogger(__name__)

FORECAST_CUTOFF = date(2023, 1, 1)
NOWCAST_CUTOFF_YEAR = 2022


def gdp_trend_cycle(
    spark: SparkSession, data_dir: str, penalty: float = 100
) -> DataFrame:
    """Decompose each area's GDP into a smooth trend and the ratio of GDP to that trend."""
    return trend_cycle.decompose_trend_cycle(
        marts.gdp_trend(read_staged_indicators(spark, data_dir)), penalty
    )


def common_growth_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected GDP growth from area and year fixed effects."""
    return growth_effects.estimate_expected_growth(
        read_staged_indicators(spark, data_dir)
    )


def forecast_remittances(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return three years of monthly remittance forecasts with actuals, and log their accuracy."""
    forecasts = forecast.forecast_remittances(
        read_staged_remittances(spark, data_dir), cutoff
    )
    log.info(
        "Remittance forecast: %s",
        forecast.evaluate_forecasts(forecasts).first().asDict(),
    )
    return forecasts.drop("last_usd")


def nowcast_gdp_growth(
    spark: SparkSession, data_dir: str, cutoff_year: int = NOWCAST_CUTOFF_YEAR
) -> DataFrame:
    """Return GDP growth nowcasts with the published values, and log their accuracy."""
    nowcasts = nowcast.nowcast_growth(
        read_staged_indicators(spark, data_dir),
        read_staged_remittances(spark, data_dir),
        cutoff_year,
    )
    log.info("Growth nowcast: %s", nowcast.evaluate_nowcasts(nowcasts).first().asDict())
    return nowcasts.drop("usual_pct")


def cluster_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into five peer groups and return the assignments with their features."""
    return peers.cluster_peer_groups(Tables.read(spark, data_dir).economic_dashboard)


def score_record_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming records against their stored series, for review before the merge."""
    records = read_table(spark, data_dir, "indicator_records")
    return anomalies.score_records(read_staged_indicators(spark, data_dir), records)
