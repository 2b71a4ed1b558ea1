"""Analytics queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from macroseries.analytics import (
    correlation,
    cross_area,
    panel,
    prices,
    remittances,
    series,
    sketches,
)
from macroseries.plans.queries import economic_dashboard
from macroseries.plans.tables import (
    Tables,
    read_staged_indicators,
    read_staged_remittances,
)
from macroseries.sources.tables import read_table
from macroseries.vocabulary import INFLATION_TARGET


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from the previous observation for every stored series."""
    return series.period_over_period(read_staged_indicators(spark, data_dir))


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every monthly series to quarterly and annual frequency."""
    return series.resample(read_staged_indicators(spark, data_dir))


def rebase_price_indices(
    spark: SparkSession, data_dir: str, base_year: int = 2023
) -> DataFrame:
    """Rebase every monthly price index to ``base_year``."""
    return prices.rebase_price_index(read_staged_indicators(spark, data_dir), base_year)


def inflation_spells(
    spark: SparkSession, data_dir: str, target: float = INFLATION_TARGET
) -> DataFrame:
    """Find each area's runs of consecutive months with inflation above ``target``."""
    return prices.inflation_spells(read_staged_indicators(spark, data_dir), target)


def chain_fill_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing price index values by chaining published year-over-year inflation rates."""
    return prices.impute_price_index(read_staged_indicators(spark, data_dir))


def rolling_average(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Compute a moving average of every remittance series."""
    return remittances.rolling_average(read_staged_remittances(spark, data_dir), length)


def monthly_remittance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly remittances with YoY growth, year-to-date and trailing 12-month totals."""
    return remittances.compute_monthly_trend(read_staged_remittances(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend, seasonal factor and seasonally adjusted value of monthly remittances."""
    return remittances.seasonal_decomposition(read_staged_remittances(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the top work destinations by remittance amount for each area and year."""
    return remittances.top_destinations(read_staged_remittances(spark, data_dir), top_n)


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine monthly prices and remittances with the latest earlier-year GDP and unemployment."""
    indicators = read_staged_indicators(spark, data_dir)
    return panel.monthly_panel(indicators, read_staged_remittances(spark, data_dir))


def area_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all areas per year by GDP, growth, inflation and remittance share of GDP."""
    return cross_area.rank_areas(economic_dashboard(spark, data_dir))


def cross_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly aggregates across all areas."""
    return cross_area.compute_yearly_totals(economic_dashboard(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-area correlations between remittance growth, GDP growth and inflation."""
    return correlation.compute_metric_correlations(
        Tables.read(spark, data_dir).economic_dashboard
    )


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles across areas for each series and period."""
    return sketches.compute_series_quantiles(read_staged_indicators(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct areas and series in the indicator feed, per day and trailing 30 days."""
    return sketches.compute_feed_coverage(
        read_table(spark, data_dir, "indicator_records")
    )
