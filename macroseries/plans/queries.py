"""Entry points that run staging, marts and intermediate steps on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from macroseries.jobs.transform import build_mart
from macroseries.plans import marts, series, staging
from macroseries.plans.tables import (
    Tables,
    read_staged_indicators,
    read_staged_remittances,
)
from macroseries.sources.tables import read_table
from macroseries.vocabulary import GDP, Series
from macroseries.warehouse.store import Warehouse


def stg_economic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, classified indicators that have a value, with calendar columns."""
    return read_staged_indicators(spark, data_dir)


def stg_ofw_remittances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned remittances that have a measure, with period columns and scaled amounts."""
    return read_staged_remittances(spark, data_dir)


def gdp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the annual GDP mart and return it."""
    mart_df = marts.gdp_trend(read_staged_indicators(spark, data_dir))
    return Warehouse.scratch(spark).mart("gdp_trend").replace(mart_df)


def cpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly price mart and return it."""
    mart_df = marts.cpi_trend(read_staged_indicators(spark, data_dir))
    return Warehouse.scratch(spark).mart("cpi_trend").replace(mart_df)


def remittance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the annual remittance mart and return it."""
    mart_df = marts.remittance_trend(read_staged_remittances(spark, data_dir))
    return Warehouse.scratch(spark).mart("remittance_trend").replace(mart_df)


def economic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide annual mart of GDP, prices and remittances and return it."""
    return build_mart(
        Tables.read(spark, data_dir), "economic_dashboard", Warehouse.scratch(spark)
    )


def join_annual_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GDP-anchored dashboard, in which a year without GDP can yield several rows."""
    tables = Tables.read(spark, data_dir)
    return marts.build_gdp_anchored_dashboard(
        tables.gdp_trend, tables.cpi_trend, tables.remittance_trend
    )


def clean_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators that have a value, with normalized codes, names, units and countries."""
    return staging.clean_indicators(read_table(spark, data_dir, "raw_indicators"))


def clean_remittances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return remittances that have a measure, with normalized destinations."""
    return staging.clean_remittances(read_table(spark, data_dir, "raw_remittances"))


def classify_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned series code with its indicator type and observation count."""
    grouped = read_staged_indicators(spark, data_dir).groupBy(
        "series_code", "indicator_type"
    )
    return grouped.agg(expr("count(*) AS observations"))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month, quarter and label of each staged remittance's period."""
    return read_staged_remittances(spark, data_dir).select(
        "id",
        "period_date",
        "period_year",
        "period_month",
        "period_quarter",
        "period_label",
    )


def scale_to_billions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged remittance amount in dollars and in billions."""
    return read_staged_remittances(spark, data_dir).select(
        "id", "remittance_usd", "remittance_usd_bn"
    )


def select_series(
    spark: SparkSession, data_dir: str, target_series: Series = GDP
) -> DataFrame:
    """Return all staged observations of the given series."""
    observations_df = series.filter_series(
        read_staged_indicators(spark, data_dir), target_series
    )
    return observations_df.select("id", "area_id", "period_date", "value")


def select_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged annual remittance totals from all sources."""
    return series.filter_annual_totals(read_staged_remittances(spark, data_dir))


def align_gdp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot GDP, published growth and GDP per capita into columns, for years that have GDP."""
    return marts.pivot_gdp(read_staged_indicators(spark, data_dir))


def align_cpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the price index and inflation into columns, for dates that have either."""
    return marts.pivot_prices(read_staged_indicators(spark, data_dir))


def attach_annual_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with World Bank annual inflation for the same year."""
    return marts.build_prices_with_annual_inflation(
        read_staged_indicators(spark, data_dir)
    )


def annual_cpi_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price index and mean inflation per area and year."""
    return marts.aggregate_annual_prices(
        marts.cpi_trend(read_staged_indicators(spark, data_dir))
    )


def share_of_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute remittances as a percentage of GDP per area and year."""
    return Tables.read(spark, data_dir).economic_dashboard.select(
        *marts.AREA_YEAR_KEY,
        "remittance_usd_bn",
        "gdp_usd_bn",
        "remit_to_gdp_pct_computed"
    )
