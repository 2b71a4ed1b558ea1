"""Report queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from macroseries.plans.tables import Tables
from macroseries.reports import adhoc, cards, views
from macroseries.reports.views import REPORT_YEARS, YearRange
from macroseries.vocabulary import INFLATION_TARGET


def year_range_slice(
    spark: SparkSession,
    data_dir: str,
    mart: str = "gdp_trend",
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Filter a mart to a year range, sorted by period within each area."""
    return views.filter_year_range(Tables.read(spark, data_dir)[mart], years)


def overview_table(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return each area's annual overview, with rows numbered from the latest year."""
    return views.build_overview(Tables.read(spark, data_dir).economic_dashboard, years)


def latest_snapshot(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return the two latest dashboard rows for each area."""
    return views.get_latest_snapshots(
        Tables.read(spark, data_dir).economic_dashboard, 2, years
    )


def kpi_labels(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return each area's five KPI cards, formatted for display."""
    return cards.build_kpi_cards(Tables.read(spark, data_dir).economic_dashboard, years)


def non_null_series(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return the non-null data points for the price and remittance charts."""
    return views.build_chart_points(Tables.read(spark, data_dir), years)


def threshold_flags(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = REPORT_YEARS,
    target: float = INFLATION_TARGET,
) -> DataFrame:
    """Flag inflation against its target, and GDP and remittance growth as up or down."""
    return views.threshold_flags(Tables.read(spark, data_dir), years, target)


def sql_query(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Run an ad hoc SQL query for unemployment in years of negative GDP growth."""
    return adhoc.run_select(
        Tables.read(spark, data_dir),
        adhoc.UNEMPLOYMENT_IN_RECESSIONS_SQL,
        {"first_year": years.first, "last_year": years.last},
    )
