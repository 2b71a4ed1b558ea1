"""Entry points that run data quality checks and status reports on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroseries.jobs.transform import load_tables_with_marts, run_quality_checks
from macroseries.plans import marts
from macroseries.plans.tables import (
    Tables,
    read_staged_indicators,
    read_staged_remittances,
)
from macroseries.quality import freshness, reconciliation, rules, screens
from macroseries.sources.tables import read_optional_table
from macroseries.warehouse.store import RAW_TABLES, Warehouse

REPORT_DATE = date(2026, 2, 1)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality rules and return the results. Failures are also logged as warnings."""
    return run_quality_checks(
        load_tables_with_marts(spark, data_dir), Warehouse.scratch(spark)
    )


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas and years that violate each failed rule."""
    return rules.quality_failures(load_tables_with_marts(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null rules and return the results."""
    return _run_rules_of_kind(load_tables_with_marts(spark, data_dir), rules.NOT_NULL)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness rules, which require one mart row per area and period."""
    return _run_rules_of_kind(load_tables_with_marts(spark, data_dir), rules.UNIQUE)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the accepted-values rules and return the results."""
    return _run_rules_of_kind(Tables.read(spark, data_dir), rules.ACCEPTED_VALUES)


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and latest periods of both raw tables. A missing table counts as empty."""
    return freshness.warehouse_status(*_read_raw_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table."""
    return freshness.count_raw_rows(*_read_raw_tables(spark, data_dir))


def indicator_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest period and row count per raw series code and name."""
    return freshness.compute_indicator_freshness(
        read_optional_table(spark, data_dir, "raw_indicators")
    )


def remittance_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest period and row count per remittance source and frequency."""
    return freshness.compute_remittance_freshness(
        read_optional_table(spark, data_dir, "raw_remittances")
    )


def series_freshness(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the latest period per area and series, and whether the next one is overdue."""
    return freshness.series_freshness(*_read_raw_tables(spark, data_dir), report_date)


def duplicate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods that are duplicated within a series after cleaning."""
    indicators = read_staged_indicators(spark, data_dir)
    return screens.duplicate_periods(
        indicators, read_staged_remittances(spark, data_dir)
    )


def spike_screen(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Detect outliers that suggest a misplaced decimal point."""
    return screens.detect_spikes(read_staged_indicators(spark, data_dir), factor)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing periods within each series. The marts compute changes across these gaps."""
    return screens.series_gaps(read_staged_indicators(spark, data_dir))


def inflation_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.5
) -> DataFrame:
    """Reconcile published monthly inflation with the rate implied by the price index."""
    return reconciliation.reconcile_inflation_with_index(
        read_staged_indicators(spark, data_dir), tolerance
    )


def inflation_source_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inflation from the statistics office (PSA) and the World Bank by year."""
    cpi = marts.cpi_trend(read_staged_indicators(spark, data_dir))
    return reconciliation.reconcile_inflation_across_publishers(cpi)


def remittance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the central bank's (BSP) monthly remittances with World Bank annual totals."""
    return reconciliation.reconcile_remittances_across_publishers(
        read_staged_remittances(spark, data_dir)
    )


def remittance_share_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Compare the published and computed remittance shares of GDP per area."""
    dashboard_df = Tables.read(spark, data_dir).economic_dashboard
    return reconciliation.reconcile_remittance_gdp_share(dashboard_df, tolerance)


def _run_rules_of_kind(tables: Tables, kind: str) -> DataFrame:
    return rules.quality_report(
        tables, [rule for rule in rules.RULES if rule.kind == kind]
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_optional_table(spark, data_dir, name) for name in RAW_TABLES]
