"""Entry points that run the file readers and their audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.periods import parse_four_digit_year
from macroseries.operators.frames import union_all
from macroseries.sources import cubes, deliveries, items, pages, sheets
from macroseries.sources.landing import LandedFiles, read_landed_table
from macroseries.sources.tables import read_table
from macroseries.vocabulary import START_YEAR
from macroseries.warehouse.scratch import write_through
from macroseries.warehouse.store import Warehouse


def read_indicator_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all data points from the landed pages."""
    return pages.read_points(read_landed_table(spark, data_dir, "indicator_pages"))


def filter_start_year(
    spark: SparkSession, data_dir: str, start_year: int = START_YEAR
) -> DataFrame:
    """Return the page points whose date is a four-digit year no earlier than ``start_year``."""
    year = F.year(parse_four_digit_year("date_text"))
    return read_indicator_pages(spark, data_dir).filter(year >= start_year)


def points_to_indicators(
    spark: SparkSession, data_dir: str, start_year: int = START_YEAR
) -> DataFrame:
    """Convert page points to annual indicator records and quarantine the rejected points."""
    files = read_landed_table(spark, data_dir, "indicator_pages")
    catalog = read_table(spark, data_dir, "series_catalog")
    validated = write_through(pages.validate_points(files, catalog, start_year))
    Warehouse.scratch(spark).rejected_items().update(
        pages.get_rejected_points(validated)
    )
    return pages.indicator_records(validated)


def merge_remittance_measures(
    spark: SparkSession, data_dir: str, start_year: int = START_YEAR
) -> DataFrame:
    """Combine amounts and shares of GDP into annual records and quarantine the rejected years."""
    files = read_landed_table(spark, data_dir, "indicator_pages")
    points = pages.validate_remittance_points(files, start_year)
    annual_records = write_through(
        pages.validate_annual_remittances(pages.get_latest_measures(points, start_year))
    )
    Warehouse.scratch(spark).rejected_items().update(
        pages.get_rejected_years(annual_records)
    )
    return pages.remittance_records(annual_records).drop(*items.FILE_ORDER)


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetches are missing pages or points and must be retried."""
    return deliveries.check_fetch_completeness(
        read_landed_table(spark, data_dir, "indicator_pages")
    )


def read_jsonstat_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cubes' area-level series as indicator records and quarantine the rejected items."""
    files = read_landed_table(spark, data_dir, "stat_cubes")
    catalog = read_table(spark, data_dir, "series_catalog")
    validated = write_through(cubes.validate_series(files, catalog))
    Warehouse.scratch(spark).rejected_items().update(items.rejected_items(validated))
    return items.indicator_records(validated)


def select_cube_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension members to request from each cube, based on its metadata."""
    return cubes.select_members(read_landed_table(spark, data_dir, "stat_cubes"))


def cube_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request body for each cube's area-level data."""
    return cubes.build_requests(read_landed_table(spark, data_dir, "stat_cubes"))


def cube_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the area-level series reader would skip or misread each data cube."""
    return cubes.audit_layout(read_landed_table(spark, data_dir, "stat_cubes"))


def flatten_cube_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cube cell, including the breakdowns by region and group."""
    return cubes.flatten_cells(read_landed_table(spark, data_dir, "stat_cubes"))


def read_monthly_csv(
    spark: SparkSession, data_dir: str, start_year: int = START_YEAR
) -> DataFrame:
    """Read the sheets' rows as monthly remittance records in USD."""
    validated = sheets.validate_rows(
        read_landed_table(spark, data_dir, "remittance_sheets"), start_year
    )
    return sheets.number_records(sheets.remittance_records(validated))


def sheet_row_audit(
    spark: SparkSession, data_dir: str, start_year: int = START_YEAR
) -> DataFrame:
    """Count each sheet's accepted rows, and its rejected rows by reason."""
    files = read_landed_table(spark, data_dir, "remittance_sheets")
    return sheets.audit_rows(sheets.validate_rows(files, start_year))


def normalize_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's raw year and month with the date parsed from them."""
    return _read_sheet_rows(spark, data_dir, "year_text", "month_text", "period_date")


def normalize_scaled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's raw amount, in millions, with its value scaled to USD."""
    return _read_sheet_rows(spark, data_dir, "value_text", "remittance_usd")


def source_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts, item counts and load status per area, source and series."""
    return deliveries.build_load_report(LandedFiles.from_tables(spark, data_dir))


def file_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected files and items per source and reject reason."""
    return deliveries.reject_summary(LandedFiles.from_tables(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the accepted records from all three publishers, before any merge."""
    files = LandedFiles.from_tables(spark, data_dir)
    points = write_through(pages.validate_points(files.pages, files.catalog))
    record_dfs = (
        items.indicator_records(cubes.validate_series(files.cubes, files.catalog)),
        pages.indicator_records(points),
        pages.remittance_records(
            pages.validate_annual_remittances(pages.get_latest_measures(points))
        ),
        sheets.remittance_records(sheets.validate_rows(files.sheets)),
    )
    return union_all(record_dfs).select(
        "area_id",
        "source",
        "series_code",
        "period_date",
        "frequency",
        "value",
        "remittance_usd",
        "remittance_pct_gdp",
    )


def _read_sheet_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    rows = sheets.read_rows(read_landed_table(spark, data_dir, "remittance_sheets"))
    return rows.filter("pos IS NOT NULL").select(*items.FILE_ORDER, *columns)
