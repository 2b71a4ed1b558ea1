"""Load, rejection and completeness reports for the files that the publishers deliver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from macroseries.functions.cases import case_when
from macroseries.operators.frames import union_all
from macroseries.schemas import REJECTED_FILE_ITEMS_SCHEMA
from macroseries.sources import cubes, pages, sheets
from macroseries.sources.landing import LandedFiles, identified
from macroseries.vocabulary import START_YEAR

_FETCH_KEY = ("fetch_id", "area_id", "series_code")


def build_load_report(files: LandedFiles, start_year: int = START_YEAR) -> DataFrame:
    """Count files, accepted items and rejected items per area, source and series."""
    status = case_when(
        {"failed": "accepted = 0", "partial": "empty_files > 0"}, otherwise="ok"
    )
    return (
        _union_validated_items(files, start_year)
        .groupBy("area_id", "source", "series_code")
        .agg(
            expr("count_if(pos IS NULL OR pos = 0) AS files"),
            expr("count_if(pos IS NULL) AS empty_files"),
            expr("count_if(reject_reason IS NULL) AS accepted"),
            expr("count_if(reject_reason IS NOT NULL AND pos IS NOT NULL) AS rejected"),
        )
        .withColumn("status", status)
    )


def reject_summary(files: LandedFiles, start_year: int = START_YEAR) -> DataFrame:
    """Count rejected items and the affected files and areas per source and reject reason."""
    return (
        _union_validated_items(files, start_year)
        .filter("reject_reason IS NOT NULL")
        .groupBy("source", "reject_reason")
        .agg(
            expr("count(*) AS items"),
            expr("count(DISTINCT file_id) AS files"),
            expr("count(DISTINCT area_id) AS areas"),
        )
    )


def check_fetch_completeness(page_files: DataFrame) -> DataFrame:
    """Compare each fetch's page and point counts with the totals in its pagination metadata.

    The first missing page is either page 1 or directly follows a received page. Each file therefore
    also emits placeholder rows for those two page numbers, and the first gap is the lowest page
    number with no readable file.
    """
    page_rows = expr(
        """stack(3, bigint(page_no), 1, reading, bigint(page_no) + 1, 0, NULL, 1L, 0, NULL)
           AS (page, files, reading)"""
    )
    page_stats = expr(
        """IF(points IS NULL, NULL,
              struct(file_id, array_size(points) AS points, paging.pages, paging.total))"""
    )
    return (
        pages.parse_pages(page_files)
        .withColumn("reading", page_stats)
        .select(*_FETCH_KEY, page_rows)
        .groupBy(*_FETCH_KEY, "page")
        .agg(expr("sum(files) AS files"), expr("max(reading) AS reading"))
        .groupBy(*_FETCH_KEY)
        .agg(
            expr("sum(files) AS files"),
            expr("count(reading) AS pages_read"),
            expr("coalesce(sum(reading.points), 0) AS points_read"),
            expr("max(reading.pages) AS pages_expected"),
            expr("max(reading.total) AS points_expected"),
            expr("min(page) FILTER (WHERE reading IS NULL AND page >= 1) AS first_gap"),
        )
        .selectExpr(
            "* EXCEPT (first_gap)",
            "IF(first_gap <= coalesce(pages_expected, 1), first_gap, NULL) AS first_missing_page",
            "first_missing_page IS NULL AND points_read <=> points_expected AS complete",
        )
    )


def _union_validated_items(files: LandedFiles, start_year: int) -> DataFrame:
    validated_dfs = (
        pages.validate_points(identified(files.pages), files.catalog, start_year),
        cubes.validate_series(identified(files.cubes), files.catalog),
        sheets.validate_rows(identified(files.sheets), start_year),
    )
    return union_all(df.selectExpr(*REJECTED_FILE_ITEMS_SCHEMA) for df in validated_dfs)
