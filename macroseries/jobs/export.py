"""Export the marts as CSV files for download."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macroseries.plans.marts import MART_SCHEMAS
from macroseries.plans.tables import Tables
from macroseries.reports.views import REPORT_YEARS, YearRange, filter_year_range
from macroseries.schemas import to_ddl
from macroseries.session import run_concurrently
from macroseries.warehouse.filesystem import FileSystem

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8"}


def export_marts(
    tables: Tables, target: str, years: YearRange = REPORT_YEARS
) -> dict[str, str]:
    """Export a year range of each mart under ``target`` and return the CSV directories by mart.

    Each directory is named like ``gdp_trend_2005_2024`` and holds only the latest export, which is
    written to a staging directory and then moved into place. The previous export is moved under
    ``_replaced``, for a retention policy to expire.
    """
    spark = tables.raw_indicators.sparkSession
    fs = FileSystem(spark, target)
    run_id = uuid.uuid4().hex

    def export_mart(mart: str) -> str:
        name = _export_name(mart, years)
        staging_dir = f"{target}/_{name}-{run_id}"
        export_dir = f"{target}/{name}"
        filter_year_range(tables[mart], years).write.options(**_CSV_OPTIONS).csv(
            staging_dir
        )
        if fs.exists(export_dir):
            fs.move(export_dir, f"{target}/_replaced/{name}-{run_id}")
        fs.move(staging_dir, export_dir)
        return export_dir

    export_dirs = run_concurrently(
        spark, *(partial(export_mart, mart) for mart in MART_SCHEMAS)
    )
    return dict(zip(MART_SCHEMAS, export_dirs, strict=True))


def read_export(
    spark: SparkSession, target: str, mart: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Read a mart's CSV export using the mart's schema."""
    export_dir = f"{target}/{_export_name(mart, years)}"
    if not FileSystem(spark, target).exists(export_dir):
        raise FileNotFoundError(f"There is no export at {export_dir}.")
    reader = spark.read.schema(to_ddl(MART_SCHEMAS[mart])).options(
        **_CSV_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(export_dir)


def _export_name(mart: str, years: YearRange) -> str:
    return f"{mart}_{years.first}_{years.last}"
