"""Transform job: build staging views and marts from the raw tables, then check data quality."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macroseries.operators.areas import AreaSet
from macroseries.plans.marts import economic_dashboard
from macroseries.plans.tables import STAGING_VIEWS, Tables
from macroseries.quality.rules import QUALITY_REPORT_SCHEMA, quality_report
from macroseries.session import run_concurrently
from macroseries.warehouse.scratch import write_through
from macroseries.warehouse.store import Warehouse

log = logging.getLogger(__name__)

TREND_MARTS = ("gdp_trend", "cpi_trend", "remittance_trend")
DASHBOARD = "economic_dashboard"


def transform(warehouse: Warehouse, target: Warehouse | None = None) -> Tables:
    """Rebuild the marts from the raw tables, into ``target`` if given, and run quality checks.

    A failed build raises an exception. A failed data quality rule only logs a warning.
    """
    target = target or warehouse
    tables = build_marts(Tables(*warehouse.read_raw()), target)
    tables.create_views(STAGING_VIEWS)
    run_quality_checks(tables, target)
    return tables


def build_mart(tables: Tables, name: str, target: Warehouse) -> DataFrame:
    """Overwrite one mart and return the stored table."""
    return target.mart(name).replace(tables[name])


def build_marts(tables: Tables, target: Warehouse) -> Tables:
    """Overwrite all four marts, building the dashboard from the three stored trend tables."""
    return _write_marts(tables, lambda name, rows: target.mart(name).replace(rows))


def load_tables_with_marts(spark: SparkSession, data_dir: str) -> Tables:
    """Load the tables in an input directory and materialize their marts for reuse."""
    return _write_marts(
        Tables.read(spark, data_dir), lambda _, rows: write_through(rows)
    )


def refresh_marts(warehouse: Warehouse, areas: AreaSet, folder: str) -> None:
    """Rebuild all four marts for ``areas`` only, staging the results in ``folder``."""
    tables = Tables(*map(areas.restrict, warehouse.read_raw()))
    refresh = partial(refresh_mart, warehouse, areas, folder)
    trend_dfs = run_concurrently(
        warehouse.spark, *(partial(refresh, name, tables[name]) for name in TREND_MARTS)
    )
    refresh(DASHBOARD, economic_dashboard(*trend_dfs))


def refresh_mart(
    warehouse: Warehouse, areas: AreaSet, folder: str, name: str, rows: DataFrame
) -> DataFrame:
    """Replace a mart's data for ``areas`` with ``rows`` and return the materialized rows."""
    materialized_df = write_through(rows, folder)
    warehouse.mart(name).update(materialized_df, clear=areas.ids)
    return materialized_df


def run_quality_checks(tables: Tables, target: Warehouse) -> DataFrame:
    """Write the quality report, log a warning for each failed rule, and return the report."""
    report_table = target.table("quality_report", QUALITY_REPORT_SCHEMA)
    report_df = report_table.replace(quality_report(tables))
    for table, column, rule, failures, _ in report_df.filter("NOT passed").collect():
        log.warning(
            "Rule %s failed on %s.%s: %d failures", rule, table, column, failures
        )
    return report_df


def _write_marts(
    tables: Tables, write: Callable[[str, DataFrame], DataFrame]
) -> Tables:
    write_tasks = (lambda name=name: write(name, tables[name]) for name in TREND_MARTS)
    trend_dfs = run_concurrently(tables.raw_indicators.sparkSession, *write_tasks)
    tables = tables.using(**dict(zip(TREND_MARTS, trend_dfs, strict=True)))
    return tables.using(economic_dashboard=write(DASHBOARD, tables[DASHBOARD]))
