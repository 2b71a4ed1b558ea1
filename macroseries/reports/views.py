"""Report views over the marts.

Year filters are applied after the marts are built, so growth rates can still refer to years before
the range.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, when

from macroseries.functions.arithmetic import decimal_literal
from macroseries.functions.cases import case_when
from macroseries.functions.labels import direction
from macroseries.operators.frames import union_all
from macroseries.plans.tables import Tables
from macroseries.schemas import WIDE_DECIMAL_TYPE
from macroseries.vocabulary import FIRST_REPORT_YEAR, INFLATION_TARGET, LAST_REPORT_YEAR

# The overview's columns, in order, with their display headings.
OVERVIEW_HEADINGS = {
    "period_year": "Year",
    "gdp_usd_bn": "GDP (USD B)",
    "gdp_growth_pct": "GDP Growth %",
    "gdp_per_capita_usd": "GDP per capita",
    "avg_inflation_pct": "Avg Inflation %",
    "remittance_usd_bn": "Remittances (USD B)",
    "remittance_pct_gdp": "Remit / GDP %",
    "remittance_yoy_pct": "Remit YoY %",
}


class YearRange(NamedTuple):
    """An inclusive range of years. A reversed range is empty."""

    first: int = FIRST_REPORT_YEAR
    last: int = LAST_REPORT_YEAR

    def cut(self, mart: DataFrame) -> DataFrame:
        """Filter the mart to rows whose ``period_year`` is within this range."""
        return mart.filter(col("period_year").between(self.first, self.last))


REPORT_YEARS = YearRange()


def filter_year_range(mart: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Filter a mart to a year range, partitioned by area and sorted by area and ascending period."""
    period_col = "period_date" if "period_date" in mart.columns else "period_year"
    return (
        years.cut(mart)
        .repartition("area_id")
        .sortWithinPartitions("area_id", period_col)
    )


def rank_years_descending(
    dashboard: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Filter the dashboard to a year range and number each area's rows as ``row_no``.

    The latest year is row 1, even if all of its metrics are null.
    """
    recency_window = Window.partitionBy("area_id").orderBy(desc("period_year"))
    return years.cut(dashboard).withColumn("row_no", row_number().over(recency_window))


def get_latest_snapshots(
    dashboard: DataFrame, count: int, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return the latest ``count`` dashboard rows for each area within the year range."""
    return rank_years_descending(dashboard, years).filter(col("row_no") <= count)


def build_overview(dashboard: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Build the annual overview with the mart's column names, skipping any missing columns."""
    overview_cols = [name for name in OVERVIEW_HEADINGS if name in dashboard.columns]
    return rank_years_descending(dashboard.select("area_id", *overview_cols), years)


def build_display_overview(
    dashboard: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Build the annual overview with display headings and each area's latest year first."""
    overview_df = (
        build_overview(dashboard, years)
        .sortWithinPartitions("area_id", "row_no")
        .drop("row_no")
    )
    return overview_df.withColumnsRenamed(OVERVIEW_HEADINGS)


def build_chart_points(tables: Tables, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Return the non-null data points of the four chart metrics."""
    metrics_by_mart = {
        "cpi_trend": ["cpi_index", "inflation_pct"],
        "remittance_trend": ["remittance_pct_gdp", "remittance_yoy_pct"],
    }
    return _build_metric_points(tables, metrics_by_mart, years).filter(
        "metric_value IS NOT NULL"
    )


def threshold_flags(
    tables: Tables,
    years: YearRange = REPORT_YEARS,
    target: float | Decimal = INFLATION_TARGET,
) -> DataFrame:
    """Flag inflation as above target or not, and growth as up or down. Nulls are not flagged."""
    metrics_by_mart = {
        "cpi_trend": ["inflation_pct"],
        "gdp_trend": ["gdp_growth_pct"],
        "remittance_trend": ["remittance_yoy_pct"],
    }
    is_above_target = col("metric_value") > decimal_literal(target)
    target_status = case_when(
        {"above_target": is_above_target, "not_above_target": ~is_above_target}
    )
    inflation_flag = when(expr("metric = 'inflation_pct'"), target_status)
    return _build_metric_points(tables, metrics_by_mart, years).withColumn(
        "flag", inflation_flag.otherwise(direction("metric_value"))
    )


def unpivot_metrics(
    mart: DataFrame, key_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metrics to long format: ``key_cols``, ``metric`` and ``metric_value``."""
    cast_exprs = (f"CAST({name} AS {WIDE_DECIMAL_TYPE}) AS {name}" for name in metrics)
    return mart.selectExpr(*key_cols, *cast_exprs).unpivot(
        list(key_cols), None, "metric", "metric_value"
    )


def _build_metric_points(
    tables: Tables, metrics_by_mart: Mapping[str, Sequence[str]], years: YearRange
) -> DataFrame:
    unpivoted_dfs = (
        unpivot_metrics(years.cut(tables[mart]), ["area_id", "period_date"], metrics)
        for mart, metrics in metrics_by_mart.items()
    )
    return union_all(unpivoted_dfs).select(
        "area_id", "metric", "period_date", "metric_value"
    )
