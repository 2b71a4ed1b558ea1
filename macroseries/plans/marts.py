"""The four marts: GDP, price and remittance trends, and the annual dashboard built on them.

Changes are computed against an area's previous row, so they span missing periods.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, month

from macroseries.functions.arithmetic import to_billions, percent, rounded_mean
from macroseries.functions.periods import period_label
from macroseries.operators.frames import conform_to_schema
from macroseries.operators.latest import standing
from macroseries.operators.layout import estimate_task_count
from macroseries.operators.windows import with_lookback_measures
from macroseries.plans.series import (
    PRICE_COLUMNS,
    pivot_series,
    filter_annual_totals,
    index_and_repartition_series,
)
from macroseries.schemas import (
    BILLIONS_TYPE,
    USD_TYPE,
    GDP_SHARE_TYPE,
    TWO_DECIMALS_TYPE,
    VALUE,
)
from macroseries.vocabulary import (
    ANNUAL_INFLATION,
    GDP,
    GDP_GROWTH,
    GDP_PER_CAPITA,
    PRICE_INDEX,
)
from macroseries.warehouse.layouts import AREA_BUCKETS

GDP_TREND_SCHEMA = {
    "area_id": "bigint",
    "period_year": "int",
    "period_date": "date",
    "gdp_usd": VALUE,
    "gdp_usd_bn": BILLIONS_TYPE,
    "gdp_growth_pct": VALUE,
    "gdp_per_capita_usd": VALUE,
    "prev_gdp_usd": VALUE,
    "gdp_yoy_change_usd": "decimal(21,6)",
    "gdp_yoy_pct_computed": TWO_DECIMALS_TYPE,
}
CPI_TREND_SCHEMA = {
    "area_id": "bigint",
    "period_date": "date",
    "period_year": "int",
    "period_month": "int",
    "cpi_index": VALUE,
    "inflation_pct": VALUE,
    "inflation_pct_wb": VALUE,
    "period_label": "string",
    "prev_cpi_index": VALUE,
    "cpi_mom_change": "decimal(21,6)",
    "cpi_mom_pct": TWO_DECIMALS_TYPE,
}
REMITTANCE_TREND_SCHEMA = {
    "area_id": "bigint",
    "period_year": "int",
    "period_date": "date",
    "source": "string",
    "remittance_usd": USD_TYPE,
    "remittance_usd_bn": BILLIONS_TYPE,
    "remittance_pct_gdp": GDP_SHARE_TYPE,
    "ofw_count": "int",
    "period_label": "string",
    "prev_remittance_usd": USD_TYPE,
    "remittance_3yr_avg_bn": BILLIONS_TYPE,
    "remittance_yoy_change_usd": "decimal(21,2)",
    "remittance_yoy_pct": TWO_DECIMALS_TYPE,
}
ECONOMIC_DASHBOARD_SCHEMA = {
    "area_id": "bigint",
    "period_year": "int",
    "gdp_usd_bn": BILLIONS_TYPE,
    "gdp_growth_pct": VALUE,
    "gdp_per_capita_usd": VALUE,
    "avg_cpi_index": TWO_DECIMALS_TYPE,
    "avg_inflation_pct": TWO_DECIMALS_TYPE,
    "remittance_usd_bn": BILLIONS_TYPE,
    "remittance_pct_gdp": GDP_SHARE_TYPE,
    "remittance_yoy_pct": TWO_DECIMALS_TYPE,
    "remit_to_gdp_pct_computed": TWO_DECIMALS_TYPE,
}
MART_SCHEMAS = {
    "gdp_trend": GDP_TREND_SCHEMA,
    "cpi_trend": CPI_TREND_SCHEMA,
    "remittance_trend": REMITTANCE_TREND_SCHEMA,
    "economic_dashboard": ECONOMIC_DASHBOARD_SCHEMA,
}

AREA_YEAR_KEY = ["area_id", "period_year"]
DASHBOARD_SERIES = (GDP, GDP_GROWTH, GDP_PER_CAPITA, *PRICE_COLUMNS.values())

# Sort order for multiple remittance totals within a year: ascending, nulls first.
REMITTANCE_ORDER = (
    "source",
    "period_date",
    "remittance_usd",
    "remittance_pct_gdp",
    "ofw_count",
)

_GDP_METRICS = ("gdp_usd_bn", "gdp_growth_pct", "gdp_per_capita_usd")
_PRICE_METRICS = ("avg_cpi_index", "avg_inflation_pct")
_REMITTANCE_METRICS = ("remittance_usd_bn", "remittance_pct_gdp", "remittance_yoy_pct")

# There are far fewer yearly rows than source rows, so each task handles several input splits.
_YEARLY_SPLITS_PER_TASK = 4


def pivot_gdp(indicators: DataFrame) -> DataFrame:
    """Pivot GDP, published growth and GDP per capita by year, dropping years with no GDP level."""
    is_level, is_growth, is_per_capita = (col("series_no") == n for n in range(3))
    return (
        index_and_repartition_series(
            indicators, "period_year", GDP, GDP_GROWTH, GDP_PER_CAPITA
        )
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            standing("period_date", "value", where=is_level).alias("level"),
            standing("value", where=is_growth).alias("growth"),
            standing("value", where=is_per_capita).alias("per_capita"),
        )
        .filter("level IS NOT NULL")
        .selectExpr(
            *AREA_YEAR_KEY,
            "level.period_date",
            "level.value AS gdp_usd",
            "growth.value AS gdp_growth_pct",
            "per_capita.value AS gdp_per_capita_usd",
        )
    )


def gdp_trend(indicators: DataFrame) -> DataFrame:
    """Build the annual GDP mart with published growth and the computed year-on-year change."""
    year_window = Window.partitionBy("area_id").orderBy("period_year")
    annual_df = pivot_gdp(indicators).withColumns(
        {
            "gdp_usd_bn": to_billions("gdp_usd"),
            "prev_gdp_usd": lag("gdp_usd").over(year_window),
        }
    )
    trend_df = _with_change(
        annual_df, "gdp_usd", "gdp_yoy_change_usd", "gdp_yoy_pct_computed"
    )
    return conform_to_schema(trend_df, GDP_TREND_SCHEMA)


def pivot_prices(indicators: DataFrame) -> DataFrame:
    """Pivot the price index and published inflation by date, keeping dates that have either."""
    return pivot_series(indicators, ["period_date"], PRICE_COLUMNS)


def build_prices_with_annual_inflation(indicators: DataFrame) -> DataFrame:
    """Return :func:`pivot_prices` with World Bank annual inflation added to each row of its year.

    The annual value is pivoted as a null-dated row of its year, which avoids a scan and a join.
    """
    price_date = expr(
        f"IF(source = '{PRICE_INDEX.source}', period_date, NULL) AS period_date"
    )
    series_by_column = {**PRICE_COLUMNS, "inflation_pct_wb": ANNUAL_INFLATION}
    same_year_window = (
        Window.partitionBy("area_id").orderBy("period_year").rangeBetween(0, 0)
    )
    return (
        pivot_series(indicators, ["period_year", price_date], series_by_column)
        .withColumn(
            "inflation_pct_wb", F.max("inflation_pct_wb").over(same_year_window)
        )
        .filter("period_date IS NOT NULL")
    )


def cpi_trend(indicators: DataFrame) -> DataFrame:
    """Build the monthly price mart with both sources' inflation and the month-on-month change."""
    date_window = Window.partitionBy("area_id").orderBy("period_date")
    monthly_df = build_prices_with_annual_inflation(indicators).withColumns(
        {
            "period_month": month("period_date"),
            "period_label": period_label("period_date"),
            "prev_cpi_index": lag("cpi_index").over(date_window),
        }
    )
    return conform_to_schema(
        _with_change(monthly_df, "cpi_index", "cpi_mom_change", "cpi_mom_pct"),
        CPI_TREND_SCHEMA,
    )


def remittance_trend(remittances: DataFrame) -> DataFrame:
    """Build annual totals with their change and three-row moving average. Keeps duplicate years."""

    def build_lookback_measures(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_remittance_usd": lag("remittance_usd").over(window),
            "average_usd": avg("remittance_usd").over(window.rowsBetween(-2, 0)),
        }

    annual_df = with_lookback_measures(
        filter_annual_totals(remittances),
        entity="area_id",
        chunk="period_year",
        order=REMITTANCE_ORDER,
        reach=2,
        measures=build_lookback_measures,
        tasks=_estimate_yearly_tasks(remittances),
    ).withColumn("remittance_3yr_avg_bn", to_billions("average_usd"))
    trend_df = _with_change(
        annual_df, "remittance_usd", "remittance_yoy_change_usd", "remittance_yoy_pct"
    )
    return conform_to_schema(trend_df, REMITTANCE_TREND_SCHEMA)


def aggregate_annual_prices(cpi: DataFrame) -> DataFrame:
    """Average the price index and inflation per year, over the months with a non-null index."""
    mean_exprs = (rounded_mean(name).alias(f"avg_{name}") for name in PRICE_COLUMNS)
    return cpi.filter("cpi_index IS NOT NULL").groupBy(*AREA_YEAR_KEY).agg(*mean_exprs)


def economic_dashboard(
    gdp: DataFrame, cpi: DataFrame, remittances: DataFrame
) -> DataFrame:
    """Combine the three trend marts into one row per area and year found in any of them.

    A union and an aggregation replace two full outer joins. The result is partitioned by area, so
    a downstream aggregation or window by area needs no further shuffle.
    """
    # Among rows tied on every sort column, all but the first have a previous amount equal to their
    # own, so that comparison breaks the tie in favor of the last row.
    total_struct = f"""struct({", ".join(REMITTANCE_ORDER)},
        prev_remittance_usd <=> remittance_usd, remittance_usd_bn, remittance_yoy_pct) AS total"""
    unioned_df = (
        gdp.selectExpr(*AREA_YEAR_KEY, *_GDP_METRICS)
        .unionByName(aggregate_annual_prices(cpi), allowMissingColumns=True)
        .unionByName(
            remittances.selectExpr(*AREA_YEAR_KEY, total_struct),
            allowMissingColumns=True,
        )
    )
    grouped = unioned_df.repartition(
        _estimate_yearly_tasks(unioned_df), "area_id"
    ).groupBy(*AREA_YEAR_KEY)
    annual_df = grouped.agg(
        *(expr(f"max({name}) AS {name}") for name in (*_GDP_METRICS, *_PRICE_METRICS)),
        *(expr(f"max(total).{name} AS {name}") for name in _REMITTANCE_METRICS),
    )
    return conform_to_schema(
        _with_remittance_gdp_share(annual_df), ECONOMIC_DASHBOARD_SCHEMA
    )


def build_gdp_anchored_dashboard(
    gdp: DataFrame, cpi: DataFrame, remittances: DataFrame
) -> DataFrame:
    """Build the dashboard with prices and remittances joined only through their year's GDP row.

    A year without GDP yields separate price and remittance rows, and every remittance total keeps
    its own row. Use this for compatibility with a legacy warehouse that was built that way.
    """
    gdp_prices_df = (
        gdp.selectExpr(*AREA_YEAR_KEY, *_GDP_METRICS, "true AS has_gdp")
        .join(aggregate_annual_prices(cpi), AREA_YEAR_KEY, "full")
        .fillna({"has_gdp": False})
    )
    totals_df = remittances.selectExpr(
        *AREA_YEAR_KEY, *_REMITTANCE_METRICS, "true AS has_gdp"
    )
    annual_df = gdp_prices_df.join(totals_df, [*AREA_YEAR_KEY, "has_gdp"], "full")
    return conform_to_schema(
        _with_remittance_gdp_share(annual_df), ECONOMIC_DASHBOARD_SCHEMA
    )


def _with_change(
    df: DataFrame, value_col: str, change_col: str, change_pct_col: str
) -> DataFrame:
    prev_col = f"prev_{value_col}"
    change_df = df.selectExpr("*", f"{value_col} - {prev_col} AS {change_col}")
    return change_df.withColumn(change_pct_col, percent(change_col, prev_col))


def _estimate_yearly_tasks(df: DataFrame) -> int:
    """Estimate the task count for yearly rows, scaling with the input to keep task size constant.

    The count is a multiple of a stored mart's bucket count, so a task's areas share one bucket.
    """
    return (
        ceil(estimate_task_count(df, _YEARLY_SPLITS_PER_TASK) / AREA_BUCKETS)
        * AREA_BUCKETS
    )


def _with_remittance_gdp_share(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "remit_to_gdp_pct_computed", percent("remittance_usd_bn", "gdp_usd_bn")
    )
