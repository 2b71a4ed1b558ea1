"""Monthly panel that combines each area's monthly and annual series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnotnull, last

from macroseries.operators.latest import standing
from macroseries.plans.series import (
    is_series,
    month_start,
    filter_monthly_totals,
    filter_series,
)
from macroseries.vocabulary import GDP, INFLATION, PRICE_INDEX, UNEMPLOYMENT, WORLD_BANK


def monthly_panel(indicators: DataFrame, remittances: DataFrame) -> DataFrame:
    """Combine monthly prices and remittances with the latest earlier-year GDP and unemployment.

    Annual values are assigned to January of the following year and forward-filled, so the as-of
    join reduces to a window over each area's months.
    """
    common_cols = ("area_id", "period_date", "loaded_at", "id")
    effective_month = f"""IF(source = '{WORLD_BANK}', make_date(period_year + 1, 1, 1),
                         trunc(period_date, 'month')) AS month_start"""
    observations = (
        filter_series(indicators, PRICE_INDEX, INFLATION, GDP, UNEMPLOYMENT)
        .selectExpr(*common_cols, "source", "series_code", "value", effective_month)
        .unionByName(
            filter_monthly_totals(remittances).select(
                *common_cols, "remittance_usd", month_start()
            ),
            allowMissingColumns=True,
        )
    )
    monthly_df = observations.groupBy("area_id", "month_start").agg(
        standing("value", where=is_series(PRICE_INDEX)).alias("prices"),
        standing("value", where=is_series(INFLATION)).alias("inflation"),
        standing("remittance_usd", where=isnotnull("remittance_usd")).alias("sent"),
        standing("period_date", "value", where=is_series(GDP)).alias("gdp"),
        standing("period_date", "value", where=is_series(UNEMPLOYMENT)).alias(
            "jobless"
        ),
    )
    fill_window = Window.partitionBy("area_id").orderBy("month_start")
    return (
        monthly_df.withColumns(
            {
                name: last(name, ignorenulls=True).over(fill_window)
                for name in ("gdp", "jobless")
            }
        )
        .filter("prices IS NOT NULL OR inflation IS NOT NULL OR sent IS NOT NULL")
        .selectExpr(
            "area_id",
            "month_start",
            "prices.value AS cpi_index",
            "inflation.value AS inflation_pct",
            "sent.remittance_usd",
            "year(gdp.period_date) AS gdp_year",
            "gdp.value AS gdp_usd",
            "year(jobless.period_date) AS unemployment_year",
            "jobless.value AS unemployment_pct",
        )
    )
