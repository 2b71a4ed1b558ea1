"""Reconciliation of published values against derived values and other publishers."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, when

from macroseries.functions.arithmetic import (
    decimal_literal,
    percent_change,
    ratio,
    rounded_mean,
)
from macroseries.operators.latest import deduplicate_by_precedence
from macroseries.plans.marts import AREA_YEAR_KEY
from macroseries.plans.series import (
    filter_annual_totals,
    get_monthly_amounts,
    get_monthly_prices,
    month_range_window,
)
from macroseries.vocabulary import WORLD_BANK


def reconcile_inflation_with_index(
    indicators: DataFrame, tolerance: float | Decimal = 0.5
) -> DataFrame:
    """Compare published monthly inflation with the year-over-year change in the price index."""
    prior_year_index = F.max("cpi_index").over(month_range_window(-12, -12))
    return (
        get_monthly_prices(indicators)
        .withColumn("index_before", prior_year_index)
        .filter("inflation_pct IS NOT NULL")
        .withColumn("implied_pct", percent_change("cpi_index", "index_before"))
        .selectExpr(
            "area_id",
            "month_start",
            "inflation_pct AS published_pct",
            "implied_pct",
            "inflation_pct - implied_pct AS gap_points",
        )
        .withColumn("mismatch", F.abs("gap_points") > decimal_literal(tolerance))
    )


def reconcile_inflation_across_publishers(cpi: DataFrame) -> DataFrame:
    """Compare each year's mean monthly inflation with the World Bank's annual rate."""
    return (
        cpi.filter("inflation_pct IS NOT NULL AND inflation_pct_wb IS NOT NULL")
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            expr("count(*) AS readings"),
            rounded_mean("inflation_pct").alias("avg_inflation_pct"),
            expr("max(inflation_pct_wb) AS inflation_pct_wb"),
        )
        .selectExpr("*", "avg_inflation_pct - inflation_pct_wb AS gap_points")
    )


def reconcile_remittances_across_publishers(remittances: DataFrame) -> DataFrame:
    """Compare the sum of the central bank's monthly remittances with the World Bank's annual total.

    ``gap_pct`` is null unless all twelve months of the year are reported.
    """
    monthly_df = get_monthly_amounts(remittances).selectExpr(
        "area_id", "year(month_start) AS period_year", "remittance_usd AS month_usd"
    )
    world_bank_df = filter_annual_totals(remittances).filter(
        f"source = '{WORLD_BANK}' AND remittance_usd IS NOT NULL"
    )
    annual_df = deduplicate_by_precedence(
        world_bank_df, AREA_YEAR_KEY, ["remittance_usd"]
    )
    gap_pct = percent_change("monthly_sum_usd", "annual_usd")
    return (
        monthly_df.unionByName(annual_df, allowMissingColumns=True)
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            expr("int(count(month_usd)) AS months_reported"),
            expr("sum(month_usd) AS monthly_sum_usd"),
            expr("max(remittance_usd) AS annual_usd"),
        )
        .withColumn("gap_pct", when(expr("months_reported = 12"), gap_pct))
    )


def reconcile_remittance_gdp_share(
    dashboard: DataFrame, tolerance: float | Decimal = 0.1
) -> DataFrame:
    """Summarize the gap between the published and computed remittance share of GDP per area."""
    abs_gap = F.abs("gap")
    return (
        dashboard.selectExpr(
            *AREA_YEAR_KEY, "remittance_pct_gdp - remit_to_gdp_pct_computed AS gap"
        )
        .filter("gap IS NOT NULL")
        .groupBy("area_id")
        .agg(
            expr("count(*) AS years_compared"),
            count_if(abs_gap > decimal_literal(tolerance)).alias("years_off"),
            ratio(F.sum(abs_gap), count("gap"), 4)
            .cast("decimal(31,4)")
            .alias("mean_abs_gap"),
            expr("min(struct(-abs(gap), period_year, gap)) AS worst"),
        )
        .selectExpr(
            "* EXCEPT (worst)",
            "worst.period_year AS worst_year",
            "worst.gap AS worst_gap",
        )
    )
