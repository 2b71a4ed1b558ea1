"""Yearly rankings and aggregates across all areas."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from macroseries.functions.arithmetic import decimal_literal, ratio
from macroseries.operators.ranking import compute_exact_median, rank_descending
from macroseries.plans.marts import AREA_YEAR_KEY
from macroseries.reports.views import unpivot_metrics
from macroseries.schemas import TWO_DECIMALS_TYPE
from macroseries.vocabulary import INFLATION_TARGET

RANKED_METRICS = (
    "gdp_usd_bn",
    "gdp_growth_pct",
    "avg_inflation_pct",
    "remittance_pct_gdp",
)


def rank_areas(dashboard: DataFrame) -> DataFrame:
    """Rank areas per metric and year, highest first, with the year-over-year rank change."""
    metrics_df = unpivot_metrics(dashboard, AREA_YEAR_KEY, RANKED_METRICS)
    prev_year_window = (
        Window.partitionBy("area_id", "metric")
        .orderBy("period_year")
        .rangeBetween(-1, -1)
    )
    return (
        rank_descending(
            metrics_df, ["metric", "period_year"], "metric_value", "area_id"
        )
        .withColumn("rank_before", F.max("rank_no").over(prev_year_window))
        .selectExpr(
            "metric",
            "period_year",
            "area_id",
            "metric_value",
            "rank_no",
            "total AS areas_ranked",
            "rank_before - rank_no AS rank_change",
        )
    )


def compute_yearly_totals(
    dashboard: DataFrame, target: float | Decimal = INFLATION_TARGET
) -> DataFrame:
    """Compute total GDP and remittances, GDP-weighted growth and median inflation per year."""
    # Stored GDP is always below 1e6 billion. The narrow decimal type keeps the products exact.
    weight = """CAST(IF(gdp_usd_bn > 0 AND gdp_growth_pct IS NOT NULL, gdp_usd_bn, NULL)
                     AS decimal(9,3))"""
    weighted_growth = ratio(
        expr(f"sum({weight} * gdp_growth_pct)"), expr(f"sum({weight})"), 2
    )
    totals = dashboard.groupBy("period_year").agg(
        expr("count(*) AS areas"),
        expr("sum(gdp_usd_bn) AS total_gdp_bn"),
        expr("sum(remittance_usd_bn) AS total_remittance_bn"),
        weighted_growth.cast(TWO_DECIMALS_TYPE).alias("weighted_growth_pct"),
        count_if(col("avg_inflation_pct") > decimal_literal(target)).alias(
            "areas_above_target"
        ),
    )
    medians = compute_exact_median(dashboard, ["period_year"], "avg_inflation_pct")
    return totals.join(medians, "period_year", "left").selectExpr(
        "period_year",
        "areas",
        "total_gdp_bn",
        "total_remittance_bn",
        "weighted_growth_pct",
        "CAST(median AS decimal(29,3)) AS median_inflation_pct",
        "areas_above_target",
    )
