"""Monthly remittance forecasts with prediction intervals.

Each area's log amounts are modelled as a level, a linear trend and a seasonal component. All three
are estimated with medians, so they are robust to outliers such as a misplaced decimal point. The
intervals are empirical: the same model is also fitted one horizon before the cutoff, and its
backtest errors up to the cutoff determine the width.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, median

from macroseries.functions.periods import month_index
from macroseries.plans.series import get_monthly_amounts
from macroseries.warehouse.scratch import write_through

HORIZON_MONTHS = 36
MIN_HISTORY_MONTHS = 24
INTERVAL_COVERAGE = 0.8


@dataclass(frozen=True)
class ForecastLimits:
    """Bounds and priors that stabilize forecasts and intervals on sparse or noisy data.

    Growth is clipped to ``max_monthly_growth`` on the log scale and stops ``max_projected_months``
    after an area's last observation, so every forecast is positive and finite. The interval
    half-width is a weighted mean of the backtest estimate and a prior of ``prior_width`` times the
    square root of the years ahead. The prior has the weight of ``prior_errors`` backtest errors.
    """

    max_monthly_growth: float = 0.05
    max_projected_months: int = 240
    prior_width: float = 0.08
    prior_errors: int = 10


def forecast_remittances(
    remittances: DataFrame, cutoff: date, limits: ForecastLimits = ForecastLimits()
) -> DataFrame:
    """Forecast 36 months from the month of ``cutoff``, training only on earlier months.

    Areas need at least 24 months of history. ``actual_usd`` is the observed amount, and
    ``last_usd`` is the last amount before the cutoff, which serves as the naive baseline.
    """
    origin = cutoff.year * 12 + cutoff.month - 1
    amounts = get_monthly_amounts(remittances.filter("remittance_usd > 0"))
    models = _fit_models(
        amounts, (origin - HORIZON_MONTHS, origin), limits.max_monthly_growth
    )
    forecasts = write_through(_project_forecasts(models, limits.max_projected_months))

    # Rounding to three decimals leaves few distinct errors, so the exact percentile needs little
    # state. The result has one row per forecast year, so the broadcast is bounded by the horizon.
    error_expr = "round(abs(ln(actual_usd / forecast_usd)), 3)"
    interval_widths = (
        forecasts.filter(f"origin < {origin} AND actual_usd IS NOT NULL")
        .groupBy("years_ahead")
        .agg(
            expr(f"percentile({error_expr}, {INTERVAL_COVERAGE}) AS width"),
            expr("count(*) AS errors"),
        )
    )
    prior_expr = f"{limits.prior_errors} * {limits.prior_width} * sqrt(years_ahead)"
    margin_expr = f"exp((errors * width + {prior_expr}) / greatest(errors + {limits.prior_errors}, 1))"
    return (
        forecasts.filter(f"origin = {origin}")
        .join(broadcast(interval_widths), "years_ahead", "left")
        .fillna({"errors": 0, "width": 0.0})
        .selectExpr(
            "area_id",
            "month_start",
            "forecast_usd",
            f"forecast_usd / {margin_expr} AS lower_usd",
            f"forecast_usd * {margin_expr} AS upper_usd",
            "actual_usd",
            "last_usd",
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the model and baseline median relative errors and interval coverage."""
    return forecasts.filter("actual_usd IS NOT NULL").selectExpr(
        "count(*) AS actuals",
        "percentile_approx(abs(forecast_usd / actual_usd - 1), 0.5) AS model_error",
        "percentile_approx(abs(double(last_usd) / actual_usd - 1), 0.5) AS last_amount_error",
        "avg(int(actual_usd BETWEEN lower_usd AND upper_usd)) AS share_in_range",
    )


def _fit_models(
    amounts: DataFrame, origins: tuple[int, int], max_growth: float
) -> DataFrame:
    """Fit one model per area and forecast origin. All steps share a single shuffle by area."""
    model_window = Window.partitionBy("area_id", "origin")
    month_window = Window.partitionBy("area_id", "origin", expr("month % 12"))
    year_window = Window.partitionBy(
        "area_id", "origin", expr("floor((month - origin) / 12)")
    )
    prev_year_log_usd = F.max("log_usd").over(
        model_window.orderBy("month").rangeBetween(-12, -12)
    )
    return (
        amounts.withColumn("month", month_index("month_start"))
        .repartition("area_id")
        .selectExpr("*", f"explode(array{origins}) AS origin")
        .filter(f"month < origin + {HORIZON_MONTHS}")
        .selectExpr("*", "IF(month < origin, ln(remittance_usd), NULL) AS log_usd")
        .withColumn("yearly_step", col("log_usd") - prev_year_log_usd)
        .withColumns(
            {
                "growth": median("yearly_step").over(model_window),
                "recency": count("log_usd").over(model_window.orderBy(desc("month"))),
            }
        )
        .withColumn(
            "growth",
            expr(
                f"greatest(-{max_growth}, least({max_growth}, ifnull(growth, 0) / 12))"
            ),
        )
        .selectExpr("*", "log_usd - growth * (month - origin) AS flat")
        .withColumn("swing", col("flat") - median("flat").over(year_window))
        .withColumn("season", median("swing").over(month_window))
        .groupBy("area_id", "origin")
        .agg(
            expr("count(log_usd) AS history"),
            expr("max(growth) AS growth"),
            expr("median(IF(recency <= 12, flat - season, NULL)) AS level"),
            expr(
                "map_from_entries(collect_set(struct(month % 12, season))) AS seasons"
            ),
            expr(
                "max(IF(month < origin, struct(month, remittance_usd), NULL)) AS last"
            ),
            expr(
                """map_from_entries(collect_list(
                       IF(month >= origin, struct(month, remittance_usd), NULL))) AS actuals"""
            ),
        )
        .filter(f"history >= {MIN_HISTORY_MONTHS}")
    )


def _project_forecasts(models: DataFrame, max_months: int) -> DataFrame:
    capped_month_expr = f"least(month, last.month + {max_months})"
    log_forecast_expr = f"level + growth * ({capped_month_expr} - origin) + ifnull(seasons[month % 12], 0)"
    months_expr = f"explode(sequence(origin, origin + {HORIZON_MONTHS - 1})) AS month"
    return models.selectExpr("*", months_expr).selectExpr(
        "area_id",
        "origin",
        "make_date(month DIV 12, month % 12 + 1, 1) AS month_start",
        "(month - origin) DIV 12 + 1 AS years_ahead",
        f"exp({log_forecast_expr}) AS forecast_usd",
        "actuals[month] AS actual_usd",
        "last.remittance_usd AS last_usd",
    )
