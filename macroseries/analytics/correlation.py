"""Correlations between each area's annual metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

METRIC_PAIRS = (
    ("remittance_yoy_pct", "gdp_growth_pct"),
    ("remittance_yoy_pct", "avg_inflation_pct"),
    ("gdp_growth_pct", "avg_inflation_pct"),
)
LAGS = (0, 1)

_MIN_OBSERVATIONS = 3


def compute_metric_correlations(dashboard: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per area and metric pair, with y from the same or next year.

    The correlation is null if either metric is constant.
    """
    year_window = Window.partitionBy("area_id").orderBy("period_year")
    lead_columns = {
        f"{y}_{lag}": F.max(y).over(year_window.rangeBetween(lag, lag))
        for _, y in METRIC_PAIRS
        for lag in LAGS
    }
    entries = [
        f"'{x}', '{y}', {lag}, double({x}), double({y}_{lag})"
        for x, y in METRIC_PAIRS
        for lag in LAGS
    ]
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    return (
        dashboard.withColumns(lead_columns)
        .selectExpr(
            "area_id",
            f"stack({len(entries)}, {', '.join(entries)}) AS (metric_x, metric_y, lag_years, x, y)",
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("area_id", "metric_x", "metric_y", "lag_years")
        .agg(
            expr("count(*) AS years_used"),
            expr(
                f"IF({has_variance}, greatest(-1, least(1, {pearson})), NULL) AS correlation"
            ),
        )
        .filter(f"years_used >= {_MIN_OBSERVATIONS}")
    )
