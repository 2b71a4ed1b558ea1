"""Nowcasts of annual GDP growth ahead of its publication.

Growth is modelled as the area's baseline plus a linear function of how far the year's unemployment,
inflation and remittance growth deviate from their baselines for that area. Each baseline is the
median before the cutoff.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull

from macroseries.operators.latest import standing
from macroseries.plans.marts import AREA_YEAR_KEY
from macroseries.plans.series import filter_annual_totals, is_series, filter_series
from macroseries.vocabulary import (
    ANNUAL_INFLATION,
    GDP,
    GDP_GROWTH,
    UNEMPLOYMENT,
    WORLD_BANK,
)
from macroseries.warehouse.scratch import write_through

# Maximum deviation of each signal from its baseline, in percentage points. Larger deviations are
# clipped, as they are more likely a misplaced decimal point than a real change.
_SIGNALS = {"unemployment": 5, "inflation": 10, "remittance_growth": 20}
_MAX_GROWTH_SURPRISE = 15

# A missing unemployment deviation is imputed with that year's mean over the areas that have one.
_FEATURES = (*(f"{signal}_gap" for signal in _SIGNALS), "shared_gap", "borrowed_gap")

_RIDGE_PENALTY = 1.0


def nowcast_growth(
    indicators: DataFrame, remittances: DataFrame, cutoff_year: int
) -> DataFrame:
    """Predict growth from ``cutoff_year`` onward, training only on earlier years.

    ``actual_pct`` is the published value, and ``usual_pct`` is the area's median, the baseline.
    """
    deviations = write_through(
        _compute_deviations(_build_annual_signals(indicators, remittances), cutoff_year)
    )
    # One row per calendar year, so the broadcast is bounded.
    yearly_means = deviations.groupBy("period_year").agg(
        expr("avg(unemployment_gap) AS shared_gap")
    )
    labeled_df = (
        deviations.filter("actual_pct IS NOT NULL")
        .join(broadcast(yearly_means), "period_year")
        .selectExpr(
            "*", "IF(unemployment_gap IS NULL, shared_gap, NULL) AS borrowed_gap"
        )
    )
    weights, global_median = _fit_ridge(
        labeled_df.filter(col("period_year") < cutoff_year)
    )
    response_expr = " + ".join(
        f"{weight:.17e}D * ifnull({name}, 0)" for name, weight in weights.items()
    )
    return (
        labeled_df.filter(col("period_year") >= cutoff_year)
        .fillna({"usual_pct": global_median})
        .selectExpr(
            *AREA_YEAR_KEY,
            f"usual_pct + {response_expr} AS predicted_pct",
            "actual_pct",
            "usual_pct",
        )
    )


def evaluate_nowcasts(nowcasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the model and the area-median baseline."""
    return nowcasts.selectExpr(
        "count(*) AS predictions",
        "avg(abs(predicted_pct - actual_pct)) AS model_error",
        "avg(abs(usual_pct - actual_pct)) AS area_median_error",
    )


def _build_annual_signals(indicators: DataFrame, remittances: DataFrame) -> DataFrame:
    """Build the label and signals per area and year. Only years with a GDP level are labeled."""
    series_by_column = {
        "gdp": GDP,
        "growth": GDP_GROWTH,
        "unemployment": UNEMPLOYMENT,
        "inflation": ANNUAL_INFLATION,
    }
    common_cols = (*AREA_YEAR_KEY, "period_date", "loaded_at", "id")
    annual_totals = filter_annual_totals(remittances).filter(
        f"source = '{WORLD_BANK}' AND remittance_usd > 0"
    )
    prev_year_window = (
        Window.partitionBy("area_id").orderBy("period_year").rangeBetween(-1, -1)
    )
    return (
        filter_series(indicators, *series_by_column.values())
        .select(*common_cols, "source", "series_code", "value")
        .unionByName(
            annual_totals.select(*common_cols, "remittance_usd"),
            allowMissingColumns=True,
        )
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            *(
                standing("value", where=is_series(series))["value"].alias(name)
                for name, series in series_by_column.items()
            ),
            standing("remittance_usd", where=isnotnull("remittance_usd")).alias("sent"),
        )
        .withColumn("sent_before", F.max("sent.remittance_usd").over(prev_year_window))
        .selectExpr(
            *AREA_YEAR_KEY,
            "IF(gdp IS NULL, NULL, growth) AS actual_pct",
            "unemployment",
            "inflation",
            "100 * (ln(sent.remittance_usd) - ln(sent_before)) AS remittance_growth",
        )
    )


def _compute_deviations(signals: DataFrame, cutoff_year: int) -> DataFrame:
    """Compute clipped deviations from area baselines, as decimals so sums are order-independent."""
    area_window = Window.partitionBy("area_id")

    def baseline_median(name: str) -> Column:
        return expr(f"median(IF(period_year < {cutoff_year:d}, {name}, NULL))").over(
            area_window
        )

    def deviation_expr(name: str, limit: int) -> str:
        diff = f"{name} - usual_{name}"
        return f"CAST(IF(abs({diff}) > {limit}, sign({diff}) * {limit}, {diff}) AS decimal(6,4))"

    baselines = {
        f"usual_{name}": baseline_median(name) for name in (*_SIGNALS, "actual_pct")
    }
    return signals.withColumns(baselines).selectExpr(
        *AREA_YEAR_KEY,
        "actual_pct",
        "usual_actual_pct AS usual_pct",
        f"{deviation_expr('actual_pct', _MAX_GROWTH_SURPRISE)} AS surprise",
        *(
            f"{deviation_expr(name, limit)} AS {name}_gap"
            for name, limit in _SIGNALS.items()
        ),
    )


def _fit_ridge(train_df: DataFrame) -> tuple[dict[str, float], float]:
    """Fit a ridge regression from exact sums of products.

    Returns the weights and the global median growth, the fallback for areas with no history.
    """
    terms = (*_FEATURES, "surprise")
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    # Clipping to [-100, 100] and rounding to one decimal caps the median's state at 2,001 values.
    global_median_expr = "median(round(greatest(-100, least(100, actual_pct)), 1))"
    *sums, global_median = train_df.selectExpr(
        *(f"double(sum({terms[i]} * {terms[j]}))" for i, j in index_pairs),
        global_median_expr,
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, sums, strict=True):
        gram[i, j] = gram[j, i] = total or 0.0
    weights = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), gram[:-1, -1]
    )
    return dict(zip(_FEATURES, weights.tolist(), strict=True)), global_median or 0.0
