"""Anomaly scores for incoming values, based on their deviation from the stored series.

Each series is modeled as a random walk with drift. The drift and typical step size are estimated
from medians of the stored steps. Steps are measured on the ``asinh(value / 10)`` scale, which is
nearly linear for percentages and logarithmic for indices and money, so one model fits every unit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from macroseries.functions.cases import case_when
from macroseries.functions.periods import month_index
from macroseries.operators.latest import standing
from macroseries.operators.upsert import INDICATOR_MERGE_RULE
from macroseries.operators.saved import Saved
from macroseries.plans.series import SERIES_KEY
from macroseries.records.validation import get_accepted_indicators
from macroseries.schemas import VALUE
from macroseries.warehouse.scratch import write_through

_KEY_COLUMNS = list(INDICATOR_MERGE_RULE.key)
_LINEAR_RANGE = 10
_MIN_STEPS = 4

# Scale factor from median absolute deviation (MAD) to an estimated standard deviation.
_MAD_TO_SIGMA = 1.4826

# Lower bound on the per-step spread, so that rounding alone does not cause false positives.
_MIN_SPREAD = 0.01


def score_records(
    indicators: DataFrame, records: DataFrame, threshold: float = 6
) -> DataFrame:
    """Score each accepted record with a non-null value against the staged ``indicators``.

    ``score`` is the distance from ``expected_value`` as an absolute robust z-score. ``verdict`` is
    ``review`` above ``threshold``, otherwise ``plausible``, or ``no_history`` if the series is too
    short to score.
    """
    incoming = write_through(
        get_accepted_indicators(records)
        .select("seq", *_KEY_COLUMNS, "value")
        .distinct()
    ).filter("value IS NOT NULL")
    verdict = case_when(
        {"no_history": "score IS NULL", "review": col("score") > threshold},
        otherwise="plausible",
    )
    return (
        Saved(_compute_expected_values(indicators, incoming))
        .join_to(incoming, _KEY_COLUMNS, spread_by="seq")
        .selectExpr(
            *("seq", *_KEY_COLUMNS, "value"),
            f"try_cast({_LINEAR_RANGE} * sinh(expected) AS {VALUE}) AS expected_value",
            "history_steps",
            f"abs(asinh(double(value) / {_LINEAR_RANGE}) - expected) / spread AS score",
        )
        .withColumn("verdict", verdict)
    )


def _compute_expected_values(indicators: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the expected level and spread for each incoming key.

    Incoming and stored rows are deduplicated to one row per key, however often a key was sent, so
    each window partition is bounded by the number of calendar dates.
    """
    observations = (
        indicators.select(*_KEY_COLUMNS, "loaded_at", "id", "value")
        .unionByName(
            incoming.selectExpr(*_KEY_COLUMNS, "true AS delivered"),
            allowMissingColumns=True,
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(standing("value").alias("stored"), expr("bool_or(delivered) AS delivered"))
        .withColumns(
            {
                "month": month_index("period_date"),
                "level": expr(f"asinh(double(stored.value) / {_LINEAR_RANGE})"),
            }
        )
    )
    # Use the median of the three estimates, since one stored value may itself be an outlier.
    forecast = "before.level + drift * (month - before.month)"
    backcast = "after.level + drift * (month - after.month)"
    estimates = f"{forecast}, level, {backcast}"
    median = (
        f"{forecast} + level + {backcast} - least({estimates}) - greatest({estimates})"
    )
    gap_months = (
        "IF(level IS NULL, least(month - before.month, after.month - month), 0)"
    )
    return (
        _with_series_stats(observations)
        .filter("delivered")
        .selectExpr(
            *_KEY_COLUMNS,
            "history_steps",
            f"""IF(history_steps >= {_MIN_STEPS},
                   coalesce({median}, level, {forecast}, {backcast}), NULL) AS expected""",
            f"""greatest({_MAD_TO_SIGMA} * deviation * sqrt(interval_months), {_MIN_SPREAD})
                * sqrt(greatest({gap_months} / interval_months, 1)) AS spread""",
        )
    )


def _with_series_stats(observations: DataFrame) -> DataFrame:
    """Add each row's previous and next stored values and its series' drift, MAD and interval."""
    series_window = Window.partitionBy(*SERIES_KEY)
    preceding = series_window.orderBy("period_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = series_window.orderBy(desc("period_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_non_null = expr("last(IF(level IS NULL, NULL, struct(month, level)), true)")
    return (
        observations.withColumns(
            {
                "before": last_non_null.over(preceding),
                "after": last_non_null.over(following),
            }
        )
        .selectExpr(
            "*",
            "level - before.level AS step",
            "IF(level IS NULL, NULL, nullif(month - before.month, 0)) AS step_months",
        )
        .withColumns(
            {
                "drift": expr("median(step / step_months)").over(series_window),
                "interval_months": F.median("step_months").over(series_window),
                "history_steps": count("step_months").over(series_window),
            }
        )
        .withColumn(
            "deviation",
            expr("median(abs(step - drift * step_months) / sqrt(step_months))").over(
                series_window
            ),
        )
    )
