"""Staging view checks for duplicates, spikes and gaps that the marts would silently propagate."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_max, col, expr, greatest, lag, lead, least

from macroseries.functions.arithmetic import decimal_literal
from macroseries.functions.cases import case_when
from macroseries.functions.periods import month_index
from macroseries.operators.latest import standing
from macroseries.plans.series import SERIES_KEY, dated_values
from macroseries.vocabulary import ANNUAL, FREQUENCIES, QUARTERLY

_PERIOD_START_EXPR = f"""CASE frequency WHEN '{ANNUAL}' THEN trunc(period_date, 'year')
                                   WHEN '{QUARTERLY}' THEN trunc(period_date, 'quarter')
                                   ELSE trunc(period_date, 'month') END"""
_PERIOD_MONTHS_EXPR = (
    f"CASE frequency WHEN '{ANNUAL}' THEN 12 WHEN '{QUARTERLY}' THEN 3 ELSE 1 END"
)


def duplicate_periods(indicators: DataFrame, remittances: DataFrame) -> DataFrame:
    """Report each series' duplicate periods, whether they conflict and which row takes precedence."""
    measure_cols = ["remittance_usd", "remittance_pct_gdp"]
    return _find_duplicates(
        indicators, "raw_indicators", "series_code", ["value"]
    ).union(
        _find_duplicates(
            remittances, "raw_remittances", "country_destination", measure_cols
        )
    )


def detect_spikes(indicators: DataFrame, factor: float | Decimal = 5) -> DataFrame:
    """Find positive values at least ``factor`` times higher or lower than both adjacent values."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period_date")
    value = col("value")
    multiplier = decimal_literal(factor)
    direction = case_when(
        {
            "high": value >= multiplier * greatest("prev_value", "next_value"),
            "low": least("prev_value", "next_value") >= multiplier * value,
        }
    )
    return (
        dated_values(indicators)
        .withColumns(
            {
                "prev_value": lag(value).over(series_window),
                "next_value": lead(value).over(series_window),
            }
        )
        .filter("value > 0 AND prev_value > 0 AND next_value > 0")
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def series_gaps(indicators: DataFrame) -> DataFrame:
    """Return each range of missing periods between two observed periods of a series.

    Period indexes are packed into 64-bit bitmaps until after the sort. This deduplicates them and
    reduces the size of both shuffles by up to a factor of 64.
    """
    series_cols = (*SERIES_KEY, "frequency", "months")
    block_window = Window.partitionBy(*series_cols).orderBy("block")
    observed_periods_expr = "filter(sequence(block * 64, block * 64 + 63), n -> getbit(bits, int(n % 64)) = 1)"
    adjacent_pairs_expr = """transform(periods, (period, place) ->
        struct(coalesce(get(periods, place - 1), carried) AS before, period AS after))"""

    def to_start_date(index_expr: str) -> str:
        return f"add_months(make_date(0, 1, 1), int(({index_expr}) * months))"

    return (
        indicators.filter(col("frequency").isin(*FREQUENCIES))
        .withColumns(
            {"months": expr(_PERIOD_MONTHS_EXPR), "month": month_index("period_date")}
        )
        .groupBy(*series_cols, expr("month DIV months DIV 64 AS block"))
        .agg(expr("bit_or(shiftleft(1L, int(month DIV months % 64))) AS bits"))
        .selectExpr("*", f"{observed_periods_expr} AS periods")
        .withColumn("carried", lag(array_max("periods")).over(block_window))
        .selectExpr(*series_cols, f"inline({adjacent_pairs_expr})")
        .filter("after > before + 1")
        .selectExpr(
            *SERIES_KEY,
            "frequency",
            f"{to_start_date('before + 1')} AS gap_start",
            f"{to_start_date('after - 1')} AS gap_end",
            "int(after - before - 1) AS missing_periods",
        )
    )


def _find_duplicates(
    df: DataFrame, table_name: str, item_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    measures_struct = f"struct({', '.join(measure_cols)})"
    return (
        df.selectExpr(
            "*", f"{item_col} AS item", f"{_PERIOD_START_EXPR} AS period_start"
        )
        .groupBy("area_id", "source", "item", "frequency", "period_start")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"min({measures_struct}) != max({measures_struct}) AS conflicting"),
            standing()["id"].alias("winning_id"),
        )
        .filter("row_count > 1")
        .selectExpr(f"'{table_name}' AS table_name", "*")
    )
