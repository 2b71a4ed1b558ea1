"""Price indices and inflation."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    lag,
    product,
    row_number,
    when,
    year,
)

from macroseries.functions.arithmetic import decimal_literal, ratio
from macroseries.functions.periods import month_index
from macroseries.plans.series import (
    SERIES_KEY,
    pivot_series,
    month_start,
    get_monthly_prices,
    get_monthly_values,
)
from macroseries.vocabulary import INFLATION, INFLATION_TARGET


def rebase_price_index(indicators: DataFrame, base_year: int) -> DataFrame:
    """Rebase each monthly price index so that its mean over ``base_year`` is 100."""
    price_indices = indicators.filter(
        f"startswith(series_code, 'CPI_') AND series_code != '{INFLATION.code}'"
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    base_year_value = when(year("month_start") == base_year, col("value"))
    rebased = ratio(expr("value * (100 * base_months)"), "base_total", 4)
    return (
        get_monthly_values(price_indices)
        .withColumns(
            {
                "base_months": count(base_year_value).over(series_window).cast("int"),
                "base_total": F.sum(base_year_value).over(series_window),
            }
        )
        .withColumn("rebased_index", rebased.cast("decimal(30,4)"))
        .drop("base_total")
    )


def inflation_spells(
    indicators: DataFrame, target: float | Decimal = INFLATION_TARGET
) -> DataFrame:
    """Find each area's runs of consecutive calendar months with inflation above ``target``."""
    area_window = Window.partitionBy("area_id")
    # Gaps and islands: month index minus row number is constant within a run of consecutive months.
    spell_id = month_index("month_start") - row_number().over(
        area_window.orderBy("month_start")
    )
    return (
        pivot_series(indicators, [month_start()], {"rate": INFLATION})
        .withColumn("last_month", F.max("month_start").over(area_window))
        .filter(col("rate") > decimal_literal(target))
        .withColumn("spell", spell_id)
        .groupBy("area_id", "spell")
        .agg(
            expr("min(month_start) AS start_month"),
            expr("max(month_start) AS end_month"),
            expr("int(count(*)) AS spell_months"),
            expr("max(rate) AS peak_pct"),
            expr("min(struct(-rate, month_start)).month_start AS peak_month"),
            expr("bool_or(month_start = last_month) AS ongoing"),
        )
        .drop("spell")
    )


def impute_price_index(indicators: DataFrame) -> DataFrame:
    """Impute missing index values from the previous year's index and the published inflation rate.

    A chain starts at a published index value and covers the same calendar month in consecutive
    years that have a rate. A cumulative product fills chains of any length in one pass.
    """
    month_window = Window.partitionBy("area_id", "month").orderBy("year")
    is_consecutive = lag("year").over(month_window).eqNullSafe(expr("year - 1"))
    is_chain_start = isnotnull("cpi_index") | ~is_consecutive
    chain_window = Window.partitionBy("area_id", "month", "chain").orderBy("year")
    factor = expr("coalesce(double(cpi_index), double(100 + inflation_pct) / 100)")
    return (
        get_monthly_prices(indicators)
        .selectExpr("*", "year(month_start) AS year", "month(month_start) AS month")
        .withColumn("starts_chain", is_chain_start)
        .withColumn("chain", count_if("starts_chain").over(month_window))
        .select(
            "area_id",
            "month_start",
            product(factor).over(chain_window).alias("filled"),
            (row_number().over(chain_window) - 1).alias("chain_length"),
            first("cpi_index").over(chain_window).alias("anchor"),
        )
        .filter("anchor IS NOT NULL")
        .selectExpr("area_id", "month_start", "filled AS cpi_index", "chain_length")
    )
