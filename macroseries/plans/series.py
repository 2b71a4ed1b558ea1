"""Extract time series from the staging views, with one value per period.

Periods are deduplicated by aggregation before any window runs. A window over one area's series is
therefore bounded by the number of calendar periods, regardless of the area's raw row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, expr, lit, when

from macroseries.functions.periods import month_index
from macroseries.operators.latest import standing, deduplicate_by_precedence
from macroseries.operators.layout import repartition_by_input_size
from macroseries.vocabulary import (
    ALL_DESTINATIONS,
    ANNUAL,
    BSP,
    INFLATION,
    MONTHLY,
    PRICE_INDEX,
    Series,
)

SERIES_KEY = ("area_id", "source", "series_code")
PRICE_COLUMNS = {"cpi_index": PRICE_INDEX, "inflation_pct": INFLATION}


def is_series(series: Series) -> Column:
    """Return a predicate that matches the staged rows of ``series``."""
    return (col("source") == series.source) & (col("series_code") == series.code)


def filter_series(indicators: DataFrame, *target_series: Series) -> DataFrame:
    """Filter staged rows to the given series. The source predicate is pushed down to the scan."""
    codes_by_source: dict[str, list[str]] = {}
    for series in target_series:
        codes_by_source.setdefault(series.source, []).append(series.code)
    source_col = col("source")
    code_col = col("series_code")
    predicate = lit(False)
    for source, codes in codes_by_source.items():
        predicate |= (source_col == source) & code_col.isin(codes)
    return indicators.filter(source_col.isin(*codes_by_source) & predicate)


def index_and_repartition_series(
    indicators: DataFrame, period_col: str | Column, *target_series: Series
) -> DataFrame:
    """Split the given series into small partitions by area and ``period_col`` for aggregation.

    Adds ``series_no``, the series' index in ``target_series``, which is cheaper to shuffle than
    its source and code.
    """
    series_index = coalesce(
        *(when(is_series(series), i) for i, series in enumerate(target_series))
    )
    indexed_df = filter_series(indicators, *target_series).withColumn(
        "series_no", series_index
    )
    return repartition_by_input_size(indexed_df, "area_id", period_col)


def month_start() -> Column:
    """Truncate ``period_date`` to the start of the month, for grouping by calendar month."""
    return expr("trunc(period_date, 'month') AS month_start")


def month_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-area window from ``start`` to ``end`` months relative to ``month_start``."""
    month_window = Window.partitionBy("area_id").orderBy(month_index("month_start"))
    return month_window.rangeBetween(start, end)


def pivot_series(
    indicators: DataFrame,
    period_cols: Sequence[str | Column],
    series_by_column: Mapping[str, Series],
) -> DataFrame:
    """Pivot series into columns, with one row per area and period found in any of them.

    This is equivalent to a full outer join, but needs only one scan and one shuffle.
    """
    value_exprs = (
        standing("value", where=col("series_no") == i)["value"].alias(name)
        for i, name in enumerate(series_by_column)
    )
    indexed_df = index_and_repartition_series(
        indicators, period_cols[0], *series_by_column.values()
    )
    return indexed_df.groupBy("area_id", *period_cols).agg(*value_exprs)


def get_monthly_prices(indicators: DataFrame) -> DataFrame:
    """Return the price index and published inflation by area and calendar month."""
    return pivot_series(indicators, [month_start()], PRICE_COLUMNS)


def dated_values(indicators: DataFrame) -> DataFrame:
    """Deduplicate each series to one value per date."""
    return deduplicate_by_precedence(
        indicators, [*SERIES_KEY, "period_date"], ["value"]
    )


def get_monthly_values(indicators: DataFrame) -> DataFrame:
    """Return each monthly series, deduplicated to one value per calendar month."""
    monthly_df = indicators.filter(f"frequency = '{MONTHLY}'")
    return deduplicate_by_precedence(
        monthly_df, [*SERIES_KEY, month_start()], ["value"]
    )


def filter_annual_totals(remittances: DataFrame) -> DataFrame:
    """Filter to annual totals from any source. Monthly rows are never rolled up into years."""
    return remittances.filter(
        f"frequency = '{ANNUAL}' AND country_destination = '{ALL_DESTINATIONS}'"
    )


def filter_monthly_totals(remittances: DataFrame) -> DataFrame:
    """Filter to the central bank's (BSP) monthly totals with a non-null amount."""
    return remittances.filter(
        f"""source = '{BSP}' AND frequency = '{MONTHLY}' AND remittance_usd IS NOT NULL
            AND country_destination = '{ALL_DESTINATIONS}'"""
    )


def get_monthly_amounts(remittances: DataFrame) -> DataFrame:
    """Return BSP totals, deduplicated to one amount per area and calendar month."""
    key_cols = ["area_id", month_start()]
    return deduplicate_by_precedence(
        filter_monthly_totals(remittances), key_cols, ["remittance_usd"]
    )
