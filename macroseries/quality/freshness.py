"""Row counts and freshness of the raw tables. Rows with null values are included."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from macroseries.plans.staging import clean_code, clean_destination
from macroseries.vocabulary import ANNUAL, BSP, MONTHLY, PSA, WORLD_BANK

# Expected release date of the period after ``latest_period``, by source and frequency.
_DUE_DATE_EXPRS = {
    (PSA, MONTHLY): "date_add(last_day(add_months(latest_period, 1)), 21)",
    (BSP, MONTHLY): "date_add(last_day(add_months(latest_period, 1)), 42)",
    (WORLD_BANK, ANNUAL): "make_date(year(latest_period) + 2, 5, 31)",
}


def count_raw_rows(indicators: DataFrame, remittances: DataFrame) -> DataFrame:
    """Return the row count of each raw table."""
    return indicators.selectExpr(
        "'raw_indicators' AS table_name", "count(*) AS row_count"
    ).union(remittances.selectExpr("'raw_remittances'", "count(*)"))


def compute_indicator_freshness(indicators: DataFrame) -> DataFrame:
    """Return the latest period and row count per raw series code and name, across all areas."""
    return _aggregate_freshness(indicators, "series_code", "series_name")


def compute_remittance_freshness(remittances: DataFrame) -> DataFrame:
    """Return the latest period and row count per source and frequency, across all areas."""
    return _aggregate_freshness(remittances, "source", "frequency")


def warehouse_status(indicators: DataFrame, remittances: DataFrame) -> DataFrame:
    """Combine the freshness and total row counts of both tables into one sectioned report."""
    row_counts_df = count_raw_rows(indicators, remittances)
    return (
        compute_indicator_freshness(indicators)
        .selectExpr("'indicators'", "*")
        .union(
            compute_remittance_freshness(remittances).selectExpr("'remittances'", "*")
        )
        .union(
            row_counts_df.selectExpr(
                "'total'", "table_name", "''", "date(NULL)", "row_count"
            )
        )
        .toDF("section", "item", "detail", "latest_period", "row_count")
    )


def series_freshness(
    indicators: DataFrame, remittances: DataFrame, report_date: date
) -> DataFrame:
    """Return the latest period per area and series, flagging those overdue on ``report_date``."""
    key_cols = ("table_name", "area_id", "source", "item", "frequency")
    indicator_items_df = indicators.withColumns(
        {"table_name": lit("raw_indicators"), "item": clean_code()}
    )
    remittance_items_df = remittances.withColumns(
        {"table_name": lit("raw_remittances"), "item": clean_destination()}
    )
    due_date_cases = " ".join(
        f"WHEN source = '{source}' AND frequency = '{frequency}' THEN {due_date_expr}"
        for (source, frequency), due_date_expr in _DUE_DATE_EXPRS.items()
    )
    return (
        _aggregate_freshness(indicator_items_df, *key_cols)
        .union(_aggregate_freshness(remittance_items_df, *key_cols))
        .selectExpr("*", f"CASE {due_date_cases} END AS due_date")
        .withColumn("overdue", col("due_date") < lit(report_date))
    )


def _aggregate_freshness(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        expr("max(period_date) AS latest_period"), expr("count(*) AS row_count")
    )
