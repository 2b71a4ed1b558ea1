"""Staging views that clean and classify raw rows and add calendar columns, without aggregating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trim, upper

from macroseries.functions import ColumnOrName
from macroseries.functions.arithmetic import to_billions
from macroseries.functions.cases import case_when
from macroseries.functions.periods import period_label
from macroseries.vocabulary import ALL_DESTINATIONS, DEFAULT_COUNTRY, UNEMPLOYMENT

INDICATOR_TYPES = ("gdp", "cpi", "employment", "other")

# Default predicates that select which raw rows are staged.
HAS_VALUE = "value IS NOT NULL"
HAS_MEASURE = "remittance_usd IS NOT NULL OR remittance_pct_gdp IS NOT NULL"

# The warehouse persists the cleaned code in this column so that series filters are pushed down.
CLEAN_CODE_COLUMN = "clean_code"


def clean_code(code_col: ColumnOrName = "series_code") -> Column:
    """Trim and upper-case a raw series code."""
    return upper(trim(code_col))


def clean_destination() -> Column:
    """Trim the raw destination, treating null or blank as the all-destinations total."""
    return expr(
        f"coalesce(nullif(trim(country_destination), ''), '{ALL_DESTINATIONS}')"
    )


def with_clean_code(raw: DataFrame) -> DataFrame:
    """Add ``CLEAN_CODE_COLUMN`` if the DataFrame has a ``series_code`` column."""
    return (
        raw.withColumn(CLEAN_CODE_COLUMN, clean_code())
        if "series_code" in raw.columns
        else raw
    )


def clean_indicators(raw: DataFrame, wanted: str = HAS_VALUE) -> DataFrame:
    """Filter on ``wanted`` (by default, rows with a value) and normalize the text columns."""
    normalized_cols = {
        "series_code": (
            col(CLEAN_CODE_COLUMN) if CLEAN_CODE_COLUMN in raw.columns else clean_code()
        ),
        "series_name": trim("series_name"),
        "unit": expr("nullif(trim(unit), '')"),
        "country_code": expr(
            f"coalesce(nullif(trim(country_code), ''), '{DEFAULT_COUNTRY}')"
        ),
    }
    return raw.filter(wanted).withColumns(normalized_cols).drop(CLEAN_CODE_COLUMN)


def clean_remittances(raw: DataFrame, wanted: str = HAS_MEASURE) -> DataFrame:
    """Filter on ``wanted`` (by default, rows with a measure) and normalize the destination."""
    return raw.filter(wanted).withColumn("country_destination", clean_destination())


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the year, month and quarter of ``period_date``."""
    return df.selectExpr(
        "*",
        "year(period_date) AS period_year",
        "month(period_date) AS period_month",
        "quarter(period_date) AS period_quarter",
    )


def with_indicator_type(cleaned_df: DataFrame) -> DataFrame:
    """Derive ``indicator_type`` from the cleaned series code, using the first matching rule."""
    indicator_type = case_when(
        {
            "gdp": "contains(series_code, 'GDP')",
            "cpi": "contains(series_code, 'CPI')",
            "employment": f"contains(series_code, 'UNEM') OR series_code = '{UNEMPLOYMENT.code}'",
        },
        otherwise="other",
    )
    return cleaned_df.withColumn("indicator_type", indicator_type)


def stage_indicators(raw: DataFrame, wanted: str = HAS_VALUE) -> DataFrame:
    """Build the ``stg_economic_indicators`` view."""
    return with_indicator_type(with_calendar_columns(clean_indicators(raw, wanted)))


def stage_remittances(raw: DataFrame, wanted: str = HAS_MEASURE) -> DataFrame:
    """Build the ``stg_ofw_remittances`` view."""
    return with_calendar_columns(clean_remittances(raw, wanted)).withColumns(
        {
            "remittance_usd_bn": to_billions("remittance_usd"),
            "period_label": period_label("period_date"),
        }
    )
