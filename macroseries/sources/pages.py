"""Reader for paginated World Bank responses: ``[{paging}, [{"date": ..., "value": ...}, ...]]``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    transform,
    when,
    year,
)

from macroseries.functions.numbers import (
    is_invalid_number,
    number_status,
    parse_decimal,
)
from macroseries.functions.periods import parse_four_digit_year
from macroseries.schemas import USD_TYPE, GDP_SHARE_TYPE, VALUE
from macroseries.sources import items
from macroseries.sources.catalog import enrich_files
from macroseries.sources.documents import (
    JSON_ARRAY_TYPE,
    parse_json_members,
    with_parsed_document,
)
from macroseries.vocabulary import (
    ALL_DESTINATIONS,
    ANNUAL,
    REMITTANCE_AMOUNT,
    REMITTANCE_SHARE,
    START_YEAR,
    WORLD_BANK,
)

# The note stored with every annual remittance record.
ANNUAL_NOTE = "World Bank WDI — personal remittances received"

_POINT_TYPE = "struct<date: string, value: string>"
_IS_REMITTANCE = (
    f"series_code IN ('{REMITTANCE_AMOUNT.code}', '{REMITTANCE_SHARE.code}')"
)


def parse_pages(files: DataFrame) -> DataFrame:
    """Parse each body into ``paging`` metadata and ``points``, null if the page is unreadable."""
    data = get("document", 1)
    typed_points = from_json(data, f"array<{_POINT_TYPE}>")
    # A scalar element fails the typed parse of the whole array, so fall back to parsing each point.
    fallback = transform(
        parse_json_members(data, JSON_ARRAY_TYPE), lambda p: from_json(p, _POINT_TYPE)
    )
    return (
        with_parsed_document(files, JSON_ARRAY_TYPE)
        .withColumns(
            {
                "paging": from_json(get("document", 0), "pages bigint, total bigint"),
                "points": when(data.startswith("["), coalesce(typed_points, fallback)),
            }
        )
        .drop("body", "document", "has_lookalikes")
    )


def read_points(files: DataFrame) -> DataFrame:
    """Return every point of every readable page, with its raw date text and parsed value."""
    return (
        _explode_points(files)
        .filter("pos IS NOT NULL")
        .withColumn("value_status", number_status("value_text", "value"))
        .withColumnRenamed("period_text", "date_text")
        .select(
            "file_id",
            "pos",
            "area_id",
            "series_code",
            "date_text",
            "value",
            "value_status",
        )
    )


def validate_points(
    files: DataFrame, catalog: DataFrame, start_year: int = START_YEAR
) -> DataFrame:
    """Validate the pages' points. A placeholder such as ``..`` is accepted as a null value."""
    rules = {
        **items.FILE_REJECT_RULES,
        "unlisted_series": "measure IS NULL",
        **_point_reject_rules(start_year),
        "invalid_value": is_invalid_number("value_text", "value"),
    }
    enriched = enrich_files(files, catalog, WORLD_BANK).withColumn(
        "frequency", lit(ANNUAL)
    )
    return items.with_reject_reason(_explode_points(enriched), rules).drop("readable")


def indicator_records(validated: DataFrame) -> DataFrame:
    """Convert the accepted points of indicator series to indicator records."""
    return items.indicator_records(validated.filter("measure = 'value'"))


def filter_candidate_points(
    validated: DataFrame, start_year: int = START_YEAR
) -> DataFrame:
    """Keep the points that can affect a stored value.

    This includes invalid remittance points, because they can cause their year to be rejected.
    """
    is_valid_indicator = expr("measure = 'value' AND reject_reason IS NULL")
    return validated.filter(is_valid_indicator | _is_remittance_candidate(start_year))


def get_rejected_points(validated: DataFrame) -> DataFrame:
    """Return the rejected points and files.

    Validation of remittance values is deferred to :func:`validate_annual_remittances`, because
    their columns have different numeric ranges from indicator values.
    """
    is_deferred = (
        f"{_IS_REMITTANCE} AND reject_reason IN ('unlisted_series', 'invalid_value')"
    )
    return items.rejected_items(validated).filter(f"NOT ({is_deferred})")


def validate_remittance_points(
    files: DataFrame, start_year: int = START_YEAR
) -> DataFrame:
    """Validate the points of the two remittance series. No catalog lookup is needed."""
    points = _explode_points(files.filter(_IS_REMITTANCE)).withColumn(
        "source", lit(WORLD_BANK)
    )
    rules = {**items.FILE_REJECT_RULES, **_point_reject_rules(start_year)}
    return items.with_reject_reason(points, rules).drop(
        "readable", "country_code", "value"
    )


def get_latest_measures(points: DataFrame, start_year: int = START_YEAR) -> DataFrame:
    """Return the latest ``amount`` and ``share`` points with non-null value text per area and year.

    A single aggregation both deduplicates and pivots the points, however often an area was fetched.
    """

    def latest_point_sql(code: str) -> str:
        return f"max(struct(file_id, pos, value_text)) FILTER (WHERE series_code = '{code}')"

    return (
        points.filter(_is_remittance_candidate(start_year))
        .groupBy("area_id", "period_date")
        .agg(
            expr(f"{latest_point_sql(REMITTANCE_AMOUNT.code)} AS amount"),
            expr(f"{latest_point_sql(REMITTANCE_SHARE.code)} AS share"),
        )
    )


def validate_annual_remittances(measures: DataFrame) -> DataFrame:
    """Convert paired measures to annual remittance records and add ``reject_reason``."""
    records = measures.withColumns(
        {
            "source": lit(WORLD_BANK),
            "frequency": lit(ANNUAL),
            "remittance_usd": parse_decimal("amount.value_text", USD_TYPE),
            "remittance_pct_gdp": parse_decimal("share.value_text", GDP_SHARE_TYPE),
            "country_destination": lit(ALL_DESTINATIONS),
            "notes": lit(ANNUAL_NOTE),
        }
    )
    return items.with_reject_reason(
        records,
        {
            "invalid_amount": is_invalid_number("amount.value_text", "remittance_usd"),
            "invalid_share": is_invalid_number(
                "share.value_text", "remittance_pct_gdp"
            ),
            "no_measure": "remittance_usd IS NULL AND remittance_pct_gdp IS NULL",
        },
    )


def remittance_records(annual_records: DataFrame) -> DataFrame:
    """Return the accepted annual records, each with the file and position of its latest point."""
    latest_point = "greatest(amount, share)"
    return (
        items.accepted(annual_records)
        .selectExpr(
            "*", f"{latest_point}.file_id AS file_id", f"{latest_point}.pos AS pos"
        )
        .drop("amount", "share", "reject_reason")
    )


def get_rejected_years(annual_records: DataFrame) -> DataFrame:
    """Return the point that caused the rejection for each rejected annual record."""
    use_share = "reject_reason = 'invalid_share' OR amount IS NULL"
    attributed = annual_records.selectExpr(
        "*",
        f"IF({use_share}, share, amount) AS point",
        f"IF({use_share}, '{REMITTANCE_SHARE.code}', '{REMITTANCE_AMOUNT.code}') AS series_code",
        "string(year(period_date)) AS period_text",
    )
    return items.rejected_items(attributed.select("*", "point.*"))


def _is_remittance_candidate(start_year: int) -> Column:
    has_value = expr(f"{_IS_REMITTANCE} AND value_text IS NOT NULL")
    return has_value & (year("period_date") >= start_year)


def _point_reject_rules(start_year: int) -> dict[str, Column | str]:
    return {
        "bad_date": "period_date IS NULL",
        "early_year": year("period_date") < start_year,
        "missing_value": "value_text IS NULL",
    }


def _explode_points(files: DataFrame) -> DataFrame:
    return (
        parse_pages(files)
        .withColumn("readable", isnotnull("points"))
        .selectExpr("*", "posexplode_outer(points) AS (pos, point)")
        .withColumns(
            {
                "period_text": col("point.date"),
                "value_text": col("point.value"),
                "period_date": parse_four_digit_year("point.date"),
                "value": parse_decimal("point.value", VALUE),
            }
        )
        .drop("paging", "points", "point", "fetch_id", "page_no", "landed_at")
    )
