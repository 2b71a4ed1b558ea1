"""Validation and cleaning of incoming records.

The check functions keep every row. They cast and clean the fields, preserve the raw strings in the
``original`` struct, and set ``reject_reason`` to the first field that fails validation.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from macroseries.functions.numbers import (
    is_invalid_number,
    parse_decimal,
    parse_integer,
)
from macroseries.functions.periods import parse_period
from macroseries.functions.text import normalize_code
from macroseries.operators.frames import union_all
from macroseries.operators.upsert import (
    INDICATOR_MERGE_RULE,
    REMITTANCE_MERGE_RULE,
    MergeRule,
)
from macroseries.schemas import USD_TYPE, GDP_SHARE_TYPE, VALUE, Schema
from macroseries.sources.items import accepted, with_reject_reason
from macroseries.vocabulary import (
    ALL_DESTINATIONS,
    DEFAULT_COUNTRY,
    FREQUENCIES,
    PUBLISHERS,
)

_MAX_COUNTRY_LENGTH = 3
_IS_INVALID_SOURCE = f"source IS NULL OR source NOT IN {PUBLISHERS}"
_IS_INVALID_FREQUENCY = f"frequency IS NULL OR frequency NOT IN {FREQUENCIES}"

# Shown in place of a null field in the rejection summary.
_NULL_PLACEHOLDER = "<null>"


def once_each(records: DataFrame) -> DataFrame:
    """Deduplicate records by ``seq``. Rows that share a ``seq`` are redeliveries of one record."""
    return records.dropDuplicates(["seq"])


def check_indicators(records: DataFrame) -> DataFrame:
    """Validate indicator records. A missing or unparseable value passes and nulls the stored one."""
    typed_df = _with_original_fields(records, INDICATOR_MERGE_RULE.fields).withColumns(
        {
            "series_code": normalize_code("series_code"),
            "period_date": parse_period("period_date"),
            "value": parse_decimal("value", VALUE),
            "unit": expr("coalesce(unit, '')"),
            "country_code": expr(f"coalesce(country_code, '{DEFAULT_COUNTRY}')"),
        }
    )
    return with_reject_reason(
        typed_df,
        {
            "source": _IS_INVALID_SOURCE,
            "series_code": "original.series_code IS NULL",
            "series_name": "series_name IS NULL",
            "period_date": "period_date IS NULL",
            "frequency": _IS_INVALID_FREQUENCY,
            "value": is_invalid_number("original.value", "value"),
            "country_code": f"length(country_code) > {_MAX_COUNTRY_LENGTH}",
        },
    )


def check_remittances(records: DataFrame) -> DataFrame:
    """Validate remittance records. At least one of the two measures must be numeric."""
    typed_df = _with_original_fields(records, REMITTANCE_MERGE_RULE.fields).withColumns(
        {
            "period_date": parse_period("period_date"),
            "remittance_usd": parse_decimal("remittance_usd", USD_TYPE),
            "remittance_pct_gdp": parse_decimal("remittance_pct_gdp", GDP_SHARE_TYPE),
            "country_destination": expr(
                f"coalesce(country_destination, '{ALL_DESTINATIONS}')"
            ),
            "ofw_count": parse_integer("ofw_count"),
        }
    )
    return with_reject_reason(
        typed_df,
        {
            "source": _IS_INVALID_SOURCE,
            "period_date": "period_date IS NULL",
            "frequency": _IS_INVALID_FREQUENCY,
            **{
                measure: is_invalid_number(f"original.{measure}", measure)
                for measure in ("remittance_usd", "remittance_pct_gdp")
            },
            "ofw_count": "ofw_count IS NULL AND original.ofw_count IS NOT NULL",
            "no_measure": "remittance_usd IS NULL AND remittance_pct_gdp IS NULL",
        },
    )


@dataclass(frozen=True)
class RecordFeed:
    """A table of incoming records, its validation function and the merge rule for its target."""

    name: str
    check: Callable[[DataFrame], DataFrame]
    rule: MergeRule


INDICATOR_FEED = RecordFeed("indicator_records", check_indicators, INDICATOR_MERGE_RULE)
REMITTANCE_FEED = RecordFeed(
    "remittance_records", check_remittances, REMITTANCE_MERGE_RULE
)
RECORD_FEEDS = (INDICATOR_FEED, REMITTANCE_FEED)


def get_accepted_indicators(records: DataFrame) -> DataFrame:
    """Return the cleaned indicator records that pass validation, without deduplicating them."""
    return accepted(check_indicators(records)).drop("original", "reject_reason")


def mask_fields_by_outcome(validated_df: DataFrame, feed: RecordFeed) -> DataFrame:
    """Null out the typed fields of rejected records and the ``original`` struct of accepted ones."""
    return validated_df.selectExpr(
        "seq",
        "area_id",
        *(
            f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
            for name in feed.rule.fields
        ),
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, original) AS original",
        "landed_at",
    )


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return deduplicated rejected records with their original fields and reject reason."""
    rejected_df = validated_df.filter("reject_reason IS NOT NULL")
    return once_each(
        rejected_df.select("seq", "area_id", "original.*", "landed_at", "reject_reason")
    )


def unknown_series(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return deduplicated indicator records with no catalog match on source and normalized code."""
    join_condition = (catalog["source"] == records["source"]) & (
        catalog["series_code"] == normalize_code(records["series_code"])
    )
    unmatched_df = once_each(records.join(catalog, join_condition, "left_anti"))
    return unmatched_df.withColumn("reject_reason", lit("unknown_series"))


def summarize_rejections(rejected_by_feed: Mapping[RecordFeed, DataFrame]) -> DataFrame:
    """Aggregate record counts, area counts and arrival times by feed, reason and invalid value."""

    def select_invalid_values(feed: RecordFeed) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {name}" for name in feed.rule.fields
        )
        return rejected_by_feed[feed].selectExpr(
            f"'{feed.name}' AS table_name",
            "reject_reason",
            f"coalesce(CASE reject_reason {when_clauses} END, '{_NULL_PLACEHOLDER}') AS bad_text",
            "area_id",
            "landed_at",
        )

    return (
        union_all(map(select_invalid_values, rejected_by_feed))
        .groupBy("table_name", "reject_reason", "bad_text")
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT area_id) AS areas"),
            expr("min(landed_at) AS first_landed_at"),
            expr("max(landed_at) AS last_landed_at"),
        )
    )


def _with_original_fields(records: DataFrame, fields: Schema) -> DataFrame:
    return records.selectExpr("*", f"struct({', '.join(fields)}) AS original")
