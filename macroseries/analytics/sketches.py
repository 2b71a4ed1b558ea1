"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from macroseries.functions.periods import to_utc_date
from macroseries.functions.text import normalize_code
from macroseries.schemas import VALUE
from macroseries.warehouse.scratch import write_through

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_GROUP_COLUMNS = ["source", "series_code", "period_date"]
_IS_HIGH_PRECISION_SQL = "{} NOT BETWEEN -999999999 AND 999999999"

# Limits the relative rank error to 0.25%.
_QUANTILE_ACCURACY = 400

# Retains the 2^14 smallest hashes. Counts are exact up to that size, with 0.8% standard error above.
_SKETCH_BITS = 14

_TRAILING_DAYS = 30


def compute_series_quantiles(indicators: DataFrame) -> DataFrame:
    """Compute approximate percentiles across areas for each series and period.

    Every percentile is a value from the input. The sketch uses doubles, which can lose precision
    at a billion or more, so a second scan of only those values recovers the original decimal.
    """
    values = indicators.selectExpr(*_GROUP_COLUMNS, "value", "double(value) AS nearest")
    summary_df = values.groupBy(*_GROUP_COLUMNS).agg(
        expr("count(*) AS observations"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        percentile_approx(
            "nearest", [*_PERCENTILES.values()], _QUANTILE_ACCURACY
        ).alias("bands"),
    )
    quantiles = summary_df.selectExpr(
        "* EXCEPT (bands)", "posexplode(bands) AS (band, answer)"
    )
    quantiles = write_through(quantiles)
    decimal_value = f"coalesce(value, try_cast(answer AS {VALUE}))"
    return (
        quantiles.join(
            _resolve_high_precision_values(values, quantiles),
            [*_GROUP_COLUMNS, "band"],
            "left",
        )
        .groupBy(*_GROUP_COLUMNS, "observations", "min_value", "max_value")
        .agg(
            *(
                expr(f"min(IF(band = {index}, {decimal_value}, NULL)) AS {name}")
                for index, name in enumerate(_PERCENTILES)
            )
        )
        .select(
            *_GROUP_COLUMNS, "observations", "min_value", *_PERCENTILES, "max_value"
        )
    )


def _resolve_high_precision_values(
    values: DataFrame, quantiles: DataFrame
) -> DataFrame:
    """Select the decimal nearest the target rank among those that round to a quantile's double.

    Ranks are counted from the largest magnitude towards zero, so only high-precision values are
    needed. At most 15,625 decimals round to the same double, which bounds the window size.
    """
    fraction = lit([*_PERCENTILES.values()])[col("band")]
    rank = ceil(fraction * col("observations"))
    target_rank = when(col("answer") < 0, rank).otherwise(
        col("observations") + 1 - rank
    )
    estimates = quantiles.filter(_IS_HIGH_PRECISION_SQL.format("answer")).withColumn(
        "wanted", target_rank
    )
    magnitude_window = Window.partitionBy(*_GROUP_COLUMNS, "band").orderBy(
        F.abs("value").desc_nulls_first()
    )
    cumulative_count = F.sum("count").over(magnitude_window)
    return (
        values.filter(_IS_HIGH_PRECISION_SQL.format("value"))
        .join(estimates, _GROUP_COLUMNS)
        .filter("IF(answer < 0, nearest <= answer, nearest >= answer)")
        .groupBy(
            *_GROUP_COLUMNS,
            "band",
            "wanted",
            expr("IF(nearest = answer, value, NULL) AS value"),
        )
        .count()
        .withColumn("short_by", greatest(col("wanted") - cumulative_count, lit(0)))
        .filter("value IS NOT NULL")
        .groupBy(*_GROUP_COLUMNS, "band")
        .agg(expr("min_by(value, struct(short_by, -abs(value))) AS value"))
    )


def compute_feed_coverage(records: DataFrame) -> DataFrame:
    """Estimate distinct areas and series in the indicator feed, per day and trailing 30 days.

    Sketches are built once per day and merged for the trailing counts. A theta sketch depends only
    on the set of distinct inputs, so duplicates and row order do not affect the estimates.
    """
    series_hash = (
        "IF(source IS NULL OR code IS NULL, NULL, xxhash64(area_id, source, code))"
    )
    daily_sketches = (
        records.withColumn("code", normalize_code("series_code"))
        .groupBy(to_utc_date("landed_at").alias("day"))
        .agg(
            expr("count(*) AS deliveries"),
            theta_sketch_agg("area_id", _SKETCH_BITS).alias("areas"),
            theta_sketch_agg(expr(series_hash), _SKETCH_BITS).alias("series"),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {_TRAILING_DAYS - 1})) AS age"
        )
        .groupBy(expr("date_add(day, age) AS landed_day"))
        .agg(
            expr("max(IF(age = 0, deliveries, NULL)) AS deliveries"),
            expr("max(IF(age = 0, theta_sketch_estimate(areas), NULL)) AS areas_day"),
            expr("max(IF(age = 0, theta_sketch_estimate(series), NULL)) AS series_day"),
            theta_sketch_estimate(theta_union_agg("areas", _SKETCH_BITS)).alias(
                "areas_30d"
            ),
            theta_sketch_estimate(theta_union_agg("series", _SKETCH_BITS)).alias(
                "series_30d"
            ),
        )
        .filter("deliveries IS NOT NULL")
    )
