"""Upsert previews, revision histories and point-in-time views of stored and incoming records."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from macroseries.functions.cases import case_when
from macroseries.functions.periods import to_utc_date
from macroseries.operators.areas import AreaSet
from macroseries.operators.frames import add_missing_columns, union_all
from macroseries.operators.layout import repartition_by_input_size, estimate_task_count
from macroseries.operators.upsert import (
    INDICATOR_MERGE_RULE,
    REMITTANCE_MERGE_RULE,
    ShuffleStrategy,
    Batch,
    MergeRule,
    get_first_free_id,
    upsert,
)
from macroseries.operators.windows import run_length_encode, with_range_bucket
from macroseries.plans.marts import (
    AREA_YEAR_KEY,
    DASHBOARD_SERIES,
    ECONOMIC_DASHBOARD_SCHEMA,
)
from macroseries.plans.series import PRICE_COLUMNS, SERIES_KEY
from macroseries.plans.staging import clean_code, clean_destination
from macroseries.plans.tables import Tables
from macroseries.records.validation import get_accepted_indicators, check_remittances
from macroseries.schemas import WIDE_DECIMAL_TYPE
from macroseries.session import run_concurrently
from macroseries.sources.items import accepted
from macroseries.vocabulary import ALL_DESTINATIONS, ANNUAL
from macroseries.warehouse.scratch import temporary_working_dir, write_through

_INDICATOR_KEY = INDICATOR_MERGE_RULE.key

# Stored columns that no dashboard metric depends on.
_LABEL_COLUMNS = ("series_name", "unit", "country_code", "notes")

# Sort order of a dry-run merge. A window over these columns needs no further shuffle or sort.
_YEAR_ORDER = ("source", "area_id", "year")


def preview_upsert(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Count the outcomes of upserting the indicator records per series, without writing."""
    latest_df = (
        get_accepted_indicators(records)
        .groupBy(*_INDICATOR_KEY)
        .agg(
            expr("max_by(value, seq) AS new_value"),
            expr("count(DISTINCT seq) AS records"),
        )
    )
    outcomes = {
        "inserted": "is_stored IS NULL",
        "unchanged": "value <=> new_value",
        "filled": "value IS NULL",
        "withdrawn": "new_value IS NULL",
        "revised": "value != new_value",
    }
    stored_values_df = stored.selectExpr(*_INDICATOR_KEY, "value", "true AS is_stored")
    return (
        latest_df.join(stored_values_df.hint("merge"), list(_INDICATOR_KEY), "left")
        .withColumn("outcome", case_when(outcomes))
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                expr(f"count_if(outcome = '{outcome}') AS {outcome}")
                for outcome in outcomes
            ),
            expr("sum(records - 1) AS superseded"),
            expr(
                "max(IF(outcome = 'revised', abs(new_value - value), NULL)) AS max_revision"
            ),
        )
    )


def build_revision_history(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return every version of each key that has an accepted record, starting from the stored row.

    The feed is bucketed into equal ranges of ``seq`` to avoid skew, so even a heavily revised key
    is distributed across the cluster.
    """
    spark = records.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = get_accepted_indicators(
        with_range_bucket(records, "seq", "seq_range", num_buckets)
    )
    revisions_df = write_through(
        bucketed_df.select(*_INDICATOR_KEY, "seq_range", "seq", "value").distinct()
    )
    first_buckets_df = revisions_df.groupBy(*_INDICATOR_KEY).agg(
        expr("min(seq_range) AS seq_range")
    )
    initial_df = stored.select(*_INDICATOR_KEY, "value").join(
        first_buckets_df.hint("merge"), list(_INDICATOR_KEY)
    )
    history_df = revisions_df.unionByName(initial_df, allowMissingColumns=True)
    return run_length_encode(
        history_df, _INDICATOR_KEY, chunk="seq_range", order="seq", value="value"
    ).selectExpr(
        *_INDICATOR_KEY,
        "int(run_no) AS version_no",
        "value",
        "run_start AS from_seq",
        "next_start AS to_seq",
    )


def series_as_of(
    stored: DataFrame, records: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return the latest value of each series as known at 00:00 UTC on each cutoff date.

    Each cutoff is a column of the same aggregation, so the tables are read and shuffled once.
    """
    cutoff_literals = [
        f"DATE '{cutoff.isoformat()}'" for cutoff in sorted(set(cutoffs))
    ]
    if not cutoff_literals:
        raise ValueError("Give at least one cutoff day.")
    incoming_df = get_accepted_indicators(records).withColumn(
        "known_on", to_utc_date("landed_at")
    )
    combined_df = union_all(
        [stored.withColumn("known_on", to_utc_date("loaded_at")), incoming_df]
    )
    # Stored rows have a null seq, which sorts first, so any record before the cutoff takes precedence.
    as_of_value_exprs = (
        f"max(IF(known_on < {cutoff}, struct(seq, value), NULL)).value AS value_{i}"
        for i, cutoff in enumerate(cutoff_literals)
    )
    summaries_sql = ", ".join(
        f"""struct({cutoff} AS as_of,
                   max(IF(value_{i} IS NULL, NULL, period_date)) AS latest_period,
                   max_by(value_{i}, IF(value_{i} IS NULL, NULL, period_date)) AS latest_value,
                   count(value_{i}) AS periods_known)"""
        for i, cutoff in enumerate(cutoff_literals)
    )
    return (
        combined_df.groupBy(*_INDICATOR_KEY)
        .agg(*map(expr, as_of_value_exprs))
        .groupBy(*SERIES_KEY)
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr(*SERIES_KEY, "inline(summaries)")
        .filter("periods_known > 0")
        .select("as_of", *SERIES_KEY, "latest_period", "latest_value", "periods_known")
    )


def build_merged_table(
    stored: DataFrame,
    records: DataFrame,
    rule: MergeRule,
    loaded_at: datetime,
    areas: AreaSet | None = None,
    shuffle_strategy: ShuffleStrategy | None = None,
    first_id: int | None = None,
) -> DataFrame:
    """Return the result of upserting accepted records into the stored rows.

    Pass the records' ``areas`` if they are known. Rows are shuffled by merge key unless a
    ``shuffle_strategy`` is given. If ``first_id`` is omitted, the stored IDs are scanned to find
    the first free ID for new rows.
    """
    if first_id is None:
        id_bounds = stored.selectExpr(
            "least(min(id), 0)", "greatest(max(id), 0)"
        ).first()
        first_id = get_first_free_id(*id_bounds)
    batch = Batch(rule, records, order=["seq"])
    shuffle_strategy = shuffle_strategy or ShuffleStrategy(
        lambda rows: repartition_by_input_size(rows, *rule.key)
    )
    merged = upsert(
        add_missing_columns(stored, rule.fields),
        batch,
        loaded_at,
        first_id,
        shuffle_strategy,
        areas,
    )
    return merged.select(*dict.fromkeys([*stored.columns, *shuffle_strategy.order]))


def preview_dashboard_revisions(
    tables: Tables,
    indicator_records: DataFrame,
    remittance_records: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Return the dashboard values that merging both feeds would change, leaving stored tables as is.

    Each input is scanned once and filtered to the dashboard's series and to the areas with an
    accepted record for one of them, since no other area can change. One dry-run merge per table
    then provides the input for both the old and the new dashboard.
    """
    spark = tables.raw_indicators.sparkSession
    is_dashboard_series = clean_code().isin(
        [series.code for series in DASHBOARD_SERIES]
    )
    is_total = clean_destination() == ALL_DESTINATIONS

    def filter_dashboard_inputs(
        indicators: DataFrame, remittances: DataFrame
    ) -> list[DataFrame]:
        filtered_dfs = (
            indicators.filter(is_dashboard_series),
            remittances.filter(is_total),
        )
        return [df.drop("notes", "original") for df in filtered_dfs]

    incoming_dfs = filter_dashboard_inputs(
        get_accepted_indicators(indicator_records),
        accepted(check_remittances(remittance_records)),
    )
    with temporary_working_dir(spark) as working_dir:
        materialized_dfs = run_concurrently(
            spark, *(partial(write_through, df, working_dir) for df in incoming_dfs)
        )
        areas = AreaSet(
            union_all(df.select("area_id") for df in materialized_dfs), working_dir
        )
        stored_dfs = map(
            areas.restrict,
            filter_dashboard_inputs(tables.raw_indicators, tables.raw_remittances),
        )
        merge_args = zip(
            stored_dfs,
            materialized_dfs,
            (INDICATOR_MERGE_RULE, REMITTANCE_MERGE_RULE),
            (_drop_unchanged_price_years, _filter_annual),
        )
        merge_tasks = (
            partial(_build_merge_snapshots, *args, loaded_at, areas, working_dir)
            for args in merge_args
        )
        old_dfs, new_dfs = zip(*run_concurrently(spark, *merge_tasks))
        return write_through(
            diff_dashboards(
                Tables(*old_dfs).economic_dashboard, Tables(*new_dfs).economic_dashboard
            )
        )


def diff_dashboards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per area, year and metric that differs between two dashboard builds."""
    metrics = [name for name in ECONOMIC_DASHBOARD_SCHEMA if name not in AREA_YEAR_KEY]
    stack_args = ", ".join(
        f"'{name}', CAST(old.{name} AS {WIDE_DECIMAL_TYPE}), CAST(new.{name} AS {WIDE_DECIMAL_TYPE})"
        for name in metrics
    )
    change_type = case_when(
        {"added": "old_value IS NULL", "removed": "new_value IS NULL"},
        otherwise="revised",
    )
    return (
        old.alias("old")
        .join(new.alias("new"), AREA_YEAR_KEY, "full")
        .selectExpr(
            *AREA_YEAR_KEY,
            f"stack({len(metrics)}, {stack_args}) AS (metric, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .withColumn("change_type", change_type)
    )


def _build_merge_snapshots(
    stored: DataFrame,
    records: DataFrame,
    rule: MergeRule,
    cut: Callable[[DataFrame], DataFrame],
    loaded_at: datetime,
    areas: AreaSet,
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Return snapshots of a table before and after a merge.

    Both are read from one materialization of the merged rows, filtered by ``cut``. Stored rows
    carry their previous values through the merge in ``old_*`` columns that are never updated.
    New IDs start at 0 and are then offset to avoid collisions with the stored IDs, whose range is
    observed during the write.
    """
    updated_cols = [
        name for name in (*rule.replaced, "loaded_at") if name not in _LABEL_COLUMNS
    ]
    pre_merge_cols = {
        "was_stored": lit(True),
        **{f"old_{name}": col(name) for name in updated_cols},
    }
    stored = stored.drop(*_LABEL_COLUMNS).withColumns(pre_merge_cols)
    fields = {**rule.fields, **dict(stored.select(*pre_merge_cols).dtypes)}
    rule = replace(rule, fields=fields, kept=(*rule.kept, *pre_merge_cols))
    shuffle_strategy = ShuffleStrategy(_repartition_by_area_year, _YEAR_ORDER)
    merged = build_merged_table(
        stored, records, rule, loaded_at, areas, shuffle_strategy, first_id=0
    )

    id_bounds = Observation()
    merged = merged.observe(
        id_bounds,
        expr("least(min(IF(was_stored, id, 0)), 0) AS min_id"),
        expr("greatest(max(IF(was_stored, id, 0)), 0) AS max_id"),
    )
    materialized_df = add_missing_columns(
        write_through(cut(merged), folder), rule.fields
    )
    before_df = materialized_df.filter("was_stored").withColumns(
        {name: materialized_df[f"old_{name}"] for name in updated_cols}
    )
    after_df = materialized_df.withColumn(
        "id", expr(f"IF(was_stored, id, id + {get_first_free_id(**id_bounds.get)})")
    )
    return before_df, after_df


def _repartition_by_area_year(rows: DataFrame) -> DataFrame:
    """Repartition by area and year, with 50% more tasks as ``old_*`` columns widen rows by up to 50%."""
    year = F.year("period_date")
    return rows.repartition(
        ceil(1.5 * estimate_task_count(rows)), "area_id", year
    ).withColumn("year", year)


def _drop_unchanged_price_years(merged: DataFrame) -> DataFrame:
    """Drop the price rows of each source, area and year that the merge left unchanged.

    The dashboard uses prices only as annual means, so those years cannot affect the diff.
    """
    is_price = clean_code().isin([series.code for series in PRICE_COLUMNS.values()])
    all_unchanged = expr(
        "bool_and(value <=> old_value AND loaded_at <=> old_loaded_at)"
    )
    flagged_df = merged.withColumn(
        "is_quiet", all_unchanged.over(Window.partitionBy(*_YEAR_ORDER))
    )
    return flagged_df.filter(~(is_price & col("is_quiet"))).drop("is_quiet")


def _filter_annual(merged: DataFrame) -> DataFrame:
    """Filter to annual rows. This must follow the merge, as stored rows keep their frequency."""
    return merged.filter(col("frequency") == ANNUAL)
