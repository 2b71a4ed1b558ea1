"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from macroseries.analytics import cross_area
from macroseries.directory import discover_queries
from macroseries.jobs.transform import load_tables_with_marts
from macroseries.operators import ranking
from macroseries.operators.upsert import INDICATOR_MERGE_RULE, Batch
from macroseries.plans.series import dated_values
from macroseries.plans.tables import Tables
from macroseries.quality.rules import quality_report
from macroseries.records.validation import get_accepted_indicators, once_each
from macroseries.sources.tables import read_table
from macroseries.warehouse.store import Warehouse
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with untruncated plans and auto-broadcast off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("mart", "scans", "shuffles"),
    [
        ("gdp_trend", 1, 2),
        ("cpi_trend", 1, 2),
        ("remittance_trend", 1, 2),
        ("economic_dashboard", 3, 5),
    ],
)
def test_marts_avoid_joins_prune_columns_and_push_down_filters(
    session, sample_dir, mart, scans, shuffles
):
    plan = get_physical_plan(Tables.read(session, sample_dir)[mart])
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert "Join" not in plan and "notes" not in plan
    for pushed_filters in re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan):
        assert re.search(r"(EqualTo|In)\((source|frequency)", pushed_filters)


def test_warehouse_scans_prune_source_partitions_and_push_down_series_filter(
    session, awkward_dir, tmp_path
):
    warehouse = Warehouse(session, str(tmp_path), awkward_dir)
    warehouse.adopt_seed()
    for mart, series_code in (
        ("gdp_trend", "NY.GDP.MKTP.CD"),
        ("cpi_trend", "CPI_ALL_ITEMS"),
    ):
        plan = get_physical_plan(warehouse.tables()[mart])
        assert re.search(r"PartitionFilters: \[[^]]*source#\d+[^]]*WORLD_BANK", plan)
        assert re.search(
            rf"PushedFilters: \[.*In\(clean_code, \[[^]]*{series_code}", plan
        )


def test_quality_rules_scan_each_table_once(session, awkward_dir):
    plan = get_physical_plan(
        quality_report(load_tables_with_marts(session, awkward_dir))
    )
    assert plan.count("FileScan") == 6 and "Window" not in plan
    assert (
        plan.count("raw_indicators.parquet")
        == plan.count("raw_remittances.parquet")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "period_over_period",
        "series_gaps",
        "chain_fill_price_index",
        "monthly_panel",
        "top_destinations",
        "series_as_of",
        "quality_failures",
        "source_load_report",
        "approx_feed_coverage",
    ],
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    session, sample_dir, name
):
    plan = get_physical_plan(discover_queries()[name](session, sample_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Broadcast|Python", plan)


def test_no_window_partition_contains_all_areas_of_a_year(
    session, sample_dir, monkeypatch
):
    plans, original_saved = [], ranking.Saved
    monkeypatch.setattr(
        ranking,
        "Saved",
        lambda df: plans.append(get_physical_plan(df)) or original_saved(df),
    )
    ranked_df = cross_area.rank_areas(
        Tables.read(session, sample_dir).economic_dashboard
    )
    plan = "\n".join([*plans, get_physical_plan(ranked_df)])
    yearly_windows = [
        line for line in plan.splitlines() if "windowspecdefinition(metric" in line
    ]
    assert yearly_windows
    for window in yearly_windows:
        assert (
            re.search(r"period_year#\d+, band#\d+L, ", window) or "sum(size" in window
        )


def test_filtering_on_validation_result_does_not_repeat_parsing(session, sample_dir):
    records_df = read_table(session, sample_dir, "indicator_records")
    assert (
        get_physical_plan(get_accepted_indicators(records_df)).count("regexp_extract(")
        == 1
    )


@pytest.mark.parametrize(
    "reduce_copies",
    [
        dated_values,
        once_each,
        lambda df: Batch(INDICATOR_MERGE_RULE, df, ["seq"]).winners(),
    ],
)
def test_hot_key_is_deduplicated_before_shuffle(session, reduce_copies):
    duplicates_df = session.range(0, 100_000, numPartitions=4).selectExpr(
        *("id", "id DIV 100000 AS seq", "id DIV 100000 AS area_id", "'PSA' AS source"),
        *(
            "'CPI' AS series_code",
            "DATE '2024-01-01' AS period_date",
            "now() AS loaded_at",
        ),
        "1.5 AS value",
    )
    result_df = reduce_copies(duplicates_df)
    assert len(result_df.collect()) == 1
    query_execution = result_df._jdf.queryExecution()
    formatted_plan = session._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
    assert re.findall(r"ShuffleQueryStage.*rowCount=(\w+)", formatted_plan) == ["4"]
