"""Test that sorts of stored observations scale by adding tasks rather than enlarging them."""

import re
from collections import Counter
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, spark_partition_id

from macroseries.directory import discover_queries
from macroseries.operators import layout
from macroseries.vocabulary import GDP
from tests.support import (
    make_indicator_row,
    get_physical_plan,
    make_remittance_row,
    collect_rows_as_text,
)

TASK_BYTES = 1024
REVISION_REPORT = "dashboard_revision_diff"
FEW_AREAS, MANY_AREAS = 200, 1600
YEARS = range(2019, 2024)


def max_rows_per_task(df):
    rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch):
    """Run a query with a tiny split size and return the physical plans of its writes and result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run(name):
        result = discover_queries()[name](spark, awkward_dir)
        return "\n".join([*plans, get_physical_plan(result)])

    monkeypatch.setattr(layout, "_SMALLEST_SPLIT_BYTES", TASK_BYTES)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run


@pytest.fixture
def over_areas(ask, monkeypatch):
    """Run a query with a tiny split size on generated areas whose remittances are 10% of GDP."""

    def run(name, num_areas):
        area_periods = [
            (area_id, f"{year}-01-01") for area_id in range(num_areas) for year in YEARS
        ]
        return ask(
            name,
            raw_indicators=[
                make_indicator_row(GDP, period, 10**10, area_id=area_id)
                for area_id, period in area_periods
            ],
            raw_remittances=[
                make_remittance_row(
                    period, 10**9, area_id=area_id, remittance_pct_gdp=11
                )
                for area_id, period in area_periods
            ],
        )

    monkeypatch.setattr(layout, "_SMALLEST_SPLIT_BYTES", TASK_BYTES)
    return run


@pytest.mark.parametrize(
    "name",
    [
        "area_rankings",
        "economic_dashboard",
        "remittance_share_check",
        "share_of_gdp",
    ],
)
def test_series_alignment_partition_count_matches_input_size(
    plans_of, awkward_dir, name
):
    input_bytes = Path(awkward_dir, "raw_indicators.parquet").stat().st_size
    repartition_pattern = (
        r"hashpartitioning\(area_id#\d+L, period_year#\d+, (\d+)\), REPARTITION_BY_NUM"
    )
    assert (
        re.findall(repartition_pattern, plans_of(name))
        == [str(ceil(input_bytes / TASK_BYTES))] * 2
    )


def test_unknown_input_size_uses_default_parallelism(spark):
    df = spark.sparkContext.parallelize([(1,)]).toDF("area_id bigint")
    num_partitions = layout.repartition_by_input_size(
        df, "area_id"
    ).rdd.getNumPartitions()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_revision_report_sets_partition_counts_for_merge_and_build(plans_of):
    partition_specs = re.findall(
        r"hashpartitioning\((.*)\), REPARTITION_BY_NUM", plans_of(REVISION_REPORT)
    )
    assert sum("period_date" in spec for spec in partition_specs) == 2
    assert sum("period_year" in spec for spec in partition_specs) == 4


def test_dashboard_write_tasks_scale_with_areas_and_write_one_file_each(over_areas):
    def get_max_rows_per_file(num_areas):
        dashboard_df = over_areas("economic_dashboard", num_areas)
        assert collect_rows_as_text(dashboard_df, "remit_to_gdp_pct_computed") == [
            ("10",)
        ] * num_areas * len(YEARS)
        rows_per_file = dict(dashboard_df.groupBy(input_file_name()).count().collect())
        assert len(
            {re.search(r"/part-(\d+)-", path)[1] for path in rows_per_file}
        ) == len(rows_per_file)
        return max(rows_per_file.values())

    assert get_max_rows_per_file(MANY_AREAS) < 3 * get_max_rows_per_file(FEW_AREAS)


def test_share_check_reuses_dashboard_partitioning(over_areas):
    small_df, large_df = (
        over_areas("remittance_share_check", num_areas)
        for num_areas in (FEW_AREAS, MANY_AREAS)
    )
    area_shuffle_pattern = r"Exchange hashpartitioning\(area_id#\d+L, \d+\), (\w+)"
    assert re.findall(area_shuffle_pattern, get_physical_plan(large_df)) == [
        "REPARTITION_BY_NUM"
    ]
    assert max_rows_per_task(large_df) < 3 * max_rows_per_task(small_df)
    assert (
        collect_rows_as_text(large_df, "years_off", "mean_abs_gap")
        == [(len(YEARS), "1")] * MANY_AREAS
    )


def test_share_of_gdp_task_size_stays_bounded_as_areas_grow(over_areas):
    small_df, large_df = (
        over_areas("share_of_gdp", num_areas) for num_areas in (FEW_AREAS, MANY_AREAS)
    )
    assert max_rows_per_task(large_df) < 3 * max_rows_per_task(small_df)
    assert collect_rows_as_text(large_df, "remit_to_gdp_pct_computed") == [
        ("10",)
    ] * MANY_AREAS * len(YEARS)


@pytest.mark.parametrize("name", ["remittance_share_check", "share_of_gdp"])
def test_share_query_shuffle_partitions_scale_with_input_size(over_areas, name):
    def get_shuffle_partition_counts(num_areas):
        shuffle_pattern = r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]"
        return [
            int(count)
            for count in re.findall(
                shuffle_pattern, get_physical_plan(over_areas(name, num_areas))
            )
        ]

    count_pairs = zip(
        get_shuffle_partition_counts(FEW_AREAS),
        get_shuffle_partition_counts(MANY_AREAS),
        strict=True,
    )
    assert [large_count > small_count for small_count, large_count in count_pairs] == [
        True
    ] * 5


def test_remittance_write_tasks_scale_with_areas_and_write_one_file_each(over_areas):
    def count_write_tasks(num_areas):
        trend_df = over_areas("remittance_trend", num_areas)
        expected_yoy = [("0",)] * num_areas * (len(YEARS) - 1) + [(None,)] * num_areas
        assert collect_rows_as_text(trend_df, "remittance_yoy_pct") == expected_yoy
        files_per_task = Counter(
            re.search(r"/part-(\d+)-", path)[1] for path in trend_df.inputFiles()
        )
        assert set(files_per_task.values()) == {1}
        return len(files_per_task)

    assert count_write_tasks(MANY_AREAS) > count_write_tasks(FEW_AREAS)
