"""Tests for merge efficiency and for consistent results regardless of partitioning."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from macroseries.jobs.merge import MergeCounts, merge
from macroseries.jobs.queries import LOAD_TIME
from macroseries.operators import areas, layout
from macroseries.operators.upsert import INDICATOR_MERGE_RULE, Batch
from macroseries.records.revisions import build_merged_table
from macroseries.records.validation import get_accepted_indicators
from macroseries.schemas import INDICATOR_RECORDS_SCHEMA, RAW_INDICATORS_SCHEMA
from macroseries.vocabulary import GDP, WORLD_BANK
from macroseries.warehouse.store import Warehouse
from macroseries.warehouse.table import Table
from tests.support import (
    make_df,
    make_indicator_row,
    get_physical_plan,
    make_incoming_record,
    collect_sorted_rows,
    write_tables,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small(spark, tmp_path):
    """Return a warehouse seeded with a 2020 GDP value of 1 for areas 1 and 2."""
    seed_rows = [
        make_indicator_row(GDP, "2020-01-01", 1, id=area_id, area_id=area_id)
        for area_id in (1, 2)
    ]
    seed_dir = write_tables(tmp_path / "seed", raw_indicators=seed_rows)
    return Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)


def merge_records(warehouse, *incoming_rows):
    accepted_df = get_accepted_indicators(
        make_df(warehouse.spark, INDICATOR_RECORDS_SCHEMA, incoming_rows)
    )
    return merge(
        warehouse, Batch(INDICATOR_MERGE_RULE, accepted_df, ["seq"]), LOAD_TIME
    )[WORLD_BANK]


def test_merge_shuffles_and_sorts_once(small, monkeypatch):
    plans, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_write(table, df),
    )
    merge_records(small, make_incoming_record(1, GDP, "2020", "7"))
    merge_records(small, make_incoming_record(2, GDP, "2020", "8"))
    assert [len(re.findall(r"\bExchange ", plan)) for plan in plans] == [1, 1]
    assert plans[0].count("Sort [") == 1
    assert all(
        file.endswith(".zstd.parquet") for file in small.read_raw()[0].inputFiles()
    )


def test_skewed_and_unskewed_areas_merge_consistently_across_tasks(small, monkeypatch):
    monkeypatch.setattr(areas, "_CROWD_ROWS", 5)
    monkeypatch.setattr(layout, "_MOST_TASK_ROWS", 3)
    incoming_rows = (
        make_incoming_record(
            seq, GDP, str(2020 + seq % 2), str(seq), area_id=1 if seq < 20 else 2
        )
        for seq in range(24)
    )
    assert merge_records(small, *incoming_rows) == MergeCounts(
        batch_rows=24, inserted=2, updated=2
    )
    merged_df = small.read_raw()[0]
    assert collect_sorted_rows(merged_df, "area_id", "value") == [
        (1, 18),
        (1, 19),
        (2, 22),
        (2, 23),
    ]
    assert collect_sorted_rows(merged_df.filter("year(period_date) = 2020"), "id") == [
        (1,),
        (2,),
    ]
    assert len(set(collect_sorted_rows(merged_df, "id"))) == 4
    assert sorted(re.findall(r"/part-(\d+)", " ".join(merged_df.inputFiles()))) == [
        "00000",
        "00001",
    ]


def test_null_key_never_matches_and_duplicate_key_updates_all_matches(spark):
    id_area_pairs = enumerate((None, 1, 1), start=1)
    existing_rows = [
        make_indicator_row(GDP, "2020-01-01", 1, id=row_id, area_id=area_id)
        for row_id, area_id in id_area_pairs
    ]
    incoming_rows = [
        make_incoming_record(1, GDP, "2020", "7", area_id=None),
        make_incoming_record(2, GDP, "2020", "8", area_id=1),
    ]
    accepted_df = get_accepted_indicators(
        make_df(spark, INDICATOR_RECORDS_SCHEMA, incoming_rows)
    )
    merged_df = build_merged_table(
        make_df(spark, RAW_INDICATORS_SCHEMA, existing_rows),
        accepted_df,
        INDICATOR_MERGE_RULE,
        LOAD_TIME,
    )
    assert [row.value for row in merged_df.orderBy("id").collect()] == [1, 8, 8, 7]


@pytest.mark.parametrize(
    ("usual", "meanwhile"), [("1g", str(16 * 2**20)), ("2MB", "2MB")]
)
def test_small_splits_restores_config_only_after_outermost_context_exits(
    spark, usual, meanwhile
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, usual)
    with pytest.raises(OSError), layout.small_splits(session):
        with layout.small_splits(session):
            pass
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == meanwhile
        raise OSError("the write failed")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == usual


def test_merge_evaluates_incoming_values_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr(layout, "_MOST_TASK_ROWS", 10)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda seq: call_count.add(1) or seq, "bigint")
    incoming_df = spark.range(50).selectExpr(
        *("id AS seq", "id AS area_id", f"'{WORLD_BANK}' AS source"),
        *(
            f"'{GDP.code}' AS series_code",
            "make_date(2020 + id % 2, 1, 1) AS period_date",
        ),
    )
    merge(
        warehouse,
        Batch(
            INDICATOR_MERGE_RULE,
            incoming_df.withColumn("value", counting_udf("seq")),
            ["seq"],
        ),
        None,
    )
    assert call_count.value == warehouse.read_raw()[0].count() == 50


def test_repartition_into_slices_balances_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(layout, "_MOST_TASK_ROWS", 1000)
    skewed_df = spark.range(10_000).selectExpr(
        "id", "IF(id < 9000, NULL, id % 20) AS year"
    )
    repartitioned_df = layout.repartition_into_slices(skewed_df, ["year"], ["id"])
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 10 and max(partition_sizes) < 1200
