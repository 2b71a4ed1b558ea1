"""Tests for batch job output, idempotency and failure recovery."""

import logging
import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from macroseries.jobs import export, ingest, records, results
from macroseries.jobs.ingest import LoadOptions
from macroseries.jobs.merge import merge
from macroseries.jobs.queries import LOAD_TIME
from macroseries.jobs.transform import transform
from macroseries.operators.upsert import (
    INDICATOR_MERGE_RULE,
    REMITTANCE_MERGE_RULE,
    Batch,
)
from macroseries.plans.marts import MART_SCHEMAS
from macroseries.plans.tables import Tables
from macroseries.records.revisions import build_merged_table
from macroseries.records.validation import (
    INDICATOR_FEED,
    RECORD_FEEDS,
    get_accepted_indicators,
)
from macroseries.reports.views import YearRange
from macroseries.schemas import INDICATOR_RECORDS_SCHEMA, RAW_INDICATORS_SCHEMA
from macroseries.sources.landing import LandedFiles
from macroseries.sources.tables import read_table
from macroseries.vocabulary import BSP, GDP, PSA, WORLD_BANK
from macroseries.warehouse.filesystem import FileSystem
from macroseries.warehouse.store import RAW_TABLES, Warehouse
from macroseries.warehouse.table import Table
from tests.support import (
    assert_matches_sql,
    make_df,
    make_indicator_row,
    get_physical_plan,
    make_incoming_record,
    collect_sorted_rows,
    collect_rows_as_text,
)


@pytest.fixture
def files(spark, awkward_dir):
    return LandedFiles.from_tables(spark, awkward_dir)


def assert_ids_preserved_and_unique(warehouse, data_dir):
    for rule in (INDICATOR_MERGE_RULE, REMITTANCE_MERGE_RULE):
        before = collect_sorted_rows(
            read_table(warehouse.spark, data_dir, rule.table), "id", *rule.key
        )
        after = collect_sorted_rows(warehouse.raw(rule.table).read(), "id", *rule.key)
        assert set(before) < set(after)
        assert (
            len({row[0] for row in after})
            == len({row[1:] for row in after})
            == len(after)
        )


@pytest.mark.parametrize(
    ("stopped_at", "name"),
    [
        ("raw_indicators/", None),
        ("quarantine/", None),
        ("raw_remittances/", "daily"),
        ("pages/", "daily"),
        ("quarantine.done", "daily"),
    ],
)
def test_load_can_be_rerun_after_commit_failure(
    seeded, files, awkward_dir, monkeypatch, stopped_at, name
):
    original_commit = FileSystem.commit
    options = LoadOptions(LOAD_TIME, name=name)

    def fail_matching_commit(self, path, text=""):
        if f"/{stopped_at}" in path:
            raise OSError("the machine went away")
        original_commit(self, path, text)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="went away"):
        patched.setattr(FileSystem, "commit", fail_matching_commit)
        ingest.load(seeded, files, options)
    ids_at_failure = [
        set(collect_sorted_rows(df, "id", "area_id")) for df in seeded.read_raw()
    ]

    ingest.load(seeded, files, options)
    assert_matches_sql(
        results.read_stored_observations(seeded),
        awkward_dir,
        "resume_interrupted_ingest",
    )
    assert_ids_preserved_and_unique(seeded, awkward_dir)
    for previous_ids, df in zip(ids_at_failure, seeded.read_raw()):
        assert previous_ids <= set(collect_sorted_rows(df, "id", "area_id"))
    quarantined = collect_sorted_rows(
        seeded.rejected_items().read(), "source", "file_id", "pos"
    )
    assert len(set(quarantined)) == len(quarantined) > 0


def test_named_load_skips_completed_tables(seeded, files):
    initial_options = LoadOptions(
        sources=[WORLD_BANK], name="daily", tables=["raw_indicators"]
    )
    assert list(ingest.load(seeded, files, initial_options)) == ["raw_indicators"]
    rerun_options = replace(initial_options, tables=RAW_TABLES)
    assert list(ingest.load(seeded, files, rerun_options)) == ["raw_remittances"]


def test_single_source_load_skips_other_table_and_marts(seeded, files, caplog):
    with caplog.at_level(logging.INFO, logger="macroseries"):
        ingest.ingest(seeded, files, LoadOptions(sources=[BSP]), skip_marts=True)
    assert {path.name for path in Path(seeded.root).iterdir()} == {
        "raw_remittances",
        "quarantine",
    }
    for name, df in zip(RAW_TABLES, seeded.read_raw()):
        assert f"{name} holds {df.count()} rows" in caplog.text


def test_rejects_unknown_source():
    with pytest.raises(ValueError, match="IMF"):
        LoadOptions(sources=[BSP, "IMF"])


def test_rebuild_discards_existing_rows_only_when_confirmed(seeded, files, awkward_dir):
    with pytest.raises(ValueError, match="Confirm"):
        ingest.rebuild(seeded, files, LoadOptions(LOAD_TIME))
    assert not Path(seeded.root).exists()
    ingest.rebuild(seeded, files, LoadOptions(LOAD_TIME), confirm=True)
    assert_matches_sql(
        results.read_stored_observations(seeded), awkward_dir, "rebuild_from_files"
    )


def test_initial_load_without_files_creates_both_tables(spark, warehouse, tmp_path):
    ingest.rebuild(
        warehouse, LandedFiles.from_tables(spark, str(tmp_path)), LoadOptions()
    )
    for table in map(warehouse.raw, RAW_TABLES):
        assert table.is_written() and table.read().dtypes == list(table.schema.items())


def test_later_merges_rewrite_only_affected_partitions_and_need_no_seed(
    spark, seeded, awkward_dir
):
    def upsert_year(warehouse, year):
        incoming_df = make_df(
            spark,
            INDICATOR_RECORDS_SCHEMA,
            [make_incoming_record(year, GDP, str(year), "7")],
        )
        records.upsert_records(warehouse, INDICATOR_FEED, incoming_df)

    upsert_year(seeded, 2030)
    unseeded_warehouse = Warehouse(spark, seeded.root)
    table = unseeded_warehouse.raw("raw_indicators")
    initial_files = set(table.read().inputFiles())
    for year in range(2031, 2040):
        upsert_year(unseeded_warehouse, year)
    added_files = set(table.read().inputFiles()) ^ initial_files
    assert len(added_files) == 9 and all(
        "/source=WORLD_BANK/year=203" in file for file in added_files
    )

    ids = [row_id for (row_id,) in collect_sorted_rows(table.read(), "id")]
    assert (
        len(set(ids)) == read_table(spark, awkward_dir, "raw_indicators").count() + 10
    )
    assert table.notes() == {"rows": len(ids), "min_id": 0, "max_id": max(ids)}
    assert not re.search("Join|Exchange|Union", get_physical_plan(table.read()))


def test_small_batch_shuffles_only_affected_areas(
    spark, sample_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), sample_dir)
    original_write = Table._write
    shuffle_ratios = []
    warehouse.adopt_seed()

    def measure_and_write(table, df):
        row_count = len(df.collect())
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffle_ratios.extend(
            float(n) / row_count
            for n in re.findall(r"ShuffleQ.*rowCount=([^)]+)", plan)
        )
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", measure_and_write)
    area_id = (
        warehouse.read_raw()[0]
        .groupBy("area_id")
        .count()
        .orderBy("count")
        .first()
        .area_id
    )
    incoming_df = make_df(
        spark,
        INDICATOR_RECORDS_SCHEMA,
        [make_incoming_record(1, GDP, "2020", "7", area_id=area_id)],
    )
    merge(
        warehouse,
        Batch(INDICATOR_MERGE_RULE, get_accepted_indicators(incoming_df), ["seq"]),
        LOAD_TIME,
    )
    assert shuffle_ratios and max(shuffle_ratios) < 0.05


def test_single_source_load_rewrites_only_its_own_partitions(seeded, files):
    seeded.adopt_seed()
    files_before = set(seeded.read_raw()[0].inputFiles())
    ingest.load(seeded, files, LoadOptions(sources=[PSA]))
    changed_files = files_before ^ set(seeded.read_raw()[0].inputFiles())
    assert changed_files and all("/source=PSA/" in file for file in changed_files)


def test_rejects_missing_seed_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="seed"):
        Warehouse(spark, str(tmp_path), seed_dir=str(tmp_path / "absent"))


@pytest.mark.parametrize("stored_id", [-5, 2**63 - 1])
def test_inserted_row_gets_unused_id_despite_extreme_stored_id(spark, stored_id):
    existing_df = make_df(
        spark,
        RAW_INDICATORS_SCHEMA,
        [make_indicator_row(GDP, "2022-01-01", 1, id=stored_id)],
    )
    incoming_df = make_df(
        spark, INDICATOR_RECORDS_SCHEMA, [make_incoming_record(1, GDP, "2023", "7")]
    )
    merged_df = build_merged_table(
        existing_df,
        get_accepted_indicators(incoming_df),
        INDICATOR_MERGE_RULE,
        LOAD_TIME,
    )
    [(_, existing_id), (_, new_id)] = collect_sorted_rows(
        merged_df, "period_date", "id"
    )
    assert existing_id == stored_id and new_id not in (stored_id, None)


def test_upsert_overwrites_with_null_but_preserves_frequency(spark, warehouse):
    def upsert(loaded_at, *incoming_rows):
        batch_df = make_df(spark, INDICATOR_RECORDS_SCHEMA, incoming_rows)
        return records.upsert_records(warehouse, INDICATOR_FEED, batch_df, loaded_at)

    def collect_stored_rows():
        columns = ("id", "value", "notes", "frequency", "country_code", "loaded_at")
        return collect_sorted_rows(warehouse.raw("raw_indicators").read(), *columns)

    valid_record = make_incoming_record(5, GDP, "2023", "7", notes="draft")
    invalid_record = make_incoming_record(6, GDP, " FY23", "1")
    assert (
        upsert(LOAD_TIME, valid_record, valid_record, invalid_record, invalid_record)
        == 1
    )
    [(row_id, *_)] = collect_stored_rows()

    next_load_time = LOAD_TIME + timedelta(days=1)
    null_record = make_incoming_record(
        1, GDP, "2023-01", "..", frequency="MONTHLY", country_code="XX"
    )
    assert upsert(next_load_time, null_record, invalid_record) == 1
    assert collect_stored_rows() == [
        (row_id, None, None, "ANNUAL", "PH ", next_load_time)
    ]
    assert upsert(next_load_time + timedelta(days=1)) == 0
    assert collect_stored_rows() == [
        (row_id, None, None, "ANNUAL", "PH ", next_load_time)
    ]

    rejected_df = warehouse.rejected_records("indicator_records").read()
    assert collect_sorted_rows(rejected_df, "seq", "period_date", "reject_reason") == [
        (6, " FY23", "period_date")
    ]


def test_out_of_order_incremental_loads_match_single_batch(spark, seeded, awkward_dir):
    dfs_by_feed = {
        feed: read_table(spark, awkward_dir, feed.name) for feed in RECORD_FEEDS
    }
    for predicate in ("seq % 3 = 2", "seq % 3 = 0", "seq % 3 > 0"):
        records.top_up(
            seeded,
            {feed: df.filter(predicate) for feed, df in dfs_by_feed.items()},
            LOAD_TIME,
        )
    assert_matches_sql(
        results.read_stored_rows(seeded, INDICATOR_MERGE_RULE),
        awkward_dir,
        "upsert_indicators",
    )
    assert_matches_sql(
        results.read_stored_rows(seeded, REMITTANCE_MERGE_RULE),
        awkward_dir,
        "upsert_remittances",
    )
    assert_ids_preserved_and_unique(seeded, awkward_dir)
    rebuilt_tables = Tables(*seeded.read_raw())
    for mart in MART_SCHEMAS:
        assert collect_sorted_rows(seeded.mart(mart).read()) == collect_sorted_rows(
            rebuilt_tables[mart]
        )


def test_incremental_load_removes_nulled_mart_rows_without_rewriting_other_areas(
    spark, warehouse
):
    def run_incremental_load(*incoming_rows):
        dfs_by_feed = {
            INDICATOR_FEED: make_df(spark, INDICATOR_RECORDS_SCHEMA, incoming_rows)
        }
        return collect_sorted_rows(records.top_up(warehouse, dfs_by_feed, LOAD_TIME))

    run_incremental_load(
        make_incoming_record(1, GDP, "2023", "5"),
        make_incoming_record(2, GDP, "2023", "6", area_id=2),
    )
    marts = [warehouse.mart(name) for name in ("gdp_trend", "economic_dashboard")]
    files_before = {file for mart in marts for file in mart.read().inputFiles()}
    assert run_incremental_load(make_incoming_record(3, GDP, "2023", None)) == [(1,)]
    for mart in marts:
        assert collect_sorted_rows(mart.read(), "area_id") == [(2,)]
        assert set(mart.read().inputFiles()) < files_before


def test_incremental_load_does_not_overwrite_newer_upserted_record(spark, warehouse):
    newer_df, older_df = (
        make_df(
            spark,
            INDICATOR_RECORDS_SCHEMA,
            [make_incoming_record(seq, GDP, "2023", value)],
        )
        for seq, value in ((10, "100"), (5, "1"))
    )
    records.upsert_records(warehouse, INDICATOR_FEED, newer_df)
    records.top_up(warehouse, {INDICATOR_FEED: older_df})
    assert collect_sorted_rows(warehouse.mart("gdp_trend").read(), "gdp_usd") == [
        (100,)
    ]


def test_transform_writes_to_target_and_only_warns_on_quality_failures(
    spark, seeded, warehouse, awkward_dir, caplog
):
    stale_mart = warehouse.mart("gdp_trend")
    stale_mart.replace(
        make_df(spark, stale_mart.schema, [{"area_id": 99, "period_year": 1980}])
    )
    with caplog.at_level(logging.WARNING):
        transform(seeded, target=warehouse)
    assert "unique failed on remittance_trend.period_year" in caplog.text
    assert not Path(seeded.root).exists()
    for mart in MART_SCHEMAS:
        assert_matches_sql(warehouse.mart(mart).read(), awkward_dir, mart)
    assert_matches_sql(
        spark.table("stg_ofw_remittances"), awkward_dir, "stg_ofw_remittances"
    )


def test_exports_are_lossless_sorted_and_overwritten(spark, awkward_dir, tmp_path):
    tables = Tables.read(spark, awkward_dir)
    years = YearRange(2020, 2023)
    target = str(tmp_path)
    export.export_marts(tables, target, years)
    export_dirs = export.export_marts(tables, target, years)
    for mart, export_dir in export_dirs.items():
        assert Path(export_dir).name == f"{mart}_2020_2023"
        csv_df = spark.read.options(header=True, recursiveFileLookup=True).csv(
            export_dir
        )
        assert csv_df.count() == years.cut(tables[mart]).count()
        round_trip_df = export.read_export(spark, target, mart, years)
        assert collect_rows_as_text(round_trip_df) == collect_rows_as_text(
            years.cut(tables[mart])
        )
        for part_file in Path(export_dir).glob("*.csv"):
            header, *rows = (
                line.split(",") for line in part_file.read_text().splitlines()
            )
            assert header == list(MART_SCHEMAS[mart])
            periods = [(int(row[0]), row[1]) for row in rows]
            assert periods == sorted(periods)
    with pytest.raises(FileNotFoundError):
        export.read_export(spark, target, "gdp_trend", YearRange(1, 2))
