"""Test that streams match batch results for any arrival order, micro-batch split or restart."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from macroseries.jobs import ingest, records
from macroseries.jobs.queries import LOAD_TIME
from macroseries.jobs.results import read_stored_rows
from macroseries.operators.upsert import INDICATOR_MERGE_RULE, REMITTANCE_MERGE_RULE
from macroseries.records.validation import (
    INDICATOR_FEED,
    RECORD_FEEDS,
    check_indicators,
    rejected_records,
)
from macroseries.sources.landing import LandedFiles
from macroseries.sources.tables import read_table, stream_table
from macroseries.streaming import alerts, indicators, monitor, remittances
from macroseries.vocabulary import (
    INFLATION,
    PRICE_INDEX,
    REMITTANCE_AMOUNT,
    REMITTANCE_SHARE,
)
from macroseries.warehouse.filesystem import FileSystem
from macroseries.warehouse.store import Warehouse
from tests import support
from tests.support import (
    assert_matches_sql,
    append_input_file,
    make_incoming_record,
    collect_sorted_rows,
    run_sql,
    collect_rows_as_text,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def stream(spark, inbox):
    return partial(stream_table, spark, str(inbox), files_per_batch=1)


@pytest.fixture
def deliver_roughly(awkward_dir, inbox, monkeypatch):
    """Stream each table as three shuffled files, with a simulated crash and restart.

    The second run fails immediately after a commit to the ``fail_after_table`` table.
    """

    def run_with_failure(table_names, run_stream, fail_after_table):
        chunks = {}
        for name in table_names:
            rows = run_sql(awkward_dir, f"SELECT * FROM {name}").to_pylist()
            Random(8).shuffle(rows)
            chunks[name] = [rows[start::3] for start in range(3)]
            append_input_file(inbox, name, chunks[name][0])
        run_stream()
        for name in table_names:
            append_input_file(inbox, name, chunks[name][1])
            append_input_file(inbox, name, chunks[name][2])
        original_commit = FileSystem.commit

        def commit_then_fail(self, path, text):
            original_commit(self, path, text)
            if f"/{fail_after_table}/" in path:
                raise OSError("the machine went away")

        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(FileSystem, "commit", commit_then_fail)
            run_stream()
        run_stream()

    return run_with_failure


def test_indicator_record_stream_matches_batch(
    spark, seeded, stream, deliver_roughly, awkward_dir
):
    def run_stream():
        indicators.ingest_record_stream(seeded, stream("indicator_records"), LOAD_TIME)

    deliver_roughly(
        ["indicator_records"], run_stream, fail_after_table="raw_indicators"
    )
    assert_matches_sql(
        read_stored_rows(seeded, INDICATOR_MERGE_RULE), awkward_dir, "upsert_indicators"
    )
    incoming_df = read_table(spark, awkward_dir, "indicator_records")
    rejected_df = rejected_records(check_indicators(incoming_df))
    assert collect_sorted_rows(
        seeded.rejected_records("indicator_records").read()
    ) == collect_sorted_rows(rejected_df)

    table = seeded.raw("raw_indicators")
    ids = collect_sorted_rows(table.read(), "id")
    versions = table.versions.current()
    assert len(set(ids)) == len(ids)
    run_stream()
    assert table.versions.current() == versions


def test_cube_stream_matches_batch(spark, seeded, stream, deliver_roughly, awkward_dir):
    def run_stream():
        catalog_df = read_table(spark, awkward_dir, "series_catalog")
        indicators.ingest_cube_stream(
            seeded, stream("stat_cubes"), catalog_df, LOAD_TIME
        )

    deliver_roughly(["stat_cubes"], run_stream, fail_after_table="raw_indicators")
    assert_matches_sql(
        read_stored_rows(seeded, INDICATOR_MERGE_RULE), awkward_dir, "ingest_stat_cubes"
    )
    assert_matches_sql(seeded.mart("cpi_trend").read(), awkward_dir, "stream_cpi_trend")


def test_remittance_file_streams_match_batch(
    seeded, stream, deliver_roughly, awkward_dir
):
    table_names = ["indicator_pages", "remittance_sheets"]

    def run_stream():
        remittances.ingest_remittance_streams(
            seeded, *map(stream, table_names), LOAD_TIME
        )

    deliver_roughly(table_names, run_stream, fail_after_table="raw_remittances")
    assert_matches_sql(
        read_stored_rows(seeded, REMITTANCE_MERGE_RULE),
        awkward_dir,
        "stream_remittance_files",
    )


def test_load_count_stream_matches_batch(
    warehouse, stream, deliver_roughly, awkward_dir
):
    def run_stream():
        monitor.stream_load_counts(
            warehouse, {feed: stream(feed.name) for feed in RECORD_FEEDS}
        )

    deliver_roughly(
        [feed.name for feed in RECORD_FEEDS], run_stream, fail_after_table="load_counts"
    )
    assert_matches_sql(
        monitor.load_counts(warehouse).read(), awkward_dir, "stream_load_monitor"
    )


def test_inflation_alert_stream_matches_batch(
    warehouse, stream, deliver_roughly, awkward_dir
):
    def run_stream():
        alerts.follow_inflation(warehouse, stream("indicator_records"))

    deliver_roughly(
        ["indicator_records"], run_stream, fail_after_table="inflation_readings"
    )
    alerts_df = alerts.inflation_alerts(warehouse).read()
    assert_matches_sql(alerts_df, awkward_dir, "stream_inflation_alerts")


def test_alert_reflects_revised_and_retracted_values(warehouse, stream, inbox):
    table = alerts.inflation_alerts(warehouse)

    def ingest_and_get_alerts(*readings):
        append_input_file(
            inbox,
            "indicator_records",
            (make_incoming_record(seq, INFLATION, *rest) for seq, *rest in readings),
        )
        alerts.follow_inflation(warehouse, stream("indicator_records"))
        return collect_rows_as_text(table.read(), "latest_period", "alert_state")

    assert ingest_and_get_alerts((1, "2026-01", "4"), (5, "2026-03", "4.1")) == [
        ("2026-03-01", "breached")
    ]
    versions = table.versions.current()
    assert ingest_and_get_alerts((2, "2026-03", "1")) == [("2026-03-01", "breached")]
    assert table.versions.current() == versions
    assert ingest_and_get_alerts((6, "2026-03", None)) == [("2026-01-01", "calm")]
    assert ingest_and_get_alerts((7, "2026-01", "..")) == []


def test_year_with_invalid_value_reverts_to_seed_data(spark, stream, inbox, tmp_path):
    seed_rows = [support.make_remittance_row("2022-01-01", 1, ofw_count=3)]
    seed_dir = support.write_tables(tmp_path / "seed", raw_remittances=seed_rows)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)
    append_input_file(inbox, "remittance_sheets", [])

    def ingest_and_read(file_id, series, value):
        body = support.make_page_body([("2022", value), ("2023", value)])
        append_input_file(
            inbox,
            "indicator_pages",
            [support.make_landed_file_row(file_id, body, series.code)],
        )
        file_streams = stream("indicator_pages"), stream("remittance_sheets")
        remittances.ingest_remittance_streams(warehouse, *file_streams, LOAD_TIME)
        return warehouse.read_raw()[1]

    measures = ("remittance_usd", "remittance_pct_gdp", "ofw_count")
    assert (
        collect_rows_as_text(ingest_and_read(5, REMITTANCE_AMOUNT, 7), *measures)
        == [("7", None, None)] * 2
    )
    reverted_df = ingest_and_read(2, REMITTANCE_SHARE, "NaN")
    assert collect_sorted_rows(reverted_df) == collect_sorted_rows(
        read_table(spark, seed_dir, "raw_remittances")
    )
    assert (
        collect_rows_as_text(ingest_and_read(3, REMITTANCE_SHARE, 8), *measures)
        == [("7", "8", None)] * 2
    )


def test_late_stale_data_does_not_overwrite_batch_correction(
    spark, warehouse, stream, inbox, tmp_path
):
    def make_input_tables(seq, value):
        page = support.make_page_body([("2023", value)])
        cube = support.make_cube_body({"Time": ["2026M01"]}, [value])
        return {
            "indicator_records": [
                make_incoming_record(seq, INFLATION, "2026-01", str(value))
            ],
            "stat_cubes": [support.make_landed_file_row(seq, cube, PRICE_INDEX.code)],
            "indicator_pages": [
                support.make_landed_file_row(seq, page, REMITTANCE_AMOUNT.code)
            ],
            "remittance_sheets": [
                support.make_landed_file_row(seq, f"2026,Jan,{value}")
            ],
        }

    catalog = {"series_catalog": [support.make_catalog_row(PRICE_INDEX)]}
    batch_dir = support.write_tables(
        tmp_path / "batch", **catalog, **make_input_tables(10, 9)
    )
    ingest.load(
        warehouse, LandedFiles.from_tables(spark, batch_dir), ingest.LoadOptions()
    )
    corrections_df = read_table(spark, batch_dir, "indicator_records")
    records.upsert_records(warehouse, INDICATOR_FEED, corrections_df)
    expected = [collect_sorted_rows(df) for df in warehouse.read_raw()]
    assert [len(rows) for rows in expected] == [2, 2]

    for name, stale_rows in make_input_tables(5, 1).items():
        append_input_file(inbox, name, stale_rows)
    indicators.ingest_record_stream(warehouse, stream("indicator_records"))
    catalog_df = read_table(spark, batch_dir, "series_catalog")
    indicators.ingest_cube_stream(warehouse, stream("stat_cubes"), catalog_df)
    file_streams = stream("indicator_pages"), stream("remittance_sheets")
    remittances.ingest_remittance_streams(warehouse, *file_streams)
    assert [collect_sorted_rows(df) for df in warehouse.read_raw()] == expected


def test_micro_batch_reads_only_affected_state_partitions(warehouse, stream, inbox):
    def ingest_batch(seq, area_years):
        readings, pages = [], []
        for area_id, year in area_years:
            overrides = {
                "area_id": area_id,
                "landed_at": support.LANDED_AT + timedelta(days=area_id),
            }
            readings.append(
                make_incoming_record(
                    seq + area_id, INFLATION, f"{year}-01", str(seq), **overrides
                )
            )
            body = support.make_page_body([(str(year), seq)])
            pages.append(
                support.make_landed_file_row(
                    seq + area_id, body, REMITTANCE_AMOUNT.code, **overrides
                )
            )
        append_input_file(inbox, "indicator_records", readings)
        append_input_file(inbox, "indicator_pages", pages)
        indicators.ingest_record_stream(warehouse, stream("indicator_records"))
        alerts.follow_inflation(warehouse, stream("indicator_records"))
        monitor.stream_load_counts(
            warehouse, {INDICATOR_FEED: stream("indicator_records")}
        )
        file_streams = stream("indicator_pages"), stream("remittance_sheets")
        remittances.ingest_remittance_streams(warehouse, *file_streams)

    def list_partition_files():
        return set(Path(warehouse.root).glob("*/version=*/*=*/**/*.parquet"))

    append_input_file(inbox, "remittance_sheets", [])
    ingest_batch(100, [(1, 2020)])
    initial_files = list_partition_files()
    ingest_batch(200, [(2, 2021), (4, 2022)])
    unrelated_files = list_partition_files() - initial_files
    assert (
        len({file.relative_to(warehouse.root).parts[0] for file in unrelated_files})
        == 6
    )
    # Corrupt these files so that any scan of another area's, year's or day's state fails.
    for file in unrelated_files:
        file.write_bytes(b"unreadable")
    ingest_batch(300, [(1, 2020)])
    updated_df = warehouse.raw("raw_indicators").read(["/source=PSA/year=2020"])
    assert collect_sorted_rows(updated_df, "value") == [(300,)]
