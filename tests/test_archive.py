"""Tests for the daily archive: lossless copies, partition overwrites, and batch and stream replay."""

from datetime import UTC, date, datetime

import pytest

from macroseries.cli import main
from macroseries.jobs.archive import (
    SEQUENCE_COLUMNS,
    archive_days,
    list_archived_days,
    build_manifest,
)
from macroseries.sources.tables import DayRange, read_table
from macroseries.vocabulary import GDP
from tests.support import (
    make_catalog_row,
    make_landed_file_row,
    make_page_body,
    make_incoming_record,
    collect_sorted_rows,
    collect_scan_metrics,
    collect_rows_as_text,
    write_tables,
)

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))
END_OF_DAY_1 = datetime(2026, 3, 1, 23, 59, 59, 999_999, tzinfo=UTC)
START_OF_DAY_2 = datetime(2026, 3, 2, tzinfo=UTC)
NOON_OF_DAY_3 = datetime(2026, 3, 3, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory):
    correction = make_incoming_record(9, GDP, "2024", "100", landed_at=END_OF_DAY_1)
    return write_tables(
        tmp_path_factory.mktemp("landed"),
        series_catalog=[make_catalog_row(GDP)],
        indicator_records=[
            correction,
            correction,
            make_incoming_record(5, GDP, "2024", "1", landed_at=START_OF_DAY_2),
            make_incoming_record(
                6, GDP, "never", None, area_id=2, landed_at=START_OF_DAY_2
            ),
            make_incoming_record(12, GDP, "2025", "200", landed_at=NOON_OF_DAY_3),
        ],
        indicator_pages=[
            make_landed_file_row(
                1, make_page_body([("2020", 7)]), GDP.code, landed_at=END_OF_DAY_1
            ),
            make_landed_file_row(
                2, make_page_body([("2021", 8)]), GDP.code, landed_at=NOON_OF_DAY_3
            ),
        ],
        remittance_sheets=[
            make_landed_file_row(3, "\N{BYTE ORDER MARK}é", landed_at=END_OF_DAY_1),
            make_landed_file_row(4, None, landed_at=START_OF_DAY_2),
            make_landed_file_row(5, "", landed_at=START_OF_DAY_2),
        ],
    )


@pytest.fixture(scope="module")
def archive(spark, landed_dir, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    archive_days(spark, landed_dir, archive_dir)
    return archive_dir


def test_archive_preserves_rows_and_partitions_by_utc_landing_date(
    spark, landed_dir, archive
):
    for table_name in SEQUENCE_COLUMNS:
        archived_df, source_df = (
            read_table(spark, data_dir, table_name)
            for data_dir in (archive, landed_dir)
        )
        assert archived_df.schema == source_df.schema and collect_sorted_rows(
            archived_df
        ) == collect_sorted_rows(source_df)
    assert collect_rows_as_text(
        build_manifest(spark, archive).filter("table_name != 'indicator_pages'")
    ) == [
        ("indicator_records", "2026-03-01", 2, 1, 9, 9, 0),
        ("indicator_records", "2026-03-02", 2, 2, 5, 6, 0),
        ("indicator_records", "2026-03-03", 1, 1, 12, 12, 0),
        ("remittance_sheets", "2026-03-01", 1, 1, 3, 3, 5),
        ("remittance_sheets", "2026-03-02", 2, 1, 4, 5, 0),
    ]


def test_day_range_prunes_partitions(spark, archive):
    single_day_df = read_table(
        spark, archive, "indicator_records", DayRange(SECOND, SECOND)
    )
    assert collect_scan_metrics(single_day_df) == {"files": 1, "rows": 2}
    first_two_days_df = read_table(
        spark, archive, "indicator_records", DayRange(last=SECOND)
    )
    assert collect_scan_metrics(first_two_days_df) == {"files": 2, "rows": 4}


def test_rearchiving_a_day_overwrites_only_that_partition(spark, landed_dir, tmp_path):
    archive_dir = str(tmp_path / "archive")
    main(
        [
            "archive",
            "--input",
            landed_dir,
            "--target",
            archive_dir,
            "--days",
            str(FIRST),
            str(SECOND),
        ]
    )
    assert list_archived_days(spark, archive_dir) == [FIRST, SECOND]
    initial_manifest = collect_sorted_rows(build_manifest(spark, archive_dir))
    archive_days(spark, landed_dir, archive_dir, DayRange(last=SECOND))
    assert collect_sorted_rows(build_manifest(spark, archive_dir)) == initial_manifest

    landed_at_by_seq = {20: END_OF_DAY_1, 21: START_OF_DAY_2, 22: NOON_OF_DAY_3}
    records = [
        make_incoming_record(seq, GDP, "2024", "1", landed_at=ts)
        for seq, ts in landed_at_by_seq.items()
    ]
    new_input_dir = write_tables(tmp_path / "later", indicator_records=records)
    archive_days(spark, new_input_dir, archive_dir, DayRange(first=SECOND))
    archived_df = read_table(spark, archive_dir, "indicator_records")
    assert collect_sorted_rows(archived_df, "seq") == [(9,), (9,), (21,), (22,)]
    assert read_table(spark, archive_dir, "remittance_sheets").count() == 3


def test_batch_loads_read_requested_days_from_archive(warehouse, archive):
    path_args = ["--warehouse", warehouse.root, "--input", archive]
    main(["ingest", *path_args, "--days", str(SECOND), str(THIRD), "--skip-marts"])
    assert collect_sorted_rows(warehouse.read_raw()[0], "value") == [(8,)]
    main(["top-up", *path_args, "--day", str(THIRD)])
    assert collect_sorted_rows(warehouse.read_raw()[0], "value") == [(8,), (200,)]


def test_stream_replays_one_micro_batch_per_day_then_resumes_from_checkpoint(
    warehouse, archive, tmp_path
):
    follow_args = [
        "follow",
        "records",
        "--warehouse",
        warehouse.root,
        "--input",
        archive,
    ]

    def count_micro_batches():
        return len(list(tmp_path.glob("warehouse/checkpoints/*/commits/[0-9]*")))

    for _ in range(2):
        main([*follow_args, "--replay", str(FIRST), str(SECOND)])
        assert count_micro_batches() == 2 and collect_sorted_rows(
            warehouse.read_raw()[0], "value"
        ) == [(100,)]
    main(follow_args)
    assert count_micro_batches() == 3 and collect_sorted_rows(
        warehouse.read_raw()[0], "value"
    ) == [(100,), (200,)]


def test_replay_skips_days_with_no_rows_for_table(warehouse, archive):
    path_args = ["--warehouse", warehouse.root, "--input", archive]
    main(["follow", "remittances", *path_args, "--replay", str(SECOND), str(THIRD)])
    assert collect_sorted_rows(warehouse.rejected_items().read(), "file_id") == [
        (4,),
        (5,),
    ]


def test_replay_rejects_non_archive_input(warehouse, landed_dir):
    path_args = ["--warehouse", warehouse.root, "--input", landed_dir]
    with pytest.raises(FileNotFoundError, match="no archived day"):
        main(["follow", "records", *path_args, "--replay", str(FIRST), str(THIRD)])
