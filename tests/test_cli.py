"""End-to-end tests for the command-line interface."""

import os
from datetime import UTC, datetime

import pytest

from macroseries.cli import main
from macroseries.streaming.alerts import inflation_alerts
from macroseries.vocabulary import PRICE_INDEX
from macroseries.warehouse.store import Warehouse
from tests.support import assert_matches_sql, make_cube_body, collect_sorted_rows


def test_end_to_end_workflow(spark, awkward_dir, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    warehouse_args = ["--warehouse", root]
    warehouse = Warehouse(spark, root)

    initial_load_args = ["--seed", awkward_dir, "--loaded-at", "2026-06-01T08:00"]
    main(["ingest", *warehouse_args, "--input", awkward_dir, *initial_load_args])
    assert_matches_sql(
        warehouse.tables().economic_dashboard, awkward_dir, "ingest_all_sources"
    )

    main(["top-up", *warehouse_args, "--input", awkward_dir, "--day", "2026-03-01"])
    main(["follow", "alerts", *warehouse_args, "--input", awkward_dir])
    assert_matches_sql(
        inflation_alerts(warehouse).read(), awkward_dir, "stream_inflation_alerts"
    )

    output_path = str(tmp_path / "answer")
    query = "SELECT DISTINCT area_id FROM gdp_trend WHERE area_id = :area"
    main(
        [
            "sql",
            query,
            "--parameter",
            "area",
            "2",
            *warehouse_args,
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(2,)]

    main(
        [
            "export",
            *warehouse_args,
            "--target",
            str(tmp_path / "exports"),
            "--years",
            "2020",
            "2021",
        ]
    )
    main(["status", *warehouse_args])
    stdout = capsys.readouterr().out
    assert "cpi_trend_2020_2021" in stdout and "raw_remittances" in stdout

    with pytest.raises(ValueError, match="Confirm"):
        main(["reset", *warehouse_args])
    main(["reset", *warehouse_args, "--confirm"])
    assert all(df.isEmpty() for df in warehouse.read_raw())


def test_follow_cubes_keeps_newer_values_when_older_file_arrives_late(
    warehouse, awkward_dir, tmp_path
):
    partition_path = (
        f"area_id=7/country_code=PH/series_code={PRICE_INDEX.code}/doc_kind=data"
    )
    partition_dir = tmp_path / "landing" / "cubes" / partition_path
    partition_dir.mkdir(parents=True)
    path_args = ["--warehouse", warehouse.root, "--landing", str(tmp_path / "landing")]
    for file_id, values in ((9, [100]), (8, [99, 101])):
        file = partition_dir / f"{file_id}.json"
        file.write_text(make_cube_body({"Time": ["2026M01", "2026M02"]}, values))
        mtime = datetime(2026, file_id, 1, tzinfo=UTC).timestamp()
        os.utime(file, (mtime, mtime))
        main(["follow", "cubes", "--input", awkward_dir, *path_args])
    assert collect_sorted_rows(
        warehouse.tables().cpi_trend, "area_id", "cpi_index"
    ) == [(7, 100), (7, 101)]


def test_ingest_quarantines_invalid_paths_but_loads_single_sheet_with_any_name(
    warehouse, tmp_path, caplog
):
    sheet = tmp_path / "sheets" / "area_id=7" / "monthly_remittances.csv"
    sheet.parent.mkdir(parents=True)
    sheet.write_text("Year,Month,Total\n2024,Jan,2.5\n")
    ingest_args = [
        "ingest",
        "--warehouse",
        warehouse.root,
        "--input",
        str(tmp_path),
        "--skip-marts",
    ]

    main([*ingest_args, "--source", "BSP", "--sheets", str(tmp_path / "sheets")])
    assert "Quarantined 1 files" in caplog.text and warehouse.read_raw()[1].isEmpty()
    assert collect_sorted_rows(
        warehouse.stray_files().read(), "path", "reject_reason"
    ) == [(f"file:{sheet}", "no_file_id_in_path")]

    download = tmp_path / "download.csv"
    download.write_text(sheet.read_text())
    main([*ingest_args, "--source", "BSP", "--sheets", str(download), "--area", "9"])
    assert collect_sorted_rows(
        warehouse.read_raw()[1], "area_id", "remittance_usd"
    ) == [(9, 2_500_000)]


def test_follow_tolerates_missing_directories_and_quarantines_invalid_paths(
    warehouse, tmp_path
):
    path_args = ["--warehouse", warehouse.root, "--landing", str(tmp_path / "landing")]
    follow_args = ["follow", "remittances", "--input", str(tmp_path), *path_args]
    main(follow_args)
    partition_dir = tmp_path / "landing" / "sheets" / "area_id=7"
    partition_dir.mkdir(parents=True)
    for file in (partition_dir / "1.csv", partition_dir.parent / "2.csv"):
        file.write_text("2024,Jan,2.5")
    main(follow_args)
    assert collect_sorted_rows(warehouse.read_raw()[1], "area_id") == [(7,)]
    assert collect_sorted_rows(warehouse.stray_files().read(), "reject_reason") == [
        ("no_area_id_in_path",)
    ]


def test_runs_named_query(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "series_gaps",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path / "gaps"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")), awkward_dir, "series_gaps"
    )


def test_unknown_source_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--warehouse", "w", "--input", "i", "--source", "IMF"])
    assert "invalid choice" in capsys.readouterr().err
