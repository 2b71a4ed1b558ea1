"""Tests for loading sheets from a list of file paths."""

from macroseries.cli import main
from macroseries.jobs.downloads import load_sheets
from macroseries.schemas import DOWNLOAD_LIST_SCHEMA
from macroseries.sources.listed import build_download_list, read_listed_files
from macroseries.warehouse.store import Warehouse
from tests.support import (
    make_df,
    make_monthly_total_rows,
    collect_sorted_rows,
    collect_rows_as_text,
    write_tables,
)

AUDIT_COLUMNS = ("position", "status", "records", "inserted", "updated", "superseded")


def test_file_names_are_treated_literally(spark, tmp_path):
    names = [
        "_a.csv",
        ".b",
        "c[1]{2}*.csv",
        "d, e (3).csv",
        "f%20#?.gz",
        "12:30.csv",
        "é\\.csv",
    ]
    for name in names:
        (tmp_path / name).write_text(name, encoding="utf-8")
    download_list_df = build_download_list(
        spark, [(str(tmp_path / name), 1) for name in names]
    )
    assert collect_sorted_rows(
        read_listed_files(download_list_df), "position", "body"
    ) == list(enumerate(names, start=1))


def test_body_is_null_for_non_file_paths(spark, tmp_path):
    (tmp_path / "empty").touch()
    # These bytes are deliberately invalid UTF-8.
    (tmp_path / "latin").write_bytes(b"caf\xe9")
    paths = [f"{tmp_path}/empty", f"file://{tmp_path}/latin", f"{tmp_path}/absent"]
    paths += [str(tmp_path), f"{tmp_path}/empty/below", "relative.csv", None]
    rows = ({"position": position, "path": path} for position, path in enumerate(paths))
    bodies = collect_sorted_rows(
        read_listed_files(make_df(spark, DOWNLOAD_LIST_SCHEMA, rows)),
        "position",
        "body",
    )
    assert [body for _, body in bodies] == [
        "",
        "caf\N{REPLACEMENT CHARACTER}",
        *[None] * 5,
    ]


def test_load_sheets_audits_every_file_and_record(spark, tmp_path, caplog):
    seed_rows = [
        *make_monthly_total_rows({"2024-01": 1}, id=70),
        *make_monthly_total_rows({"2024-02": 2}, id=71, country_destination="all"),
    ]
    seed_dir = write_tables(tmp_path / "seed", raw_remittances=seed_rows)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)
    sheets = {
        "9.csv": (1, "Year,Month,Total\n2024,Jan,3\n2024,Feb,4\n2024,Feb,5"),
        "1.csv": (1, "2024,Jan,6"),
        "gone.csv": (1, None),
        "empty.csv": (1, ""),
        "nowhere.csv": (None, "2024,Jan,7"),
        "other.csv": (2, "2024,Jan,8"),
    }
    for name, (_, body) in sheets.items():
        if body is not None:
            (tmp_path / name).write_text(body)
    downloads = [
        (str(tmp_path / name), area_id) for name, (area_id, _) in sheets.items()
    ]

    assert collect_sorted_rows(
        load_sheets(warehouse, build_download_list(spark, downloads)), *AUDIT_COLUMNS
    ) == [
        (1, "loaded", 3, 1, 0, 2),
        (2, "loaded", 1, 0, 1, 0),
        (3, "missing", 0, 0, 0, 0),
        (4, "no_records", 0, 0, 0, 0),
        (5, "no_area", 0, 0, 0, 0),
        (6, "loaded", 1, 1, 0, 0),
    ]
    assert "1 listed files are missing" in caplog.text and "gone.csv" in caplog.text
    remittances_df = warehouse.read_raw()[1]
    assert collect_rows_as_text(
        remittances_df,
        "area_id",
        "period_date",
        "country_destination",
        "remittance_usd",
    ) == [
        (1, "2024-01-01", "ALL", "6000000"),
        (1, "2024-02-01", "ALL", "5000000"),
        (1, "2024-02-01", "all", "2"),
        (2, "2024-01-01", "ALL", "8000000"),
    ]
    assert collect_sorted_rows(remittances_df.filter("id = 70"), "remittance_usd") == [
        (6_000_000,)
    ]
    assert collect_sorted_rows(
        warehouse.rejected_downloads().read(), "path", "pos", "reject_reason"
    ) == [
        (f"file:{tmp_path}/9.csv", 0, "bad_year"),
        (f"file:{tmp_path}/empty.csv", None, "no_records"),
        (f"file:{tmp_path}/nowhere.csv", None, "no_area"),
    ]


def test_corrected_file_is_removed_from_quarantine(spark, warehouse, tmp_path):
    sheet = tmp_path / "download.csv"
    load_args = ["load-sheets", "--warehouse", warehouse.root]
    sheet.write_text("2009,Jan,1")
    main([*load_args, "--sheet", str(sheet), "7", "--start-year", "2010"])
    quarantine = warehouse.rejected_downloads()
    assert collect_sorted_rows(quarantine.read(), "reject_reason") == [
        ("early_year",),
        ("no_records",),
    ]

    sheet.write_text("2010,Jan,1")
    build_download_list(spark, [(str(sheet), 7)] * 2).write.parquet(
        str(tmp_path / "list")
    )
    main(
        [
            *load_args,
            "--list",
            str(tmp_path / "list"),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert quarantine.read().isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), *AUDIT_COLUMNS
    ) == [
        (1, "loaded", 1, 0, 0, 1),
        (2, "loaded", 1, 1, 0, 0),
    ]


def test_empty_download_list_loads_nothing(spark, warehouse):
    assert load_sheets(warehouse, build_download_list(spark, [])).isEmpty()
    assert warehouse.read_raw()[1].isEmpty()
