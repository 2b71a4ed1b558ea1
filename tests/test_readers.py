"""Test the page, cube and sheet readers. All file bodies, including corrupt ones, are synthetic."""

import csv
import io
import json
from random import Random

import pytest

from macroseries import schemas
from macroseries.sources import cubes, items, pages, sheets
from macroseries.sources.landing import LandedFiles, identified, get_unrecognized_files
from macroseries.vocabulary import GDP, PRICE_INDEX, REMITTANCE_AMOUNT, REMITTANCE_SHARE
from tests.support import (
    make_catalog_row,
    make_cube_body,
    make_df,
    make_landed_file_row,
    make_page_body,
    collect_sorted_rows,
    collect_rows_as_text,
)

MONTHS = ["2023-10", "2023M11", "2023-12"]
CUBE_DIMENSIONS = {"Geolocation": ["Whole area", "Capital"], "Time": MONTHS}
CUBE_VALUES = [120.0, "..", 121.5, 130.0, 130.5, 131.0]


@pytest.fixture
def catalog(spark):
    return make_df(
        spark,
        schemas.SERIES_CATALOG_SCHEMA,
        [make_catalog_row(GDP), make_catalog_row(PRICE_INDEX)],
    )


def landed(spark, schema, series_code, *bodies):
    return make_df(
        spark,
        schema,
        (
            make_landed_file_row(file_id, body, series_code)
            for file_id, body in enumerate(bodies)
        ),
    )


def test_malformed_pages_yield_no_points(spark):
    valid_body = make_page_body([("2023", 1)])
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "]",
        valid_body + " x",
        valid_body + "," + valid_body,
        "<html></html>",
    ]
    malformed_bodies += [
        '{"error": 1}',
        "[{}]",
        "[{}, null]",
        '[{}, {"date": "2023", "value": 1}]',
    ]
    malformed_bodies += [
        valid_body.replace('"', "'"),
        '[{}, [{"date": "2023", "value": NaN}]]',
    ]
    malformed_bodies += [
        valid_body + ",null] <html>",
        json.dumps([{}, '[{"date": "2023", "value": 1}]']),
    ]
    files_df = landed(
        spark,
        schemas.INDICATOR_PAGES_SCHEMA,
        GDP.code,
        f"\n {valid_body}\r\n",
        *malformed_bodies,
    )
    assert collect_rows_as_text(
        pages.read_points(files_df), "file_id", "date_text", "value"
    ) == [(0, "2023", "1")]


def generate_corrupted_bodies(body):
    """Return every truncation of the body, plus random single-character edits of it."""
    rng = Random(2)
    variants = [body[:end] for end in range(len(body))]
    for _ in range(3000):
        pos = rng.randrange(len(body) + 1)
        replacement = rng.choice(["", *'[]{},:"\\0 x\n'])
        variants.append(body[:pos] + replacement + body[pos + rng.randint(0, 1) :])
    return variants


def loaded(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def test_corrupt_body_detection_matches_python_json_parser(spark):
    bodies = generate_corrupted_bodies(make_page_body([("2023", 1.5), ("2022", None)]))
    parsed_df = pages.parse_pages(
        landed(spark, schemas.INDICATOR_PAGES_SCHEMA, GDP.code, *bodies)
    )
    assert collect_sorted_rows(parsed_df.filter("points IS NOT NULL"), "file_id") == [
        (file_id,)
        for file_id, page in enumerate(map(loaded, bodies))
        if isinstance(page, list) and len(page) > 1 and isinstance(page[1], list)
    ]
    bodies = generate_corrupted_bodies(make_cube_body(CUBE_DIMENSIONS, CUBE_VALUES))
    audit_df = cubes.audit_layout(
        landed(spark, schemas.STAT_CUBES_SCHEMA, "ANY", *bodies)
    )
    readable_flags = [
        verdict != "unreadable"
        for _, verdict in collect_sorted_rows(audit_df, "file_id", "verdict")
    ]
    assert readable_flags == [isinstance(loaded(body), dict) for body in bodies]


def test_points_of_any_json_type_keep_their_position(spark):
    points = [
        {"value": 2.5, "nested": {"date": "1"}, "date": 2023},
        7,
        None,
        [],
        {"value": [1]},
    ]
    points += ['{"date": "2023", "value": 1}', {"date": '["2023"]', "value": "{}"}]
    body = json.dumps([None, points, 0], indent=1)
    files_df = landed(spark, schemas.INDICATOR_PAGES_SCHEMA, GDP.code, body)
    assert collect_rows_as_text(
        pages.read_points(files_df), "pos", "date_text", "value", "value_status"
    ) == [
        (0, "2023", "2.5", "ok"),
        (1, None, None, "missing"),
        (2, None, None, "missing"),
        (3, None, None, "missing"),
        (4, None, None, "unreadable"),
        (5, None, None, "missing"),
        (6, '["2023"]', None, "unreadable"),
    ]


def test_invalid_points_are_rejected_without_dropping_valid_points(spark, catalog):
    points = [
        ("2023 ", 5),
        ("2022", ".."),
        ("2021", None),
        ("1990", 1),
        ("x", 1),
        ("2020", 1e14),
    ]
    file_rows = [
        make_landed_file_row(1, make_page_body(points), GDP.code),
        make_landed_file_row(2, "[", GDP.code),
    ]
    file_rows.append(
        make_landed_file_row(3, make_page_body(points[:1]), PRICE_INDEX.code)
    )
    validated_df = pages.validate_points(
        make_df(spark, schemas.INDICATOR_PAGES_SCHEMA, file_rows), catalog
    )
    assert collect_rows_as_text(
        pages.indicator_records(validated_df), "period_date", "value"
    ) == [
        ("2022-01-01", None),
        ("2023-01-01", "5"),
    ]
    assert collect_sorted_rows(
        pages.get_rejected_points(validated_df), "file_id", "pos", "reject_reason"
    ) == [
        (1, 2, "missing_value"),
        (1, 3, "early_year"),
        (1, 4, "bad_date"),
        (1, 5, "invalid_value"),
        (2, None, "unreadable_file"),
        (3, 0, "unlisted_series"),
    ]


def test_remittance_measures_are_merged_by_year(spark):
    amounts = [("2020", 1), ("2020", 1e15), ("2021", 2), ("2022", 3), ("2023", 4)]
    file_rows = [
        make_landed_file_row(1, make_page_body(amounts), REMITTANCE_AMOUNT.code),
        make_landed_file_row(
            2, make_page_body([("2021", None), ("2023", "..")]), REMITTANCE_AMOUNT.code
        ),
        make_landed_file_row(
            3,
            make_page_body([("2021", 8.84994999), ("2022", 1e6)]),
            REMITTANCE_SHARE.code,
        ),
    ]
    points_df = pages.validate_remittance_points(
        make_df(spark, schemas.INDICATOR_PAGES_SCHEMA, file_rows)
    )
    annual_df = pages.validate_annual_remittances(pages.get_latest_measures(points_df))
    columns = ("period_date", "remittance_usd", "remittance_pct_gdp")
    assert collect_rows_as_text(pages.remittance_records(annual_df), *columns) == [
        ("2020-01-01", "1000000000000000", None),
        ("2021-01-01", "2", "8.8499"),
    ]
    assert collect_sorted_rows(
        pages.get_rejected_years(annual_df), "period_text", "file_id", "reject_reason"
    ) == [
        ("2022", 3, "invalid_share"),
        ("2023", 2, "no_measure"),
    ]


def test_cube_reader_selects_first_geography_in_document_order(spark, catalog):
    unwrapped_body = make_cube_body(CUBE_DIMENSIONS, CUBE_VALUES, wrap=False)
    bodies = [
        make_cube_body(CUBE_DIMENSIONS, CUBE_VALUES),
        unwrapped_body,
        '{"dataset": {}, ' + unwrapped_body[1:],
    ]
    files_df = landed(spark, schemas.STAT_CUBES_SCHEMA, PRICE_INDEX.code, *bodies)
    validated_df = cubes.validate_series(files_df, catalog)
    expected_series = [
        ("2023-10-01", "120"),
        ("2023-11-01", None),
        ("2023-12-01", "121.5"),
    ]
    assert collect_rows_as_text(
        items.indicator_records(validated_df), "file_id", "period_date", "value"
    ) == [
        (file_id, *observation)
        for file_id in range(3)
        for observation in expected_series
    ]


def test_audit_classifies_cube_layouts(spark):
    valid_body = make_cube_body(CUBE_DIMENSIONS, CUBE_VALUES, wrap=False)
    expected_verdicts = {
        valid_body: "ok",
        make_cube_body({"Time": MONTHS, "GEO": ["Whole area"]}, [1, 2, 3]): "ok",
        make_cube_body(
            dict(reversed(CUBE_DIMENSIONS.items())), CUBE_VALUES
        ): "time_not_last",
        make_cube_body(CUBE_DIMENSIONS, [1, 2]): "wrong_length",
        make_cube_body(CUBE_DIMENSIONS, {"0": 1}): "wrong_length",
        make_cube_body({"Time": []}, []): "no_labels",
        make_cube_body({"Fecha": MONTHS}, [1, 2, 3]): "no_time",
        '{"dataset": {"label": "other"}, ' + valid_body[1:]: "no_time",
        "{}": "no_time",
        f"[{valid_body}]": "unreadable",
        valid_body + "}": "unreadable",
        valid_body + ",null] <html>": "unreadable",
        make_cube_body(CUBE_DIMENSIONS, json.dumps(CUBE_VALUES)): "wrong_length",
        json.dumps({"dataset": valid_body}): "no_time",
        valid_body.replace('["Geolocation", "Time"]', r'"\n[\"Time\"]"'): "no_time",
        make_cube_body({"Géo": ["[all]"], "Time": MONTHS}, [1, "{}", 3]): "ok",
        None: "unreadable",
    }
    audit_df = cubes.audit_layout(
        landed(spark, schemas.STAT_CUBES_SCHEMA, "ANY", *expected_verdicts)
    )
    assert collect_sorted_rows(audit_df, "file_id", "verdict") == list(
        enumerate(expected_verdicts.values())
    )


def test_cell_periods_are_resolved_by_code_not_position(spark):
    time_dim = {
        "category": {
            "index": {"b": 0, "a": 1, "c": 2},
            "label": {"a": "2021", "b": "2020"},
        }
    }
    geo_dim = {"category": {"index": {"X": 0, "": 1}}}
    dimensions = {"id": ["Year", "Geo"], "Year": time_dim, "Geo": geo_dim}
    cube = {"dimension": dimensions, "value": [*range(6)]}
    cells_df = cubes.flatten_cells(
        landed(spark, schemas.STAT_CUBES_SCHEMA, "ANY", json.dumps(cube))
    )
    assert collect_rows_as_text(cells_df, "value", "member_codes", "period_date") == [
        ("0", "b|X", "2020-01-01"),
        ("1", "b|", "2020-01-01"),
        ("2", "a|X", "2021-01-01"),
        ("3", "a|", "2021-01-01"),
        ("4", "c|X", None),
        ("5", "c|", None),
    ]


def test_sheet_parsing_matches_python_csv_reader(spark):
    rng = Random(6)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "12", " ", "é"]
    bodies = ["".join(rng.choices(tokens, k=rng.randint(0, 25))) for _ in range(2000)]
    bodies.append('2023,1,5,"' + 'long ""remark""\n' * 5000 + '"' + ",x" * 20_000)
    expected = []
    for file_id, body in enumerate(bodies):
        csv_rows = [
            cells for cells in csv.reader(io.StringIO(body, newline="")) if cells
        ]
        expected += [
            (file_id, pos, *[*cells, None, None][:3])
            for pos, cells in enumerate(csv_rows)
        ]
    parsed_df = sheets.read_rows(
        landed(spark, schemas.REMITTANCE_SHEETS_SCHEMA, "", *bodies)
    )
    columns = ("file_id", "pos", "year_text", "month_text", "value_text")
    assert (
        collect_sorted_rows(parsed_df.filter("pos IS NOT NULL"), *columns) == expected
    )


def test_sheet_rows_are_numbered_after_dropping_invalid_rows(spark):
    lines = [
        "2022,Jan,2800.5",
        "1995,Jan,1",
        ",Feb,2",
        "2022,Sept,3",
        "2022,3,N/A",
        "2022,4,1",
    ]
    body = "\N{BYTE ORDER MARK}" + "\n".join(lines)
    validated_df = sheets.validate_rows(
        landed(spark, schemas.REMITTANCE_SHEETS_SCHEMA, "", body, None)
    )
    records_df = sheets.number_records(sheets.remittance_records(validated_df))
    assert collect_rows_as_text(
        records_df, "row_no", "period_date", "remittance_usd"
    ) == [
        (1, "2022-01-01", "2800500000"),
        (2, "2022-04-01", "1000000"),
    ]


def test_reads_landed_files_from_partitioned_directories(spark, catalog, tmp_path):
    partition_prefix = "area_id=7/country_code=PH/series_code="
    body_by_path = {
        f"pages/{partition_prefix}{GDP.code}/fetch_id=3/page_no=2/41.json": make_page_body(
            [("2023", 5)]
        ),
        f"cubes/{partition_prefix}{PRICE_INDEX.code}/doc_kind=data/42.json": make_cube_body(
            CUBE_DIMENSIONS, CUBE_VALUES
        ),
        "sheets/area_id=7/43.csv": "\N{BYTE ORDER MARK}2022,Jan,1,é\r\n",
        "sheets/README.txt": "2022,Feb,1",
    }
    for path, body in body_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(body.encode())
    files = LandedFiles.from_folder(spark, str(tmp_path), catalog)

    metadata_cols = (
        "file_id",
        "area_id",
        "country_code",
        "series_code",
        "fetch_id",
        "page_no",
    )
    assert collect_sorted_rows(files.pages, *metadata_cols) == [
        (41, 7, "PH", GDP.code, 3, 2)
    ]
    assert (
        pages.indicator_records(pages.validate_points(files.pages, catalog)).count()
        == 1
    )
    assert (
        items.indicator_records(cubes.validate_series(files.cubes, catalog)).count()
        == 3
    )
    assert collect_sorted_rows(
        get_unrecognized_files(files.sheets), "reject_reason"
    ) == [("no_file_id_in_path",)]
    monthly_df = sheets.remittance_records(
        sheets.validate_rows(identified(files.sheets))
    )
    assert collect_rows_as_text(monthly_df, "file_id", "area_id", "period_date") == [
        (43, 7, "2022-01-01")
    ]


def test_missing_paths_yield_empty_dataframes(spark, catalog, tmp_path):
    for files in (
        LandedFiles.from_folder(spark, str(tmp_path / "absent"), catalog),
        LandedFiles.from_tables(spark, str(tmp_path)),
    ):
        assert files.pages.isEmpty() and files.cubes.isEmpty()
        assert sheets.validate_rows(files.sheets).isEmpty()
