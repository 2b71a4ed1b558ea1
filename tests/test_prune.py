"""Test pruning of landed files: per-file verdicts, and that retained files rebuild the same tables."""

import pytest

from macroseries.cli import main
from macroseries.jobs.prune import prune_files
from macroseries.jobs.queries import prune_landed_files, rebuild_from_files
from macroseries.sources.landing import LANDING_SUBDIRS, LandedFiles
from macroseries.sources.tables import read_table
from macroseries.vocabulary import GDP, PRICE_INDEX, REMITTANCE_AMOUNT
from tests.support import (
    assert_matches_sql,
    make_catalog_row,
    make_cube_body,
    make_landed_file_row,
    make_page_body,
    collect_sorted_rows,
)

VERDICT_COLUMNS = ("file_id", "figures", "winners", "verdict")


def test_file_is_retained_if_it_has_latest_version_of_any_observation(ask):
    dimensions = {"Time": ["2026M01"]}
    # The malformed body and invalid values are synthetic test data.
    verdicts = ask(
        "prune_landed_files",
        series_catalog=[make_catalog_row(GDP), make_catalog_row(PRICE_INDEX)],
        indicator_pages=[
            make_landed_file_row(
                1, make_page_body([("2020", 1), ("2021", 2), ("1999", 3)]), GDP.code
            ),
            make_landed_file_row(2, make_page_body([("2021", 4)]), GDP.code),
            make_landed_file_row(
                3,
                make_page_body([("2020", "NaN"), ("2021", 5), ("2021", "..")]),
                GDP.code,
            ),
            make_landed_file_row(4, make_page_body([("2021", 6)]), GDP.code, area_id=2),
            make_landed_file_row(
                5, make_page_body([("2021", 7)]), REMITTANCE_AMOUNT.code
            ),
            make_landed_file_row(
                6, make_page_body([("2021", "NaN")]), REMITTANCE_AMOUNT.code
            ),
            make_landed_file_row(
                7, make_page_body([("2021", None)]), REMITTANCE_AMOUNT.code
            ),
            make_landed_file_row(8, "[{", GDP.code),
        ],
        stat_cubes=[
            make_landed_file_row(11, make_cube_body(dimensions, [1]), PRICE_INDEX.code),
            make_landed_file_row(
                12, make_cube_body(dimensions, [None]), PRICE_INDEX.code
            ),
            make_landed_file_row(
                13,
                make_cube_body(dimensions, None),
                PRICE_INDEX.code,
                doc_kind="metadata",
            ),
        ],
        remittance_sheets=[
            make_landed_file_row(21, "2024,Jan,1\n2024,1,2"),
            make_landed_file_row(22, None),
        ],
    )
    assert collect_sorted_rows(verdicts, *VERDICT_COLUMNS) == [
        (1, 2, 1, "keep"),
        (2, 1, 0, "superseded"),
        (3, 2, 1, "keep"),
        (4, 1, 1, "keep"),
        (5, 1, 0, "superseded"),
        (6, 1, 1, "keep"),
        (7, 0, 0, "unused"),
        (8, 0, 0, "unused"),
        (11, 1, 0, "superseded"),
        (12, 1, 1, "keep"),
        (13, 0, 0, "unused"),
        (21, 2, 1, "keep"),
        (22, 0, 0, "unused"),
    ]


def test_file_with_only_observations_before_start_year_is_unused(ask):
    sheets = [
        make_landed_file_row(1, "2009,Jan,1"),
        make_landed_file_row(2, "2010,Jan,1"),
    ]
    verdicts = ask("prune_landed_files", 2010, remittance_sheets=sheets)
    assert collect_sorted_rows(verdicts, *VERDICT_COLUMNS) == [
        (1, 0, 0, "unused"),
        (2, 1, 1, "keep"),
    ]


def test_retained_files_are_exact_copies_and_rebuild_same_tables(
    spark, awkward_dir, tmp_path
):
    target_dir = str(tmp_path / "kept")
    report_dir = str(tmp_path / "verdicts")
    main(
        [
            "prune",
            "--input",
            awkward_dir,
            "--target",
            target_dir,
            "--output",
            report_dir,
        ]
    )
    verdicts_df = spark.read.parquet(report_dir)
    retained_df = verdicts_df.filter("verdict = 'keep'")
    assert 0 < retained_df.count() < verdicts_df.count()
    for table_name in LANDING_SUBDIRS:
        file_ids_df = retained_df.filter(retained_df["table_name"] == table_name)
        originals_df = read_table(spark, awkward_dir, table_name).join(
            file_ids_df, "file_id", "left_semi"
        )
        assert collect_sorted_rows(
            read_table(spark, target_dir, table_name)
        ) == collect_sorted_rows(originals_df)

    assert_matches_sql(
        rebuild_from_files(spark, target_dir), awkward_dir, "rebuild_from_files"
    )
    assert collect_sorted_rows(
        prune_landed_files(spark, target_dir)
    ) == collect_sorted_rows(retained_df)


def test_rejects_input_directory_as_target(spark, awkward_dir):
    with pytest.raises(FileExistsError):
        prune_files(LandedFiles.from_tables(spark, awkward_dir), awkward_dir)
