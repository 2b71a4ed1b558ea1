"""Tests for raw table lookups: filtering, partition pruning and data skipping."""

from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from macroseries import schemas
from macroseries.cli import main
from macroseries.jobs.merge import merge
from macroseries.operators.upsert import (
    INDICATOR_MERGE_RULE,
    REMITTANCE_MERGE_RULE,
    Batch,
)
from macroseries.vocabulary import GDP, INFLATION, PRICE_INDEX
from macroseries.warehouse.lookup import Lookup, find_rows
from macroseries.warehouse.store import Warehouse
from tests.support import (
    figures,
    make_df,
    make_indicator_row,
    make_remittance_row,
    collect_sorted_rows,
    collect_scan_metrics,
    write_tables,
)


@pytest.fixture(scope="module")
def seed_dir(tmp_path_factory):
    indicators = [
        *figures(
            PRICE_INDEX, {"2023-12": 1, "2024-01": 2, "2024-12": None, "2025-01": 4}
        ),
        make_indicator_row(PRICE_INDEX, "2024-01-01", 5, series_code=" cpi_all_items"),
        make_indicator_row(PRICE_INDEX, "2024-01-01", 6, source="psa "),
        make_indicator_row(GDP, "2024-01-01", 7),
        make_indicator_row(GDP, "2024-01-01", 8, source=""),
    ]
    remittances = [
        make_remittance_row("2024-01-01", 1),
        make_remittance_row("2024-01-01", 2, country_destination=""),
    ]
    data_dir = tmp_path_factory.mktemp("seed")
    return write_tables(
        data_dir, raw_indicators=indicators, raw_remittances=remittances
    )


@pytest.fixture(scope="module")
def stored(spark, seed_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    Warehouse(spark, root, seed_dir).adopt_seed()
    return Warehouse(spark, root)


@pytest.mark.parametrize(
    ("conditions", "values"),
    [
        ({}, [1, 2, 4, 5, 6, 7, 8, None]),
        (
            {"source": "PSA", "first": date(2024, 1, 1), "last": date(2024, 12, 1)},
            [2, 5, None],
        ),
        ({"item": PRICE_INDEX.code, "last": date(2024, 1, 1)}, [1, 2, 6]),
        ({"item": " cpi_all_items"}, [5]),
        ({"source": "psa "}, [6]),
        ({"source": ""}, [8]),
        ({"source": "it's unknown"}, []),
        ({"first": date(2024, 6, 1), "last": date(2024, 1, 1)}, []),
    ],
)
def test_lookup_applies_all_filters_without_normalization(stored, conditions, values):
    result_df = find_rows(stored, Lookup(INDICATOR_MERGE_RULE.table, **conditions))
    assert [value for (value,) in collect_sorted_rows(result_df, "value")] == values


def test_lookup_is_read_only(spark, seed_dir, tmp_path):
    lookup = Lookup(INDICATOR_MERGE_RULE.table, first=date(2025, 1, 1))
    assert collect_sorted_rows(
        find_rows(Warehouse(spark, str(tmp_path), seed_dir), lookup), "value"
    ) == [(4,)]
    assert find_rows(Warehouse(spark, str(tmp_path)), lookup).isEmpty()
    assert not list(tmp_path.iterdir())


def test_rejects_unknown_table():
    with pytest.raises(ValueError, match="raw_indicators"):
        Lookup("gdp_trend")


def test_lookup_prunes_by_source_year_and_series_after_merge(spark, seed_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "100")
    warehouse = Warehouse(session, str(tmp_path), seed_dir)
    warehouse.adopt_seed()
    incoming_rows = [
        make_indicator_row(
            PRICE_INDEX, "2024-02-01", area_id, area_id=area_id, series_code=code
        )
        for area_id in range(300)
        for code in (INFLATION.code, *"ABCDEFGHI")
    ]
    incoming_df = make_df(
        session, schemas.RAW_INDICATORS_SCHEMA, incoming_rows
    ).withColumnRenamed("id", "seq")
    merge(warehouse, Batch(INDICATOR_MERGE_RULE, incoming_df, ["seq"]), None)

    year_lookup = Lookup(INDICATOR_MERGE_RULE.table, "PSA", first=date(2025, 1, 1))
    assert collect_scan_metrics(find_rows(warehouse, year_lookup)) == {
        "files": 1,
        "rows": 1,
    }
    assert (
        collect_scan_metrics(
            find_rows(warehouse, Lookup(INDICATOR_MERGE_RULE.table, GDP.source))
        )["files"]
        == 1
    )
    series_df = find_rows(
        warehouse, Lookup(INDICATOR_MERGE_RULE.table, item=INFLATION.code)
    )
    assert (
        series_df.count() == 300
        and collect_scan_metrics(series_df)["rows"] < len(incoming_rows) / 4
    )
    for file in warehouse.raw(INDICATOR_MERGE_RULE.table).read().inputFiles():
        codes = (
            pq.ParquetFile(unquote(urlparse(file).path))
            .read()["clean_code"]
            .to_pylist()
        )
        assert codes == sorted(codes)


def test_cli_lookup_matches_empty_destination(spark, stored, tmp_path):
    path_args = ["--warehouse", stored.root, "--output", str(tmp_path / "found")]
    main(
        [
            "lookup",
            REMITTANCE_MERGE_RULE.table,
            "--item",
            "",
            "--first",
            "2024-01-01",
            *path_args,
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "found"))
    assert result_df.columns == list(schemas.RAW_REMITTANCES_SCHEMA)
    assert collect_sorted_rows(result_df, "remittance_usd") == [(2,)]
