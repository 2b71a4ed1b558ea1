"""Test how many times jobs scan their tables and that shared scans handle edge-case rows."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from macroseries.jobs import records
from macroseries.jobs.queries import LOAD_TIME
from macroseries.operators import areas
from macroseries.records import revisions
from macroseries.records.validation import INDICATOR_FEED
from macroseries.schemas import INDICATOR_RECORDS_SCHEMA
from macroseries.vocabulary import GDP, INFLATION, PRICE_INDEX
from macroseries.warehouse.store import Warehouse
from tests.support import (
    LANDED_AT,
    figures,
    make_df,
    make_indicator_row,
    make_incoming_record,
    make_remittance_row,
    collect_sorted_rows,
    collect_rows_as_text,
    write_tables,
)


@pytest.fixture
def scans(spark, monkeypatch):
    """Record (table directory, columns) for each Parquet scan triggered by a write or collect."""
    recorded_scans = []
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def record_scans(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                relation = leaf.relation()
                name = relation.location().rootPaths().head().getName()
                recorded_scans.append((name, tuple(relation.schema().fieldNames())))

    def record_and_write(writer, *args, **kwargs):
        record_scans(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(
        df_class, "collect", lambda df: record_scans(df) or original_collect(df)
    )
    return recorded_scans


def count_table_scans(scans, column):
    """Count the scans of each table that contains the given column."""
    return Counter(name for name, columns in scans if column in columns)


@pytest.mark.parametrize(("crowd_rows", "over_records"), [(100, 4), (2, 5)])
def test_incremental_load_counts_rows_once(
    spark, tmp_path, monkeypatch, scans, crowd_rows, over_records
):
    monkeypatch.setattr(areas, "_CROWD_ROWS", crowd_rows)
    stored_rows = [
        make_indicator_row(GDP, "2020-01-01", 1, id=-3),
        make_indicator_row(GDP, None, 1, id=70, source=None),
    ]
    seed_dir = write_tables(tmp_path / "seed", raw_indicators=stored_rows)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)
    incoming_rows = [
        make_incoming_record(seq, GDP, str(2020 + seq % 2), str(seq))
        for seq in range(6)
    ]
    records.top_up(
        warehouse,
        {INDICATOR_FEED: make_df(spark, INDICATOR_RECORDS_SCHEMA, incoming_rows)},
    )

    table = warehouse.raw("raw_indicators")
    *existing_rows, (new_id, new_value) = collect_sorted_rows(
        table.read(), "id", "value"
    )
    assert existing_rows == [(-3, 4), (70, 1)] and new_value == 5
    assert table.notes() == {"rows": 3, "min_id": -3, "max_id": new_id}
    assert count_table_scans(scans, "id")["raw_indicators.parquet"] == 2
    assert list(count_table_scans(scans, "original").values()) == [over_records]


def test_incremental_load_handles_duplicates_null_areas_and_empty_records_under_skew(
    ask, monkeypatch
):
    monkeypatch.setattr(areas, "_CROWD_ROWS", 1)
    next_day = LANDED_AT + timedelta(days=1)
    incoming_rows = [
        make_incoming_record(5, GDP, "2020", "5e9"),
        make_incoming_record(4, GDP, "2020", "4e9", landed_at=next_day),
        make_incoming_record(6, GDP, "2021", "6e9", area_id=None),
        {"seq": 7, "area_id": 2, "landed_at": next_day},
    ]
    stored_rows = [
        make_indicator_row(GDP, "2020-01-01", 1e9, area_id=area) for area in (1, 2)
    ]
    tables = {"raw_indicators": stored_rows * 2, "indicator_records": incoming_rows * 2}
    result = ask("refresh_changed_areas", **tables)
    assert collect_rows_as_text(
        result, "area_id", "period_year", "gdp_usd_bn", "refreshed"
    ) == [
        (1, 2020, "5", True),
        (2, 2020, "1", False),
        (None, 2021, "6", False),
    ]


def test_unpartitioned_table_is_affected_only_by_non_empty_input(spark, warehouse):
    table = warehouse.table("numbers", {"id": "bigint"})
    assert not table.partitions_of(spark.range(0))
    assert table.partitions_of(spark.range(3))[""]["rows"] == 3


def test_revision_report_materializes_each_table_once_and_skips_unaffected_price_years(
    ask, scans, monkeypatch
):
    captured_years = []
    original_tables = revisions.Tables

    def record_and_build(indicators, remittances):
        captured_years.append(
            {day.year for (day,) in collect_sorted_rows(indicators, "period_date")}
        )
        return original_tables(indicators, remittances)

    monkeypatch.setattr(revisions, "Tables", record_and_build)
    result = ask(
        "dashboard_revision_diff",
        raw_indicators=[
            *figures(PRICE_INDEX, {"2022-12": 90, "2023-01": 100, "2024-01": 120}),
            *figures(INFLATION, {"2023-01": 2, "2023-02": 4}),
        ],
        indicator_records=[make_incoming_record(1, PRICE_INDEX, "2023-02", "110")],
    )
    assert collect_rows_as_text(result) == [
        (1, 2023, "avg_cpi_index", "100", "105", "revised"),
        (1, 2023, "avg_inflation_pct", "2", "3", "revised"),
    ]
    assert captured_years == [{2023}, {2023}]
    assert sorted(count_table_scans(scans, "id").values()) == [1, 1, 2, 4]


def test_revision_report_handles_duplicates_and_nulls_and_preserves_stored_frequency(
    ask,
):
    def make_remittance_record(seq, year, **overrides):
        return {
            **make_remittance_row(year, "2e9"),
            "seq": seq,
            "landed_at": LANDED_AT,
            **overrides,
        }

    stored_rows = [
        *figures(GDP, {"2020": 1e10}, loaded_at=None),
        *figures(PRICE_INDEX, {"2020-01": 50}, area_id=None),
        make_indicator_row(PRICE_INDEX, "2020-01-01", 1, series_code=None),
        make_indicator_row(PRICE_INDEX, None, 50),
    ]
    incoming_rows = [
        make_incoming_record(1, PRICE_INDEX, "2020-01", "60", area_id=None),
        {"seq": 2, "area_id": 1},
    ]
    stored_remittances = [
        make_remittance_row("2020-01-01", 1e9),
        make_remittance_row("2021-01-01", 1e9, frequency="MONTHLY"),
    ]
    result = ask(
        "dashboard_revision_diff",
        raw_indicators=stored_rows * 2,
        indicator_records=incoming_rows * 2,
        raw_remittances=stored_remittances,
        remittance_records=[
            make_remittance_record(1, "2020", frequency="MONTHLY"),
            make_remittance_record(2, "2021"),
        ]
        * 2,
    )
    assert collect_rows_as_text(result) == [
        (1, 2020, "remit_to_gdp_pct_computed", "10", "20", "revised"),
        (1, 2020, "remittance_usd_bn", "1", "2", "revised"),
        (None, 2020, "avg_cpi_index", None, "60", "added"),
    ]


def test_revision_report_resolves_series_code_collisions_by_load_time_and_id(ask):
    lowercase_code = {"series_code": PRICE_INDEX.code.lower()}
    stored_rows = [
        make_indicator_row(
            PRICE_INDEX,
            "2020-01-01",
            1,
            id=2**60,
            loaded_at=LOAD_TIME,
            **lowercase_code
        ),
        make_indicator_row(PRICE_INDEX, "2021-01-01", 3, id=1),
        make_indicator_row(PRICE_INDEX, "2021-01-01", 4, id=2, **lowercase_code),
    ]
    incoming_rows = [
        make_incoming_record(1, PRICE_INDEX, "2020-01", "2"),
        make_incoming_record(2, PRICE_INDEX, "2021-01", "3"),
    ]
    result = ask(
        "dashboard_revision_diff",
        raw_indicators=stored_rows,
        indicator_records=incoming_rows,
    )
    changes = collect_rows_as_text(result, "period_year", "old_value", "new_value")
    assert changes == [(2020, "1", "2"), (2021, "4", "3")]
