"""Test queries on incoming records and landed files against hand-computed values."""

from datetime import UTC, date, datetime

from macroseries.jobs.records import validate_records
from macroseries.records.validation import REMITTANCE_FEED
from macroseries.schemas import REMITTANCE_RECORDS_SCHEMA
from macroseries.vocabulary import GDP, PRICE_INDEX, UNEMPLOYMENT
from tests.support import (
    LANDED_AT,
    make_catalog_row,
    make_cube_body,
    figures,
    make_df,
    make_landed_file_row,
    make_page_body,
    make_incoming_record,
    make_remittance_row,
    collect_sorted_rows,
    collect_rows_as_text,
)


def sent(seq, period="2023", usd="5", **overrides):
    return {
        **make_remittance_row(period, usd),
        "seq": seq,
        "landed_at": LANDED_AT,
        **overrides,
    }


def test_remittance_reject_reason_is_first_failed_check(ask):
    overrides_by_reason = {
        "source": {"source": "bsp", "frequency": None},
        "period_date": {"period_date": "2023-13"},
        "frequency": {"frequency": "annual"},
        "remittance_usd": {"remittance_usd": "1e18", "remittance_pct_gdp": "NaN"},
        "remittance_pct_gdp": {"remittance_pct_gdp": "1000000"},
        "ofw_count": {"ofw_count": "2147483648"},
        "no_measure": {"remittance_usd": ".."},
    }
    incoming = [
        sent(seq, **overrides)
        for seq, overrides in enumerate(overrides_by_reason.values())
    ]
    share_only = {
        "remittance_pct_gdp": "8.84995",
        "country_destination": None,
        "ofw_count": " +7 ",
    }
    incoming += [
        sent(7, "2023Q3", None, **share_only),
        sent(8, country_destination=""),
    ] * 2
    result = collect_rows_as_text(
        ask("validate_remittances", remittance_records=incoming)
    )
    assert result[:7] == [
        (seq, 1, *[None] * 8, reason) for seq, reason in enumerate(overrides_by_reason)
    ]
    assert result[7:] == [
        (
            7,
            1,
            "WORLD_BANK",
            "2023-07-01",
            "ANNUAL",
            None,
            "8.85",
            "ALL",
            7,
            None,
            None,
        ),
        (8, 1, "WORLD_BANK", "2023-01-01", "ANNUAL", "5", None, "", None, None, None),
    ]


def test_validation_writes_accepted_and_rejected_tables(spark, warehouse):
    for batch in ([sent(1), sent(2, "FY23")], [sent(1), sent(3, usd="7.125")]):
        validate_records(
            warehouse, REMITTANCE_FEED, make_df(spark, REMITTANCE_RECORDS_SCHEMA, batch)
        )
    accepted_df = warehouse.accepted_records(
        REMITTANCE_FEED.name, REMITTANCE_FEED.rule
    ).read()
    assert collect_rows_as_text(accepted_df, "seq", "remittance_usd") == [
        (1, "5"),
        (3, "7.13"),
    ]
    rejected_df = warehouse.rejected_records(REMITTANCE_FEED.name).read()
    assert collect_sorted_rows(rejected_df, "seq", "period_date") == [(2, "FY23")]


def test_remittance_upsert_overwrites_notes_and_measures_even_with_null(ask):
    stored = [
        make_remittance_row(
            f"{year}-01-01", 1, remittance_pct_gdp=2, ofw_count=3, notes="first"
        )
        for year in (2021, 2022, 2023)
    ]
    incoming = [
        sent(9, "2022", frequency="MONTHLY"),
        sent(4, "2022", "6", notes="draft"),
        sent(5, notes="revised"),
        sent(6, country_destination="all", frequency="MONTHLY"),
    ]
    result = ask(
        "upsert_remittances", raw_remittances=stored, remittance_records=incoming
    )
    assert collect_rows_as_text(result.drop("area_id", "source", "loaded_at")) == [
        ("2021-01-01", "ALL", "ANNUAL", "1", "2", 3, "first"),
        ("2022-01-01", "ALL", "ANNUAL", "5", None, None, None),
        ("2023-01-01", "ALL", "ANNUAL", "5", None, None, "revised"),
        ("2023-01-01", "all", "MONTHLY", "5", None, None, None),
    ]


def test_catalog_lookup_matches_on_source_and_series_code(ask):
    incoming = [
        make_incoming_record(1, GDP, "2023", "1", series_code=f"\t{GDP.code.lower()} "),
        make_incoming_record(2, GDP, "2023", "1", frequency=None),
        make_incoming_record(3, GDP, "2023", "1", source="PSA"),
    ]
    result = ask(
        "attach_series_catalog",
        indicator_records=incoming,
        series_catalog=[make_catalog_row(GDP)],
    )
    assert collect_sorted_rows(
        result, "seq", "series_code", "known", "catalog_unit", "frequency_agrees"
    ) == [
        (1, GDP.code, True, "units", True),
        (2, GDP.code, True, "units", False),
        (3, GDP.code, False, None, None),
    ]


def test_reject_summary_groups_by_exact_raw_value(ask):
    incoming = [
        make_incoming_record(seq, GDP, "FY23", "1", area_id=seq % 2)
        for seq in (1, 1, 2, 3)
    ]
    incoming.append(make_incoming_record(4, GDP, "fy23", "1"))
    result = ask(
        "reject_summary",
        indicator_records=incoming,
        remittance_records=[sent(1, usd=None)],
    )
    assert [row[:5] for row in collect_sorted_rows(result)] == [
        ("indicator_records", "period_date", "FY23", 3, 2),
        ("indicator_records", "period_date", "fy23", 1, 1),
        ("remittance_records", "no_measure", "<null>", 1, 1),
    ]


def test_upsert_preview_counts_latest_record_per_key_once(ask):
    stored = figures(GDP, {"2019": 1, "2020": None, "2021": 3, "2022": 4})
    observations = [("2018", "7"), ("2019", "1"), ("2020", "2"), ("2021", None)]
    observations += [("2022", "99"), ("2022", "1.5")]
    incoming = [
        make_incoming_record(seq, GDP, *obs) for seq, obs in enumerate(observations)
    ]
    result = ask(
        "upsert_preview", raw_indicators=stored, indicator_records=incoming * 2
    )
    assert collect_rows_as_text(result) == [(1, *GDP, 1, 1, 1, 1, 1, 1, "2.5")]


def test_as_of_query_includes_only_data_landed_before_that_date(ask):
    midnight = datetime(2026, 4, 2, tzinfo=UTC)
    incoming = [
        make_incoming_record(1, GDP, "2024", "9"),
        make_incoming_record(2, GDP, "2024", None, landed_at=midnight),
    ]
    as_of_dates = [
        date(2026, 1, 15),
        date(2026, 2, 1),
        date(2026, 4, 2),
        date(2026, 4, 3),
    ]
    stored = figures(GDP, {"2023": 8})
    result = ask(
        "series_as_of", as_of_dates, raw_indicators=stored, indicator_records=incoming
    )
    assert collect_rows_as_text(
        result, "as_of", "latest_period", "latest_value", "periods_known"
    ) == [
        ("2026-02-01", "2023-01-01", "8", 1),
        ("2026-04-02", "2024-01-01", "9", 2),
        ("2026-04-03", "2023-01-01", "8", 1),
    ]


def test_revision_diff_includes_changes_to_derived_metrics(ask):
    result = ask(
        "dashboard_revision_diff",
        raw_indicators=[
            *figures(GDP, {"2020": 5e9}, area_id=2),
            *figures(GDP, {"2020": 1e9}),
        ],
        raw_remittances=[
            make_remittance_row("2022-01-01", 1e9),
            make_remittance_row("2023-01-01", 3e9),
        ],
        indicator_records=[
            make_incoming_record(1, GDP, "2020", None, area_id=2),
            make_incoming_record(2, GDP, "2020", "4e9", area_id=3),
            make_incoming_record(3, UNEMPLOYMENT, "2020", "7"),
        ],
        remittance_records=[sent(1, "2022", "2e9")],
    )
    assert collect_rows_as_text(result) == [
        (1, 2022, "remittance_usd_bn", "1", "2", "revised"),
        (1, 2023, "remittance_yoy_pct", "200", "50", "revised"),
        (2, 2020, "gdp_usd_bn", "5", None, "removed"),
        (3, 2020, "gdp_usd_bn", None, "4", "added"),
    ]


def test_cube_request_selects_first_geography_and_all_members_of_other_dimensions(ask):
    body = make_cube_body(
        {"GeoLocation": ["All", "North"], "Time": ["a", "b", "c"]}, None
    )
    files = [
        make_landed_file_row(1, body, doc_kind="metadata"),
        make_landed_file_row(2, body),
    ]
    members_df = ask("select_cube_members", stat_cubes=files)
    assert collect_sorted_rows(
        members_df, "file_id", "dimension_pos", "member_pos", "member_code"
    ) == [
        (1, 0, 0, "8"),
        (1, 1, 0, "8"),
        (1, 1, 1, "9"),
        (1, 1, 2, "10"),
    ]
    [(request,)] = collect_sorted_rows(
        ask("cube_requests", stat_cubes=files), "request_body"
    )
    assert request == (
        '{"query":[{"code":"GeoLocation","selection":{"filter":"item","values":["8"]}},'
        '{"code":"Time","selection":{"filter":"item","values":["8","9","10"]}}],'
        '"response":{"format":"json-stat"}}'
    )


def test_fetch_is_complete_only_with_all_pages_and_data_points(ask):
    one_point_body, two_point_body = (
        make_page_body([("2023", 1)] * count, pages=2, total=3) for count in (1, 2)
    )
    responses = [
        (1, 1, one_point_body),
        (1, 1, two_point_body),
        (1, 1, "<html>"),
        (1, 2, one_point_body),
        (2, 2, one_point_body),
        (3, 1, None),
    ]
    files = [
        make_landed_file_row(file_id, body, fetch_id=fetch_id, page_no=page_no)
        for file_id, (fetch_id, page_no, body) in enumerate(responses)
    ]
    result = ask("page_completeness", indicator_pages=files)
    assert collect_sorted_rows(result.drop("area_id", "series_code")) == [
        (1, 4, 2, 3, 2, 3, None, True),
        (2, 1, 1, 1, 2, 3, 1, False),
        (3, 1, 0, 0, None, None, 1, False),
    ]


def test_sheet_audit_counts_each_row_under_first_failed_check(ask):
    rows = [
        "Title",
        "Year,Month,Total",
        "2020,Sept,N/A",
        "2009,1,N/A",
        "2020,1,N/A",
        "",
    ]
    rows += ["2020,Feb,1", "2020,2,2", "2020,March,3"]
    files = [make_landed_file_row(1, "\n".join(rows)), make_landed_file_row(2, None)]
    assert collect_sorted_rows(
        ask("sheet_row_audit", 2010, remittance_sheets=files)
    ) == [
        (1, 1, 1, 1, 1, 1, 1, 3, 1),
        (2, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_load_reports_account_for_every_file_and_item(ask):
    tables = {
        "series_catalog": [make_catalog_row(GDP)],
        "indicator_pages": [
            make_landed_file_row(
                1, make_page_body([("2023", 1), ("1990", 2), ("1991", 3)]), GDP.code
            ),
            make_landed_file_row(2, "[", GDP.code),
        ],
        "stat_cubes": [
            make_landed_file_row(
                3, make_cube_body({"Time": ["2023-01"]}, [1]), PRICE_INDEX.code
            )
        ],
        "remittance_sheets": [make_landed_file_row(4, "Title\n2023,1,5")],
    }
    assert collect_sorted_rows(
        ask("source_load_report", **tables).drop("area_id", "series_code")
    ) == [
        ("BSP", 1, 0, 1, 1, "ok"),
        ("PSA", 1, 0, 0, 1, "failed"),
        ("WORLD_BANK", 2, 1, 1, 2, "partial"),
    ]
    assert collect_sorted_rows(ask("file_reject_summary", **tables)) == [
        ("BSP", "short_row", 1, 1, 1),
        ("PSA", "unlisted_series", 1, 1, 1),
        ("WORLD_BANK", "early_year", 2, 1, 1),
        ("WORLD_BANK", "unreadable_file", 1, 1, 1),
    ]
