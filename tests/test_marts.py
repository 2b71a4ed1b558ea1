"""Tests for marts and reports, using small series with hand-computed expected values."""

import pytest
from pyspark.errors import ParseException

from macroseries.plans import marts
from macroseries.plans.tables import TABLE_NAMES, Tables
from macroseries.quality import rules
from macroseries.quality.queries import warehouse_status
from macroseries.reports import adhoc, views
from macroseries.schemas import RAW_INDICATORS_SCHEMA, RAW_REMITTANCES_SCHEMA
from macroseries.vocabulary import GDP, INFLATION, PRICE_INDEX
from tests.support import (
    make_df,
    make_indicator_row,
    make_remittance_row,
    collect_sorted_rows,
    collect_rows_as_text,
)

GDP_MILLIONS = {
    2019: 376_823,
    2020: 361_489,
    2021: 394_086,
    2022: 404_282,
    2023: 437_146,
}
REMITTANCE_MILLIONS = {2021: 34_882, 2022: 36_142, 2023: 37_200}


def make_tables(spark, indicators=(), remittances=()):
    return Tables(
        make_df(spark, RAW_INDICATORS_SCHEMA, indicators),
        make_df(spark, RAW_REMITTANCES_SCHEMA, remittances),
    )


@pytest.fixture
def economy(spark):
    return make_tables(
        spark,
        [
            make_indicator_row(GDP, f"{year}-01-01", usd * 10**6)
            for year, usd in GDP_MILLIONS.items()
        ],
        [
            make_remittance_row(f"{year}-01-01", usd * 10**6)
            for year, usd in REMITTANCE_MILLIONS.items()
        ],
    )


@pytest.fixture
def prices_without_gdp(spark):
    cpi_by_month = {1: 200, 2: "202.01", 4: 204, 6: 210}
    inflation_by_month = {1: 3, 2: 4, 3: 9, 6: "4.1"}
    return make_tables(
        spark,
        [
            make_indicator_row(PRICE_INDEX, f"2023-0{month}-01", value)
            for month, value in cpi_by_month.items()
        ]
        + [
            make_indicator_row(INFLATION, f"2023-0{month}-01", value)
            for month, value in inflation_by_month.items()
        ],
        [make_remittance_row("2023-01-01", 10**9)],
    )


def test_gdp_yoy_growth(economy):
    assert collect_rows_as_text(
        economy.gdp_trend, "period_year", "gdp_usd_bn", "gdp_yoy_pct_computed"
    ) == [
        (2019, "376.823", None),
        (2020, "361.489", "-4.07"),
        (2021, "394.086", "9.02"),
        (2022, "404.282", "2.59"),
        (2023, "437.146", "8.13"),
    ]


def test_remittance_yoy_growth_rolling_average_and_gdp_share(economy):
    trend_rows = collect_rows_as_text(
        economy.remittance_trend, "remittance_3yr_avg_bn", "remittance_yoy_pct"
    )
    assert trend_rows == [("34.882", None), ("35.512", "3.61"), ("36.075", "2.93")]
    gdp_share_by_year = dict(
        collect_rows_as_text(
            economy.economic_dashboard, "period_year", "remit_to_gdp_pct_computed"
        )
    )
    assert gdp_share_by_year == {
        2019: None,
        2020: None,
        2021: "8.85",
        2022: "8.94",
        2023: "8.51",
    }


def test_cpi_mom_change_spans_missing_months_but_not_null_indices(prices_without_gdp):
    monthly_rows = collect_rows_as_text(
        prices_without_gdp.cpi_trend, "period_label", "prev_cpi_index", "cpi_mom_pct"
    )
    assert monthly_rows == [
        ("2023-01", None, None),
        ("2023-02", "200", "1.01"),
        ("2023-03", "202.01", None),
        ("2023-04", None, None),
        ("2023-06", "204", "2.94"),
    ]


def test_year_without_gdp_splits_into_two_rows_only_in_gdp_anchored_dashboard(
    prices_without_gdp,
):
    tables = prices_without_gdp
    metric_columns = ("avg_cpi_index", "avg_inflation_pct", "remittance_usd_bn")
    assert collect_rows_as_text(tables.economic_dashboard, *metric_columns) == [
        ("204", "3.7", "1")
    ]
    trend_dfs = tables.gdp_trend, tables.cpi_trend, tables.remittance_trend
    anchored_df = marts.build_gdp_anchored_dashboard(*trend_dfs)
    assert collect_rows_as_text(anchored_df, *metric_columns) == [
        ("204", "3.7", None),
        (None, None, "1"),
    ]


def test_dashboard_uses_last_duplicate_total_and_shows_zero_growth(spark):
    duplicate_totals = [
        make_remittance_row("2023-01-01", 200, country_destination=name)
        for name in ("ALL", "")
    ]
    dashboard_df = make_tables(
        spark, [], [make_remittance_row("2022-01-01", 100), *duplicate_totals]
    ).economic_dashboard
    assert collect_rows_as_text(dashboard_df, "period_year", "remittance_yoy_pct") == [
        (2022, None),
        (2023, "0"),
    ]


def test_year_range_filter_preserves_lagged_values(economy):
    rows = views.filter_year_range(
        economy.gdp_trend, views.YearRange(2021, 2023)
    ).collect()
    assert [row.period_year for row in rows] == [2021, 2022, 2023]
    assert rows[0].prev_gdp_usd == GDP_MILLIONS[2020] * 10**6
    for mart in marts.MART_SCHEMAS:
        assert views.filter_year_range(
            economy[mart], views.YearRange(2023, 2021)
        ).isEmpty()


def test_display_overview_skips_missing_columns(economy):
    subset_df = economy.economic_dashboard.select(
        "area_id", "gdp_usd_bn", "period_year"
    )
    overview_df = views.build_display_overview(subset_df)
    assert overview_df.columns == ["area_id", "Year", "GDP (USD B)"]
    assert [row.Year for row in overview_df.collect()] == sorted(
        GDP_MILLIONS, reverse=True
    )


def test_run_select_exposes_all_tables_and_binds_parameters(economy):
    for name in TABLE_NAMES:
        assert (
            adhoc.run_select(economy, f"SELECT * FROM {name};").columns
            == economy[name].columns
        )
    query = "SELECT period_year FROM gdp_trend WHERE gdp_usd_bn > :least ORDER BY 1 DESC -- top"
    rows = adhoc.run_select(economy, query, {"least": 400}).collect()
    assert [year for (year,) in rows] == [2023, 2022]


def test_run_select_rejects_non_query_statements(economy):
    with pytest.raises(ParseException):
        adhoc.run_select(economy, "DROP VIEW gdp_trend")


def test_quality_failure_counts_by_rule_type(spark):
    indicators = [
        make_indicator_row(GDP, "2023-01-01", 1, source=None, unit=unit)
        for unit in "abbc"
    ]
    remittances = [
        make_remittance_row("2023-01-01", None, remittance_pct_gdp=1, source=name)
        for name in "xyz"
    ]
    tables = make_tables(spark, indicators, remittances)
    checks = [
        *rules.RULES,
        rules.Rule("raw_indicators", "unit", rules.ACCEPTED_VALUES, ("a",)),
    ]

    failed_checks_df = rules.quality_report(tables, checks).filter("NOT passed")
    assert collect_sorted_rows(failed_checks_df, "column_name", "rule", "failures") == [
        ("period_year", "unique", 1),
        ("remittance_usd", "not_null", 3),
        ("source", "not_null", 4),
        ("unit", "accepted_values", 2),
    ]
    failing_row_counts = collect_sorted_rows(
        rules.quality_failures(tables, checks), "column_name", "failing_rows"
    )
    assert failing_row_counts == [
        ("period_year", 3),
        ("remittance_usd", 3),
        ("source", 4),
        ("unit", 3),
    ]


def test_status_reports_missing_raw_tables_as_empty(spark, tmp_path):
    assert collect_sorted_rows(
        warehouse_status(spark, str(tmp_path)), "item", "row_count"
    ) == [
        ("raw_indicators", 0),
        ("raw_remittances", 0),
    ]
