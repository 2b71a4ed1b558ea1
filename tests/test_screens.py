"""Test data quality checks, reconciliations and chart feeds against hand-computed values."""

from datetime import date

from macroseries.reports.views import YearRange
from macroseries.vocabulary import (
    ANNUAL_INFLATION,
    GDP,
    GDP_GROWTH,
    INFLATION,
    PRICE_INDEX,
)
from tests.support import (
    figures,
    make_indicator_row,
    make_monthly_total_rows,
    make_remittance_row,
    collect_rows_as_text,
)


def test_series_is_overdue_only_after_publication_lag(ask):
    indicator_rows = figures(PRICE_INDEX, {"2024-12": 1, "2025-01": None}) + figures(
        GDP, {"2023": 1}
    )
    remittance_rows = [
        *make_monthly_total_rows({"2025-01": 1}),
        make_remittance_row("2020-01-01", 1, source="PSA"),
    ]
    result = ask(
        "series_freshness",
        date(2025, 4, 11),
        raw_indicators=indicator_rows,
        raw_remittances=remittance_rows,
    )
    assert collect_rows_as_text(
        result, "source", "frequency", "row_count", "due_date", "overdue"
    ) == [
        ("BSP", "MONTHLY", 1, "2025-04-11", False),
        ("PSA", "ANNUAL", 1, None, None),
        ("PSA", "MONTHLY", 2, "2025-03-21", True),
        ("WORLD_BANK", "ANNUAL", 1, "2025-05-31", False),
    ]


def test_duplicate_periods_reports_row_retained_by_deduplication(ask):
    rows = [
        (1, "2022-07-01", 5),
        (2, "2022-01-01", 6),
        (3, "2023-01-01", 7),
        (4, "2023-02-01", 7),
    ]
    rows += [(5, "2024-01-01", 1), (6, "2024-07-01", None)]
    indicator_rows = [
        make_indicator_row(GDP, period_date, value, id=row_id)
        for row_id, period_date, value in rows
    ]
    assert [
        row[-4:]
        for row in collect_rows_as_text(
            ask("duplicate_periods", raw_indicators=indicator_rows)
        )
    ] == [
        ("2022-01-01", 2, True, 2),
        ("2023-01-01", 2, False, 3),
    ]


def test_spike_requires_deviation_from_both_positive_neighbours(ask):
    values = [90, 10, 30, 10, "29.999999", 10, 0, 10]
    indicator_rows = figures(
        GDP, {str(2010 + n): value for n, value in enumerate(values)}
    )
    assert collect_rows_as_text(
        ask("spike_screen", 3, raw_indicators=indicator_rows),
        "period_date",
        "direction",
    ) == [
        ("2011-01-01", "low"),
        ("2012-01-01", "high"),
    ]


def test_gaps_are_counted_at_series_frequency(ask):
    indicator_rows = figures(GDP, {"2019": 1, "2020": None, "2022-07": 1})
    indicator_rows += figures(
        PRICE_INDEX, {"2022-11": 1, "2023-04": 1}, frequency="QUARTERLY"
    )
    assert [
        row[3:]
        for row in collect_rows_as_text(
            ask("series_gaps", raw_indicators=indicator_rows)
        )
    ] == [
        ("QUARTERLY", "2023-01-01", "2023-01-01", 1),
        ("ANNUAL", "2020-01-01", "2021-01-01", 2),
    ]


def test_published_inflation_is_reconciled_with_price_index(ask):
    indicator_rows = figures(
        PRICE_INDEX, {"2022-01": 200, "2022-02": 100, "2023-01": "202.01"}
    )
    indicator_rows += figures(PRICE_INDEX, {"2023-02": 103})
    indicator_rows += figures(
        INFLATION, {"2023-01": "1.21", "2023-02": "2.79", "2023-03": 1}
    )
    result = ask("inflation_reconciliation", 0.2, raw_indicators=indicator_rows)
    assert [row[2:] for row in collect_rows_as_text(result)] == [
        ("1.21", "1.01", "0.2", False),
        ("2.79", "3", "-0.21", True),
        ("1", None, None, None),
    ]


def test_inflation_source_gap_compares_only_years_in_both_sources(ask):
    indicator_rows = figures(INFLATION, {"2022-05": 9, "2023-01": 1, "2023-02": "2.01"})
    indicator_rows += figures(ANNUAL_INFLATION, {"2021": 9, "2023": 2})
    result = ask("inflation_source_gap", raw_indicators=indicator_rows)
    assert collect_rows_as_text(result) == [(1, 2023, 2, "1.51", "2", "-0.49")]


def test_monthly_and_annual_totals_are_reconciled_only_for_complete_years(ask):
    remittance_rows = make_monthly_total_rows(
        {f"2022-{month:02}": 10 for month in range(1, 13)} | {"2023-01": 4}
    )
    remittance_rows += [
        make_remittance_row(f"{year}-01-01", 160) for year in (2021, 2022, 2023)
    ]
    assert collect_rows_as_text(
        ask("remittance_reconciliation", raw_remittances=remittance_rows).drop(
            "area_id"
        )
    ) == [
        (2021, 0, None, "160", None),
        (2022, 12, "120", "160", "-25"),
        (2023, 1, "4", "160", None),
    ]


def test_share_check_breaks_largest_gap_ties_by_earliest_year(ask):
    shares = {"2020": "10.5", "2021": 9, "2022": 11}
    remittance_rows = [
        make_remittance_row(f"{y}-01-01", 1e9, remittance_pct_gdp=share)
        for y, share in shares.items()
    ]
    indicator_rows = figures(GDP, dict.fromkeys(shares, 1e10))
    result = ask(
        "remittance_share_check",
        0.5,
        raw_indicators=indicator_rows,
        raw_remittances=remittance_rows,
    )
    assert collect_rows_as_text(result) == [(1, 3, 2, "0.8333", 2021, "-1")]


def test_flags_and_chart_points_are_filtered_by_year_range(ask):
    indicator_rows = figures(INFLATION, {"1999-01": 2, "1999-02": "2.01", "2010-01": 9})
    indicator_rows += figures(PRICE_INDEX, {"1999-03": 0})
    indicator_rows += figures(GDP, {"1999": 1}) + figures(GDP_GROWTH, {"1999": 0})
    remittance_rows = [
        make_remittance_row("1998-01-01", 10),
        make_remittance_row("1999-01-01", 9),
    ]
    tables = {"raw_indicators": indicator_rows, "raw_remittances": remittance_rows}
    flags_df = ask("threshold_flags", YearRange(1999, 1999), 2, **tables)
    assert collect_rows_as_text(flags_df, "metric", "metric_value", "flag") == [
        ("gdp_growth_pct", "0", "up"),
        ("inflation_pct", "2", "not_above_target"),
        ("inflation_pct", "2.01", "above_target"),
        ("inflation_pct", None, None),
        ("remittance_yoy_pct", "-10", "down"),
    ]
    points_df = ask("non_null_series", YearRange(1999, 1999), **tables)
    assert collect_rows_as_text(points_df, "metric", "metric_value") == [
        ("cpi_index", "0"),
        ("inflation_pct", "2"),
        ("inflation_pct", "2.01"),
        ("remittance_yoy_pct", "-10"),
    ]
