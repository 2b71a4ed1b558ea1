"""Tests for the analyses, checked against hand-computed values."""

import pytest

from macroseries.vocabulary import GDP, GDP_GROWTH, INFLATION, PRICE_INDEX, UNEMPLOYMENT
from tests.support import (
    figures,
    make_monthly_total_rows,
    make_remittance_row,
    collect_sorted_rows,
    collect_rows_as_text,
)


def test_period_over_period_spans_gaps_and_keeps_denominator_sign(ask):
    indicators = figures(GDP, {"2018": 0, "2019": -8, "2020": None, "2022": -7})
    indicators += figures(GDP, {"2022": -6}, series_code=f" {GDP.code.lower()}")
    result = ask("period_over_period", raw_indicators=indicators)
    assert [row[3:] for row in collect_rows_as_text(result)] == [
        ("2018-01-01", "0", None, None, None, None),
        ("2019-01-01", "-8", "2018-01-01", "0", "-8", None),
        ("2022-01-01", "-6", "2019-01-01", "-8", "2", "-25"),
    ]


def test_null_amounts_occupy_window_frame_but_are_excluded_from_average(ask):
    amounts = {2018: "1000000000.01", 2019: "2001000000", 2022: None, 2023: None}
    remittances = [
        make_remittance_row(f"{y}-01-01", usd, remittance_pct_gdp=1)
        for y, usd in amounts.items()
    ]
    result = ask("rolling_average", 2, raw_remittances=remittances)
    assert [row[-3:] for row in collect_rows_as_text(result)] == [
        (1, "1000000000.01", "1"),
        (2, "1500500000.01", "1.501"),
        (1, "2001000000", "2.001"),
        (0, None, None),
    ]


def test_annual_resample_averages_months_not_quarters(ask):
    indicators = figures(PRICE_INDEX, {"2023-01": 1, "2023-03": "2.01", "2023-11": 9})
    assert [
        row[3:]
        for row in collect_rows_as_text(
            ask("resample_series", raw_indicators=indicators)
        )
    ] == [
        ("ANNUAL", "2023-01-01", 3, "4", "9"),
        ("QUARTERLY", "2023-01-01", 2, "1.51", "2.01"),
        ("QUARTERLY", "2023-10-01", 1, "9", "9"),
    ]


def test_rebases_price_indices_to_base_year_mean(ask):
    indicators = figures(PRICE_INDEX, {"2020-01": 100, "2020-07": 200, "2023-01": 160})
    indicators += figures(PRICE_INDEX, {"2023-01": 5}, area_id=2) + figures(
        INFLATION, {"2020-01": 3}
    )
    result = ask("rebase_price_indices", 2020, raw_indicators=indicators)
    assert collect_rows_as_text(
        result, "area_id", "month_start", "base_months", "rebased_index"
    ) == [
        (1, "2020-01-01", 2, "66.6667"),
        (1, "2020-07-01", 2, "133.3333"),
        (1, "2023-01-01", 2, "106.6667"),
        (2, "2023-01-01", 0, None),
    ]


def test_inflation_spell_ends_at_target_rate_or_missing_month(ask):
    rates = {"2022-12": 3, "2023-01": 3, "2023-02": 2, "2023-03": "2.1", "2023-05": 6}
    result = ask("inflation_spells", 2, raw_indicators=figures(INFLATION, rates))
    assert collect_rows_as_text(result.drop("area_id")) == [
        ("2022-12-01", "2023-01-01", 2, "3", "2022-12-01", False),
        ("2023-03-01", "2023-03-01", 1, "2.1", "2023-03-01", False),
        ("2023-05-01", "2023-05-01", 1, "6", "2023-05-01", True),
    ]


def test_chain_fills_price_index_from_same_month_of_prior_year(ask):
    indicators = figures(PRICE_INDEX, {"2020-01": 100, "2023-01": 7})
    indicators += figures(
        INFLATION, {"2019-01": 5, "2021-01": 10, "2022-01": -50, "2023-01": 1}
    )
    indicators += figures(INFLATION, {"2021-02": 10, "2025-01": 10})
    result = collect_rows_as_text(
        ask("chain_fill_price_index", raw_indicators=indicators).drop("area_id")
    )
    assert result == [
        ("2020-01-01", 100, 0),
        ("2021-01-01", pytest.approx(110), 1),
        ("2022-01-01", pytest.approx(55), 2),
        ("2023-01-01", 7, 0),
    ]


def test_trailing_sums_require_all_twelve_months(ask):
    amounts = {f"2022-{month:02}": 10 for month in range(1, 13)} | {
        "2023-01": 15,
        "2023-03": -5,
    }
    result = collect_rows_as_text(
        ask(
            "monthly_remittance_trend", raw_remittances=make_monthly_total_rows(amounts)
        )
    )
    assert [row[1:] for row in result[-4:]] == [
        ("2022-11-01", "10", None, "110", None),
        ("2022-12-01", "10", None, "120", "120"),
        ("2023-01-01", "15", "50", "15", "125"),
        ("2023-03-01", "-5", "-150", "10", None),
    ]


def test_seasonal_adjustment_flattens_purely_seasonal_series(ask):
    amounts = {
        f"{year}-{month:02}": 210 if month == 12 else 90
        for year in (2022, 2023)
        for month in range(1, 13)
    }
    result = collect_sorted_rows(
        ask("seasonal_decomposition", raw_remittances=make_monthly_total_rows(amounts))
    )
    *_, trends, factors, adjusted = zip(*result)
    assert trends == pytest.approx([None] * 6 + [100] * 12 + [None] * 6)
    assert factors == pytest.approx(([0.9] * 11 + [2.1]) * 2)
    assert adjusted == pytest.approx([100] * 24)


def test_destination_shares_use_total_of_all_destinations_not_top_n(ask):
    destinations = [
        ("a", 30, 4),
        (" B", 30, 0),
        ("C", 20, 1),
        ("ALL", 80, 1),
        ("", 80, 1),
    ]
    remittances = [
        make_remittance_row(
            "2023-01-01", usd, country_destination=destination, ofw_count=worker_count
        )
        for destination, usd, worker_count in destinations
    ]
    assert [
        row[3:]
        for row in collect_rows_as_text(
            ask("top_destinations", 2, raw_remittances=remittances)
        )
    ] == [
        (1, "B", "30", "37.5", None),
        (2, "a", "30", "37.5", "7.5"),
    ]


def test_monthly_panel_joins_annual_values_from_prior_years_only(ask):
    indicators = figures(GDP, {"2015": 7, "2022": 8}) + figures(
        UNEMPLOYMENT, {"2022": 5}
    )
    indicators += figures(PRICE_INDEX, {"2022-06": 100})
    remittances = make_monthly_total_rows({"2023-01": 9})
    result = ask(
        "monthly_panel", raw_indicators=indicators, raw_remittances=remittances
    )
    assert collect_rows_as_text(result.drop("area_id")) == [
        ("2022-06-01", "100", None, None, 2015, "7", None, None),
        ("2023-01-01", None, None, "9", 2022, "8", 2022, "5"),
    ]


def test_correlations_align_on_calendar_year_and_are_null_for_constant_series(ask):
    growth = {"2020": 1, "2021": 2, "2022": 3}
    indicators = figures(GDP_GROWTH, growth) + figures(GDP, dict.fromkeys(growth, 100))
    rates = {"2020": 7, "2021": 4, "2022": 4, "2023": 4}
    indicators += figures(INFLATION, rates) + figures(
        PRICE_INDEX, dict.fromkeys(rates, 100)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            ask("indicator_correlations", raw_indicators=indicators)
        )
    ] == [
        ("gdp_growth_pct", "avg_inflation_pct", 0, 3, pytest.approx(-(3**0.5) / 2)),
        ("gdp_growth_pct", "avg_inflation_pct", 1, 3, None),
    ]
