"""Test models and sketches against dense solutions, exact counts and held-out data."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from macroseries.analytics import queries as analytics
from macroseries.analytics.sketches import (
    compute_feed_coverage,
    compute_series_quantiles,
)
from macroseries.models import (
    anomalies,
    forecast,
    growth_effects,
    nowcast,
    peers,
    queries,
)
from macroseries.plans.staging import stage_indicators, stage_remittances
from macroseries.plans.tables import (
    Tables,
    read_staged_indicators,
    read_staged_remittances,
)
from macroseries.schemas import (
    INDICATOR_RECORDS_SCHEMA,
    RAW_INDICATORS_SCHEMA,
    RAW_REMITTANCES_SCHEMA,
)
from macroseries.vocabulary import GDP, GDP_GROWTH, PRICE_INDEX
from tests.support import (
    make_df,
    make_indicator_row,
    make_incoming_record,
    make_remittance_row,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def make_staged_df(spark, rows):
    return stage_indicators(make_df(spark, RAW_INDICATORS_SCHEMA, rows))


def test_trend_matches_dense_solution(spark, any_dir):
    gdp_df = Tables.read(spark, any_dir).gdp_trend.filter("gdp_usd > 0")
    gdp_by_area = defaultdict(dict)
    for area, year, usd in collect_sorted_rows(
        gdp_df, "area_id", "period_year", "gdp_usd"
    ):
        gdp_by_area[area][year] = float(usd)
    expected = []
    for area, gdp_by_year in gdp_by_area.items():
        if len(gdp_by_year) >= 5:
            identity = np.eye(max(gdp_by_year) - min(gdp_by_year) + 1)
            selection = identity[[year - min(gdp_by_year) for year in gdp_by_year]]
            second_diff = np.diff(identity, 2, 0)
            targets = np.concatenate(
                [np.log(list(gdp_by_year.values())), np.zeros(len(second_diff))]
            )
            trend = np.exp(
                selection
                @ np.linalg.lstsq(np.vstack([selection, 10 * second_diff]), targets)[0]
            )
            expected += [
                (area, year, t, gdp_by_year[year] / t)
                for year, t in zip(gdp_by_year, trend)
            ]
    result_df = queries.gdp_trend_cycle(spark, any_dir).drop("gdp_usd")
    assert expected
    np.testing.assert_allclose(collect_sorted_rows(result_df), expected, rtol=1e-9)


def assert_least_squares(result_df):
    areas, years, growth, fitted = np.array(
        collect_sorted_rows(result_df), dtype=float
    ).T
    design = np.hstack(
        [column[:, None] == np.unique(column) for column in (areas, years)]
    )
    expected_fit = design @ np.linalg.lstsq(design.astype(float), growth)[0]
    np.testing.assert_allclose(fitted, 100 + expected_fit, rtol=1e-10)


def test_growth_effects_match_dense_solution(spark, any_dir):
    assert_least_squares(queries.common_growth_effects(spark, any_dir))


def test_growth_effects_handle_areas_with_disjoint_years(spark):
    years_by_area = {
        1: (2000, 2001),
        2: (2000, 2001, 2002),
        3: (2010, 2011),
        4: (2010, 2011),
        5: (2020,),
    }
    rows = [
        make_indicator_row(GDP_GROWTH, date(year, 1, 1), area * year % 7, area_id=area)
        for area, years in years_by_area.items()
        for year in years
    ]
    assert_least_squares(
        growth_effects.estimate_expected_growth(make_staged_df(spark, rows))
    )


def test_forecast_beats_naive_baseline_on_held_out_months(spark, sample_dir):
    remittances_df = read_staged_remittances(spark, sample_dir)
    forecasts_df = forecast.forecast_remittances(remittances_df, date(2023, 1, 1))
    metrics = forecast.evaluate_forecasts(forecasts_df).first()
    assert metrics.actuals >= 1000
    assert metrics.model_error <= 0.6 * metrics.last_amount_error
    assert 0.72 <= metrics.share_in_range <= 0.9
    assert {
        months
        for _, months in collect_sorted_rows(forecasts_df.groupBy("area_id").count())
    } == {36}


def test_forecast_is_robust_to_outliers_and_does_not_leak_future_data(spark):
    def true_amount(month):
        return 1e6 * 1.01**month * (1.5 if month % 12 == 11 else 1)

    def make_row(area, month, usd):
        month_start = date(2018 + month // 12, month % 12 + 1, 1)
        return make_remittance_row(
            month_start, f"{usd:.2f}", area_id=area, source="BSP", frequency="MONTHLY"
        )

    rows = [
        make_row(1, month, true_amount(month) * (10 if month >= 59 else 1))
        for month in range(96)
    ]
    rows += [
        make_row(2, month, 10 ** (month % 17)) for month in range(-20_000, -19_976)
    ]
    rows += [make_row(3, month, 5) for month in range(37, 96)]
    remittances_df = stage_remittances(make_df(spark, RAW_REMITTANCES_SCHEMA, rows))
    forecasts_df = forecast.forecast_remittances(remittances_df, date(2023, 1, 1))

    result = collect_sorted_rows(
        forecasts_df, "area_id", "month_start", "lower_usd", "forecast_usd", "upper_usd"
    )
    assert [area for area, *_ in result] == [1] * 36 + [2] * 36
    assert all(
        0 < lower <= predicted <= upper < math.inf
        for *_, lower, predicted, upper in result
    )
    area_1_forecasts = [predicted for area, _, _, predicted, _ in result if area == 1]
    np.testing.assert_allclose(
        area_1_forecasts, [true_amount(month) for month in range(60, 96)], rtol=1e-6
    )


def test_prediction_interval_narrows_smoothly_with_more_backtest_samples(spark):
    def compute_half_width(num_areas, limits):
        monthly_fields = {"source": "BSP", "frequency": "MONTHLY"}
        rows = [
            make_remittance_row(
                date(2018 + month // 12, month % 12 + 1, 1),
                5,
                area_id=area,
                **monthly_fields,
            )
            for area in range(num_areas)
            for month in range(60)
        ]
        remittances_df = stage_remittances(make_df(spark, RAW_REMITTANCES_SCHEMA, rows))
        forecasts_df = forecast.forecast_remittances(
            remittances_df, date(2023, 1, 1), limits
        )
        return forecasts_df.selectExpr("min(ln(upper_usd / forecast_usd))").first()[0]

    limits = forecast.ForecastLimits(prior_width=0.2, prior_errors=6)
    assert compute_half_width(2, limits) == pytest.approx(0.2 * 6 / (6 + 24))
    assert compute_half_width(3, limits) == pytest.approx(0.2 * 6 / (6 + 36))


def test_nowcast_beats_area_median_baseline_on_held_out_years(spark, sample_dir):
    tables = Tables.read(spark, sample_dir)
    indicators_df = tables.stg_economic_indicators
    remittances_df = tables.stg_ofw_remittances
    nowcasts_df = nowcast.nowcast_growth(indicators_df, remittances_df, 2022)
    metrics = nowcast.evaluate_nowcasts(nowcasts_df).first()
    assert metrics.predictions >= 200
    assert metrics.model_error <= 0.8 * metrics.area_median_error
    labelled_df = tables.gdp_trend.filter(
        "period_year >= 2022 AND gdp_growth_pct IS NOT NULL"
    )
    assert collect_sorted_rows(
        nowcasts_df, "area_id", "period_year", "actual_pct"
    ) == collect_sorted_rows(labelled_df, "area_id", "period_year", "gdp_growth_pct")


def test_nowcast_is_independent_of_test_labels_future_years_and_partitioning(
    spark, any_dir
):
    def predict_2022(indicators_df):
        result_df = nowcast.nowcast_growth(
            indicators_df, read_staged_remittances(spark, any_dir), 2022
        )
        return collect_sorted_rows(
            result_df.filter("period_year = 2022"), "area_id", "predicted_pct"
        )

    indicators_df = read_staged_indicators(spark, any_dir)
    leakage_condition = (
        "period_year > 2022 OR period_year = 2022 AND indicator_type = 'gdp'"
    )
    perturbed_df = indicators_df.withColumn(
        "value", expr(f"IF({leakage_condition}, 77, value)")
    ).repartition(3)
    predictions = predict_2022(indicators_df)
    assert predictions == predict_2022(perturbed_df)
    assert predictions and all(math.isfinite(predicted) for _, predicted in predictions)


def test_nowcast_predicts_zero_without_history(spark):
    rows = [make_indicator_row(series, "2023-01-01", 3) for series in (GDP, GDP_GROWTH)]
    empty_remittances_df = stage_remittances(make_df(spark, RAW_REMITTANCES_SCHEMA, []))
    nowcasts_df = nowcast.nowcast_growth(
        make_staged_df(spark, rows), empty_remittances_df, 2022
    )
    assert collect_sorted_rows(nowcasts_df, "predicted_pct") == [(0,)]


def test_peer_clusters_have_lower_inertia_than_single_feature_quintiles(
    spark, sample_dir
):
    result = np.array(collect_sorted_rows(queries.cluster_economies(spark, sample_dir)))
    features = result[:, 1:5]
    labels = result[:, 5].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert len(points) >= 50 and set(labels) == set(range(5))
    clusters = [points[labels == label] for label in range(5)]
    distances = [
        ((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) == labels).mean() >= 0.95
    for feature in points.T:
        quintiles = np.array_split(points[np.argsort(feature, kind="stable")], 5)
        assert compute_inertia(clusters) <= compute_inertia(quintiles)


@pytest.mark.parametrize("growth_rates", [[1], [1, 1, 1], [1, 1, 2, 2, 3]])
def test_areas_with_identical_features_share_a_cluster(spark, growth_rates):
    feature_cols = (
        "gdp_growth_pct",
        "avg_inflation_pct",
        "remittance_pct_gdp",
        "gdp_per_capita_usd",
    )
    schema = {
        "area_id": "bigint",
        "period_year": "int",
        **dict.fromkeys(feature_cols, "decimal(20,6)"),
    }
    rows = [
        dict(zip(schema, (n, 2020, rate, "0.1", 1, 1)))
        for n, rate in enumerate(growth_rates)
    ]
    assignments = collect_sorted_rows(
        peers.cluster_peer_groups(make_df(spark, schema, rows)), "growth", "cluster_no"
    )
    assert len(assignments) == len(growth_rates)
    assert len(set(assignments)) == len(set(growth_rates))


def test_misplaced_decimal_point_is_flagged_for_review(spark):
    history = [
        make_indicator_row(
            PRICE_INDEX, date(2025, month, 1), (100 + month) * (10 if month == 6 else 1)
        )
        for month in range(1, 13)
    ]
    expected_verdicts = {
        ("2026-01", "113.2"): "plausible",
        ("2026-01", "1132"): "review",
        ("2025-03", "10.3"): "review",
        ("2025-06", "106"): "plausible",
        ("2024-10", "98"): "plausible",
        ("2028-01", "140"): "plausible",
    }
    rows = [
        make_incoming_record(seq, PRICE_INDEX, *observation)
        for seq, observation in enumerate(expected_verdicts)
    ]
    rows += [
        rows[0],
        make_incoming_record(10, GDP, "2025", "5"),
        make_incoming_record(11, PRICE_INDEX, "2025-01", None),
    ]
    scores_df = anomalies.score_records(
        make_staged_df(spark, history), make_df(spark, INDICATOR_RECORDS_SCHEMA, rows)
    )
    assert collect_sorted_rows(scores_df, "seq", "verdict") == [
        *enumerate(expected_verdicts.values()),
        (10, "no_history"),
    ]


def test_detects_decimal_errors_injected_into_sample_feed(spark, sample_dir):
    records_df = spark.read.parquet(f"{sample_dir}/indicator_records.parquet")
    corrupted_value = expr(
        "IF(seq % 10 = 0, string(try_cast(value AS decimal(20,6)) * 10), value)"
    )
    scores_df = anomalies.score_records(
        read_staged_indicators(spark, sample_dir),
        records_df.withColumn("value", corrupted_value),
    )
    grouped_scores = scores_df.filter("verdict != 'no_history'").groupBy(
        expr("seq % 10 = 0 AS planted")
    )
    flag_rates = dict(
        collect_sorted_rows(grouped_scores.agg(expr("avg(int(verdict = 'review'))")))
    )
    assert flag_rates[True] > 0.85 and flag_rates[False] < 0.03


def assert_within_rank_error(indicators_df):
    values_by_key = defaultdict(list)
    for *key, value in collect_sorted_rows(
        indicators_df, "source", "series_code", "period_date", "value"
    ):
        values_by_key[tuple(key)].append(value)
    result = collect_sorted_rows(compute_series_quantiles(indicators_df))
    assert [row[:3] for row in result] == list(values_by_key)
    for (*_, count, min_value, p10, p50, p90, max_value), values in zip(
        result, values_by_key.values()
    ):
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert min_value <= p10 <= p50 <= p90 <= max_value
        for quantile, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_quantiles_are_input_values_within_rank_error(spark, any_dir):
    assert_within_rank_error(read_staged_indicators(spark, any_dir))


def test_quantiles_preserve_decimal_precision(spark):
    values = (
        Decimal("12345678901234.567891") + n**2 * Decimal("1.000003")
        for n in range(20_000)
    )
    rows = [make_indicator_row(GDP, "2023-01-01", value) for value in values]
    assert_within_rank_error(make_staged_df(spark, rows).repartition(7))


@pytest.mark.parametrize("sign", [1, -1])
def test_quantiles_select_by_rank_when_decimals_round_to_same_double(spark, sign):
    values = [sign * (20_000_000_000_000 + Decimal(n) / 10**6) for n in range(1, 101)]
    rows = [make_indicator_row(GDP, "2023-01-01", value) for value in values]
    rows += [
        make_indicator_row(GDP, "2024-01-01", value)
        for value in (*values, *range(40), 3 * 10**13)
    ]
    assert_within_rank_error(make_staged_df(spark, rows))


def test_trailing_coverage_is_as_precise_as_daily_coverage(spark):
    records_df = spark.range(19_800_000, 19_850_000).selectExpr(
        "id AS area_id", "'PSA' AS source", "'CPI' AS series_code", "now() AS landed_at"
    )
    [(daily_count, trailing_count)] = collect_sorted_rows(
        compute_feed_coverage(records_df), "areas_day", "areas_30d"
    )
    assert (daily_count, trailing_count) == pytest.approx((50_000, 50_000), rel=0.025)


def test_coverage_estimates_are_close_to_exact_counts(spark, any_dir):
    exact_counts = run_sql(
        any_dir,
        r"""
        WITH landed AS (
            SELECT timezone('UTC', landed_at)::DATE AS day, area_id,
                   area_id || '/' || source || '/'
                       || upper(regexp_replace(series_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
                       AS series
            FROM indicator_records)
        SELECT d.day, count(*) FILTER (l.day = d.day),
               count(DISTINCT area_id) FILTER (l.day = d.day),
               count(DISTINCT series) FILTER (l.day = d.day),
               count(DISTINCT area_id), count(DISTINCT series)
        FROM (SELECT DISTINCT day FROM landed) d JOIN landed l ON l.day BETWEEN d.day - 29 AND d.day
        GROUP BY d.day
        """,
    )
    estimates = collect_sorted_rows(analytics.approx_feed_coverage(spark, any_dir))
    for estimated_row, exact_row in zip(
        estimates, collect_sorted_rows(exact_counts), strict=True
    ):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    records_df = spark.range(60_000).selectExpr(
        "id AS area_id",
        "'PSA' AS source",
        "'CPI' AS series_code",
        "timestamp_seconds(id % 2 * 86400) AS landed_at",
    )
    baseline = collect_sorted_rows(
        compute_feed_coverage(records_df.coalesce(1)).drop("deliveries")
    )
    duplicated_df = (
        records_df.union(records_df)
        .repartition(5)
        .sortWithinPartitions(desc("area_id"))
    )
    assert (
        collect_sorted_rows(compute_feed_coverage(duplicated_df).drop("deliveries"))
        == baseline
    )
    assert baseline[1][1:] == pytest.approx((30_000, 30_000, 60_000, 60_000), rel=0.05)
