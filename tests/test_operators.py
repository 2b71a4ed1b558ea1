"""Test the skew-resistant operators against plain Python reference implementations."""

import statistics
from collections import defaultdict
from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, expr

from macroseries.operators.areas import AreaSet
from macroseries.operators.latest import get_latest_per_key
from macroseries.operators.ranking import compute_exact_median, rank_descending
from macroseries.operators.windows import (
    with_lookback_measures,
    run_length_encode,
    with_range_bucket,
)
from macroseries.schemas import VALUE
from tests.support import make_df, collect_sorted_rows

SCHEMA = {"area_id": "bigint", "seq": "bigint", "value": VALUE}


@pytest.fixture(scope="module")
def rows():
    """Generate rows skewed to area 0, with long runs of equal values. Some areas have one row."""
    rng = Random(5)
    edge_values = [None, "0", "-0.000001", "0.000001", "-7.5", "99999999999999"]
    generated_rows = []
    for seq in range(1500):
        area = 0 if rng.random() < 0.6 else rng.randint(1, 200)
        random_value = rng.choice([*edge_values, f"{rng.uniform(3, 3.1):.6f}"])
        value = (
            edge_values[seq // 400]
            if area == 0 and rng.random() < 0.99
            else random_value
        )
        generated_rows.append(
            {"area_id": area, "seq": seq**3, "value": value and Decimal(value)}
        )
    return generated_rows


def group_by_area(rows):
    rows_by_area = defaultdict(list)
    for row in rows:
        rows_by_area[row["area_id"]].append(row)
    return rows_by_area


def test_latest_per_key_preserves_nulls_in_latest_row(spark, rows):
    latest_df = get_latest_per_key(
        make_df(spark, SCHEMA, rows), ["area_id"], ["seq"], count_as="n"
    )
    assert collect_sorted_rows(latest_df, "area_id", "seq", "value", "n") == sorted(
        (area, area_rows[-1]["seq"], area_rows[-1]["value"], len(area_rows))
        for area, area_rows in group_by_area(rows).items()
    )


@pytest.mark.parametrize("chunk_width", [1, 10**7, 10**12])
def test_lookback_crosses_chunk_boundaries(spark, rows, chunk_width):
    chunked_df = make_df(spark, SCHEMA, rows).withColumn(
        "chunk", expr(f"seq DIV {chunk_width}")
    )
    result_df = with_lookback_measures(
        chunked_df,
        entity="area_id",
        chunk="chunk",
        order=["seq"],
        reach=2,
        measures=lambda window: {
            "seen": collect_list("seq").over(window.rowsBetween(-2, 0))
        },
    )
    assert collect_sorted_rows(result_df, "seq", "seen") == sorted(
        (
            row["seq"],
            [window_row["seq"] for window_row in area_rows[max(i - 2, 0) : i + 1]],
        )
        for area_rows in group_by_area(rows).values()
        for i, row in enumerate(area_rows)
    )


@pytest.mark.parametrize("ranges", [1, 7, 300])
def test_run_length_encoding_is_independent_of_chunking(spark, rows, ranges):
    chunked_df = with_range_bucket(make_df(spark, SCHEMA, rows), "seq", "chunk", ranges)
    expected = []
    for area, area_rows in sorted(group_by_area(rows).items()):
        runs = [
            (value, next(run)["seq"])
            for value, run in groupby(area_rows, lambda row: row["value"])
        ]
        ends = [start for _, start in runs[1:]] + [None]
        expected += [
            (area, n + 1, *run, end) for n, (run, end) in enumerate(zip(runs, ends))
        ]
    assert (
        collect_sorted_rows(
            run_length_encode(chunked_df, ["area_id"], "chunk", "seq", "value")
        )
        == expected
    )


def test_range_buckets_are_balanced_for_skewed_sort_key(spark, rows):
    buckets = with_range_bucket(
        make_df(spark, SCHEMA, rows), "seq", "chunk", 10
    ).groupBy("chunk")
    assert (
        max(size for _, size in collect_sorted_rows(buckets.count())) < len(rows) * 0.13
    )


def test_ranks_and_medians_match_reference(spark, rows):
    non_null_by_area = group_by_area(row for row in rows if row["value"] is not None)
    df = make_df(spark, SCHEMA, rows)
    ranked_df = rank_descending(df, ["area_id"], "value", "seq")
    assert collect_sorted_rows(ranked_df, "seq", "rank_no", "total") == sorted(
        (
            row["seq"],
            1 + sum(other["value"] > row["value"] for other in area_rows),
            len(area_rows),
        )
        for area_rows in non_null_by_area.values()
        for row in area_rows
    )
    assert dict(
        collect_sorted_rows(compute_exact_median(df, ["area_id"], "value"))
    ) == {
        area: statistics.median(row["value"] for row in area_rows)
        for area, area_rows in non_null_by_area.items()
    }


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_area_set_is_broadcast_only_within_limit(spark, rows, limit, broadcast):
    df = make_df(spark, SCHEMA, rows)
    area_ids = sorted(group_by_area(rows))[:2]
    area_set = AreaSet(df.filter(col("area_id").isin(area_ids)), max_broadcast=limit)
    assert area_set.fits_broadcast is broadcast
    assert area_set.restrict(df).count() == sum(
        row["area_id"] in area_ids for row in rows
    )


def test_skew_join_splits_hot_key_when_area_set_exceeds_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, numPartitions=4).selectExpr(
        "id", "IF(id < 90, id, 0) area_id"
    )
    filtered_df = AreaSet(skewed_df, max_broadcast=1).restrict(skewed_df)
    assert filtered_df.toArrow().num_rows == 50_000
    assert "skew=true" in filtered_df._jdf.queryExecution().executedPlan().toString()
