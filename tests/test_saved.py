"""Test size-based broadcasting and skew handling in joins without adaptive query execution."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from macroseries.operators.areas import AreaSet
from macroseries.operators.ranking import rank_descending
from macroseries.operators.saved import Saved
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame with half its rows in one area, with broadcasting and AQE disabled."""
    monkeypatch.setattr("macroseries.operators.saved.MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "30")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.range(90_000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id) AS area_id",
        "date_from_unix_date(int(id % 999)) period_date",
    )


def get_partition_sizes(df):
    return [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    df = spark.range(3)
    assert "BroadcastHashJoin" in get_physical_plan(Saved(df).join_to(df, ["id"]))
    wide_table = Saved(
        df.selectExpr("id", "array(struct(repeat('x', 6000000))) AS payload")
    )
    assert wide_table.count == 3 and "Broadcast" not in get_physical_plan(
        wide_table.join_to(df, ["id"])
    )


def test_shuffle_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.sparkSession.range(0, 90_000, 5).selectExpr(
        "id AS area_id", "-id AS value"
    )
    joined_df = Saved(lookup_df).join_to(skewed, ["area_id"], "left", spread_by="id")
    assert tuple(joined_df.selectExpr("count(*)", "count(value)").first()) == (
        90_000,
        54_000,
    )
    assert max(get_partition_sizes(joined_df)) < 15_000


def test_shuffle_join_spreads_identical_rows_across_partitions(skewed):
    df = skewed.sparkSession.range(0, 90_000, numPartitions=30).selectExpr(
        "0L AS area_id"
    )
    joined_df = Saved(df.distinct()).join_to(df, ["area_id"], spread_by="area_id")
    sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == 90_000 and max(sizes) < 15_000


@pytest.mark.parametrize("filter_words", [16, 2**20])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(skewed, monkeypatch, how, filter_words):
    monkeypatch.setattr("macroseries.operators.saved._FILTER_WORDS", filter_words)
    ids_df = skewed.sparkSession.range(3000)
    key_template = "IF(id % 1000 = 7, NULL, struct(nullif({}, 0) n))"
    df = ids_df.selectExpr("id", f"{key_template.format('int(id % 2000)')} AS key")
    lookup_df = ids_df.filter("id % 7 = 0").selectExpr(
        f"{key_template.format('id % 2100')} AS key", "-id AS value"
    )
    expected_df = df.join(lookup_df, "key", how)
    actual_df = Saved(lookup_df).join_to_few(df, ["key"], how)
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


@pytest.mark.parametrize(
    ("how", "returned"), [("left_semi", 200), ("left_anti", 19_800)]
)
def test_prefiltered_join_shuffles_few_unmatched_rows(
    spark, monkeypatch, how, returned
):
    monkeypatch.setattr("macroseries.operators.saved.MAX_BROADCAST_BYTES", -1)
    joined_df = Saved(spark.range(0, 20_000, 100)).join_to_few(
        spark.range(20_000), ["id"], how
    )
    assert len(joined_df.collect()) == returned
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 220


def test_area_set_restrict_and_exclude_handle_skewed_area(skewed):
    areas = AreaSet(skewed.filter("area_id < 1000"), max_broadcast=1)
    included_sizes = get_partition_sizes(areas.restrict(skewed))
    excluded_sizes = get_partition_sizes(areas.exclude(skewed))
    assert (sum(included_sizes), sum(excluded_sizes)) == (45_500, 44_500) and max(
        included_sizes
    ) < 15_000


def test_ranking_spreads_tied_values_across_partitions(skewed):
    ranked_df = rank_descending(
        skewed.withColumn("year", lit(2024)), ["year"], "area_id", "id"
    )
    assert ranked_df.filter("rank_no = 45001").count() == 45_000
    assert max(get_partition_sizes(ranked_df)) < 15_000
