"""Tests for sharding by consistent hashing with bounded loads."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from macroseries.llm.queries import shard_layout
from macroseries.llm.sharding import ArcSegment, HashRing, assign_shards, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (n, slot) for n in range(num_shards) for slot in range(counts[n])
    ]
    assert {
        counts[shard] - len(assignments) // num_shards for shard in range(num_shards)
    } <= {0, 1}


def test_overflow_goes_clockwise_to_next_shards_with_capacity():
    ring = HashRing(shards=4, virtual_nodes=8)
    first, second, third, _ = dict.fromkeys(ring.clockwise(5))
    fitting_segment = ArcSegment(tier=0, arc=ring.owners.index(second), rows=4)
    assert ring.place(
        [ArcSegment(tier=0, arc=5, rows=19), fitting_segment], [10] * 4
    ) == [
        (*fitting_segment, second, 0),
        (0, 5, 10, 0, first, 0),
        (0, 5, 6, 10, second, 4),
        (0, 5, 3, 16, third, 0),
    ]


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.17), (0.25, 0.13)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    before, after = (
        collect_sorted_rows(assign_shards(docs, n, slack=slack), "doc_id", "shard")
        for n in (8, 9)
    )
    assert 0.09 < len(set(before) - set(after)) / 20_000 < most_moved
    assert max(Counter(shard for _, shard in before).values()) <= 2500 * (1 + slack)


@pytest.mark.usefixtures("either_join")
def test_groups_are_colocated_unless_they_exceed_shard_capacity(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 700}") for n in range(900)]
    rows += [
        (None, None),
        (None, None),
        (1, None),
        (2, ""),
        (4, "text 4"),
        (5, "w " * 500_000),
    ]
    docs = documents(spark, rows).withColumnRenamed("source", "Shard")
    sharded_df = assign_shards(docs, 7)
    assignments = collect_sorted_rows(sharded_df, "text", "doc_id", "shard", "slot")
    assert Counter(row[:2] for row in assignments) == Counter(row[::-1] for row in rows)
    assert_shards_balanced_and_contiguous([row[2:] for row in assignments], 7)
    shards_by_text = defaultdict(set)
    for text, _, shard, _ in assignments:
        shards_by_text[text].add(shard)
    assert {
        text: len(shards) for text, shards in shards_by_text.items() if len(shards) > 1
    } == {"hot": 3}
    assert_clashing_columns_preserved(sharded_df)
    reordered_df = assign_shards(documents(spark, rows[::-1]).coalesce(1), 7)
    assert (
        collect_sorted_rows(reordered_df, "text", "doc_id", "shard", "slot")
        == assignments
    )


@pytest.mark.usefixtures("either_join")
def test_slot_assignment_spreads_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ids_df = session.range(0, 24_000, numPartitions=24).selectExpr(
        "IF(id % 2 = 0, 0, id) AS doc_id"
    )
    sharded_df = assign_shards(ids_df.selectExpr("*", "string(doc_id) AS text"), 5)
    assignments = collect_sorted_rows(
        sharded_df.withColumn("task", spark_partition_id()), "task", "shard", "slot"
    )
    assert len(assignments) == 24_000
    assert_shards_balanced_and_contiguous([row[1:] for row in assignments], 5)
    assert max(Counter(task for task, *_ in assignments).values()) < 8000


def test_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    sharded_df = assign_shards(documents(spark, [(1, "a"), (2, "a")]), 5)
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(sharded_df, "shard", "slot"), 5
    )
    with pytest.raises(ValueError, match="shard"):
        assign_shards(documents(spark, []), 0)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs = spark.range(90).selectExpr("id AS doc_id", "string(id) AS text")
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_shard_layout_on_sample_data(spark, sample_dir):
    layout = collect_sorted_rows(shard_layout(spark, sample_dir))
    docs = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert [row[:4] for row in layout] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in docs
    ]
    assert_shards_balanced_and_contiguous([row[4:6] for row in layout], 16)
    assert len({(row[2], row[4]) for row in layout}) == len({text for _, text in docs})
