"""Tests for resampling sources to target mixture weights."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from macroseries.llm.mixing import (
    MixBudget,
    assign_cyclic_weights,
    sample_copy_counts,
    mix_sources,
)
from macroseries.llm.queries import source_mix
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    split_on_whitespace,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def weights(spark, source_weights):
    return spark.createDataFrame(source_weights, "source string, weight double")


def assert_meets_targets(rows):
    """Assert that (source, size, target, copies) rows meet each source's target, up to rounding."""
    samples_by_source = defaultdict(list)
    for source, size, target, copies in rows:
        samples_by_source[source, target].append((size, copies))
    for (_, target), samples in samples_by_source.items():
        rate = target / sum(size for size, _ in samples)
        assert {copies for _, copies in samples} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(copies for _, copies in samples) - rate * len(samples)) < 1
        assert (
            abs(sum(size * copies for size, copies in samples) - target)
            <= max(samples)[0]
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 400, "d": 490}
    docs = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    weights_df = weights(
        spark, [("a", 20.0), ("b", 2.0), ("c", 1.0), ("d", 1.0), ("d", 1.0)]
    )
    sampled_df = sample_copy_counts(
        documents(spark, docs), weights_df, MixBudget(share=1.0)
    )
    assert sorted(
        set(collect_sorted_rows(sampled_df, "source", "source_size", "target"))
    ) == [
        ("a", 10, 20),
        ("b", 100, 200),
        ("c", 400, 260),
        ("d", 490, 520),
    ]
    assert_meets_targets(
        collect_sorted_rows(sampled_df, "source", "size", "target", "copies")
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    rng = Random(1)
    rows = [
        (n, "w " * int(rng.paretovariate(1) * 5), rng.choice("aab")) for n in range(900)
    ]
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")

    def run_sampling(session, docs, seed):
        weights_df = weights(session, [("a", 1.0), ("b", 2.0)])
        sampled_df = sample_copy_counts(
            documents(session, docs), weights_df, MixBudget(0.7, seed=seed)
        )
        return collect_sorted_rows(
            sampled_df, "doc_id", "source", "size", "target", "copies"
        )

    baseline = run_sampling(spark, rows, seed=0)
    assert_meets_targets(row[1:] for row in baseline)
    assert (
        baseline
        == run_sampling(no_aqe_session, rows[::-1], seed=0)
        != run_sampling(spark, rows, seed=1)
    )


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "a b", None),
        *[(2, "c\td\ne", None)] * 2,
        (3, "", "wordless"),
    ]
    rows += [(4, "w " * 300_000, "unlisted"), (5, "f", "unwanted")]
    docs_df = documents(spark, rows).withColumnRenamed("rank", "copies")
    weights_df = weights(
        spark, [(None, 1.0), ("wordless", 1.0), ("unwanted", 0.0), ("absent", 9.0)]
    )
    mixed_df = mix_sources(docs_df, weights_df, MixBudget(max_repeats=3))
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == {
        (1,): 3,
        (None,): 3,
        (2,): 6,
    }
    assert_clashing_columns_preserved(mixed_df.withColumnRenamed("copies", "rank"))


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uff5e", "\U0001f600", None]
    docs_df = documents(spark, [(1, "x", source) for source in sources * 2])
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs_df, (3, 1, 2)))) == dict(
        zip(sources, [3, 1, 2] * 3)
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()


def test_meets_targets_on_sample_data(spark, sample_dir):
    docs = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "source", "text"))
    mixed_rows = collect_sorted_rows(source_mix(spark, sample_dir))
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(split_on_whitespace(text))
    source_weights = dict(zip(sorted(sizes), [3, 1, 2] * len(sizes)))
    targets = {source: row[3] for (_, source, _), row in zip(docs, mixed_rows)}
    scale = max(targets[source] / source_weights[source] for source in sizes)
    assert targets == pytest.approx(
        {s: min(2 * sizes[s], scale * source_weights[s]) for s in sizes}
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())

    samples = []
    for (doc_id, source, text), (*row, target, sampled_size, copies) in zip(
        docs, mixed_rows, strict=True
    ):
        size = len(split_on_whitespace(text))
        assert (*row, sampled_size) == (doc_id, size, sizes[source], size * copies)
        samples.append((source, size, target, copies))
    assert_meets_targets(samples)
