"""Tests for HyperMinHash, connected components and near-duplicate clustering."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from macroseries.llm import hyperminhash
from macroseries.llm.components import connected_components
from macroseries.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from macroseries.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    replace_words,
    split_on_whitespace,
    generate_words,
    read_sample_rows,
    shingles,
)
from tests.support import collect_sorted_rows


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_clusters(docs, width):
    words_by_doc = {
        doc_id: split_on_whitespace(text.encode().lower().decode())
        for doc_id, text in docs
    }
    shingle_sets = {
        doc_id: shingles(words, min(width, len(words)))
        for doc_id, words in words_by_doc.items()
    }

    def is_near_duplicate(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    labels = connected_component_labels(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in shingle_sets
    )


def make_overlapping_hash_sets(rng, num_shared, num_unique):
    hashes = rng.integers(2**64, size=num_shared + 2 * num_unique, dtype=np.uint64)
    return np.sort(hashes[: num_shared + num_unique]), np.sort(hashes[num_unique:])


def test_register_encodes_leading_zeros_and_mantissa_of_bucket_minimum():
    min_hash = 7 << 56 | 0b1_0000000101_11 << 40
    registers = hyperminhash.sketch(np.array([min_hash, 7 << 56 | 1 << 55], np.uint64))
    assert registers[7] == (3 + 1) << 10 | 0b101 and np.count_nonzero(registers) == 1


def test_jaccard_estimate_corrects_for_random_collision_bias():
    rng = np.random.default_rng(1)
    sketches = np.array(
        [
            hyperminhash.sketch(make_overlapping_hash_sets(rng, 0, 3000)[0])
            for _ in range(300)
        ]
    )
    sizes = np.full(300, 3000)
    estimates = [
        hyperminhash.estimate_jaccard(sketches[n], 3000, sketches[:n], sizes[:n])[0]
        for n in range(1, 300)
    ]
    uncorrected = np.mean(
        [np.mean(sketches[n] == sketches[:n]) for n in range(150, 300)]
    )
    assert abs(np.concatenate(estimates).mean()) < uncorrected / 5


@pytest.mark.parametrize("shared", [8, 80, 400, 8000])
def test_lsh_and_estimate_filters_accept_threshold_pairs_and_reject_dissimilar_pairs(
    shared,
):
    rng = np.random.default_rng(2)
    band_width = hyperminhash.registers_per_band(0.8, 1e-5)

    def run_filters(num_unique):
        pair = np.array(
            [
                hyperminhash.sketch(hashes)
                for hashes in make_overlapping_hash_sets(rng, shared, num_unique)
            ]
        )
        keys = hyperminhash.band_keys(pair, band_width)
        size = np.array([shared + num_unique])
        passes_estimate = hyperminhash.may_reach_threshold(
            0.8, pair[0], size[0], pair[1:], size
        )[0]
        return (keys[0] == keys[1]).any(), passes_estimate

    assert all(all(run_filters(num_unique=shared // 8)) for _ in range(300))
    collision_rate, estimate_pass_rate = np.mean(
        [run_filters(num_unique=3 * shared) for _ in range(100)], axis=0
    )
    assert collision_rate < 0.05 and estimate_pass_rate == 0


def test_connected_components_on_path_star_and_random_graphs(spark, tmp_path):
    rng = Random(4)
    path = rng.sample(range(1000, 1100), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 700)), (7, 7)]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    labels = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(edges, "node long, parent long")
    actual = collect_sorted_rows(
        connected_components(edges_df, str(tmp_path)).rows, "node", "parent"
    )
    assert actual == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_matches_brute_force_on_many_documents_near_threshold(spark):
    rng = Random(9)
    base_words = generate_words("base", 100)
    sliding_words = generate_words("drift", 400)
    texts = [
        replace_words(base_words, rng.sample(range(100), rng.randint(2, 9)), n)
        for n in range(150)
    ]
    texts += [
        replace_words(words, [rng.randrange(100)], "twin") for words in texts[:60]
    ]
    texts += [sliding_words[start : start + 100] for start in range(0, 300, 10)] + [
        texts[0]
    ] * 100
    rng.shuffle(texts)
    docs = [(n, " ".join(words)) for n, words in enumerate(texts)]
    expected = brute_force_clusters(docs, 2)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 150
    clusters_df = group_near_duplicates(
        documents(spark, docs), SimilarityConfig(2, block_size=16)
    )
    assert collect_sorted_rows(clusters_df) == expected


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, "two\r\nwords"),
    (6, "É"),
]
EDGE_CASE_ROWS += [
    (7, "é"),
    (7, "é"),
    (None, "two words"),
    (None, "nameless"),
    (4, "other text"),
]


@pytest.mark.usefixtures("either_join")
def test_handles_edge_case_rows(spark):
    long_words = generate_words("long", 300_000)
    docs = [
        *EDGE_CASE_ROWS,
        (8, " ".join(long_words)),
        (9, " ".join(long_words[9000:])),
    ]
    assert collect_sorted_rows(group_near_duplicates(documents(spark, docs))) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 2,
        (5, 1, 4, False),
        (6, 1, 6, True),
        *[(7, 1, 7, True)] * 2,
        (8, 299_996, 8, True),
        (9, 290_996, 8, False),
        (None, 1, 4, False),
        (None, 1, None, True),
    ]


@pytest.mark.usefixtures("either_join")
def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        None,
    ]
    assert deduped_df.columns == docs_df.columns
    assert_clashing_columns_preserved(deduped_df)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_dir)) == expected
