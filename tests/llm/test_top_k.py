"""Tests for exact top-k inner product search."""

import math

import duckdb
import numpy as np
import pytest

from macroseries.llm.bucket_search import Bucket
from macroseries.llm.queries import nearest_embeddings
from macroseries.llm.statements import NEAREST_EMBEDDINGS
from macroseries.llm.top_k import BlockSizes, quantize, top_inner_products
from tests.support import assert_same_rows, collect_sorted_rows


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return vectors_df.selectExpr("*", "'x' AS norm", "'x' AS bucket", "'x' AS query_id")


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in sorted(queries):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def generate_clustered_vectors(count, norm_sigma):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, 6))[rng.integers(12, size=count)]
    directions = centroids + rng.normal(0, 0.05, (count, 6))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return np.rint(directions * rng.lognormal(5, norm_sigma, (count, 1))).astype(
        np.int64
    )


@pytest.mark.parametrize("spread", [0.01, 1.5])
def test_matches_brute_force_across_buckets_and_blocks(spark, spread):
    matrix = generate_clustered_vectors(600, spread)
    matrix[::3], matrix[1::50] = matrix[0], 0
    vectors = list(enumerate(matrix.tolist()))
    queries = [*vectors[::7], (-1, [-1] * 6), (-2, [0] * 6)]
    result_df = top_inner_products(
        table(spark, queries), table(spark, vectors), 4, BlockSizes(64, 32)
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 4)


def test_norm_and_coordinate_pruning_have_no_false_negatives():
    vectors = generate_clustered_vectors(2000, 0.05)
    bucket = Bucket(np.arange(2000), vectors)
    query = vectors[:1]
    scores = bucket.vectors @ query[0]
    for cosine, max_candidates in ((0.5, 2000), (0.88, 1000), (0.91, 40), (1.01, 0)):
        threshold = int(cosine * np.linalg.norm(query) * bucket.norms[0])
        candidates = {
            row
            for _, rows in bucket.candidates(query, np.array([threshold]))
            for row in rows
        }
        assert (
            set(np.flatnonzero(scores >= threshold)) <= candidates
            and len(candidates) <= max_candidates
        )


def test_handles_nulls_duplicates_ragged_vectors_and_overflow(spark):
    valid_rows = [
        (1, [2, -1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [-5, 1, 7]),
        (5, [2**60 + 1, 1]),
    ]
    vectors_df = table(spark, [*valid_rows, (None, [9, 9]), (6, None), (7, [1, None])])
    queries_df = table(spark, [(1, [2, -1]), (1, [2, -1]), (6, None), (None, [1])])
    assert collect_sorted_rows(
        top_inner_products(queries_df, vectors_df, 9)
    ) == brute_force_top_k(valid_rows[:1], valid_rows, 9)
    overflow_df = top_inner_products(table(spark, [(0, [2**40])]), vectors_df, 1)
    assert collect_sorted_rows(overflow_df) == [(0, 1, 5, 2**63 - 1)]


def test_empty_tables(spark):
    single_row_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(*inputs, 3).isEmpty()


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.001], [math.nan], [1.0, -math.inf], [1.0, None], None]
    df = spark.createDataFrame(enumerate(embeddings), "id int, embedding array<float>")
    quantized_df = df.select("id", quantize("embedding", 256))
    assert [vector for _, vector in collect_sorted_rows(quantized_df)] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, sample_dir).toArrow(), expected)
