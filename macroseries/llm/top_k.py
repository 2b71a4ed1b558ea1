"""Exact top-k inner product search over buckets of similar norm, as in LEMP (Teflioudi et al.).

The bucket with the largest norms is searched first, which gives each query a lower bound on its
k-th best score. Buckets whose norms are too small to reach that bound are then pruned. Queries and
vectors are cogrouped in blocks of bounded size, and neither side is broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    log2,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from macroseries.llm.batches import to_padded_matrix
from macroseries.llm.bucket_search import MIN_SCORE, Bucket
from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import temporary_working_dir, write_through

# Histogram bins per doubling of the norm, giving a few thousand bins for 64-bit vectors.
_BINS_PER_DOUBLING = 64
# Once a range fills an eighth of a bucket, norms below this fraction of its max start a new range.
_NORM_RATIO = 0.9


@dataclass(frozen=True)
class BlockSizes:
    """Approximate number of vectors and queries a task holds in memory at once."""

    vectors: int = 4096
    queries: int = 4096


class NormRange(NamedTuple):
    """The maximum norm, minimum norm and row count of a range of vectors."""

    longest: float
    shortest: float
    rows: int


def quantize(embedding_col: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_finite = forall(embedding_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        is_finite, transform(embedding_col, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query skips vectors with its own id,
    and ties go to the smaller id. Rows with a null id, vector or component are dropped. Shorter
    vectors are zero-padded. Duplicate vectors are ranked separately; queries are deduplicated by
    id, keeping the lexicographically greatest vector. Scores are clamped to the 64-bit range.
    """
    if k < 1:
        raise ValueError(f"k must be positive; got {k}.")
    with temporary_working_dir(vectors.sparkSession) as work_dir:
        vectors = write_through(_with_norm(_filter_valid_vectors(vectors)), work_dir)
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        unique_queries = Saved(
            _with_norm(unique_queries).withColumnRenamed("vec_id", "query_id"), work_dir
        )
        n_query_blocks = max(math.ceil(unique_queries.count / block_sizes.queries), 1)

        ranges = _compute_norm_ranges(vectors, block_sizes.vectors)
        bucket_counts = (math.ceil(r.rows / block_sizes.vectors) for r in ranges)
        offsets = lit(list(accumulate(bucket_counts, initial=0)))
        range_index = _count_above([r.shortest for r in ranges], col("norm"))
        sub_bucket = pmod(
            xxhash64("vec_id", "vector"),
            offsets[range_index + 1] - offsets[range_index],
        )
        vectors = vectors.withColumn(
            "bucket", (offsets[range_index] + sub_bucket).cast("int")
        )

        unbounded = unique_queries.rows.withColumns(
            {"floor": lit(MIN_SCORE), "bucket": lit(0)}
        )
        initial_hits = _search_buckets(
            unbounded, vectors.filter("bucket = 0"), n_query_blocks, k
        )
        initial_hits = write_through(initial_hits, work_dir)
        lower_bounds = initial_hits.groupBy("query_id").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        bounded = unique_queries.rows.join(lower_bounds, "query_id", "left")
        bounded = bounded.withColumn("floor", coalesce("floor", lit(MIN_SCORE)))
        norm_cutoff = col("floor") / greatest("norm", lit(1.0)) * (1 - 1e-7) - 1e-7
        bucket_limit = offsets[_count_above([r.longest for r in ranges], norm_cutoff)]
        bounded = Saved(
            bounded.withColumn("reach", bucket_limit), work_dir, reach=F.max("reach")
        )

        probes = bounded.rows.filter("reach > 1")
        probes = probes.withColumn("bucket", expr("explode(sequence(1, reach - 1))"))
        candidates = vectors.filter(
            col("bucket").between(1, (bounded.totals["reach"] or 0) - 1)
        )
        hits = initial_hits.union(
            _search_buckets(probes, candidates, n_query_blocks, k)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        return write_through(ranked.filter(col("rank") <= k))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _with_norm(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "sqrt(aggregate(vector, 0D, (sum, x) -> sum + pow(x, 2))) AS norm"
    )


def _compute_norm_ranges(vectors: DataFrame, bucket_size: int) -> list[NormRange]:
    """Return norm ranges in descending order. Oversized ranges are later split by hash."""
    histogram = vectors.groupBy(floor(log2("norm") * _BINS_PER_DOUBLING))
    histogram = histogram.agg(F.max("norm"), F.min("norm"), count("*"))
    ranges: list[NormRange] = []
    for norm_bin in sorted(
        (NormRange(*row[1:]) for row in histogram.collect()), reverse=True
    ):
        if ranges and _has_capacity(ranges[-1], norm_bin, bucket_size):
            ranges[-1] = NormRange(
                ranges[-1].longest, norm_bin.shortest, ranges[-1].rows + norm_bin.rows
            )
        else:
            ranges.append(norm_bin)
    return ranges or [NormRange(0.0, 0.0, 1)]


def _has_capacity(
    current_range: NormRange, next_bin: NormRange, bucket_size: int
) -> bool:
    is_similar = next_bin.shortest >= _NORM_RATIO * current_range.longest
    return current_range.rows < (bucket_size if is_similar else bucket_size / 8)


def _count_above(norms: Sequence[float], bound: Column) -> Column:
    return size(F.filter(lit(list(norms)), lambda norm: norm > bound))


def _search_buckets(
    probes: DataFrame, vectors: DataFrame, n_query_blocks: int, k: int
) -> DataFrame:
    """Return the top ``k`` vectors for each (query, bucket) pair in ``probes``."""

    def search_block(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        if not len(queries) or not len(bucket):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
            )
        max_dims = (
            pc.max(pc.list_value_length(table["vector"])) for table in (queries, bucket)
        )
        width = max(1, *(dim.as_py() for dim in max_dims))
        hits = Bucket(
            bucket["vec_id"].to_numpy(), to_padded_matrix(bucket["vector"], width)
        ).search(
            queries["query_id"].to_numpy(),
            to_padded_matrix(queries["vector"], width),
            queries["floor"].to_numpy(),
            k,
        )
        return pa.table(hits._asdict())

    probes = probes.selectExpr(
        "bucket",
        f"pmod(hash(query_id), {n_query_blocks}) AS block",
        "query_id",
        "vector",
        "floor",
    )
    replicated = vectors.selectExpr(
        "bucket",
        f"explode(sequence(0, {n_query_blocks - 1})) AS block",
        "vec_id",
        "vector",
    )
    cogrouped = probes.groupBy("bucket", "block").cogroup(
        replicated.groupBy("bucket", "block")
    )
    return cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
