"""Near-duplicate document clustering with HyperMinHash.

Documents with identical shingle sets are collapsed into one node. Nodes with the same band key
share an LSH bucket, whose smallest node is the pivot. Each node is first compared with its pivots,
which connects most of a large cluster in linear time. Nodes that share a pivot but are still in
different components are then compared pairwise, so no bucket is capped and no candidate is skipped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    explode,
    expr,
    monotonically_increasing_id,
)

from macroseries.llm.batches import map_texts
from macroseries.llm.components import connected_components
from macroseries.llm.hyperminhash import (
    band_keys,
    registers_per_band,
    shingle_sets,
    sketch,
)
from macroseries.llm.rows import document_key, pack_rows, unpack_rows
from macroseries.llm.tiles import (
    assign_tiles,
    places,
    screen_candidates,
    sketch_matrix,
    verify_candidates,
)
from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import temporary_working_dir, write_through


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their shingles is at least ``threshold``.
    LSH bands are sized so that the false negative rate is at most ``miss_rate`` at the threshold,
    and far lower for more similar pairs. Each task holds two blocks of ``block_size`` shingle sets.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_size: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.block_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Sizes must be positive and the threshold in (0, 1]; got {self}."
            )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true when
    it equals the row's own ID. Every edge is verified on the full sets of 64-bit shingle hashes.
    Null texts and texts with no words match nothing. Matching uses only the text, so duplicate rows
    get the same result. ``component_id`` is null only if every ID in the component is null.
    """
    with temporary_working_dir(docs.sparkSession) as working_dir:
        assignments = _assign_components(docs, config, working_dir)
        return write_through(
            assignments.select("doc.doc_id", "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, plus all unclustered rows.

    Exact duplicate rows are also deduplicated, unless their text has no words.
    """
    with temporary_working_dir(docs.sparkSession) as working_dir:
        clustered = _assign_components(docs, config, working_dir).filter(
            "component IS NOT NULL"
        )
        members = Saved(clustered.select("doc", "component", "kept").distinct())
    representatives = Saved(
        members.rows.filter("kept").groupBy("component").agg(F.min("doc").alias("doc"))
    )
    packed = pack_rows(docs, doc=document_key())
    unclustered_rows = members.join_to_few(packed, ["doc"], "left_anti")
    representative_rows = representatives.join_to_few(
        packed, ["doc"], "left_semi"
    ).dropDuplicates(["doc"])
    return unpack_rows(unclustered_rows.unionByName(representative_rows))


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, working_dir: str
) -> DataFrame:
    """Return one row per input row with its ``component``, which is null for unclustered rows."""
    texts = docs.select(document_key().alias("doc"), "text")
    doc_sketches = texts.select("doc", _compute_sketch(config).alias("sketch")).select(
        "doc", "sketch.*"
    )
    doc_sketches = write_through(doc_sketches, working_dir)
    nodes = write_through(_deduplicate_shingle_sets(doc_sketches, config), working_dir)

    edges = _find_components(nodes, texts, config, working_dir).rows.select(
        "node", "parent"
    )
    node_parents = edges.union(edges.select("parent", "parent").distinct())
    members = write_through(
        nodes.join(node_parents, "node", "left")
        .filter("copies > 1 OR parent IS NOT NULL")
        .selectExpr("digest", "first_id", "coalesce(parent, node) AS component"),
        working_dir,
    )
    component_ids = Saved(
        members.groupBy("component").agg(F.min("first_id").alias("name")), working_dir
    )
    labeled_members = Saved(
        component_ids.join_to(members, ["component"], spread_by="digest"), working_dir
    )
    return (
        labeled_members.join_to(doc_sketches, ["digest"], "left", spread_by="doc")
        .withColumn("component_id", coalesce("name", "doc.doc_id"))
        .withColumn("kept", expr("component_id <=> doc.doc_id"))
    )


def _deduplicate_shingle_sets(
    doc_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    return (
        doc_sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            expr("min(doc) AS doc"),
            expr("min(doc.doc_id) AS first_id"),
            expr("count(*) AS copies"),
            expr("first(n_shingles) AS n_shingles"),
            expr("first(registers) AS registers"),
        )
        .withColumn("bands", _compute_band_keys(config))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, working_dir: str
) -> Saved:
    """Compute connected components over the verified edges between nodes."""
    pivot_groups = write_through(_group_by_pivot(nodes, working_dir), working_dir)
    candidate_nodes = nodes.join(pivot_groups.select("node").distinct(), "node").select(
        "doc", "node"
    )
    candidate_texts = (
        Saved(candidate_nodes, working_dir)
        .join_to_few(texts, ["doc"])
        .select("node", "text")
        .distinct()
    )
    node_shingles = write_through(
        candidate_texts.select("node", _compute_shingles(config)), working_dir
    )
    sketches = nodes.select("node", "n_shingles", "registers")

    def find_verified_edges(members: DataFrame) -> DataFrame:
        tiled = assign_tiles(members, config.block_size, working_dir)
        screened = screen_candidates(tiled.join(sketches, "node"), config.threshold)
        return verify_candidates(screened.join(node_shingles, "node"), config.threshold)

    pivot_edges = find_verified_edges(
        pivot_groups.selectExpr("*", "node AS component", "node <> pivot AS is_core")
    )
    initial_components = connected_components(pivot_edges, working_dir)
    non_pivots = initial_components.join_to(
        pivot_groups.filter("node <> pivot"), ["node"], "left"
    ).selectExpr("pivot", "node", "places", "coalesce(parent, node) AS component")
    remaining_edges = find_verified_edges(
        _filter_unmerged_groups(write_through(non_pivots, working_dir), working_dir)
    )
    return connected_components(
        initial_components.rows.select("node", "parent").union(remaining_edges),
        working_dir,
    )


def _group_by_pivot(nodes: DataFrame, working_dir: str) -> DataFrame:
    """Pair each pivot with the nodes in its buckets, itself included. At most one row per node and band."""
    node_buckets = nodes.select(
        "node", places("n_shingles").alias("places"), explode("bands").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    shared_buckets = Saved(buckets.filter("size > 1").drop("size"), working_dir)
    return (
        shared_buckets.join_to(node_buckets, ["bucket"], spread_by="node")
        .drop("bucket")
        .distinct()
    )


def _filter_unmerged_groups(members: DataFrame, working_dir: str) -> DataFrame:
    """Keep pivot groups that span multiple components, marking the largest component as the core.

    A large cluster of near-duplicates appears under many pivots and would be compared again for each.
    Groups with the same core are therefore pooled when that does not increase the number of pairs.
    """
    component_sizes = members.groupBy("pivot", "component").count()
    cores = component_sizes.groupBy("pivot").agg(
        expr("max(struct(count, component)).component AS core"),
        expr("double(sum(count) - max(count)) * sum(count) AS pairs"),
    )
    cores = Saved(cores.filter("pairs > 0"), working_dir)
    flagged_members = cores.join_to(members, ["pivot"], spread_by="node")
    flagged_members = write_through(
        flagged_members.withColumn("is_core", expr("component = core")), working_dir
    )

    pools = flagged_members.select("core", "node", "is_core").distinct().groupBy("core")
    pools = pools.agg(expr("double(count_if(NOT is_core)) * count(*) AS pooled_pairs"))
    unpooled_pair_counts = cores.rows.groupBy("core").agg(F.sum("pairs").alias("pairs"))
    pools = pools.join(unpooled_pair_counts, "core").filter("pooled_pairs <= pairs")
    pools = Saved(pools.selectExpr("core", "-1 - core AS pool"), working_dir)
    pooled_members = pools.join_to(
        flagged_members, ["core"], "left", spread_by="node"
    ).selectExpr(
        "coalesce(pool, pivot) AS pivot", "node", "component", "places", "is_core"
    )
    return write_through(pooled_members.distinct(), working_dir)


def _compute_sketch(config: SimilarityConfig) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        doc_shingles = shingle_sets(texts, config.shingle_words)
        fields = {
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in doc_shingles
            ],
            "n_shingles": [len(shingles) for shingles in doc_shingles],
            "registers": [sketch(shingles).tobytes() for shingles in doc_shingles],
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(
        sketch_texts, "struct<digest: binary, n_shingles: long, registers: binary>"
    )


def _compute_band_keys(config: SimilarityConfig) -> Column:
    band_width = registers_per_band(config.threshold, config.miss_rate)

    @arrow_udf("array<long>")
    def hash_bands(registers: pa.Array) -> pa.Array:
        keys = band_keys(sketch_matrix(registers), band_width)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    return hash_bands("registers")


def _compute_shingles(config: SimilarityConfig) -> Column:
    def shingle_texts(texts: pa.Array) -> pa.Array:
        doc_shingles = shingle_sets(texts, config.shingle_words)
        return pa.array([shingles.tobytes() for shingles in doc_shingles])

    return map_texts(shingle_texts, "binary").alias("shingles")
