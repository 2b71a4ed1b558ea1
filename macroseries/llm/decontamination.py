"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A signature is the k smallest hashes of a set. No single k suits short items in long documents, so
both sides are partitioned by size, as in LSH Ensemble (Zhu et al.). For each pair of partitions,
the size bounds and containment threshold determine the k that meets the target miss rate. Pairs
whose signatures share a hash are then verified against the exact shingle strings.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from macroseries.llm.containment import (
    distinct_shingles,
    tokenize_documents,
    shingle_hash,
    shingle_starts,
    min_shared_shingles,
    verify_containment,
    tokenize_words,
)
from macroseries.llm.rows import document_key, pack_rows, unpack_rows
from macroseries.operators.frames import union_all
from macroseries.operators.layout import prevent_filter_pushdown
from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import temporary_working_dir, write_through

_PARTITIONS_PER_DOUBLING = 4

# A shingle found in more items than this is boilerplate, such as "which of the following is".
_MAX_ITEMS_PER_SHINGLE = 4


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark items against documents.

    A document contains an item if it has at least a ``threshold`` fraction of the item's distinct
    shingles. Words are case-insensitive alphanumeric tokens. An item shorter than one shingle must
    appear as a complete phrase. Items with fewer than ``min_words`` words are too short to indicate
    contamination and never match. ``miss_rate`` bounds the false negative rate of the signatures
    for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_words: int = 3
    miss_rate: float = 1e-6


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) contained in each document.

    Returns ``doc_id``, ``item_id``, ``shared_shingles`` and ``containment``. Null and empty texts
    never match, duplicate rows on either side count once, and null ids are preserved.
    """
    with temporary_working_dir(docs.sparkSession) as working_dir:
        matches_df = _find_matches(docs, benchmark, config, working_dir).selectExpr(
            "doc.doc_id", "item_id", "size(shared) AS shared_shingles", "containment"
        )
        return write_through(matches_df.distinct())


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. Null and empty texts are kept."""
    with temporary_working_dir(docs.sparkSession) as working_dir:
        contaminated = Saved(
            _find_matches(docs, benchmark, config, working_dir).select("doc").distinct()
        )
    return unpack_rows(
        contaminated.join_to_few(
            pack_rows(docs, doc=document_key()), ["doc"], "left_anti"
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, working_dir: str
) -> DataFrame:
    items = Saved(_prepare_benchmark_items(benchmark, config), working_dir)
    index = _item_signatures(
        _select_discriminative_hashes(items.rows, working_dir), config
    )
    index = Saved(
        index, working_dir, partitions=collect_set(struct("width", "least_needed"))
    )
    bounds_by_width: dict[int, list[int]] = {}
    for width, min_overlap in index.totals["partitions"] or [(config.shingle_words, 1)]:
        bounds_by_width.setdefault(width, []).append(min_overlap)

    signatures_df = union_all(
        _document_signatures(docs, width, min(bounds), config)
        for width, bounds in bounds_by_width.items()
    )
    collisions_df = index.join_to(signatures_df, ["hash"], spread_by="doc").filter(
        (col("size_bound") >= col("least_needed"))
        & (col("rank") < _signature_length(col("least_needed"), config))
    )
    return verify_containment(
        docs, collisions_df.select("doc", "passage"), items, working_dir
    )


def _prepare_benchmark_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    return (
        tokenize_words(benchmark.select("item_id", "text").distinct())
        .filter(F.size("words") >= max(config.min_words, 1))
        .withColumn("width", least(F.size("words"), lit(config.shingle_words)))
        .withColumn("shingles", distinct_shingles())
        .withColumn("needed", min_shared_shingles(config.threshold))
        .withColumn("passage", monotonically_increasing_id())
        .drop("words")
    )


def _select_discriminative_hashes(items_df: DataFrame, working_dir: str) -> DataFrame:
    """Return each item's sorted ``hashes`` and, as ``needed``, how many a match must share.

    A boilerplate shingle would pair every item that has it with every document that has it. Such
    shingles are dropped, most frequent first, as long as a match must still share a remaining one.
    """
    # Hashing an array equals hashing its elements in order, which is how documents are hashed.
    hash_expr = (
        "explode(transform(shingles, text -> xxhash64(split(text, ' ')))) AS hash"
    )
    item_columns = ["passage", "width", "needed", "size"]
    hashed_df = items_df.withColumn("size", F.size("shingles")).selectExpr(
        *item_columns, hash_expr
    )
    frequent_hashes = Saved(
        hashed_df.groupBy("hash").count().filter(col("count") > _MAX_ITEMS_PER_SHINGLE),
        working_dir,
    )
    frequency_window = Window.partitionBy("passage").orderBy(
        desc("count"), desc("hash")
    )
    return (
        frequent_hashes.join_to(hashed_df, ["hash"], "left", spread_by="passage")
        .withColumn("place", row_number().over(frequency_window))
        .filter("count IS NULL OR place >= needed")
        .groupBy(*item_columns)
        .agg(sort_array(collect_list("hash")).alias("hashes"))
        .withColumn("needed", expr("needed - size + size(hashes)"))
    )


def _item_signatures(items_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return a prefix of each item's sorted hashes that covers the smallest shared with a match.

    Items are partitioned by required overlap, and ``least_needed`` is the partition's lower bound.
    """
    max_missing = F.size("hashes") - col("needed")
    probabilistic_length = ceil(
        math.log(config.miss_rate / 2) / log(max_missing / F.size("hashes"))
    )
    signature = F.slice(
        "hashes", 1, least(max_missing + 1, probabilistic_length).cast("int")
    )
    min_overlap = _partition_bounds(col("needed"))[0].alias("least_needed")
    return items_df.select(
        "passage", "width", min_overlap, explode(signature).alias("hash")
    )


def _document_signatures(
    docs: DataFrame, width: int, min_overlap: int, config: OverlapConfig
) -> DataFrame:
    """Return each document's smallest hashes by ``rank``, as many as the shortest items require."""
    hashes = transform(shingle_starts(width), lambda start: shingle_hash(start, width))
    hashes = sort_array(array_distinct(hashes)).alias("hashes")
    hash_sets_df = prevent_filter_pushdown(
        tokenize_documents(docs).select("doc", hashes), "hashes"
    )
    hash_sets_df = hash_sets_df.withColumn(
        "size_bound", _partition_bounds(F.size("hashes"))[1]
    )
    signature = F.slice("hashes", 1, _signature_length(lit(min_overlap), config))
    return hash_sets_df.select(
        "doc", "size_bound", posexplode(signature).alias("rank", "hash")
    )


def _signature_length(min_overlap: Column, config: OverlapConfig) -> Column:
    """Return the document signature length k needed to meet the target miss rate.

    The k smallest of n hashes miss all m shared ones with probability at most (1 - k / n) ** m.
    """
    fraction = 1 - F.pow(lit(config.miss_rate / 2), 1 / min_overlap)
    return ceil(col("size_bound") * fraction).cast("int")


def _partition_bounds(size: Column) -> tuple[Column, Column]:
    """Return inclusive integer bounds of the partition containing ``size``; null for size 0."""
    partition = floor(log2(size) * _PARTITIONS_PER_DOUBLING + 1e-9)
    low, high = (
        F.pow(lit(2), (partition + step) / _PARTITIONS_PER_DOUBLING) for step in (0, 1)
    )
    return ceil(low - 1e-6), floor(high)
