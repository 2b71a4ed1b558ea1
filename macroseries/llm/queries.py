"""Queries that run each corpus operator with its production settings on a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from macroseries.llm.byte_cnn import ByteNetwork
from macroseries.llm.decontamination import find_benchmark_items
from macroseries.llm.licenses import find_licenses
from macroseries.llm.line_dedup import remove_repeated_lines
from macroseries.llm.mixing import MixBudget, assign_cyclic_weights, sample_copy_counts
from macroseries.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from macroseries.llm.quality import MIN_QUALITY_SCORE, score_quality, train_classifier
from macroseries.llm.sharding import assign_shards
from macroseries.llm.tables import read_corpus_table
from macroseries.llm.token_counts import count_tokens
from macroseries.llm.top_k import quantize, top_inner_products
from macroseries.llm.url_filter import (
    ALLOW,
    BLOCK,
    label_pages_by_content,
    classify_urls,
)

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = MixBudget(share=1.5, max_repeats=2)
SHARDS = 16


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document, one row per document and license."""
    return find_licenses(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, one row per document and item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_benchmark_items(docs, read_corpus_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to content-based host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = classify_urls(
        pages.select("page_id", "url"), label_pages_by_content(pages), URL_RULES
    )
    return verdicts.drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    The tokenizer is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "n_bytes", _text_bytes()
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled size, in words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled = sample_copy_counts(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )
    return sampled.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, quality_classifier(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shard row counts differ by at most one, and identical texts are co-located where they fit.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report what was removed."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_classifier(docs: DataFrame, data_dir: str) -> ByteNetwork:
    """Train a classifier on the quality labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return train_classifier(docs, labels.selectExpr("doc_id", "quality AS label"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
