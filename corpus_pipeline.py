"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input schema. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macroseries.llm.decontamination import drop_contaminated
from macroseries.llm.mixing import assign_cyclic_weights, mix_sources
from macroseries.llm.near_duplicates import drop_near_duplicates
from macroseries.llm.quality import drop_low_quality
from macroseries.llm.queries import (
    MIX_BUDGET,
    SHARDS,
    SOURCE_WEIGHTS,
    quality_classifier,
)
from macroseries.llm.sharding import assign_shards, write_shards
from macroseries.llm.tables import read_corpus_table
from macroseries.session import build_session
from macroseries.warehouse.scratch import temporary_working_dir, write_through


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Null text scores as empty."""
    return drop_low_quality(docs, quality_classifier(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, meets its weight."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Every row, including duplicates, gets its own slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_working_dir(spark) as temp_dir:
        for _, stage in intermediate_stages:
            docs = write_through(stage(spark, docs, sf_dir), temp_dir)
        return write_through(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "--input", required=True, help="folder with documents, labels, benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_shards(run(spark, options.input), options.output)


if __name__ == "__main__":
    main()
