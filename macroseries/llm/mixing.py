"""Weighted source mixing using systematic sampling.

Within each source, the cumulative sum of expected copy counts is shifted by one random offset,
giving each document an interval. A document is sampled once per integer its interval crosses.
Documents are sorted by size, so the sampled word count differs from the source's target by at most
the size of its largest document.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from macroseries.llm.rows import document_key, pack_rows, unpack_rows
from macroseries.llm.running_totals import with_running_total
from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import temporary_working_dir, write_through

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Use decimals for expected copy counts so their sums don't depend on partitioning.
_RATE_TYPE = "decimal(16,12)"
_POSITION_TYPE = "decimal(32,12)"


@dataclass(frozen=True)
class MixBudget:
    """Word budget for the mix: ``share`` times the corpus word count, subject to per-source caps.

    Each source is capped at ``max_repeats`` times its word count, and any shortfall is redistributed
    to the other sources by weight. ``seed`` determines the sampling offsets and breaks ties between
    documents of equal size.
    """

    share: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or not 1 <= self.max_repeats < 10_000:
            raise ValueError(
                f"Expected a share from 0 and 1 to 9,999 repeats; got {self}."
            )


def sample_copy_counts(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and sampled ``copies`` to each row.

    ``weights`` has ``source`` and ``weight`` columns, and weights for the same source are summed.
    Null is treated as a regular source. Sources with no positive weight or no words get zero copies.
    Null and empty texts have size 0 and are sampled at their source's rate. Rows with the same ID,
    source and text all count toward the totals and are sampled together as one larger document.
    """
    output_cols = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_rows(_sample_packed_rows(docs, weights, budget), **output_cols)


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return each row unchanged, repeated by its copy count from :func:`sample_copy_counts`."""
    sampled = _sample_packed_rows(docs, weights, budget)
    return unpack_rows(
        sampled.select(explode(array_repeat("row", col("copies"))).alias("row"))
    )


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("*", "source IS NULL AS last", "1 AS one")
    )
    ranked = with_running_total(sources, [], ["last", "source"], "one")
    weight = get(lit(list(cycle)), (col("before") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def _sample_packed_rows(
    docs: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Return packed rows joined to their copy counts. Sampling runs on keys and sizes only."""
    join_keys = {"origin": struct("source"), "doc": document_key()}
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
        "long"
    )
    with temporary_working_dir(docs.sparkSession) as working_dir:
        doc_sizes = pack_rows(docs, **join_keys, size=word_count).groupBy(
            *join_keys, "size"
        )
        doc_sizes = write_through(
            doc_sizes.agg(F.sum("size").alias("words")), working_dir
        )
        source_targets = Saved(
            _compute_source_targets(doc_sizes, weights, budget, working_dir),
            working_dir,
        )
        doc_rates = source_targets.join_to(doc_sizes, ["origin"], spread_by="doc")
        doc_rates = doc_rates.withColumn("draw", xxhash64(lit(budget.seed), "doc"))
        cumulative_rates = with_running_total(
            doc_rates, ["origin"], ["words", "draw", "doc"], "rate", working_dir
        )

        offset = pmod(xxhash64(lit(budget.seed), "origin"), lit(10**12)) / 10**12
        start = col("before").cast(_POSITION_TYPE) + offset.cast(_RATE_TYPE)
        copies = (floor(start + col("rate")) - floor(start)).cast("int").alias("copies")
        copy_counts = Saved(
            cumulative_rates.select(*join_keys, "size", "source_size", "target", copies)
        )
    return copy_counts.join_to(pack_rows(docs, **join_keys), list(join_keys))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: MixBudget, working_dir: str
) -> DataFrame:
    """Compute each source's size, target word count and the sampling ``rate`` expected to meet it."""
    source_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    source_weights = source_weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))
    sources = source_sizes.join(source_weights, "origin", "left").withColumns(
        {
            "weight": col("weight").cast("double"),
            "cap": col("source_size") * budget.max_repeats,
        }
    )
    sources = Saved(sources, working_dir, words=F.sum("source_size"))
    words_per_weight = _solve_words_per_weight(
        sources.rows, budget.share * (sources.totals["words"] or 0)
    )
    target = least(col("cap"), coalesce(col("weight") * words_per_weight, lit(0.0)))
    rate = coalesce(try_divide(target, col("source_size")), lit(0)).cast(_RATE_TYPE)
    return sources.rows.select(
        "origin", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(sources: DataFrame, word_budget: float) -> float:
    """Solve for words per unit weight by redistributing the budget until no new source hits its cap."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (word_budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped
