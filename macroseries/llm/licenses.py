"""License notice detection using MinHash LSH over sliding windows of text.

A passage containing most of a notice's shingles must contain a contiguous run of them, and windows
overlap enough that one covers the whole run. The ratio of run length to window size is a lower
bound on their Jaccard similarity, which determines the LSH band parameters. All such runs of all
notices are indexed, every document window probes the index, and each candidate notice is verified
against the document's shingles.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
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
from macroseries.llm.license_notices import COMMON_NOTICES, Notices
from macroseries.operators.frames import union_all
from macroseries.operators.saved import MAX_BROADCAST_BYTES, Saved
from macroseries.warehouse.scratch import temporary_working_dir, write_through

# Sliding window size and stride, in shingles.
WINDOW_SIZE = 8
STRIDE = 4

_MAX_HASHES = 128
_SLOT_COLUMNS = [f"shingle_{slot}" for slot in range(WINDOW_SIZE)]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching license notices.

    A document matches a notice if a passage contains at least a ``threshold`` fraction of the
    notice's shingles. Words are case-insensitive alphanumeric sequences, so line wrapping and
    comment markers are ignored. ``miss_rate`` bounds the LSH false negative rate for such matches.
    """

    shingle_words: int = 3
    threshold: float = 0.8
    miss_rate: float = 1e-5


class Bands(NamedTuple):
    """LSH parameters: ``count`` bands of ``rows`` MinHash values each."""

    count: int
    rows: int

    @classmethod
    def guaranteeing(cls, jaccard: float, miss_rate: float) -> "Bands":
        """Return the most selective bands within the hash budget that meet ``miss_rate`` at ``jaccard``."""

        def bands_for_rows(rows: int) -> "Bands":
            return cls(
                math.ceil(math.log(miss_rate) / math.log1p(-(jaccard**rows))), rows
            )

        rows = 1
        while math.prod(bands_for_rows(rows + 1)) <= _MAX_HASHES:
            rows += 1
        return bands_for_rows(rows)


def find_licenses(
    docs: DataFrame,
    notices: Notices = COMMON_NOTICES,
    match: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return ``doc_id, license, containment`` for each license detected in each document.

    A match is dropped if its shingles are a subset of a higher-scoring match's, as happens with
    headers for different versions of a license. Ties are all reported. Null and empty texts match
    nothing. Results are grouped by ``doc_id``, with null IDs forming one group. Raises
    ``ValueError`` if a notice is shorter than one shingle.
    """
    spark = docs.sparkSession
    if not any(notices.values()):
        raise ValueError("There are no notices to look for.")
    with temporary_working_dir(spark) as working_dir:
        templates = Saved(
            _build_templates(spark, notices, match), working_dir, run=F.min("run")
        )
        if not templates.totals["run"]:
            raise ValueError(
                f"Every notice needs {match.shingle_words} words at least."
            )
        bands = Bands.guaranteeing(
            templates.totals["run"] / WINDOW_SIZE, match.miss_rate
        )
        template_keys = _band_keys(
            _build_template_windows(templates.rows, match),
            range(bands.count),
            bands.rows,
        )
        index = Saved(
            template_keys.select("band", "key", "passage").distinct(), working_dir
        )
        candidates = _find_candidates(
            _build_document_windows(docs, match), index, bands
        )
        return write_through(
            _select_best_matches(
                verify_containment(docs, candidates, templates, working_dir)
            )
        )


def _build_templates(
    spark: SparkSession, notices: Notices, match: MatchConfig
) -> DataFrame:
    """Build one row per notice, where ``run`` is the shingle run length guaranteed in any match."""
    notice_structs = [
        struct(lit(license_id).alias("license"), lit(text).alias("text"))
        for license_id, notice_texts in notices.items()
        for text in notice_texts
    ]
    notice_rows = spark.range(1).select(
        posexplode(array(*notice_structs)).alias("passage", "notice")
    )
    min_run_length = ceil(col("needed") / (size("shingles") - col("needed") + 1))
    return (
        tokenize_words(notice_rows.select("passage", "notice.*"))
        .withColumn("width", lit(match.shingle_words))
        .withColumn("shingles", distinct_shingles())
        .withColumn("needed", min_shared_shingles(match.threshold))
        .withColumn(
            "run", least(min_run_length, lit(WINDOW_SIZE - STRIDE + 1)).cast("int")
        )
        .withColumnRenamed("words", "wording")
    )


def _build_template_windows(templates: DataFrame, match: MatchConfig) -> DataFrame:
    """Build one window per template run, padded to the window size by repeating its last shingle."""
    starts = explode(shingle_starts(col("run") + match.shingle_words - 1)).alias(
        "start"
    )
    runs = templates.selectExpr("passage", "run", "wording AS words").select(
        "*", starts
    )
    offsets = [least(lit(slot), col("run") - 1) for slot in range(WINDOW_SIZE)]
    return runs.select("passage", *_slot_hashes(offsets, match))


def _build_document_windows(docs: DataFrame, match: MatchConfig) -> DataFrame:
    starts = explode(shingle_starts(match.shingle_words, STRIDE)).alias("start")
    windows = tokenize_documents(docs).select("*", starts)
    return windows.select(
        "doc", *_slot_hashes([lit(slot) for slot in range(WINDOW_SIZE)], match)
    )


def _slot_hashes(offsets: list[Column], match: MatchConfig) -> list[Column]:
    return [
        shingle_hash(col("start") + offset, match.shingle_words).alias(slot)
        for slot, offset in zip(_SLOT_COLUMNS, offsets, strict=True)
    ]


def _band_keys(windows: DataFrame, band_range: range, rows_per_band: int) -> DataFrame:
    """Compute an LSH key per window and band. One column per slot keeps hashing in Spark codegen."""
    seeds = [col("band") * rows_per_band + row for row in range(rows_per_band)]
    minhashes = [
        least(*(xxhash64(seed.bitwiseXOR(col(c))) for c in _SLOT_COLUMNS))
        for seed in seeds
    ]
    band_ids = sequence(lit(band_range[0]), lit(band_range[-1]), lit(band_range.step))
    return windows.withColumn("band", explode(band_ids)).withColumn(
        "key", xxhash64(*minhashes)
    )


def _find_candidates(windows: DataFrame, index: Saved, bands: Bands) -> DataFrame:
    """Find candidates with a broadcast join, since there are far too many band keys to shuffle.

    An index that exceeds the broadcast limit is split by band and joined in multiple passes.
    """
    num_passes = min(math.ceil(index.bytes / MAX_BROADCAST_BYTES), bands.count)
    return union_all(
        _band_keys(windows, range(pass_index, bands.count, num_passes), bands.rows)
        .join(
            broadcast(
                index.rows.filter(col("band") % num_passes == pass_index).drop("band")
            ),
            "key",
        )
        .select("doc", "passage")
        for pass_index in range(num_passes)
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    collected_matches = collect_set(struct("license", "containment", "shared")).alias(
        "found"
    )
    drop_subsumed_sql = """inline(filter(found, one -> NOT exists(found, other ->
        other.containment > one.containment
        AND size(array_except(one.shared, other.shared)) = 0)))"""
    best_matches = (
        matches.groupBy("doc")
        .agg(collected_matches)
        .selectExpr("doc.doc_id", drop_subsumed_sql)
    )
    return best_matches.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment")
    )
