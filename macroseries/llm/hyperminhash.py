"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top byte of a shingle's hash selects a bucket. Each bucket's minimum hash is stored in a 16-bit
register as its leading-zero count and the ten bits after the first set bit. Empty buckets are 0.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

NUM_BUCKETS = 256
MANTISSA_BITS = 10

# Candidates whose estimate is up to this many standard errors below the threshold are still verified.
_MARGIN_STDDEVS = 5


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    # Zero-pad after each text so shingles never span two texts and short texts get a full shingle.
    padded = np.zeros(len(words) + (len(texts) + 1) * shingle_size, np.uint64)
    padded[np.arange(len(words)) + text_indices * shingle_size] = word_hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingles = _splitmix64(shingles + padded[offset : offset + len(shingles)])

    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(word_counts + shingle_size) - word_counts - shingle_size
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the HyperMinHash registers for a sorted set of hashes."""
    buckets = shingles >> np.uint64(56)
    is_bucket_min = _run_start_mask(buckets)
    # A double represents 53 bits exactly, so its exponent gives the leading-zero count.
    hash_bits = shingles[is_bucket_min] << np.uint64(8) >> np.uint64(11) | np.uint64(1)
    fraction, exponent = np.frexp(hash_bits.astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(NUM_BUCKETS, np.uint16)
    registers[buckets[is_bucket_min]] = (54 - exponent) << MANTISSA_BITS | mantissa
    return registers


def registers_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest band width with a false negative rate within ``miss_rate`` at ``threshold``."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (r for r in widths if (1 - threshold**r) ** (NUM_BUCKETS // r) <= miss_rate),
        default=1,
    )


def band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one LSH key per band of ``band_width`` registers for each sketch of a non-empty set.

    Sketches are densified first: each empty bucket copies its highest-priority non-empty bucket.
    This makes short texts collide according to their similarity, not their shared empty buckets.
    """
    priorities = _densification_priorities()
    source_buckets = np.array(
        [priorities[row != 0].min(0) % NUM_BUCKETS for row in sketches], np.intp
    )
    densified = (
        source_buckets << 16 | np.take_along_axis(sketches, source_buckets, axis=1)
    ).astype(np.uint64)
    num_bands = NUM_BUCKETS // band_width
    keys = _splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(band_width):
        keys = _splitmix64(
            keys + densified[:, offset : num_bands * band_width : band_width]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's estimated Jaccard similarity to the query and the bucket count used.

    Different hashes can produce the same register value. The expected number of such collisions,
    derived from the set sizes and the mantissa precision, is subtracted from the match count.
    """
    matches = np.count_nonzero((candidates == query) & (query != 0), axis=1)
    used_buckets = np.count_nonzero(candidates | query, axis=1)
    load = (query_size + candidate_sizes) / NUM_BUCKETS
    size_balance = query_size * candidate_sizes / (query_size + candidate_sizes) ** 2.0
    precision = 2.0**-MANTISSA_BITS / (2 * math.log(2))
    expected_collisions = (
        NUM_BUCKETS * precision * size_balance * (1 - (1 + load) * np.exp(-load))
    )
    return (matches - expected_collisions) / used_buckets, used_buckets


def may_reach_threshold(
    threshold: float,
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the candidates to verify, based on set sizes and estimated similarity."""
    estimate, used_buckets = estimate_jaccard(
        query, query_size, candidates, candidate_sizes
    )
    unsampled_fraction = np.maximum(
        1 - used_buckets * (1 + threshold) / (query_size + candidate_sizes), 0
    )
    margin = (
        _MARGIN_STDDEVS
        * np.sqrt(threshold * (1 - threshold) * unsampled_fraction / used_buckets)
        + 2 / used_buckets
    )
    size_ratio_ok = (
        np.minimum(query_size, candidate_sizes)
        >= threshold * np.maximum(query_size, candidate_sizes) - 1e-6
    )
    return size_ratio_ok & (estimate + margin >= threshold)


def _densification_priorities() -> np.ndarray:
    """Build the ``[source, target]`` bucket priority matrix used for densification.

    Lower values take priority, and each bucket ranks itself first. The low byte is the source bucket.
    """
    ranks = (
        _splitmix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            NUM_BUCKETS, -1
        )
        % 2**22
        + 1
    )
    np.fill_diagonal(ranks, 0)
    return (
        ranks.astype(np.int32) * NUM_BUCKETS
        + np.arange(NUM_BUCKETS, dtype=np.int32)[:, None]
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_run_start_mask(values)]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
