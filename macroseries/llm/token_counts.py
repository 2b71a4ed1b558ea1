"""Exact token counts using a two-tier, map-side lookup.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a
broadcast table; the rest fall back to a per-worker cache and then to the tokenizer. Pre-tokens are
never shuffled.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macroseries.llm.batches import map_texts, iter_text_slices, to_utf8_bytes
from macroseries.llm.pretokens import MAX_KEY_BYTES, Encode, LengthTable, Vocabulary

_SAMPLE_TASKS = 4
_MAX_CACHED_BYTES = 64


@dataclass(frozen=True)
class LookupSizes:
    """Sizes of the two lookup tiers. They affect performance only, never the counts.

    The table holds the most frequent pre-tokens from about ``sample_docs`` random documents.
    """

    table_entries: int = 2**17
    cache_entries: int = 2**19
    sample_docs: int = 10_000


class FallbackCache:
    """Second lookup tier: a per-worker cache of recent pre-token lengths, cleared when full."""

    def __init__(self, encode: Encode, capacity: int) -> None:
        self._encode = encode
        self._capacity = capacity
        self._lengths: dict[bytes, int] = {}

    def look_up(self, pretokens: Sequence[bytes]) -> list[int]:
        """Return each pre-token's token count, encoding each distinct cache miss once."""
        cache = self._lengths
        misses = list({pretoken for pretoken in pretokens if pretoken not in cache})
        cache.update(zip(misses, self._encode(misses), strict=True))
        lengths = [cache[pretoken] for pretoken in pretokens]
        for pretoken in misses:
            if len(pretoken) > _MAX_CACHED_BYTES:
                del cache[pretoken]
        if len(cache) > self._capacity:
            cache.clear()
        return lengths


def count_tokens(
    docs: DataFrame, tokenizer_path: str, sizes: LookupSizes = LookupSizes()
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count for each row's full text.

    No BOS, EOS or padding tokens are added and nothing is truncated. Null and empty texts have zero
    tokens. The ``.model`` or ``.json`` file is read once, on the driver, and must not contain
    tokens that span multiple words.
    """
    vocabulary = Vocabulary.read(tokenizer_path)
    table = _build_length_table(docs, vocabulary, sizes)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": tuple(vocabulary), "table": tuple(table)}
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse a broadcast value across tasks, so a cache stored in it persists too.
        state = broadcast_state.value
        worker_vocabulary = Vocabulary(*state["vocabulary"])
        if "cache" not in state:
            state["cache"] = FallbackCache(
                worker_vocabulary.encoder(), sizes.cache_entries
            )
        pretokens = worker_vocabulary.split(to_utf8_bytes(texts))
        lengths = LengthTable(*state["table"]).look_up(pretokens)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = state["cache"].look_up(pretokens.strings(misses))
        return pa.array(np.diff(np.append(0, np.cumsum(lengths))[pretokens.bounds]))

    return docs.withColumn("n_tokens", map_texts(count_batch, "long"))


def _build_length_table(
    docs: DataFrame, vocabulary: Vocabulary, sizes: LookupSizes
) -> LengthTable:
    """Build the table by merging the top sampled pre-tokens from a fixed number of tasks."""
    fraction = min(sizes.sample_docs / max(docs.count(), 1), 1.0)
    partial_counts = (
        docs.select("text")
        .sample(fraction, seed=0)
        .repartition(_SAMPLE_TASKS)
        .mapInArrow(
            partial(_count_top_pretokens, vocabulary, sizes.table_entries),
            "pretoken binary, length long, seen long",
        )
        .toArrow()
    )
    merged = partial_counts.group_by(["pretoken", "length"]).aggregate(
        [("seen", "sum")]
    )
    top = (
        merged.sort_by([("seen_sum", "descending")])
        .slice(0, sizes.table_entries)
        .to_pydict()
    )
    return LengthTable.of(dict(zip(top["pretoken"], top["length"], strict=True)))


def _count_top_pretokens(
    vocabulary: Vocabulary, wanted: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            pretokens = vocabulary.split(to_utf8_bytes(texts))
            counts.update(
                pretokens.strings(pretokens.ends - pretokens.starts <= MAX_KEY_BYTES)
            )
            if len(counts) > 4 * wanted:
                counts = Counter(dict(counts.most_common(2 * wanted)))
    if top := dict(counts.most_common(wanted)):
        lengths = vocabulary.encoder()(list(top))
        yield pa.record_batch(
            {"pretoken": [*top], "length": lengths, "seen": [*top.values()]}
        )
