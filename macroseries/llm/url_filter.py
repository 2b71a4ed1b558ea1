"""URL filtering by explicit allow and block rules, falling back to host reputation."""

import string
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    try_divide,
    when,
)

from macroseries.llm.host_reputation import (
    COMMON_SUFFIXES,
    estimate_site_bad_rates,
    normalize_host,
)
from macroseries.llm.rows import pack_rows, unpack_rows
from macroseries.operators.layout import prevent_filter_pushdown
from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import temporary_working_dir

ALLOW = "allow"
BLOCK = "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
# Matches a word that has a run of symbols or a pipe, starts with four capitals, or is repeated.
_NOISY_WORD_PATTERN = (
    r"(?<!\S)(?:\S*?(?:[#$%&*!]{2}|\|)|\p{Lu}{4}|(\S++)(?=\s++\1(?!\S)))"
)


@dataclass(frozen=True)
class BlockPolicy:
    """Block a host when its bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``.

    ``suffixes`` are the multi-label public suffixes under which domains are registered.
    """

    max_bad_rate: float = 0.3
    confidence: float = 0.95
    suffixes: Collection[str] = COMMON_SUFFIXES


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str],
    policy: BlockPolicy = BlockPolicy(),
) -> DataFrame:
    """Classify each ``url``, adding ``host, path, rule, verdict, bad_rate, bad_rate_floor``.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    A rule matches its host and all subdomains. The longest match wins, with ties going to
    ``block``. If none matches, the host's reputation in ``labels`` (``url``, ``is_bad``) decides.

    URLs that are null or lack ``://`` get an empty host and path, and count as a single host. All
    non-null labels count, including duplicates. An unlabeled host inherits from its domain or
    suffix. If there are no labels at all, no host is blocked by reputation.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(
            f"Rules must say {ALLOW} or {BLOCK}; got {set(rules.values())}."
        )
    url = coalesce("url", lit(""))
    host = regexp_extract(url, _URL_PARTS_PATTERN, 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    packed = pack_rows(
        pages,
        host=host,
        path=regexp_extract(url, _URL_PARTS_PATTERN, 2),
        site=normalize_host(host),
    )

    site_labels = labels.select(
        normalize_host(host).alias("site"), col("is_bad").cast("boolean")
    )
    observations = site_labels.unionByName(
        packed.select("site"), allowMissingColumns=True
    )
    with temporary_working_dir(pages.sparkSession) as work_dir:
        reputations = Saved(
            estimate_site_bad_rates(
                observations, policy.confidence, policy.suffixes, work_dir
            )
        )

    scored = reputations.join_to(packed, ["site"], spread_by="row.url")
    reputation_verdict = when(
        col("bad_rate_floor") > policy.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return unpack_rows(
        scored.withColumn("fitting", _match_rule(rules)),
        host=col("host"),
        path=col("path"),
        rule=col("fitting.rule"),
        verdict=coalesce("fitting.verdict", reputation_verdict),
        bad_rate=col("bad_rate"),
        bad_rate_floor=col("bad_rate_floor"),
    )


def label_pages_by_content(pages: DataFrame, max_noise: float = 0.25) -> DataFrame:
    """Derive heuristic labels (``url``, ``is_bad``) from the ``html`` of an unlabeled crawl.

    A page is bad if the fraction of noisy visible words (symbols, all caps or consecutive repeats)
    exceeds ``max_noise``. Pages with no visible words get a null label.
    """
    visible_text = pages.select(
        "url", regexp_replace("html", _MARKUP_PATTERN, " ").alias("text")
    )
    n_noisy, n_words = (
        regexp_count("text", lit(pattern)) for pattern in (_NOISY_WORD_PATTERN, r"\S+")
    )
    is_bad = try_divide(n_noisy, n_words) > max_noise
    return prevent_filter_pushdown(visible_text, "text").select(
        "url", is_bad.alias("is_bad")
    )


def _match_rule(rules: Mapping[str, str]) -> Column:
    branches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        host, slash, path = rule.partition("/")
        matches_host = concat(lit("."), "host").endswith(f".{host.lower()}")
        result = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        branches.append(
            when(matches_host & col("path").startswith(slash + path), result)
        )
    return coalesce(*branches, lit(None).cast("struct<rule: string, verdict: string>"))
