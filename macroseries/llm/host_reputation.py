"""Estimate host reputation with a hierarchical empirical Bayes model.

Each suffix's bad-page rate is drawn from a beta distribution centered on the global rate, each
registered domain's on its suffix's rate, and each host's on its domain's rate. Dispersion is
estimated per level from all outcomes. Hosts with few labeled pages shrink toward their domain's
rate, while hosts with many are scored mostly on their own data.
"""

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from macroseries.operators.saved import Saved
from macroseries.warehouse.scratch import write_through

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMMON_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "blogspot.com",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
    ),
    *(
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.ph",
        "com.tr",
        "edu.au",
        "github.io",
    ),
    *("gov.ph", "gov.uk", "net.au", "org.au", "org.uk"),
)

# Intraclass correlation of outcomes: the fallback when it can't be estimated, and its upper limit.
_DEFAULT_DISPERSION = 0.1
_MAX_DISPERSION = 0.9


def normalize_host(host: Column) -> Column:
    """Strip the credentials, port and trailing dot from a URL's host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def estimate_site_bad_rates(
    outcomes_df: DataFrame, confidence: float, suffixes: Collection[str], inside: str
) -> DataFrame:
    """Estimate each site's bad-page rate from page outcomes (``site``, nullable ``is_bad``).

    ``bad_rate`` is the posterior mean and ``bad_rate_floor`` is the lower bound at ``confidence``.
    """
    site_counts_df = outcomes_df.groupBy("site").agg(
        count("is_bad").alias("pages"), count_if("is_bad").alias("bad")
    )
    hierarchy_df = _with_domain_and_suffix(site_counts_df, suffixes).withColumn(
        "web", lit(0)
    )
    sites_df = write_through(hierarchy_df, inside)

    posterior_df = sites_df.groupBy("web").agg(
        expr("sum(bad) + 0.5D AS alpha"), expr("sum(pages - bad) + 0.5D AS beta")
    )
    for parent_level, level in (
        ("web", "suffix"),
        ("suffix", "domain"),
        ("domain", "site"),
    ):
        counts_df = sites_df.groupBy(parent_level, level).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        posterior_df = _shrink_toward_parent(
            write_through(counts_df, inside),
            level,
            Saved(posterior_df, inside),
            parent_level,
        )
    lower_bound = beta_lower_bound(col("alpha"), col("beta"), confidence).alias(
        "bad_rate_floor"
    )
    return posterior_df.select(
        "site", expr("alpha / (alpha + beta) AS bad_rate"), lower_bound
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta variable's one-sided lower bound at ``confidence`` by Paulson's approximation.

    The odds are a ratio of gamma variables, whose cube roots are approximately normal. When the
    parameters are too small for this approximation, the bound errs on the low side.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(1.0))
    numer_var = 1 / (9 * alpha)
    denom_var = 1 / (9 * beta)
    numer_mean = 1 - numer_var
    denom_mean = 1 - denom_var
    margin = numer_mean**2 - z**2 * numer_var
    root = margin / (
        numer_mean * denom_mean
        + z * sqrt(margin * denom_var + denom_mean**2 * numer_var)
    )
    odds = alpha / beta * root**3
    return when((numer_mean > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _with_domain_and_suffix(
    sites_df: DataFrame, suffixes: Collection[str]
) -> DataFrame:
    """Add the longest matching public ``suffix`` and the registered ``domain``.

    An IP address is its own domain and has an empty suffix.
    """
    site = col("site")
    suffix = substring_index(site, ".", -1)
    domain = substring_index(site, ".", -2)
    for num_labels in sorted({name.count(".") + 1 for name in suffixes}):
        candidate_suffix = substring_index(site, ".", -num_labels)
        is_public_suffix = candidate_suffix.isin(list(suffixes))
        suffix = when(is_public_suffix, candidate_suffix).otherwise(suffix)
        domain = when(
            is_public_suffix, substring_index(site, ".", -num_labels - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"\A(\[.*\]|[0-9.]+)\z")
    return sites_df.withColumns(
        {
            "suffix": when(is_ip_address, "").otherwise(suffix),
            "domain": when(is_ip_address, site).otherwise(domain),
        }
    )


def _shrink_toward_parent(
    counts_df: DataFrame, level: str, parent_posteriors: Saved, parent_level: str
) -> DataFrame:
    """Compute each group's beta posterior from a prior centered on its parent's mean.

    The prior's variance combines the parent's uncertainty with this level's dispersion.
    """
    dispersion = _estimate_dispersion(counts_df, parent_level)
    concentration = col("alpha") + col("beta")
    prior_weight = (
        1 / (dispersion + (1 - dispersion) / (concentration + 1)) - 1
    ) / concentration
    return parent_posteriors.join_to(counts_df, [parent_level], spread_by=level).select(
        level,
        (col("alpha") * prior_weight + col("bad")).alias("alpha"),
        (col("beta") * prior_weight + col("pages") - col("bad")).alias("beta"),
    )


def _estimate_dispersion(counts_df: DataFrame, parent_level: str) -> float:
    """Estimate beta-binomial overdispersion among sibling groups by the method of moments."""
    parent_stats = counts_df.filter("pages > 0").groupBy(parent_level)
    parent_stats = parent_stats.agg(
        expr("count(*) - 1 AS freedom"),
        expr("double(sum(pages)) AS n"),
        expr("double(sum(bad)) AS x"),
        expr("sum(pow(bad, 2) / pages) AS bad_squares"),
        expr("sum(pow(pages, 2)) AS page_squares"),
    )
    variance_expr = "x / n * (n - x) / (n - 1)"
    excess_variation, scale = (
        parent_stats.filter("freedom > 0")
        .selectExpr(
            f"sum(bad_squares - x * x / n - {variance_expr} * freedom)",
            f"sum({variance_expr} * (n - page_squares / n - freedom))",
        )
        .first()
    )
    return (
        min(max(excess_variation / scale, 0.0), _MAX_DISPERSION)
        if scale
        else _DEFAULT_DISPERSION
    )
