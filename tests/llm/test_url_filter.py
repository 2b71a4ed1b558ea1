"""Tests for URL rules and host reputation. All URLs and pages are synthetic."""

from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import col

from macroseries.llm.host_reputation import beta_lower_bound
from macroseries.llm.queries import URL_RULES, url_verdicts
from macroseries.llm.url_filter import label_pages_by_content, classify_urls
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def pages(spark, urls):
    return documents(spark, enumerate(urls)).withColumnsRenamed(
        {"text": "url", "source": "site"}
    )


def make_labeled_urls_df(spark, host_counts):
    rows = [
        (f"https://{host}/{n}", n < bad_count)
        for host, (bad_count, total_count) in host_counts.items()
        for n in range(total_count)
    ]
    return spark.createDataFrame([*rows, (None, None)], "url string, is_bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/É?x#y": (
            "a.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "x://Ä.com/de/a://b.org/": ("Ä.com", "/de/a://b.org/", "com/de/", "block"),
        "http://a.com:80/de/\n": ("a.com:80", "/de/\n", None, "allow"),
        "://com/fr/" + "x" * 10**6: ("com", "/fr/" + "x" * 10**6, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, expected), make_labeled_urls_df(spark, {}), URL_RULES
    )
    actual = collect_sorted_rows(
        classified_df, "doc_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(expected.values())
    assert_clashing_columns_preserved(classified_df)


HOMOGENEOUS_DOMAIN_COUNTS = {
    **{f"h{n}.site{d}.com": (n, 30) for d in range(8) for n in range(3)},
    **{f"h{n}.spam.co.uk": (27 + n, 30) for n in range(3)},
    **{f"www.shop{d}.junk": (28, 30) for d in range(6)},
}


def test_unseen_hosts_inherit_reputation_from_homogeneous_domain_and_suffix(spark):
    hosts = [
        "new.spam.co.uk",
        "new.shop1.junk",
        "new.junk",
        "new.site1.com",
        "new.com",
        "new.org",
    ]
    pages_df = pages(spark, [f"http://{host}" for host in hosts])
    classified_df = classify_urls(
        pages_df, make_labeled_urls_df(spark, HOMOGENEOUS_DOMAIN_COUNTS), {}
    )
    assert collect_sorted_rows(classified_df, "doc_id", "verdict") == list(
        enumerate(["block"] * 3 + ["allow"] * 3)
    )


@pytest.mark.usefixtures("either_join")
def test_hosts_in_heterogeneous_domains_use_own_reputation(spark):
    host_counts = dict(HOMOGENEOUS_DOMAIN_COUNTS)
    host_counts |= {"unlucky.site0.com": (1, 1), "rogue.site1.com": (90, 100)}
    host_counts |= {
        "reformed.spam.co.uk": (0, 25),
        "news.co.uk": (3, 300),
        "10.0.0.1": (40, 40),
    }
    expected = {
        "unlucky.site0.com/": "allow",
        "rogue.site1.com/": "block",
        "user@Rogue.Site1.com.:8080/": "block",
        "rogue.site1.com/fr/": "allow",
        "h0.site1.com/": "allow",
        "h0.spam.co.uk/": "block",
        "reformed.spam.co.uk/": "allow",
        "unseen.co.uk/": "allow",
        "unseen.shop1.junk/": "allow",
        "unseen.site2.com/": "allow",
        "10.0.0.1/": "block",
        "99.9.0.1.example/": "allow",
    }
    urls = [f"http://{url}" for url in expected] * 2
    classified_df = classify_urls(
        pages(spark, urls), make_labeled_urls_df(spark, host_counts), URL_RULES
    )
    assert collect_sorted_rows(classified_df, "doc_id", "verdict") == list(
        enumerate([*expected.values()] * 2)
    )
    for lower_bound, rate in collect_sorted_rows(
        classified_df, "bad_rate_floor", "bad_rate"
    ):
        assert 0 <= lower_bound < rate < 1


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (a, b) for a in (0.05, 1.0, 3.0, 40.0, 9000.0) for b in (0.2, 1.0, 7.0, 500.0)
    ]
    params_df = spark.createDataFrame(shape_params, "a double, b double")
    bounds_df = params_df.select("*", beta_lower_bound(col("a"), col("b"), 0.95))
    for a, b, bound in collect_sorted_rows(bounds_df):
        fraction_below = np.mean(np.random.default_rng(0).beta(a, b, 200_000) < bound)
        assert fraction_below <= 0.053 and (min(a, b) < 1 or fraction_below >= 0.038)


def test_rule_length_ties_resolve_to_block_and_unknown_verdicts_raise(spark):
    pages_df = pages(spark, ["http://a.org/bc"])
    labels_df = make_labeled_urls_df(spark, {})
    classified_df = classify_urls(
        pages_df, labels_df, {"a.org/": "allow", "org/bc": "block"}
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [
        ("org/bc", "block")
    ]
    assert classify_urls(pages(spark, []), labels_df.limit(0), {}).isEmpty()
    with pytest.raises(ValueError, match="deny"):
        classify_urls(pages_df, labels_df, {"org/": "deny"})


def test_labels_pages_by_visible_text(spark):
    expected = {
        "<p>A plain page, with a NASA link.</p><script>a && b || c ### $$$</script>": False,
        "<p>BUY!! THESE!! PILLS!! now</p>": True,
        "home | shop | cart | help": True,
        "spam spam spam spam and eggs": True,
        "<style>" + "<" * 200_000: None,
        None: None,
    }
    crawl_df = spark.createDataFrame(enumerate(expected), "url int, html string")
    assert collect_sorted_rows(label_pages_by_content(crawl_df)) == list(
        enumerate(expected.values())
    )


def test_verdicts_match_url_rules_on_sample_data(spark, sample_dir):
    actual = collect_sorted_rows(
        url_verdicts(spark, sample_dir), "page_id", "host", "path", "rule", "verdict"
    )
    urls = sorted(read_sample_rows(sample_dir, "pages", "page_id", "url"))
    for (page_id, url), row in zip(urls, actual, strict=True):
        _, host, path, *_ = urlsplit(url)
        rule = max(
            (r for r in URL_RULES if f".{r}" in f".{host}{path}"), key=len, default=None
        )
        assert row == (page_id, host, path, rule, URL_RULES.get(rule, "allow"))
