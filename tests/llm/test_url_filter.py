"""Tests for URL rules and host reputation scoring. All hosts are fictitious."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm.plans import URL_RULES
from riskloom.llm.url_filter import UrlRule, classify_urls
from tests.comparison import assert_same_rows


def make_pages_df(spark, urls: list[str | None]):
    return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))


def make_labelled_pages(spark, host_counts: dict[str, tuple[int, int]]):
    """Build labelled pages from each host's (bad, total) page counts, plus one unlabelled page per host."""
    rows = [
        (host, is_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for is_bad in [None, *(i < n_bad for i in range(n_pages))]
    ]
    urls = pa.array([f"http://{host}/" for host, _ in rows], pa.string())
    return spark.createDataFrame(
        pa.table(
            {"url": urls, "is_bad": pa.array([row[1] for row in rows], pa.bool_())}
        )
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://A.Example.ORG/es/x?y#z",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
        ("a?b://c.com/fr/://d", "c.com", "/fr/://d", "com/fr/", "allow"),
        (
            f"x://{'a.' * 50_000}com/de/",
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    colliding_columns = {
        name: F.lit(1) for name in ("host", "rule", "name", "is_bad", "bad_share")
    }
    pages_df = make_pages_df(spark, [row[0] for row in expected]).withColumns(
        colliding_columns
    )
    classified_df = classify_urls(pages_df, make_labelled_pages(spark, {}), URL_RULES)
    assert_same_rows(
        classified_df.where("name = 1").select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_reputation_is_pooled_within_domain_but_not_across_public_suffix(
    spark, large_scale
):
    host_counts = {
        f"h{n}.good{d}.co.uk": (n % 3, 30) for d in range(8) for n in range(4)
    }
    host_counts |= {f"h{n}.farm.co.uk": (27 + n, 30) for n in range(4)}
    host_counts |= {
        "unlucky.good0.co.uk": (2, 2),
        "hacked.good1.co.uk": (90, 100),
        "10.0.0.1": (40, 40),
    }
    expected = {
        "h0.good0.co.uk": "allow",
        "unlucky.good0.co.uk": "allow",
        "hacked.good1.co.uk": "block",
        "me@hacked.good1.co.uk.:8080": "block",
        "h0.farm.co.uk": "block",
        "h1.farm.co.uk": "allow",
        "new.farm.co.uk": "block",
        "new.co.uk": "allow",
        "10.0.0.1": "block",
        "unseen.example": "allow",
    }
    pages_df = make_pages_df(spark, [f"http://{host}/" for host in expected])
    classified_df = classify_urls(
        pages_df,
        make_labelled_pages(spark, host_counts),
        [UrlRule("allow", "h1.farm.co.uk")],
    )
    assert_same_rows(classified_df.select("host", "verdict"), expected.items())


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    bad_rates = rng.beta(3, 7, 1_500)
    page_counts = rng.integers(1, 30, 1_500)
    bad_counts = rng.binomial(page_counts, bad_rates)
    hosts = [f"h{n}.example.com" for n in range(1_500)]
    labelled_df = make_labelled_pages(
        spark, dict(zip(hosts, zip(bad_counts.tolist(), page_counts.tolist())))
    )
    rows_by_host = {
        row.host: row
        for row in classify_urls(
            labelled_df.select("url").distinct(), labelled_df
        ).collect()
    }
    posterior_means = (bad_counts + 3) / (page_counts + 10)
    lower_bounds = np.maximum(
        posterior_means
        - 1.645 * np.sqrt(posterior_means * (1 - posterior_means) / (page_counts + 11)),
        0,
    )
    assert [rows_by_host[host].bad_share for host in hosts] == pytest.approx(
        posterior_means, abs=0.02
    )
    assert [rows_by_host[host].bad_share_bound for host in hosts] == pytest.approx(
        lower_bounds, abs=0.02
    )


def test_tied_rules_block_and_empty_input_returns_no_rows(spark):
    rules = [UrlRule("allow", "a.com"), UrlRule("block", "com", "/x")]
    labelled_df = make_labelled_pages(spark, {"a.com": (0, 1)})
    assert (
        classify_urls(make_pages_df(spark, ["http://a.com/x"]), labelled_df, rules)
        .first()
        .verdict
        == "block"
    )
    assert (
        classify_urls(
            make_pages_df(spark, []), make_labelled_pages(spark, {})
        ).collect()
        == []
    )
