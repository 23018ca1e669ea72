"""Test URL filtering rules and host reputation. All hosts and outcomes are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tellerstar.llm import equivalent_sql, queries, urls
from tellerstar.llm.urls import ALLOW, BLOCK, Rule, filter_urls, compute_host_reputation
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_matches_sql, to_row_multiset, physical_plan, rows

PAGES_SCHEMA = "page_id long, url string"


def make_host_outcomes_df(spark, tallies: dict[str, tuple[int, int]]):
    """Build page outcomes from per-host ``(bad, total)`` counts, plus rows with a missing URL, host or label."""
    pages = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in tallies.items()
        for n in range(total)
    ]
    return table(
        spark,
        "url string, bad boolean",
        [*pages, (None, True), ("no host", True), ("http://a.net", None)],
    )


def test_url_rules_match_equivalent_sql(spark, sample_data):
    verdicts_df = queries.host_reputation_verdicts(spark, sample_data)
    assert not re.search("Python|Arrow|Pandas", physical_plan(verdicts_df))
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, equivalent_sql.URL_VERDICTS, sample_data)


def test_edge_case_urls_and_rule_precedence(spark):
    rules = [*queries.URL_RULES, Rule(ALLOW, "ab.net"), Rule(BLOCK, "net", "/abc")]
    expected = {
        "HTTP://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "://com/de/://x": ("com", "/de/://x", "com/de/", BLOCK),
        "http://É.com/DE/\n": ("É.com", "/DE/\n", None, ALLOW),
        "http://ab.net/abc": ("ab.net", "/abc", "net/abc", BLOCK),
        f"http://{'a.' * 20_000}com/fr/": (
            "a." * 20_000 + "com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, ALLOW)),
    }
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, url) for url in expected] * 2),
        "host path rule verdict domain",
    )
    actual_df = filter_urls(pages_df, make_host_outcomes_df(spark, {}), rules).select(
        "host", "path", "rule", "verdict"
    )
    assert to_row_multiset(actual_df) == to_row_multiset([*expected.values()] * 2)


def test_reputation_is_inherited_and_blocking_requires_sufficient_evidence(
    spark, either_size
):
    host_counts = {f"site{n}.net": (n % 3, 20) for n in range(20)} | {
        f"h{n}.farm.net": (18, 20) for n in range(5)
    }
    host_counts |= {f"shop{n}.top": (9, 10) for n in range(10)} | {
        f"u{n}.blogs.net": (1, 30) for n in range(5)
    }
    host_counts |= {
        "rogue.blogs.net": (200, 200),
        "unlucky.blogs.net": (1, 1),
        "hot.net": (100, 1000),
    }
    expected = {
        **dict.fromkeys(
            ["h1.farm.net", "me@h1.farm.net.:80", "rogue.blogs.net", "shop1.top"], BLOCK
        ),
        **dict.fromkeys(
            ["unlucky.blogs.net", "site1.net", "new.net", "hot.net", "h2.farm.net"],
            ALLOW,
        ),
    }
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        enumerate(
            f"https://{host}/" for host in [*expected, "new.top", "new.farm.net"]
        ),
    )
    actual = filter_urls(
        pages_df,
        make_host_outcomes_df(spark, host_counts),
        [Rule(ALLOW, "h2.farm.net")],
        max_bad_share=0.25,
    ).collect()
    bad_shares = {row.host: row.bad_share for row in actual}
    assert {row.host: row.verdict for row in actual if row.host in expected} == expected
    assert (
        min(bad_shares["new.top"], bad_shares["new.farm.net"]) > 0.7
        and bad_shares["new.net"] < 0.3
    )


def test_estimated_prior_strength_matches_true_beta_prior(spark):
    rng = np.random.default_rng(1)
    host_counts = {
        f"h{n}.one.net": (int(rng.binomial(30, rng.beta(4, 16))), 30)
        for n in range(600)
    }
    hosts_df = table(spark, "host string", [("h0.one.net",)])
    (reputation,) = compute_host_reputation(
        hosts_df, make_host_outcomes_df(spark, host_counts | {"h0.one.net": (20, 30)})
    ).collect()
    assert reputation.bad_share == pytest.approx(24 / 50, abs=0.02)
    expected_bound = np.quantile(rng.beta(24, 26, 10**5), 1 - urls.CONFIDENCE)
    assert reputation.bad_share_bound == pytest.approx(expected_bound, abs=0.02)


def test_extracts_registered_domains_and_suffixes(spark):
    expected = [
        ("a.b.example.com", "example.com", "com"),
        ("www.shop.co.uk:8080", "shop.co.uk", "co.uk"),
        ("x.me.pages.example", "me.pages.example", "pages.example"),
        ("10.0.0.1", "10.0.0.1", ""),
        ("localhost", "localhost", ""),
    ]
    hosts_df = table(spark, "host string", expected)
    actual_df = compute_host_reputation(
        hosts_df, make_host_outcomes_df(spark, {}), suffixes=["pages.example"]
    )
    assert to_row_multiset(
        actual_df.select("host", "domain", "suffix")
    ) == to_row_multiset(expected)


def test_label_pages_joins_labels_on_doc_id_in_url(spark):
    page_urls = [
        "http://a1.net/en/1.html?p=2",
        "http://a.net/2/",
        "http://a.net/3",
        "http://a.net/4",
        "http://1",
        None,
    ]
    labels_df = table(
        spark,
        "doc_id long, quality int, toxic int",
        [(1, 1, 0), (2, None, 1), (3, None, None)],
    )
    actual_df = queries.label_pages(
        table(spark, PAGES_SCHEMA, enumerate(page_urls)), labels_df
    )
    assert to_row_multiset(actual_df) == to_row_multiset(
        zip(page_urls, [False, True, None])
    )


def test_filter_urls_handles_empty_input(spark):
    assert (
        rows(
            filter_urls(
                table(spark, PAGES_SCHEMA, []), make_host_outcomes_df(spark, {})
            )
        )
        == []
    )
