"""Tests for URL rules and host reputation. All hosts and outcomes are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, urls
from tests.comparing import assert_rows_equal

OUTCOMES = "url string, bad boolean"
RULES = "host string, path string, verdict string"


def make_url_outcomes(**hosts: tuple[int, int]) -> list[tuple]:
    counts_by_host = {host.replace("_", "."): counts for host, counts in hosts.items()}
    return [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, n_pages) in counts_by_host.items()
        for page in range(n_pages)
    ]


@pytest.fixture(scope="module")
def reputation(table):
    rows = make_url_outcomes(
        a_spam_com=(38, 40),
        b_spam_com=(29, 30),
        c_spam_com=(0, 1),
        a_good_com=(2, 60),
        b_good_com=(1, 1),
    )
    rows += make_url_outcomes(
        c_good_com=(190, 200), d_good_com=(5, 900), x_co_uk=(0, 50), y_co_uk=(45, 50)
    )
    return urls.fit_reputation(
        table(OUTCOMES, [*rows, (None, True), ("http://a.good.com/", None)])
    )


def test_extracts_host_and_path(table):
    cases = {
        "HTTP://User@WWW.Ex.Org:80/A/b?q=/x#f": ("user@www.ex.org:80", "/A/b"),
        "https://Ü.de#/x": ("Ü.de", ""),
        "x?u=ftp://a.b/c://d\n": ("a.b", "/c://d\n"),
        ":///path": ("", "/path"),
        "example.org/page": ("", ""),
        None: ("", ""),
    }
    parsed_df = table("url string", [(url,) for url in cases]).select(
        "url", urls.extract_host(F.col("url")), urls.extract_path(F.col("url"))
    )
    assert_rows_equal(parsed_df, [(url, *parts) for url, parts in cases.items()])


def test_hosts_with_few_observations_shrink_toward_domain_prior(table, reputation):
    blocked = [
        "a.spam.com",
        "c.spam.com",
        "unseen.spam.com:8080",
        "c.good.com",
        "www.y.co.uk",
    ]
    allowed = [
        "b.good.com",
        "unseen.good.com",
        "www.x.co.uk",
        "unseen.example",
        "192.0.2.1",
    ]
    pages = table("url string", [(f"http://{host}/",) for host in blocked + allowed])
    classified_df = urls.classify_urls(
        pages, reputation, table(RULES, []), max_bad_rate=0.4, confidence=0.8
    )
    assert_rows_equal(
        classified_df.filter("verdict = 'block'").select("host"),
        [(host,) for host in blocked],
    )

    rate = reputation.overall
    for level, (n_bad, pages) in zip(
        urls.HOST_LEVELS, [(265, 1232), (67, 71), (38, 40)]
    ):
        weight = pages + reputation.strengths[level]
        rate = (n_bad + reputation.strengths[level] * rate) / weight
    actual = classified_df.filter("host = 'a.spam.com'").first()
    posterior_samples = np.random.default_rng(0).beta(
        rate * weight, (1 - rate) * weight, 100_000
    )
    assert actual.bad_rate == pytest.approx(
        rate
    ) and actual.bad_rate_low == pytest.approx(
        np.quantile(posterior_samples, 0.2), abs=0.01
    )


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    hosts = {
        f"h{i}_one_com": (rng.binomial(40, rate), 40)
        for i, rate in enumerate(rng.beta(3, 9, 600))
    }
    assert (
        10
        < urls.fit_reputation(
            spark.createDataFrame(make_url_outcomes(**hosts), OUTCOMES)
        ).strengths["host"]
        < 14
    )


def test_longest_matching_rule_overrides_reputation(table, reputation):
    rules = [
        *jobs.URL_RULES,
        ("Spam.com", "/ok", "allow"),
        ("tie.io", None, "allow"),
        ("tie.io", "", "block"),
    ]
    cases = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"),
        "http://example.net/EN/1": ("net/", "block"),
        "http://badexample.net/en/1": ("net/", "block"),
        "http://example.net?/en/": (None, "allow"),
        "http://a.spam.com/okay": ("spam.com/ok", "allow"),
        "http://a.spam.com/other": (None, "block"),
        "http://tie.io": ("tie.io", "block"),
        f"http://{'x.' * 50_000}org/fr/{'y' * 500_000}": ("org/fr/", "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [*cases.items(), *[("http://hot.net/", ("net/", "block"))] * 100]
    pages = table(
        "url string, host int, _salt string, row string",
        [(url, 1, "s", "r") for url, _ in rows],
    )
    classified_df = urls.classify_urls(pages, reputation, table(RULES, rules * 2))
    assert (
        classified_df.columns
        == "url _salt row host path rule verdict bad_rate bad_rate_low".split()
    )
    assert_rows_equal(
        classified_df.select("url", "_salt", "rule", "verdict"),
        [(url, "s", *expected) for url, expected in rows],
    )


def test_allows_urls_without_labels_and_handles_empty_input(table):
    empty_reputation = urls.fit_reputation(table(OUTCOMES, []))
    for rows in [], [("http://a.b/",)]:
        classified_df = urls.classify_urls(
            table("url string", rows), empty_reputation, table(RULES, [])
        )
        assert_rows_equal(
            classified_df.select("verdict", "bad_rate"), [("allow", 0.5)] * len(rows)
        )


def test_job_applies_rules_to_every_page(spark, data_dir):
    verdicts = jobs.url_verdicts(spark, data_dir).collect()
    assert len(verdicts) == jobs.read_table(spark, data_dir, "pages").count()
    for page in verdicts:
        matching_rules = [
            rule
            for rule in jobs.URL_RULES
            if f".{page.host}".endswith(f".{rule[0]}") and page.path.startswith(rule[1])
        ]
        rule_verdicts = [
            (host + path, verdict) for host, path, verdict in matching_rules
        ]
        reputation_verdict = (None, "block" if page.bad_rate_low > 0.5 else "allow")
        assert (page.rule, page.verdict) == max(
            rule_verdicts, key=lambda rule: len(rule[0]), default=reputation_verdict
        )
