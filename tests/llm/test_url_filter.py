"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from brokerlake.llm import jobs
from brokerlake.llm.url_filter import (
    beta_lower_bound,
    filter_urls,
    compute_host_reputation,
)
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows

OUTCOMES_SCHEMA = "url string, is_bad boolean"


def make_labelled_urls(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [
        (f"https://{host}/page", is_bad)
        for is_bad in [True] * bad_count + [False] * good_count
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com?to=http://a.net/fr/", "example.com", "", None, "allow"),
        ("://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_df(spark, "url string", cases).selectExpr(
        "*", "1 AS host", "1 AS rule", "1 AS bad_share", "1 AS site"
    )
    verdicts_df = filter_urls(
        pages_df, make_df(spark, OUTCOMES_SCHEMA, []), jobs.URL_RULES
    )
    assert collect_sorted_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(cases)
    assert collect_sorted_rows(verdicts_df.select("site", "bad_share").distinct()) == [
        (1, 0.5)
    ]


def test_bad_reputation_blocks_host_and_propagates_to_unlabelled_hosts_in_domain(spark):
    outcomes = [
        row
        for number in range(300)
        for row in make_labelled_urls(f"h{number % 3}.good{number // 3}.co.uk", 1, 19)
    ]
    outcomes += [
        row
        for number in range(6)
        for row in make_labelled_urls(f"h{number}.farm.co.uk", 18, 2)
    ]
    outcomes += make_labelled_urls("unlucky.good1.co.uk", 1, 0) + make_labelled_urls(
        "rogue.good2.co.uk", 3000, 0
    )
    outcomes += [("https://h0.good0.co.uk/", None)] * 500 + [(None, True)]
    expected = {
        "https://h0.good0.co.uk/": "allow",
        "https://unlucky.good1.co.uk/": "allow",
        "https://me@ROGUE.good2.co.uk.:8080/": "block",
        "https://new.good2.co.uk/": "allow",
        "https://new.farm.co.uk/": "block",
        "https://h1.farm.co.uk/spared/": "allow",
        "https://unheard.example/": "allow",
    }
    rules = [jobs.UrlRule("allow", "farm.co.uk", "/spared/")]
    pages_df = make_df(spark, "url string", zip(expected))
    outcomes = make_df(spark, OUTCOMES_SCHEMA, outcomes)
    assert (
        dict(
            collect_sorted_rows(
                filter_urls(pages_df, outcomes, rules).select("url", "verdict")
            )
        )
        == expected
    )
    assert collect_sorted_rows(filter_urls(pages_df.limit(0), outcomes)) == []


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(3)
    true_shares = {}
    raw_shares = {}
    outcomes = []
    for domain in range(150):
        domain_mean = rng.beta(2, 5)
        for host in (f"h{number}.d{domain}.s{domain % 4}" for number in range(8)):
            true_shares[host], page_count = rng.beta(
                20 * domain_mean, 20 * (1 - domain_mean)
            ), int(rng.integers(1, 15))
            bad_count = int(rng.binomial(page_count, true_shares[host]))
            raw_shares[host] = bad_count / page_count
            outcomes += make_labelled_urls(host, bad_count, page_count - bad_count)
    reputation_df = compute_host_reputation(
        make_df(spark, "host string", zip(true_shares)),
        make_df(spark, OUTCOMES_SCHEMA, outcomes),
    )
    estimates = collect_sorted_rows(
        reputation_df.select("host", "bad_share", "bad_share_bound")
    )
    squared_error = sum(
        (share - true_shares[host]) ** 2 for host, share, _ in estimates
    )
    assert squared_error < 0.3 * sum(
        (raw_shares[host] - true_shares[host]) ** 2 for host in true_shares
    )
    assert (
        0.92
        < np.mean([bound <= true_shares[host] for host, _, bound in estimates])
        < 0.985
    )


def test_lower_bound_approximates_beta_quantile_conservatively(spark):
    rng = np.random.default_rng(4)
    shape_values = [0.01, 0.6, 2.0, 9.0, 400.0]
    shapes_df = make_df(
        spark,
        "alpha double, beta double",
        [(alpha, beta) for alpha in shape_values for beta in shape_values],
    )
    for alpha, beta, bound in collect_sorted_rows(
        shapes_df.select("*", beta_lower_bound(F.col("alpha"), F.col("beta"), 0.95))
    ):
        quantile = np.quantile(rng.beta(alpha, beta, 200_000), 0.05)
        assert 0 <= bound < quantile + 0.015
        assert beta < 0.5 or bound == pytest.approx(quantile, abs=0.015)


def test_url_verdicts_job_classifies_all_sample_pages_without_python_udfs(
    spark, sample_dir
):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert collect_sorted_rows(verdicts_df.select("page_id")) == collect_sorted_rows(
        jobs.read_table(spark, sample_dir, "pages").select("page_id")
    )
    assert set(collect_sorted_rows(verdicts_df.select("rule", "verdict"))) >= {
        (None, "allow"),
        ("com/", "allow"),
        ("net/fr/", "block"),
    }
    assert all(
        0 <= bound < share < 0.5
        for share, bound in collect_sorted_rows(
            verdicts_df.select("bad_share", "bad_share_bound")
        )
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
