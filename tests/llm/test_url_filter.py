"""Tests for URL filtering. All hosts, rules and reviews are synthetic test data."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfmark.llm.corpus import SCHEMAS
from shelfmark.llm.host_reputation import (
    PriorConfig,
    beta_lower_bound,
    host_reputations,
    prior_strength,
)
from shelfmark.llm.url_filter import drop_blocked, classify_urls
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, rows, make_df

RULES = "host string, path string, verdict string"
OUTCOMES = "url string, bad boolean"


def brute_force_url_verdict(url, rules):
    def lowercase_ascii(text):
        return re.sub("[A-Z]", lambda match: match[0].lower(), text)

    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = lowercase_ascii(host), slash + rest
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in (
            (lowercase_ascii(rule_host or ""), prefix or "", verdict)
            for rule_host, prefix, verdict in rules
        )
        if rule_host
        and f".{host}".endswith(f".{rule_host}")
        and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def compute_reference_posteriors(reviews, strength):
    """Return Beta posterior parameters for site.domain.suffix hosts, using one prior strength for all levels."""
    counts = defaultdict(lambda: np.zeros(2))
    for host, is_bad in reviews:
        counts[tuple(host.split(".")[::-1])] += is_bad is True, is_bad is False

    def aggregate_counts(node):
        children = {
            labels[: len(node) + 1] for labels in counts if labels[: len(node)] == node
        }
        return (
            counts[node]
            if len(node) == 3
            else sum(map(compute_effective_counts, children))
        )

    def compute_effective_counts(node):
        return aggregate_counts(node) / (
            1 + (aggregate_counts(node).sum() - 1) / (strength + 1)
        )

    def compute_posterior(node):
        if not node:
            return 1 + aggregate_counts(node)
        leave_one_out = compute_posterior(node[:-1]) - compute_effective_counts(node)
        correlation = 1 / (strength + 1) + strength / (strength + 1) / (
            leave_one_out.sum() + 1
        )
        return (
            1 / correlation - 1
        ) * leave_one_out / leave_one_out.sum() + aggregate_counts(node)

    return [
        (".".join(labels[::-1]), *compute_posterior(labels).tolist())
        for labels in counts
    ]


def test_rule_verdicts_match_brute_force_on_edge_case_urls(
    spark, either_size, assert_no_python
):
    rng = random.Random(0)
    url_parts = [
        "://",
        "a",
        "B.",
        "net",
        ".net",
        "É",
        "/",
        "/en",
        "/",
        "?",
        "#",
        ":80",
        "@",
        "\n",
        "😀",
    ]
    urls = [
        rng.choice(["http://", "x://a.", ""]) + "".join(rng.choices(url_parts, k=6))
        for _ in range(3000)
    ]
    urls += [
        None,
        "",
        "://",
        "http://a.net",
        "HTTP://B.NET/en/",
        "http://ab.net/en",
        "http://b.net/😀x",
    ]
    urls += ["http://" + "a." * 50_000 + "net/" + "en/" * 50_000] * 2
    rules = [
        ("net", "/", "block"),
        ("B.net", "/en", "allow"),
        ("b.net", "/", "allow"),
        ("net", "/en", "block"),
    ]
    rules += [
        ("a.net", None, "allow"),
        ("a.net", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    rules += [("b.net", "/😀", "block"), ("net", "/", "block")]
    pages_df = add_conflicting_columns(
        make_df(
            spark,
            SCHEMAS["pages"],
            [(n % 2900 or None, url) for n, url in enumerate(urls)],
        )
    )
    pages_df = pages_df.withColumns({"host": lit(1), "Verdict": lit("mine")})
    classified_df = classify_urls(
        pages_df,
        add_conflicting_columns(make_df(spark, RULES, rules)),
        make_df(spark, OUTCOMES, []),
    )
    expected = [(url, *brute_force_url_verdict(url, rules)) for url in urls]
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert classified_df.columns == [
        *pages_df.columns,
        "path",
        "rule",
        "bad_share",
        "lower_bound",
    ]
    assert len({row[3] for row in expected}) == 7
    assert_no_python(classified_df)


def test_posteriors_match_recursive_reference(spark, nothing_is_small):
    rng = random.Random(1)
    hosts = [
        f"h{rng.randrange(4)}.d{rng.randrange(5)}.{rng.choice(['com', 'org'])}"
        for _ in range(300)
    ]
    reviews = [(host, rng.choice([True, False, False, None])) for host in hosts] + [
        ("new.site.dev", None)
    ]
    fixed_prior = PriorConfig(min_strength=7, default_strength=7, max_strength=7)
    result_df = host_reputations(
        make_df(spark, "host string, bad boolean", [*reviews, (None, True)]),
        fixed_prior,
    )
    assert_rows(
        result_df.select("host", "alpha", "beta"),
        compute_reference_posteriors(reviews, 7),
    )


@pytest.mark.parametrize("strength", [2, 30])
def test_recovers_prior_strength_from_simulated_data(spark, strength):
    rng = np.random.default_rng(2)
    domain_ids = rng.integers(20, size=6000)
    page_counts = rng.integers(0, 60, 6000)
    means = np.linspace(0.1, 0.7, 20)[domain_ids]
    bad_counts = rng.binomial(
        page_counts, rng.beta(strength * means, strength * (1 - means))
    )
    counts_df = make_df(
        spark,
        "domain bigint, n double, bad double",
        zip(domain_ids, 1.0 * page_counts, 1.0 * bad_counts),
    )
    assert prior_strength(counts_df, "domain") == pytest.approx(strength, rel=0.1)
    assert (
        prior_strength(counts_df.filter("n <= 1"), "domain")
        == PriorConfig().default_strength
    )


def test_lower_bound_approximates_posterior_quantile(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.4, 1.0, 3.0, 40.0, 1e9)
        for beta in (0.05, 1.0, 2.5, 30.0, 1e9)
    ]
    bound_col = beta_lower_bound(col("alpha"), col("beta"), 0.95)
    for alpha, beta, lower_bound in rows(
        make_df(spark, "alpha double, beta double", shapes).select("*", bound_col)
    ):
        quantile = np.quantile(
            np.random.default_rng(3).beta(alpha, beta, 200_000), 0.05
        )
        assert 0 <= lower_bound <= quantile + 0.01 and (
            beta < 1 or lower_bound >= quantile - 0.015
        )


def test_maps_hosts_to_registered_domains(spark):
    expected = [
        ("a.b.shop.com", "shop.com", "com", 2),
        ("me:pw@a.b.shop.com.:8080", "shop.com", "com", 2),
        ("www.shop.co.uk", "shop.co.uk", "co.uk", 1),
        ("x.me.pages.dev", "me.pages.dev", "pages.dev", 1),
        ("10.0.0.1:80", "10.0.0.1", "[address]", 1),
        ("[::1]:80", "[::1]", "[address]", 1),
        ("localhost", "localhost", "localhost", 1),
        ("", "", "", 1),
    ]
    reviews_df = make_df(
        spark, "host string, bad boolean", [(row[0], False) for row in expected]
    )
    result_df = host_reputations(
        reviews_df, PriorConfig(public_suffixes=("pages.dev",))
    )
    assert_rows(result_df.select("host", "domain", "suffix", "n_labelled"), expected)


def test_reputation_blocks_with_sufficient_evidence_and_rules_take_precedence(spark):
    def make_reviews(host, bad_count, good_count):
        return [
            (f"https://{host}/{n}", n < bad_count)
            for n in range(bad_count + good_count)
        ]

    reviews = [
        row
        for n in range(200)
        for row in make_reviews(f"h{n % 5}.good{n // 5}.com", n % 3, 20)
    ]
    reviews += [row for n in range(12) for row in make_reviews(f"h{n}.farm.com", 19, 1)]
    reviews += make_reviews("unlucky.good1.com", 2, 0) + make_reviews(
        "flood.good2.com", 3000, 20
    )
    allowed = [
        "unlucky.good1.com/",
        "h1.good2.com/",
        "new.good2.com/",
        "new.unknown.com/",
        "h1.farm.com/terms/1",
    ]
    blocked = [
        "flood.good2.com/",
        "h1.farm.com/",
        "unreviewed.farm.com/",
        "h1.good3.com/ads/1",
    ]
    pages_df = add_conflicting_columns(
        make_df(
            spark,
            SCHEMAS["pages"],
            [(0, f"http://{host_path}") for host_path in allowed + blocked],
        )
    )
    rules_df = make_df(
        spark, RULES, [("farm.com", "/terms/", "allow"), ("com", "/ads/", "block")]
    )
    allowed_df = drop_blocked(
        pages_df,
        rules_df,
        make_df(spark, OUTCOMES, [*reviews, (None, True), ("http://a.com", None)]),
    )
    assert allowed_df.columns == pages_df.columns
    assert rows(allowed_df, "url") == sorted(
        (f"http://{host_path}",) for host_path in allowed
    )


def test_empty_tables_invalid_utf8_urls_and_unknown_verdicts(spark):
    rules_df = make_df(spark, RULES, [])
    outcomes_df = make_df(spark, OUTCOMES, [])
    assert (
        classify_urls(
            make_df(spark, SCHEMAS["pages"], []), rules_df, outcomes_df
        ).count()
        == 0
    )
    pages_df = spark.sql("SELECT concat('http://a', string(X'FF'), '/b') AS url")
    assert rows(
        classify_urls(pages_df, rules_df, outcomes_df), "host", "path", "verdict"
    ) == [("a\ufffd", "/b", "allow")]
    with pytest.raises(ValueError, match="'allow' or 'block'"):
        classify_urls(
            pages_df, make_df(spark, RULES, [("net", "/", "deny")]), outcomes_df
        )
