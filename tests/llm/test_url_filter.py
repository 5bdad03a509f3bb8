"""Tests for URL filtering rules and host reputation. All hosts and labels are synthetic."""

import numpy as np
import pytest

from debtlens.llm import queries, queries_sql
from debtlens.llm.url_filter import ALLOW, Rule, filter_urls, compute_host_reputation
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id bigint, url string", rows))


def make_labelled_pages_df(spark, counts_by_host):
    """Build labelled pages from a mapping of host to (bad, total) page counts, plus one unlabelled page."""
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_total) in counts_by_host.items()
        for i in range(n_total)
    ]
    return make_df(
        spark, "url string, bad boolean", [*rows, ("http://unlabelled.test/", None)]
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://\xc9.net:80/es/": ("\xc9.net:80", "/es/", None, "allow"),
        "http://a.net/es/"
        + "p" * 200_000: ("a.net", "/es/" + "p" * 200_000, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    classified = filter_urls(
        make_pages_df(spark, rows), make_labelled_pages_df(spark, {}), queries.URL_RULES
    )
    assert_same_rows(
        classified.drop("bad_rate_bound"),
        [(page_id, *cases[url], 0.5) for page_id, url in rows],
    )


@pytest.mark.usefixtures("cluster_like")
def test_reputation_is_pooled_by_domain_and_overridden_by_rules(spark, executed_plans):
    counts_by_host = {
        f"{subdomain}.site{i}.co.uk": (i % 3, 20)
        for i in range(12)
        for subdomain in "ab"
    }
    counts_by_host |= {
        "a.spam.co.uk": (29, 30),
        "b.spam.co.uk": (27, 30),
        "c.site0.co.uk": (1, 1),
        "10.0.0.1": (40, 40),
    }
    expected = {
        "a.spam.co.uk": "block",
        "me@new.spam.co.uk:8080": "block",
        "b.spam.co.uk": "allow",
        "c.site0.co.uk": "allow",
        "unseen.co.uk": "allow",
        "unseen.test": "allow",
        "10.0.0.1": "block",
    }
    urls = make_pages_df(spark, [(1, f"http://{host}/") for host in expected])
    classified = filter_urls(
        urls,
        make_labelled_pages_df(spark, counts_by_host),
        [Rule(ALLOW, "b.spam.co.uk")],
    )
    assert dict(collect_rows(classified.select("host", "verdict"))) == expected
    assert not any(
        name in plan
        for plan in executed_plans
        for name in ("InArrow", "Pandas", "EvalPython")
    )


def test_shrinkage_reduces_error_and_lower_bounds_have_expected_coverage(spark):
    rng = np.random.default_rng(4)
    domain_rates = rng.beta(3, 5, 30)
    true_rate_by_host = {
        f"h{host}.d{domain}.test": rng.beta(30 * rate, 30 * (1 - rate))
        for domain, rate in enumerate(domain_rates)
        for host in range(12)
    }
    labelled = make_labelled_pages_df(
        spark,
        {
            host: (int(rng.binomial(8, rate)), 8)
            for host, rate in true_rate_by_host.items()
        },
    )
    reputation = (
        compute_host_reputation(labelled, make_df(spark, "host string", []))
        .where("labelled > 0")
        .toPandas()
    )
    true_rates = reputation.host.map(true_rate_by_host)
    assert ((reputation.bad_rate - true_rates) ** 2).mean() < 0.5 * (
        (reputation.bad / 8 - true_rates) ** 2
    ).mean()
    assert 0.88 < (reputation.bad_rate_bound <= true_rates).mean() < 1


def test_empty_input(spark):
    assert filter_urls(
        make_pages_df(spark, []), make_labelled_pages_df(spark, {}).limit(0)
    ).isEmpty()


def test_query_rule_verdicts_match_sql_reference(spark, medium_dir):
    classified = queries.url_filter(spark, medium_dir)
    rule_verdicts = classified.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts, queries_sql.URL_RULE_VERDICTS_SQL, medium_dir)
    assert classified.where("verdict IS NULL OR bad_rate = 0.5").isEmpty()
