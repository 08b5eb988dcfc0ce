"""Tests for URL rules and host reputation. All addresses and labels are synthetic."""

from __future__ import annotations

import numpy as np

from termbook.llm.queries import URL_RULES, url_verdicts
from termbook.llm.url_filter import Rule, classify_urls
from tests.llm.support import assert_no_python_udfs, collect_sorted, query_duckdb, table

PAGES_SCHEMA = "page_id long, url string, bad boolean"


def labelled_pages(spark, host_counts: dict[str, tuple[int, int]]):
    """Build pages from each host's (bad, good) counts, plus one unlabelled page per host."""
    labels = {
        host: [True] * bad + [False] * ok + [None]
        for host, (bad, ok) in host_counts.items()
    }
    rows = [(0, f"http://{host}/", label) for host in labels for label in labels[host]]
    return table(spark, rows, PAGES_SCHEMA)


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    expected = {
        "http://A.Example.COM/en/X?y#z": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://tie.org/"
        + "x" * 100_000: ("tie.org", "/" + "x" * 100_000, "tie.org/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(expected)] + [(None, None, None)] * 2
    rules = [*URL_RULES, Rule("allow", "tie.org"), Rule("block", "tie.org")]
    actual = [
        row[1:5]
        for row in collect_sorted(
            classify_urls(table(spark, rows, PAGES_SCHEMA), rules)
        )
    ]
    assert actual == [expected[None]] * 2 + list(expected.values())


def test_hosts_with_few_labels_shrink_towards_registered_domain_rate(spark):
    host_counts = {f"h{n}.spam.co.uk": (19, 1) for n in range(8)}
    host_counts |= {
        f"h{n}.site{site}.co.uk": (1, 19) for n in range(3) for site in range(6)
    }
    host_counts |= {"me@new.spam.co.uk:8080": (0, 0), "unlucky.site0.co.uk": (1, 0)}
    host_counts["10.0.0.1"] = (1, 0)
    rows = classify_urls(
        labelled_pages(spark, host_counts), [Rule("allow", "h0.spam.co.uk")]
    ).collect()
    blocked = {row.host for row in rows if row.verdict == "block"}
    assert blocked == {host for host in host_counts if "spam" in host} - {
        "h0.spam.co.uk"
    }
    assert all(0 <= row.bad_rate_low <= row.bad_rate <= 1 for row in rows)


def test_sites_under_any_public_suffix_have_their_own_reputation(spark):
    suffixes = (
        "co.il com.sg gov.au k12.ca.us github.io any.ck 公司.cn xn--55qx5d.hk".split()
    )
    sites = {f"spam.{suffix}": (40, 0) for suffix in suffixes} | {
        "city.kobe.jp": (40, 0)
    }
    sites |= {f"site{n}.{suffix}": (0, 40) for suffix in suffixes for n in range(3)}
    host_counts = {
        f"h{n}.{site}": counts for site, counts in sites.items() for n in range(3)
    }
    host_counts |= {f"new.{site}": (0, 0) for site in sites}
    rows = (
        classify_urls(labelled_pages(spark, host_counts))
        .where("host LIKE 'new.%'")
        .collect()
    )
    high_risk_hosts = {row.host for row in rows if row.bad_rate > 0.5}
    assert high_risk_hosts == {f"new.{site}" for site, (bad, _) in sites.items() if bad}


def test_shrinkage_estimates_have_lower_mse_than_raw_rates(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for site, site_mean in enumerate(rng.beta(2, 3, 30)):
        rates = rng.beta(30 * site_mean, 30 * (1 - site_mean), 10)
        true_rates |= {f"h{n}.site{site}.org": rate for n, rate in enumerate(rates)}
    bad_counts = {host: int(rng.binomial(6, rate)) for host, rate in true_rates.items()}
    pages = labelled_pages(
        spark, {host: (count, 6 - count) for host, count in bad_counts.items()}
    )
    hosts = (
        classify_urls(pages)
        .select("host", "bad_rate", "bad_rate_low")
        .distinct()
        .collect()
    )
    mse = np.mean([(rate - true_rates[host]) ** 2 for host, rate, _ in hosts])
    assert mse < 0.4 * np.mean(
        [(bad_counts[host] / 6 - true_rates[host]) ** 2 for host in true_rates]
    )
    assert (
        np.mean([lower_bound <= true_rates[host] for host, _, lower_bound in hosts])
        > 0.9
    )


def test_query_classifies_every_page(spark, data_dir):
    folder = data_dir / "sf0.01"
    verdicts_df = url_verdicts(spark, str(folder))
    hosts = query_duckdb("SELECT page_id, split_part(url, '/', 3) FROM pages", folder)
    rows = collect_sorted(verdicts_df)
    assert [row[:2] for row in rows] == hosts and {row[4] for row in rows} == {
        "allow",
        "block",
    }
    assert_no_python_udfs(verdicts_df)


def test_empty_table(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()
