"""Test URL rules against hand-written cases and SQL, and trust propagation against dense PageRank."""

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_by_key, make_df, run_sql
from wardlens.llm.queries import URL_RULES, url_verdicts
from wardlens.llm.queries_sql import URL_RULES_SQL
from wardlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    filter_urls,
    extract_host_links,
    propagate_trust,
    derive_seed_hosts,
)

PAGES_SCHEMA = "page_id long, url string, html string, host string, verdict string"
SEEDS_SCHEMA = "host string, verdict string"


def make_pages(spark, rows):
    return make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, url, html, "clash", "clash")
            for page_id, (url, html) in enumerate(rows)
        ],
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/en/12?q=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/#x": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?x=/": ("example.org", "", None, None),
        "ftp://É.com/fr/a://b": ("É.com", "/fr/a://b", "com/fr/", ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "http://a.com/DE/": ("a.com", "/DE/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_rules(
        make_pages(spark, [(url, None) for url in cases]), URL_RULES
    ).collect()
    assert [row[1:] for row in actual] == list(cases.values())


def test_rule_verdicts_match_reference_sql(spark, data_dir):
    actual = (
        url_verdicts(spark, data_dir)
        .select("page_id", "host", "path", "rule", "verdict")
        .toArrow()
        .to_pylist()
    )
    assert {row["verdict"] for row in actual} == {ALLOW, BLOCK}
    rule_verdicts = [
        row | {"verdict": row["rule"] and row["verdict"]} for row in actual
    ]
    assert_same_rows(rule_verdicts, run_sql(URL_RULES_SQL, data_dir))


def test_extracts_distinct_cross_host_links(spark):
    html = """<a href="/in"><A class=x HREF='HTTP://B.test/p'><a href=//c.test><a href="https://a.test/">
              <img src="http://d.test"><a data-href="http://e.test"><a href="http://b.test?again">"""
    links_df = extract_host_links(
        make_pages(
            spark, [("http://a.test/", html), (None, html), ("http://f.test", None)]
        )
    )
    assert sorted(links_df.collect()) == [("a.test", "b.test"), ("a.test", "c.test")]


def test_trust_propagation_matches_personalized_pagerank(spark):
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 5), (3, 5), (6, 4)]
    seeds_df = make_df(spark, SEEDS_SCHEMA, [("0", ALLOW), ("6", ALLOW), ("5", BLOCK)])
    edges_df = make_df(
        spark, "host string, target string", [tuple(map(str, edge)) for edge in edges]
    )
    actual = collect_by_key(
        propagate_trust(edges_df, seeds_df, damping=0.5, tolerance=2e-3), "host"
    )
    adjacency = np.zeros((7, 7))
    adjacency[tuple(zip(*edges))] = 1
    for score_col, matrix, seed_hosts in (
        ("trust", adjacency, [0, 6]),
        ("distrust", adjacency.T, [5]),
    ):
        personalization = np.isin(np.arange(7), seed_hosts) / len(seed_hosts)
        transitions = np.array(
            [row / row.sum() if row.any() else personalization for row in matrix]
        )
        expected = np.linalg.solve(
            np.eye(7) - 0.5 * transitions.T, 0.5 * personalization
        ) * len(seed_hosts)
        assert [actual[str(host)][score_col] for host in range(7)] == pytest.approx(
            expected, abs=5e-3
        )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    blocked_link = '<a href="http://casino.net/">'
    pages_df = make_pages(
        spark,
        [
            ("http://casino.net/", ""),
            ("http://farm.net/", blocked_link),
            ("http://good.org/", '<a href="http://news.net/">'),
            (
                "http://news.net/",
                blocked_link + "".join(f'<a href="//site{i}.net">' for i in range(9)),
            ),
            ("http://occasion.net/", "x" * 10**6),
            (None, None),
        ],
    )
    verdicts_df = filter_urls(
        pages_df.union(pages_df),
        URL_RULES,
        derive_seed_hosts(pages_df, URL_RULES, ["casino"]),
    )
    expected = list(enumerate([BLOCK, BLOCK, ALLOW, ALLOW, ALLOW, ALLOW]))
    assert sorted(verdicts_df.select("page_id", "verdict").collect()) == sorted(
        2 * expected
    )


def test_filter_urls_handles_empty_input(spark):
    assert filter_urls(
        make_pages(spark, []), [], make_df(spark, SEEDS_SCHEMA, [])
    ).isEmpty()
