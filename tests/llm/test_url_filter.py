"""All hosts and pages in these tests are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.llm.corpus import table
from tillhouse.llm.recipe import URL_RULES
from tillhouse.llm.url_filter import filter_urls, propagate_trust
from tillhouse.operators.grids import literal_table

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 5000 + "net"
    cases = [
        ("https://Shop.COM/a?b#c", "shop.com", "/a", "com/", "allow"),
        (
            "http://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        (
            "http://x.net/fr/go/http://y.com/",
            "x.net",
            "/fr/go/http://y.com/",
            "net/fr/",
            "block",
        ),
        ("http://x.net:80/fr/", "x.net:80", "/fr/", None, "allow"),
        ("ftp://Ä.org/tie\n", "Ä.org", "/tie\n", "org/tie", "block"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    rules = [
        *URL_RULES,
        ("org", "/tie", "allow"),
        ("org", "/tie", "block"),
        (None, None, None),
    ]
    pages_df = table(
        spark,
        ((page_id, case[0], None) for page_id, case in cases_with_ids),
        PAGES_SCHEMA,
    )
    result_df = filter_urls(pages_df, literal_table(spark, rules, RULES_SCHEMA)).drop(
        "trust", "distrust"
    )
    assert_same_rows(
        result_df, ((page_id, *case[1:]) for page_id, case in cases_with_ids)
    )


def test_unmatched_hosts_are_classified_by_link_graph(spark):
    links = {
        "library.edu": ["critic.io"],
        "casino.biz": ["victim.io"],
        "affiliate.io": ["casino.biz"],
        "feeder.io": ["affiliate.io"],
        "critic.io": ["casino.biz"],
        "victim.io": [],
        "loner.io": ["loner.io"],
    }
    html = {
        host: "".join(f"<A class=x HREF='//{target.upper()}/'>" for target in targets)
        for host, targets in links.items()
    }
    pages_df = table(
        spark,
        ((1, f"http://{host}/", page) for host, page in html.items()),
        PAGES_SCHEMA,
    )
    result_df = filter_urls(
        pages_df,
        literal_table(spark, [("edu", "/", "allow")], RULES_SCHEMA),
        ["casino"],
    )
    verdicts = collect_as_dict(result_df, "host", "verdict")
    assert {host for host in links if verdicts[host] == "block"} == {
        "casino.biz",
        "affiliate.io",
        "feeder.io",
    }


def test_trust_scores_match_closed_form_pagerank(spark):
    rng = random.Random(2)
    num_hosts = 12
    damping = 0.4
    pairs = [(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(30)]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*pairs))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(links, seed):
        transition_matrix = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, np.eye(num_hosts)[seed]
        )

    rows = ((str(source), str(target), 1.0) for source, target in pairs)
    edges_df = literal_table(spark, rows, "source string, target string, weight double")
    seeds_df = literal_table(
        spark, [("0", True), ("5", False)], "host string, trusted boolean"
    )
    scores = collect_as_dict(
        propagate_trust(edges_df, seeds_df, damping), "host", "trust distrust"
    )
    actual = np.array([scores.get(str(host), (0, 0)) for host in range(num_hosts)])
    assert actual == pytest.approx(
        np.c_[solve_pagerank(adjacency, 0), solve_pagerank(adjacency.T, 5)], abs=1e-3
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(
        table(spark, [], PAGES_SCHEMA), literal_table(spark, [], RULES_SCHEMA)
    ).isEmpty()
