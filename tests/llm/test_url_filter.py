import random

import numpy as np
import pytest

from dialhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_links,
    classify_urls,
    propagate_trust,
)
from dialhouse.operators.frames import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, collect_multiset


def build_html_links(*hosts):
    return "".join(f'<a href="https://{host}/">x</a>' for host in hosts)


def test_longest_matching_rule_wins_and_malformed_urls_are_allowed(make_table):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "a.test", "/x"),
        UrlRule(ALLOW, "a.test", "/x/ok"),
    ]
    cases = {
        "HTTP://WWW.A.Test/x1?y#z": ("www.a.test", "/x1", "a.test/x", BLOCK),
        "http://a.test/x/ok/2": ("a.test", "/x/ok/2", "a.test/x/ok", ALLOW),
        "http://ba.test/x": ("ba.test", "/x", "test/", ALLOW),
        "http://a.test/X?u=http://b/": ("a.test", "/X", "test/", ALLOW),
        "http://É.test?/x": ("É.test", "", None, ALLOW),
        "a.test/x": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_conflicting_columns(
        make_table("pages", [(None, url) for url in cases] * 2)
    )
    assert collect_multiset(
        classify_urls(pages, rules), "host", "path", "rule", "verdict"
    ) == to_multiset([*cases.values()] * 2)


def test_host_links_include_only_followed_links_to_other_hosts(make_table):
    html = """<A class=x HREF='//B.test/p'> <a href=http://c.test?q> <a href="/relative">
        <a href="http://a.test/self"> <a href="http://d.test" rel="nofollow"> <a data-href="http://e.test">
        <img src="http://f.test/">"""
    rows = [
        (1, "http://a.test/", html + "<a " * 100_000 + build_html_links("g.test")),
        (2, None, html),
    ]
    assert collect_multiset(host_links(make_table("pages", rows))) == to_multiset(
        ("a.test", f"{x}.test") for x in "bcg"
    )


def test_scores_match_personalised_pagerank_on_forward_and_reversed_graphs(spark):
    rng = random.Random(3)
    edges = {tuple(rng.sample(range(25), 2)) for _ in range(60)}
    links = create_literal_df(
        spark, [{"source": str(a), "target": str(b)} for a, b in edges]
    )
    seeds = create_literal_df(
        spark, [{"host": str(host), "trusted": host < 2} for host in range(4)]
    )
    rows_by_host = {
        int(row.host): row
        for row in propagate_trust(links, seeds, damping=0.5, max_hops=14).collect()
    }
    adjacency = np.zeros((25, 25))
    adjacency[tuple(zip(*edges))] = 1
    for column, matrix, seed_hosts in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2, 3]),
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(25) - 0.5 * transition_matrix.T, 0.5 * np.isin(range(25), seed_hosts)
        )
        scores = [
            rows_by_host[host][column] if host in rows_by_host else 0
            for host in range(25)
        ]
        assert scores == pytest.approx(expected, abs=0.5**14)


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(
    either_spark, make_table
):
    links = {
        "good.test": ["vouched.test"],
        "vouched.test": ["bad.test"],
        "feeder.test": ["bad.test"],
        "behind.test": ["feeder.test"],
        "bad.test": ["victim.test"],
        "victim.test": [],
        "promoter.test": ["uncrawled-casino.test"],
    }
    rows = [
        (1, f"http://{host}/", build_html_links(*targets))
        for host, targets in links.items()
    ]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    blocked_df = classify_urls(make_table("pages", rows, either_spark), rules).filter(
        "verdict = 'block'"
    )
    assert {row.host for row in blocked_df.collect()} == {
        "bad.test",
        "feeder.test",
        "behind.test",
        "promoter.test",
    }


def test_blocks_link_farm_regardless_of_size(make_table):
    neutral_hosts = [f"harmless{n}.test" for n in range(50)]
    spam_links = {f"farm{n}.test": ["bad.test"] for n in range(1000)}
    spam_links |= {f"behind{n}.test": ["farm0.test"] for n in range(1000)}
    spam_links["padded.test"] = ["bad.test", *neutral_hosts]
    benign_links = {"good.test": ["vouched.test"], "vouched.test": ["bad.test"]}
    benign_links["directory.test"] = ["farm0.test", *neutral_hosts]
    rows = [
        (1, f"http://{host}/", build_html_links(*targets))
        for host, targets in (spam_links | benign_links).items()
    ]
    classified_df = classify_urls(
        make_table("pages", rows),
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")],
    )
    blocked_by_host = {
        row.host: row for row in classified_df.filter("verdict = 'block'").collect()
    }
    assert (
        len(blocked_by_host) == len(spam_links)
        and blocked_by_host.keys() == spam_links.keys()
    )
    exposures = [
        blocked_by_host[host].exposure
        for host in ("farm1.test", "padded.test", "behind1.test")
    ]
    assert exposures == pytest.approx([0.15 * 0.85, 0.15 * 0.85, 0.15 * 0.85**2])
