"""Tests for URL rules and trust/distrust propagation over the link graph. All hosts are fictional."""

import random

import pytest

from reelwise.llm.link_rank import propagate_trust
from reelwise.llm.url_filter import (
    UrlPolicy,
    UrlRule,
    host_links,
    judge_pages,
    with_rules,
)
from tests.comparing import collect_sorted_rows
from tests.llm import plain

RULES = [
    UrlRule("block", "bad.test"),
    UrlRule("allow", "ok.bad.test", "/en/"),
    UrlRule("allow", "good.test"),
]
LINKS_SCHEMA = "host string, linked_host string"


def make_html_page(*hosts):
    return "".join(f'<a class="x" href="https://{host}/a?b">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(table):
    expected = {
        None: ("", "", None, None),
        "bad.test/x": ("", "", None, None),
        "http://É.BAD.test/A?q=/en/#f": ("É.bad.test", "/A", "bad.test/", "block"),
        "http://www.ok.bad.test/en/1": (
            "www.ok.bad.test",
            "/en/1",
            "ok.bad.test/en/",
            "allow",
        ),
        "http://ok.bad.test/en": ("ok.bad.test", "/en", "bad.test/", "block"),
        "http://notbad.test/": ("notbad.test", "/", None, None),
        "http://bad.test?to=http://good.test/": ("bad.test", "", None, None),
        "://good.test/\n": ("good.test", "/\n", "good.test/", "allow"),
    }
    actual = with_rules(table("url string", zip(expected)), RULES)
    assert {url: tuple(rest) for url, *rest in actual.collect()} == expected


def test_extracts_links_only_from_anchors_with_a_host(table):
    html = (
        "<A HREF='//B.test'> <a href=/local> <img src='http://c.test'> <a\nid=x href = http://d.test>"
        + "<a " * 9999
    )
    pages = table(
        "url string, html string",
        [("http://a.test/", html), (None, html), ("http://a.test/", None)],
    )
    assert collect_sorted_rows(host_links(pages)) == [
        ("a.test", "b.test"),
        ("a.test", "d.test"),
    ]


def test_scores_match_reference_power_iteration_when_hub_is_split_across_tasks(table):
    rng = random.Random(2)
    links = [
        (f"h{rng.choice([0, rng.randrange(60)])}", f"h{rng.randrange(70)}")
        for _ in range(200)
    ]
    links += [(None, "h1"), ("h1", None), ("h2", "h2")]
    seeds = table(
        "host string, is_trusted boolean",
        [("h0", True), ("h0", True), ("alone", True), ("h9", False)],
    )
    scores = propagate_trust(
        table(LINKS_SCHEMA, links), seeds, max_steps=6, links_per_task=10
    ).collect()
    trust = plain.personalised_rank(links, ["h0", "alone"], 0.85, 6)
    distrust = plain.personalised_rank([link[::-1] for link in links], ["h9"], 0.85, 6)
    assert {row.host: row[1:] for row in scores} == {
        host: pytest.approx((trust[host], distrust[host])) for host in trust + distrust
    }


def test_scores_converge_on_cycle_when_most_seeds_are_isolated(table):
    cycle = [("a", "b"), ("b", "c"), ("c", "a")]
    seeds = table(
        "host string, is_trusted boolean",
        [("a", False), *((f"alone{n}", False) for n in range(1000))],
    )
    scores = dict(
        propagate_trust(table(LINKS_SCHEMA, cycle), seeds)
        .select("host", "distrust")
        .collect()
    )
    for host, n_hops in [("a", 0), ("c", 1), ("b", 2)]:
        assert scores[host] == pytest.approx(
            0.15 * 0.85**n_hops / (1 - 0.85**3), rel=0.02
        )


@pytest.mark.parametrize("setting", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_settings_that_prevent_convergence(table, setting):
    with pytest.raises(ValueError, match="settle"):
        propagate_trust(
            table(LINKS_SCHEMA, []),
            table("host string, is_trusted boolean", []),
            **setting,
        )


def test_hosts_without_a_rule_are_classified_by_their_links(table):
    cases = {
        "good.test": (make_html_page("vouched.test"), "allow"),
        "vouched.test": (make_html_page("uncrawled.bad.test"), "allow"),
        "farm.test": (
            make_html_page("bad.test", "uncrawled.bad.test", "good.test"),
            "block",
        ),
        "feeder.test": (make_html_page("farm.test"), "block"),
        "bad.test": (make_html_page("victim.test"), "block"),
        "victim.test": (None, "allow"),
        "my-casino.test": ("", "block"),
        "alphabets.test": ("", "allow"),
    }
    rows = [
        (f"http://{host}/", html, expected, "extra")
        for host, (html, expected) in cases.items()
    ]
    pages = table(
        "url string, html string, wanted string, host string",
        [*rows * 2, (None, None, "allow", None)],
    )
    classified = judge_pages(pages, UrlPolicy(RULES)).collect()
    assert len(classified) == 17
    assert [(row.url, row.verdict) for row in classified] == [
        (row.url, row.wanted) for row in classified
    ]


def test_classification_uses_seed_list_and_normalizes_hosts(table):
    cases = {
        "http://bad.test:8080/": (None, "block"),
        "http://good.test@bad.test./": (None, "block"),
        "http://bad.test@good.test/": (None, "allow"),
        "http://ok.bad.test:443/en/": (None, "allow"),
        "http://listed.test.:80/": (None, "block"),
        "http://farm.test:81/": (make_html_page("listed.test:443"), "block"),
        "http://farm.test/": (None, "block"),
        "http://[2001:db8::1]:80/": (None, "allow"),
    }
    pages = table(
        "url string, html string", [(url, html) for url, (html, _) in cases.items()]
    )
    seeds = table(
        "host string, is_trusted boolean",
        [("Listed.test", False), (None, False), ("farm.test", None)],
    )
    classified = judge_pages(pages, UrlPolicy(RULES), listed=seeds).collect()
    assert {row.url: row.verdict for row in classified} == {
        url: expected for url, (_, expected) in cases.items()
    }
    assert {row.rule for row in classified} == {None}
