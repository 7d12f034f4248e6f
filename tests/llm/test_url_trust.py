"""URL rules against plain Python, and trust and distrust against a dense PageRank."""

from __future__ import annotations

import numpy as np
import pytest

from clicktrail.llm import url_trust

RULES = [("net", "/", "block"), ("good.net", "/en/", "allow"), ("shop.com", "/de/", "block"), ("org", "/fr/", "allow")]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://A.Good.NET/en/1?x=/fr/", "a.good.net", "/en/1", "good.net/en/", "allow"),
        ("https://a.good.net/EN/1", "a.good.net", "/EN/1", "net/", "block"),
        ("http://good.net", "good.net", "", None, "allow"),
        ("http://notgood.net/en/", "notgood.net", "/en/", "net/", "block"),
        ("ftp://x.org/fr/#a://b.net/", "x.org", "/fr/", "org/fr/", "allow"),
        ("//x.net/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("x://shop.com/de/\n?", "shop.com", "/de/\n", "shop.com/de/", "block"),
        ("x://ÄB.com#/de/", "Äb.com", "", None, "allow"),
    ],
)
def test_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, None, "x")], "page_id int, url string, html string, host string")
    (found,) = url_trust.judge_pages(pages, RULES, rounds=1).collect()
    assert (found.host, found.path, found.rule, found.verdict) == (host, path, rule, verdict)


def test_ranks(spark):
    links = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("b", "a", 3.0), ("d", "b", 1.0), ("d", "e", 1.0)]
    names = "abcde"
    edges = spark.createDataFrame(links, "host string, to string, links double")
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("d", 1.0, 0.0), ("e", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in url_trust.propagate(edges, seeds, rounds=6).collect()}
    matrix = np.zeros((5, 5))
    for a, b, n in links:
        matrix[names.index(a), names.index(b)] = n
    for k, (m, start) in enumerate([(matrix, [0.5, 0, 0, 0.5, 0]), (matrix.T, [0, 0, 0, 0, 1])]):
        step = m / np.maximum(m.sum(axis=1, keepdims=True), 1e-9)
        rank = np.array(start, float)
        for _ in range(6):
            rank = 0.85 * rank @ step + 0.15 * np.array(start)
        assert [found.get(h, (0, 0))[k] for h in names] == pytest.approx((rank * 5).tolist())


def test_a_site_that_links_to_blocked_sites_is_blocked(spark):
    link = lambda *hosts: "".join(f'<a HREF="https://{h}/">x</a>' for h in hosts)
    rows = [(i, f"https://spam{i}.net/", "") for i in range(3)]
    rows += [(3, "https://ring.com/", link("spam0.net", "spam1.net", "SPAM2.net"))]
    rows += [(4, "https://fine.com/", link("other.com")), (5, "https://other.com/", None)]
    rows += [(6, "https://trusted.org/fr/", link("fine.com", "other.com")), (6, "https://trusted.org/fr/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = url_trust.judge_pages(pages, RULES).collect()
    assert len(found) == len(rows)
    verdicts = {r.host: r.verdict for r in found}
    assert (verdicts["ring.com"], verdicts["fine.com"], verdicts["other.com"]) == ("block", "allow", "allow")


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_trust.judge_pages(pages, RULES).count() == 0
