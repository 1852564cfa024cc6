"""URL rules against a plain loop over all rules."""

import re

from ledgerline.llm.urls import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "", "block"),
         ("a.com", "/x", "allow"), ("com", "/x/y", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://EXAMPLE.org", "https://m.Example.org/es/1?q#f", "http://example.org/en/12",
    "http://example.org/en/2", "http://notexample.org/es/", "ftp://b.a.com/x/y", "http://a.com/x", "http://a.com?x=http://b.org/",
    "http://com/", "x\ny://org/\n", "http://.org/", "http://é.ORG/É", "http://example.org/" + "long/" * 20_000, "http://" + "a." * 5000 + "com/",
]


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_match_plain_loop(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "old", "kept") for i, u in enumerate(URLS)] * 2, "page_id long, url string, host string, of_host string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(URLS) and {r.of_host for r in got} == {"kept"}
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(URLS[r.page_id])


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, none).collect()] == ["allow"]
    assert judge_urls(pages.filter("page_id = 2"), none).count() == 0
