"""URL verdicts against a plain reading of the rules, and their spread along redirects."""

import re

import pytest

from martkit.llm.url_verdicts import RULES, declared_links, judge_urls, run_page_verdicts, usual_redirects

RULE_COLUMNS = "host string, path string, verdict string"


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_pages(spark, data_root):
    for name in ("sf0.01", "sf0.1"):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_root}/{name}/pages.parquet").select("page_id", "url").collect()}
        rows = run_page_verdicts(spark, f"{data_root}/{name}").collect()
        assert len(rows) == len(urls)
        for r in rows:
            host, path, rule, verdict = plain(urls[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) in ("allow", "block")


def test_decisions_reach_aliases(spark):
    link = [("http://x.net/1", "http://a.com/de/1"), ("http://x.net/2", "http://x.net/1"), ("http://y.net/1", "http://b.com/de/2"),
            ("http://y.net/1", "http://b.org/2"), ("http://b.com/de/2", None), ("http://z.net/1", "http://z.net/2")]
    urls = [u for u, _ in link] + ["http://b.com/de/2", None, "no scheme", "", "HTTP://WWW.Example.ORG/en/12?q", "http://example.org?x/es/"]
    frame = spark.createDataFrame([(u, "x") for u in urls], "url string, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(frame, spark.createDataFrame(RULES, RULE_COLUMNS), spark.createDataFrame(link, "verdict string, rule string")).collect()}
    assert got == {
        "http://x.net/1": (None, "block"), "http://x.net/2": (None, "block"), "http://y.net/1": (None, "allow"), "http://b.com/de/2": ("com/de/", "block"),
        "http://z.net/1": (None, "allow"), "no scheme": (None, "allow"), "": (None, "allow"), "HTTP://WWW.Example.ORG/en/12?q": ("example.org/en/1", "block"),
        "http://example.org?x/es/": (None, "allow")}
    assert judge_urls(frame.limit(0), spark.createDataFrame([], RULE_COLUMNS), spark.createDataFrame([], "a string, b string")).count() == 0


def test_links_of_pages(spark):
    pages = spark.createDataFrame([
        ("http://a.com/x", '<head><LINK rel="canonical" href="https://a.com/y"><p>'), ("http://b.com/x?q", "<meta http-equiv=refresh content='0; url=/z'>"),
        ("http://c.com/", None), (None, "<link rel=canonical href=https://d.com>")], "url string, html string")
    assert sorted(map(tuple, declared_links(pages).where("url is not null").collect())) == [("http://a.com/x", "https://a.com/y"), ("http://b.com/x?q", "http://b.com/z")]
    forms = ["http://www.A.com/x/?utm_source=f", "https://m.a.com/x?utm_a=1&b=2#top", "https://a.com/x", None, "a.com"]
    links = usual_redirects(spark.createDataFrame([(f,) for f in forms], "url string")).collect()
    assert {r.url: r.other for r in links} == {forms[0]: "https://a.com/x", forms[1]: "https://a.com/x?b=2"}


@pytest.mark.parametrize("link, address", [
    ("https://b.org/x?a=1", "https://b.org/x?a=1"), ("//b.org/y", "http://b.org/y"), ("/top", "http://a.com/top"), ("index.html", "http://a.com/d/e/index.html"),
    ("./z", "http://a.com/d/e/z"), ("../z", "http://a.com/d/z"), ("../../z", "http://a.com/z"), ("?q=2", "http://a.com/d/e/f?q=2"), ("#part", "http://a.com/d/e/f?q=1"),
    ("/s?a=1&amp;b=2", "http://a.com/s?a=1&b=2"), ("y" * 100_000, "http://a.com/d/e/" + "y" * 100_000)])
def test_declared_links_are_resolved(spark, link, address):
    pages = spark.createDataFrame([("http://a.com/d/e/f?q=1", f'<link rel="canonical" href="{link}">')], "url string, html string")
    assert [r.other for r in declared_links(pages).collect()] == [address]


def test_relative_links_of_two_sites_stay_apart(spark):
    html = '<meta http-equiv="refresh" content="0; url=index.html">'
    pages = spark.createDataFrame([(u, html) for u in ("http://a.com", "http://b.com/x/")], "url string, html string")
    assert {r.other for r in declared_links(pages).collect()} == {"http://a.com/index.html", "http://b.com/x/index.html"}
