"""URL rules against plain string handling; word segmentation and verdicts on made-up hosts."""

from __future__ import annotations

from formcast.llm.url_filter import RULES, fit_splitter, judge_urls, page_verdicts
from formcast.sources.tables import read_table

ODD = [None, "", "no scheme", "HTTP://Example.COM/de/x?y=://z", "http://sub.example.net/en/a", "http://example.net/en",
       "https://example.net/fr/", "http://badexample.net", "ftp://a.org/fr/1", "ftp://a.org/fr", "x://y://z/q", "://",
       "http://?q", "http://net", "http://é.com/ü#a", "http://h\nost/p\nath?x", "http://ÀB.org/fr/", "http://example.com./de/"]


def parts(url):
    _, found, rest = (url or "").partition("://")
    at = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:at])
    path = rest[at:].split("?")[0].split("#")[0]
    fits = [rule for rule in RULES
            if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0]))
            and path.startswith("/" + rule.partition("/")[2])] if found else []
    return host, path, max(fits, key=len, default=None)


def test_odd_urls(spark):
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(ODD * 2)], "page_id int, url string, rule string")
    for row in judge_urls(pages).collect():
        assert (row.host, row.path, row.rule) == parts(row.url), row.url
        assert row.verdict == RULES[row.rule] if row.rule else row.verdict in ("allow", "block")


def test_whole_table(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = read_table(spark, folder, "pages")
        urls = {r.page_id: r.url for r in pages.collect()}
        rows = page_verdicts(spark, folder).collect()
        assert len(rows) == pages.count()
        assert all((r.host, r.path, r.rule) == parts(urls[r.page_id]) for r in rows)


def test_joined_words_are_split_and_judged(spark):
    """Hosts made up for the test."""
    good = [f"http://{a}{b}.com/{b}/{a}" for a in ("garden", "river", "school") for b in ("news", "books", "maps")]
    plain = [f"http://{a}.com/{b}" for a in ("garden", "river", "best", "free", "win") for b in ("news", "books", "maps")]
    bad = ["http://bestcasinowin.com/slots", "http://freepokerwin.com/casino", "http://wincasino.com/free"]
    pages = spark.createDataFrame([(u,) for u in [*good, *plain * 5, *bad]], "url string")
    judged = judge_urls(pages)
    verdicts = {r.url: r.verdict for r in judged.collect()}
    assert {u for u, v in verdicts.items() if v == "block"} == set(bad)
    assert fit_splitter(judged).split("bestcasinowin") == ("best", "casino", "win")


def test_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "url string")).count() == 0
