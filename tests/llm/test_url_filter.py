"""URL verdicts against a plain reading of the entries, by trie and by join."""

from __future__ import annotations

import random

import pytest

from homesift.llm.url_filter import ENTRY_SCHEMA, PAGE_ENTRIES, judge_urls

URLS = [None, "", "no scheme", "http://", "http://com", "http://com/", "HTTP://A.Example.COM/en/x?y#z", "https://www.example.com/en/",
        "https://x.www.example.com/en/1", "https://www.example.com/en", "http://example.com/english/", "http://badexample.com/en/",
        "a://b.net/fr/http://x.com/", "//x.net/es/", "http://x.net?/es/", "http://x.net/es/#", "http://u@example.com:80/en/", "http://..com/"]


def parts(url: str | None) -> tuple[str, str]:
    rest = (url or "").partition("://")[2]
    for end in "?#":
        rest = rest.partition(end)[0] if end == "#" or "#" not in rest.partition("?")[0] else rest
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def plain_verdict(host: str, path: str, entries) -> tuple[str | None, str]:
    """Entries with a path that ends in a slash, read as a host suffix and a path prefix."""
    fits = [(h.count("."), len(p), h + p, v) for h, p, v in entries
            if (host == h or host.endswith("." + h)) and (path.startswith(p) if p.endswith("/") else path == p)]
    return max(fits)[2:] if fits else (None, "allow")


@pytest.mark.parametrize("max_entries", [1000, 1])
def test_the_longest_entry_decides(spark, max_entries):
    rnd = random.Random(2)
    entries = PAGE_ENTRIES + [("a.b.net", "/x/y/", "block"), ("b.net", "/x/", "allow"), ("b.net", "/x/page", "block"), ("org", "/", "block")]
    hosts, segments = ["a.b.net", "b.net", "c.b.net", "x.org", "example.com", "www.example.com"], ["x", "y", "en", "es", "page", ""]
    urls = URLS + [f"http://{rnd.choice(hosts)}/{'/'.join(rnd.choices(segments, k=rnd.randrange(4)))}" for _ in range(200)]
    # Two extra columns whose names the filter uses itself.
    pages = spark.createDataFrame([(i, u, 7, "v") for i, u in enumerate(urls)], "page_id long, url string, path int, verdict string")
    listed = spark.createDataFrame([*entries, (None, "/", "block"), ("com", None, "block")], ENTRY_SCHEMA)
    judged, (host, path, rule, verdict) = judge_urls(pages, listed, max_entries=max_entries)
    rows = judged.collect()
    assert len(rows) == len(urls) and {(r["path"], r["verdict"]) for r in rows} == {(7, "v")}
    for r in rows:
        assert (r[host], r[path]) == parts(r["url"]), r["url"]
        assert (r[rule], r[verdict]) == plain_verdict(r[host], r[path], entries), r["url"]


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    nothing = spark.createDataFrame([], ENTRY_SCHEMA)
    judged, names = judge_urls(pages, nothing, default="block")
    assert [tuple(r) for r in judged.select(*names).collect()] == [("a.com", "/", None, "block")]
    assert judge_urls(pages.where("page_id > 1"), nothing)[0].collect() == []
