"""URL rules against a scan of all rules for each URL."""

import re

from lodlens.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("example.org", "/en/", "allow"), ("a.example.org", "/en/12", "allow"), ("com", "/fr/", "allow"), ("com", "", "block")]
URLS = [None, "", "no scheme", "http://", "http://ORG/x", "https://a.example.org/en/123?q=/es/", "http://example.org/es/#x",
        "http://b.example.org/en/1", "http://b.example.org/en/2", "http://my-org/x", "http://notexample.org/es/",
        "http://x.com", "http://com/fr/?x://y", "http://example.org?/es/", "http://example.org:80/es/", "a://b.org/es/\nx"]


def _judge(url):
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", after)[0]
    path = re.match("[^?#]*", after[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h), len(p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_longest_rule_wins(spark):
    urls = URLS * 3 + ["http://hot.example.org/en/12"] * 400
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, key string, range int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: r[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: _judge(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("page_id < 0"), rules).count() == 0
    assert judge_urls(pages, rules.where("host = 'none'")).where("rule is not null or verdict != 'allow'").count() == 0
