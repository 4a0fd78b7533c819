"""URL verdicts against a rule-by-rule comparison."""

import re

from runlens.llm.url_rules import DEFAULT_RULES, judge_urls, rule_table

URLS = [
    None, "", "example.com/en/", "http://", "http://example.com", "http://EXAMPLE.com/en/x?a=/fr/",
    "https://www.example.com/en/1", "https://a.www.example.com/en/", "http://notexample.com/en/",
    "http://x.net/fr/1#top", "http://x.net/fr", "http://x.net/es/a://b/fr/", "HTTP://Ä.net/es/",
    "http://x.org/en/", "http://com/", "http://com", "http://a.com?x=/en/", "http://example.com:80/en/",
    "http://example.com//en/", "http://.com/a", "http://x.net/fr/\nline", "//example.com/en/",
    "http://" + "a." * 500 + "net/fr/" + "x/" * 2000,
]


def expected(url, rules):
    place = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = place.groups() if place else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, 0, False, None, "allow"))
    return host, path, best[3], best[4]


def test_verdicts(spark):
    rules = (*DEFAULT_RULES, ("allow", "example.com", "/en/"), ("block", "example.com", "/en/x/y/"))
    rows = [(i, url, "kept", i) for i, url in enumerate(URLS + URLS[:7])]
    pages = spark.createDataFrame(rows, "page_id long, url string, short string, verdict int")
    judged = judge_urls(pages, rule_table(spark, rules))
    assert judged.columns == ["page_id", "url", "short", "host", "path", "rule", "verdict"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {i: expected(url, rules) for i, url, _, _ in rows}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://example.com/en/")], "page_id long, url string")
    assert judge_urls(pages, rule_table(spark).limit(0)).first().verdict == "allow"
    assert judge_urls(pages.limit(0), rule_table(spark)).collect() == []
