"""Page verdicts by rules and aliases, on addresses made up here."""

import pytest

from logroute.llm.url_filter import judge_pages

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("a.org", "/fr/bad", "block"), (None, "/", "block"), ("b.com", "/", "maybe"),
]


def judged(spark, pages, redirects=None):
    frame = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id BIGINT, url STRING, html STRING, host STRING, rule INT")
    rules = spark.createDataFrame(RULES, "host STRING, path STRING, verdict STRING")
    if redirects is not None:
        redirects = spark.createDataFrame(redirects, "url STRING, target STRING")
    return sorted(tuple(r) for r in judge_pages(frame, rules, redirects).collect())


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://X.Example.NET/en/1?q#f", "x.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://fishnet/", "fishnet", "/", None, "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.com?/de/", "example.com", "", None, "allow"),
    ("https://m.a.org/fr/bad/1", "m.a.org", "/fr/bad/1", "a.org/fr/bad", "block"),
    ("https://a.org/fr/good", "a.org", "/fr/good", "org/fr/", "allow"),
    ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_rules(spark, url, host, path, rule, verdict):
    assert judged(spark, [(1, url, None)]) == [(1, host, path, rule, verdict, False)]


def test_a_block_reaches_aliases_unless_one_is_allowed(spark):
    pages = [
        (1, "http://mirror.info/a", '<LINK href="http://mirror.info/b?x=1&amp;y=2" REL=canonical>'),
        (2, "https://mirror.info/b?x=1&y=2#top", "<meta http-equiv='refresh' content='0; URL=/c'>"),
        (3, "http://mirror.info/c", None),
        (4, "http://mirror.info/d", '<!-- <link rel="canonical" href="/c"> --><script>"<link rel=canonical href=/c>"</script>'),
        (5, "http://other.info/1", '<link rel="canonical" href="//example.com/de/1">'),
        (6, "http://other.info/2", '<link rel="canonical" href="http://example.com/de/1">'),
        (7, "http://x.org/fr/2", '<link rel="canonical" href="http://example.com/de/2">'),
        (8, "http://other.info/3", '<link rel="canonical" href="http://example.com/de/2">'),
        (8, "http://other.info/3", '<link rel="stylesheet" href="http://example.com/de/3">'),
    ]
    found = judged(spark, pages, [("http://mirror.info/c", "http://spam.net/"), (None, "http://spam.net/"), ("x", "y")])
    assert [(r[0], r[4], r[5]) for r in found] == [
        (1, "block", True), (2, "block", True), (3, "block", True), (4, "allow", False), (5, "block", True),
        (6, "block", True), (7, "allow", False), (8, "allow", False), (8, "allow", False),
    ]


def test_no_pages(spark):
    assert judged(spark, []) == []
