import re

from mercato.llm.urlfilter import DEFAULT_RULES, judge_urls, rule_table, url_verdicts

URLS = [
    "http://www.example.com/en/1?x=/", "https://a.b.Example.COM/en/", "http://example.com/enx", "http://example.com",
    "http://notexample.com/en/1", "http://com/x", "http://a.net/es/1", "http://net/fr/#/es/", "http://x.net/de/",
    "http://x.org/en/", "no scheme", "", None, "http:///p", "x://y://z/", "http://h.com?q=1/", "http://a..com/en/",
    "http://www.example.com/en/1?x=/", "http://example.com-x/", "http://www.example.com\n/en/",
]


def expected(url, rules, default="allow"):
    if url is None or "://" not in url:
        return "", "", None, default
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, default))


def check(pages, rules, rows):
    wanted = sorted((i, *expected(u, rules)) for i, u in rows)
    got = sorted(tuple(r) for r in judge_urls(pages, rule_table(pages.sparkSession, rules), slices=5).collect())
    assert got == wanted


def test_odd_urls_follow_the_longest_rule(spark):
    rows = list(enumerate(URLS))
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in rows], "page_id long, url string, rule string, key string")
    check(pages, DEFAULT_RULES, rows)


def test_nested_rules_over_many_hosts(spark):
    rules = [("com", "/", "block"), ("a.com", "/x", "allow"), ("b.a.com", "/", "block"), ("b.a.com", "/x/y", "allow"),
             ("a-b.com", "/", "allow"), ("org", "", "block")]
    hosts = [f"{p}{h}" for h in ("a.com", "b.a.com", "a-b.com", "ab.com", "org", "c.org", "net") for p in ("", "w.", "z.q.")]
    rows = list(enumerate(f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/y/z", "/y")))
    check(spark.createDataFrame(rows, "page_id long, url string"), rules, rows)


def test_empty_table_and_whole_pages(spark, sf001):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rule_table(spark, DEFAULT_RULES)).count() == 0
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()]
    got = sorted(tuple(r) for r in url_verdicts(spark, sf001).collect())
    assert got == sorted((i, *expected(u, DEFAULT_RULES)) for i, u in rows)
