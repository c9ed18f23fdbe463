import re

from wxledger.llm.url_templates import DEFAULT_RULES, judge_urls, page_url_verdicts
from wxledger.session import read_table

LABELS = "page_id long, bad boolean"


def by_rule(url):
    """Host, path and longest rule of a url, by plain string operations."""
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in DEFAULT_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return (host, path, best and best.host + best.path, best and best.verdict)


def check(rows, urls):
    assert sorted(r.page_id for r in rows) == sorted(i for i, _ in urls)
    urls = dict(urls)
    for row in rows:
        host, path, rule, verdict = by_rule(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_pages_follow_rules(spark, small_dir):
    urls = [(r.page_id, r.url) for r in read_table(spark, small_dir, "pages").collect()]
    check(page_url_verdicts(spark, small_dir).collect(), urls)


def test_odd_urls(spark):
    # Urls made up for the test.
    urls = [None, "", "no scheme", "http://", "http://A.Example.COM/en/x", "http://www.example.com/en/?q=a://b", "http://net/es/1"]
    urls += ["x://y.net", "x://notnet/es/", "a://b\nc/d\ne#f", "http://h.org//a//b/c/d/e/f/g/h", "http://É.net/fr/"]
    rows = list(enumerate(urls))
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], "page_id long, url string, template string, n int")
    labels = spark.createDataFrame([(1, True), (1, False), (2, None), (99, True)], LABELS)
    check(judge_urls(pages, labels).collect(), rows)
    assert judge_urls(pages.limit(0), labels.limit(0)).collect() == []


def test_templates_carry_labels_to_new_pages(spark):
    # Made-up site: pages under /spam/ are bad, those under /news/ are good.
    urls = [(i, f"http://site.org/{('news', 'spam')[i % 2]}/{i}.html") for i in range(400)]
    labels = [(i, i % 2 == 1) for i in range(0, 200)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    rows = judge_urls(pages, spark.createDataFrame(labels, LABELS)).collect()
    assert {r.template for r in rows} == {"/news/*.html", "/spam/*.html"}
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in rows)


def test_small_and_deep_sections_are_told_apart(spark):
    # Made-up site: 80 equal sections, every fourth bad, each below six common levels.
    urls = [(i, f"http://site.org/a/b/c/d/e/f/s{i % 80}/{i}.html") for i in range(3200)]
    # Users with few pages each and, for most, no label: what is known of others speaks for them.
    urls += [(5000 + i, f"http://site.org/u/n{i // 8}/{i}.html") for i in range(400)]
    labels = [(i, i % 4 == 0) for i in range(2400)] + [(5000 + i, True) for i in range(100)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(labels, LABELS)).collect()}
    assert len(rows) == len(urls)
    assert rows[3199].template == "/a/b/c/d/e/f/s79/*.html"
    assert all((r.verdict == "block") == (i >= 5000 or i % 4 == 0) for i, r in rows.items())
