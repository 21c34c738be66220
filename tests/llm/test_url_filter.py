"""Addresses against plain Python, and rules learned from labels that follow a planted pattern."""

from itertools import combinations
from urllib.parse import urlsplit

import pytest

from clickweave.llm.url_filter import judge, judged_pages, learn_rules, with_address

PAGE, LABEL = "page_id long, url string", "doc_id long, quality int, toxic int"


def test_listed_rules(spark):
    cases = {
        "https://Example.NET/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de?x": ("a.example.net", "/de", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://x.example.com/den": ("x.example.com", "/den", None, "allow"),
        "http://a.org/fr/#t": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/x": ("a.net", "", None, "allow"),
        "x\nhttp://É.net/\ny#": ("É.net", "/\ny", "net/", "block"),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://a.com/" + "long/" * 50_000: ("a.com", "/" + "long/" * 50_000, None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(cases)] + [(0, "https://Example.NET/en/1", "again")], PAGE + ", rule string")
    rows = judge(pages, spark.createDataFrame([], LABEL)).collect()
    assert len(rows) == len(cases) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases


def _labelled(n=600):
    """Made-up addresses: casino pages with a bonus parameter are bad, each of the two words alone is not."""
    for i in range(n):
        host, tail = ("casino" if i % 3 == 0 else "garden"), ("?bonus=yes" if i % 2 == 0 else "")
        bad = i % 6 == 0
        yield (i, f"http://{host}.example.com/p/{i}{tail}"), (i, 1 - bad if i % 12 else 1, int(bad and i % 12 == 0))


def test_rules_equal_all_frequent_combinations(spark):
    pages, labels = zip(*_labelled())
    rules = learn_rules(with_address(spark.createDataFrame(pages, PAGE)), spark.createDataFrame(labels, LABEL)).collect()
    sets = [({"casino." if "casino" in u else "garden.", "example.", "com.", "p"} | ({"bonus", "yes"} if "bonus" in u else set()), q == 0 or t == 1) for (_, u), (_, q, t) in zip(pages, labels)]
    together = {"example.": {"example.", "com.", "p"}, "bonus": {"bonus", "yes"}}
    items = [{"casino."}, {"garden."}, *together.values()]
    want = set()
    for n in range(1, 5):
        for chosen in combinations(items, n):
            held = [bad for own, bad in sets if set().union(*chosen) <= own]
            if sum(held) >= max(10, 0.8 * len(held)):
                want.add(frozenset(set().union(*chosen)))
    assert want and {frozenset(r.words) for r in rules} == want
    assert all(r.confidence == 1.0 for r in rules)


def test_learned_rules_block_unlabelled_pages(spark, tmp_path):
    pages, labels = zip(*_labelled())
    new = [(1000, "http://casino.example.com/q?bonus=yes"), (1001, "http://casino.example.com/p/"), (1002, "http://casino.example.com/p?yes&bonus"), (1003, None)]
    spark.createDataFrame([*pages, *new], PAGE).write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([*labels, (5000, 0, 1), (3, None, None)], LABEL).write.parquet(f"{tmp_path}/labels.parquet")
    verdicts = {r.page_id: r.verdict for r in judged_pages(spark, str(tmp_path)).collect()}
    assert [verdicts[i] for i in (0, 1, 3, 4, 6, 12)] == ["block", "allow", "allow", "allow", "block", "block"]
    assert [verdicts[i] for i in (1000, 1001, 1002, 1003)] == ["block", "allow", "block", "allow"]
    assert sum(v == "block" for v in verdicts.values()) == 102


def test_often_repeated_long_address(spark):
    """Sixty words that always stand together are one item, not a rule for each of their subsets."""
    long = "http://bad.example.com/" + "/".join(f"w{i}" for i in range(60))
    pages = [(i, long if i % 3 == 0 else f"http://good.example.com/{i}") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(300)], LABEL)
    judged = judge(spark.createDataFrame(pages, PAGE), labels).collect()
    assert all((r.verdict == "block") == (r.page_id % 3 == 0) for r in judged) and len(judged) == 300


@pytest.mark.parametrize("url", ["http://a.b.c/d?e#f", "ftp://h:80/x/y"])
def test_address_like_a_url_parser(spark, url):
    row = with_address(spark.createDataFrame([(1, url)], PAGE)).first()
    assert (row.host, row.path) == (urlsplit(url).netloc, urlsplit(url).path)
