"""URL verdicts and filter cascades against plain look-ups."""

from __future__ import annotations

import random

from cardlake.llm import urls


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"host{i}.example/" for i in range(4000)]
    listed = set(random.Random(1).sample(keys, 700))
    table = lambda some: spark.createDataFrame([(k,) for k in some], "key string")
    cascade = urls.build_cascade(table(sorted(listed)), table(sorted(set(keys) - listed)))
    assert len(cascade.levels) > 1
    assert [k in listed for k in keys] == cascade.listed(keys).tolist()


def test_filters_stay_small_however_many_keys_are_unlisted(spark):
    others = spark.range(200_000).selectExpr("concat('page', id, '.example/') AS key")
    listed = spark.range(20).selectExpr("concat('listed', id, '.example/') AS key")
    cascade = urls.build_cascade(listed, others)
    assert sum(map(len, cascade.levels)) * 64 < 20 * 200
    assert cascade.listed([f"listed{i}.example/" for i in range(20)]).all()
    assert not cascade.listed([f"page{i}.example/" for i in range(200_000)]).any()


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("a.example.com/", "allow"), (None, "block"), ("odd", "block")]
CASES = [
    ("http://x.example.net/en/1?q=/", "x.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://EXAMPLE.net/fr/1#a", "example.net", "/fr/1", "net/", "block"),
    ("https://a.example.com/de/2", "a.example.com", "/de/2", "example.com/de/", "block"),
    ("https://a.example.com/en/2", "a.example.com", "/en/2", "a.example.com/", "allow"),
    ("https://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?x=1://y/", "example.net", "", None, "allow"),
    ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"), ("://", "", "", None, "allow"),
]


def test_verdicts(spark, monkeypatch):
    pages = spark.createDataFrame([(i, c[0], "x", "y") for i, c in enumerate(CASES)] * 2, "page_id long, url string, key string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    want = sorted(((i, *map(str, c[1:])) for i, c in enumerate(CASES)), key=str) * 2
    for largest in (urls.LARGEST_LIST, 2):  # the second makes several parts
        monkeypatch.setattr(urls, "LARGEST_LIST", largest)
        got = [(r.page_id, r.host, r.path, str(r.rule), r.verdict) for r in urls.judge(pages, rules).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert urls.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge(pages, rules.limit(0)).collect()} == {"allow"}
