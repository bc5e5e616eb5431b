"""URL verdicts: parts and rules against plain Python, and models on URLs they have not seen."""

from __future__ import annotations

import random
import re

from paceline.llm.url_filter import RULES, filter_urls


def expected(url):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_parts_and_rules(spark):
    urls = [
        None, "", "no scheme", "://", "http://", "http://NET/", "http://net", "http://a.net/x?y#z", "http://anet/", "https://b.Example.net/en/1", "http://example.net/en", "http://É.org/fr/#a/b",
        "a\nb://example.com/de/?q", "http://x.com?u=http://a.net/", "http://a.org/fr/://net/", "http://example.com/de/" + "long/" * 20_000, "http://x.net:80/",
    ]
    pages = spark.createDataFrame([(i // 2, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    found = filter_urls(pages)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict", "score"]
    for r in found.collect():
        host, path, rule, verdict = expected(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block")
        assert verdict in (None, r.verdict)
        assert r.url or r.verdict == "block"
    assert filter_urls(pages.limit(0)).collect() == []


def test_other_columns_stay(spark):
    names = ["symbols", "_rule", "fits", "row", "half", "a.b"]
    pages = spark.createDataFrame([("http://a.net/", *names), ("http://a.org/fr/", *names), (None, *names)], ["url", *names])
    found = filter_urls(pages)
    assert found.columns == ["url", *names, "host", "path", "rule", "verdict", "score"]
    assert all(list(r[1:7]) == names for r in found.collect())


def test_models_tell_kinds_apart(spark):
    rng = random.Random(5)
    words = {"allow": ["news", "science", "garden", "history"], "block": ["casino", "win", "bonus", "poker"]}
    url = lambda kind, host: f"http://{rng.choice(words[kind])}-{rng.choice(words[kind])}.{host}/{rng.choice(words[kind])}/{rng.randrange(999)}"
    rows = [(url("allow", "test"), None) for _ in range(100)] + [(url("block", "test"), None) for _ in range(100)]
    known = [(url(kind, f"{kind}ed"), None) for kind in words for _ in range(300)]
    rules = [("allowed", "/", "allow"), ("blocked", "/", "block")]
    found = filter_urls(spark.createDataFrame(rows + known, "url string, score string"), rules).where("rule is null").collect()
    right = [(r.verdict == "allow") == any(w in r.url for w in words["allow"]) for r in found]
    assert len(right) == 200 and sum(right) > 190
