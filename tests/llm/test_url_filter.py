"""URL rules against a plain version, and the model on held-out hosts."""

from __future__ import annotations

import re

import pytest

from keelson.llm.url_filter import Rule, fit_url_model, judge_urls

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]
URLS = ["http://example.net/en/1", "http://EXAMPLE.net/EN/1", "https://a.example.com/de/x?y", "https://notexample.com/de/x",
        "https://b.org/fr/#t", "https://b.org/fr", "net/", None, "", "x://a://b/c", "http://net/", "http://anet/", "http://a.net",
        "http://a.net?q=/en/", "http://é.example.org/fr/é", "http://a.example.com/de/\nz", "http://"]
# Made-up training hosts.
LABELLED = [(f"http://{h}.example.org/a/{k}", b) for b, hosts in ((1, "casino-a casino-b my-casino casinos casino-club win-win".split()),
                                                                  (0, "garden library weather gardens museum school".split())) for h in hosts for k in range(3)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(spark.createDataFrame([*LABELLED, ("http://unlabelled/", None)], "url string, blocked int"))


def plain(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for r in RULES:
        own, _, start = r.pattern.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
            fits.append((len(r.pattern), r))
    return host, path, max(fits, key=lambda f: f[0])[1] if fits else None


def test_rules(spark, model):
    pages = spark.createDataFrame([(i, u, 0, "h") for i, u in enumerate(URLS)], "page_id long, url string, rule int, host string")
    got = {r["page_id"]: r for r in judge_urls(pages, RULES, model).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule = plain(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule and rule.pattern), url
        assert got[i]["verdict"] == (rule.verdict if rule else got[i]["verdict"]) and got[i]["verdict"] in ("allow", "block")


def test_model_generalises_and_empty_table(spark, model):
    pages = spark.createDataFrame([(None, "https://casino-win.example.org/b"), (2, "http://gardening.example.org/a")],
                                  "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, [], model).collect()} == {None: "block", 2: "allow"}
    assert judge_urls(pages.where("false"), RULES, model).count() == 0
