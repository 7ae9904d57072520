"""Url verdicts against a test of every rule."""

import random

from starmart.llm.url_rules import DEFAULT_RULES, apply_rules

SCHEMA = "host string, path string, verdict string"


def every_rule(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_same_as_every_rule(spark):
    pick = random.Random(9)
    label = lambda: pick.choice(["a", "b", "example", "org", "com", "net", "x-y"])
    host = lambda: ".".join(label() for _ in range(pick.randrange(1, 5)))
    path = lambda: "/" + "/".join(pick.choice(["en", "es", "fr", "1", "12"]) for _ in range(pick.randrange(0, 4)))
    rules = {(host(), path()): pick.choice(["allow", "block"]) for _ in range(80)}
    rules = [(h, p, v) for (h, p), v in rules.items()] + DEFAULT_RULES[:1]
    rules = list({r[:2]: r for r in rules}.values())
    urls = [f"http://{host()}{path()}{pick.choice(['', '?q=/es/', '#t'])}" for _ in range(1500)]
    urls += [None, "", "no host/en", "HTTP://Example.ORG/en/12", "http://org", "x://a://b/", "http://notorg/", "http://É.org/"]
    urls += ["http://a.example.org/en/1"] * 1500
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in apply_rules(pages, spark.createDataFrame(rules, SCHEMA)).collect()}
    assert found == {i: every_rule(u, rules) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], SCHEMA)
    assert [tuple(r) for r in apply_rules(pages, none).collect()] == [(1, "a.org", "/", None, "allow")]
    assert apply_rules(pages.limit(0), none).collect() == []
