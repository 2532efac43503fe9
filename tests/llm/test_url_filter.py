"""Addresses: splitting, rules, and held-out accuracy of the trees. All addresses are made up."""

import random

from chirpline.llm.url_filter import Rule, fit_urls, judge_urls

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]


def test_splits_and_applies_the_longest_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?y=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/#a": ("example.net", "/de/", "net/", "block"),
        "x://b.example.com/de/1": ("b.example.com", "/de/1", "example.com/de/", "block"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, None),
        "http://a.org/fr/://b.net/": ("a.org", "/fr/://b.net/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, None),
        "http://a.org?q=1/fr/": ("a.org", "", None, None),
        "no scheme.net/": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
        "http://É.NET/\n": ("É.net", "/\n", "net/", "block"),
        "http://a.org/fr/" + "x" * 50_000: ("a.org", "/fr/" + "x" * 50_000, "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(cases)], "page_id long, url string, host string, suffix string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict in ((verdict,) if verdict else ("allow", "block"))
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, [Rule("block", "net/")]).collect()} == {"block"}


def test_trees_learn_from_the_address(spark):
    draw = random.Random(4)
    rows = []
    for i in range(1200):
        bad = i % 2
        name = "".join(draw.choices("0123456789" if bad else "abcdefgh", k=12))
        host = f"{name}.example.{draw.choice(['com', 'org'])}"
        path = "/" + "/".join("p" for _ in range(draw.randrange(1, 4)))
        rows.append((i, f"http://{host}{path}" + ("?a=1&b=2" if bad else ""), host, path, "block" if bad else "allow"))
    urls = spark.createDataFrame(rows, "page long, url string, host string, path string, verdict string")
    from chirpline.llm.url_filter import _assembled

    model = fit_urls(urls.where("page < 800"), sample=500)
    scored = model.trees.transform(_assembled(urls.where("page >= 800"), model.suffixes, model.blocked))
    right = scored.where("(prediction = 1) = (verdict = 'block')").count()
    assert right > 380


def test_trees_learn_a_rare_verdict_from_a_sample(spark):
    rows = [(f"http://a.example/{i}", "a.example", f"/{i}", "allow") for i in range(3000)] + [("http://b.example/x?a=1", "b.example", "/x", "block")]
    model = fit_urls(spark.createDataFrame(rows, "url string, host string, path string, verdict string"), sample=50)
    assert model.trees is not None
