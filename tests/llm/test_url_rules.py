import random

from ctrforge.llm import bloom
from ctrforge.llm.url_rules import judge_urls

RULES = "host string, path string, verdict string"


def judged(spark, urls, rules, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, RULES), **options).collect()
    assert len(found) == len(urls)
    return [tuple(r)[1:] for r in sorted(found)]


def test_longest_entry_decides(spark):
    rules = [("Example.org", "/", "allow"), ("example.org", "/a", "block"), ("www.example.org", "/ab", "allow")]
    assert judged(spark, ["http://www.EXAMPLE.org/ABC", "https://x.example.org/a?b=/c", "http://www.example.org/abc#d",
                          "http://notexample.org/a", "http://example.org", "example.org/a", None, "x://"], rules) == [
        ("www.example.org", "/ABC", "example.org/", "allow"), ("x.example.org", "/a", "example.org/a", "block"),
        ("www.example.org", "/abc", "www.example.org/ab", "allow"), ("notexample.org", "/a", None, "allow"),
        ("example.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_matches_a_plain_search_with_a_crowded_filter(spark, monkeypatch):
    """With one block for all entries the filter passes nearly everything, and the join must sort it out."""
    draw = random.Random(4)
    name = lambda: ".".join(draw.choice("abc") for _ in range(draw.randint(1, 4)))
    path = lambda: "/" + "".join(draw.choice("xy/") for _ in range(draw.randint(0, 4)))
    rules = [(name(), path(), draw.choice(["allow", "block"])) for _ in range(80)]
    places = [(name(), path()) for _ in range(400)] + [("a.b", "/x")] * 300
    verdicts = {}
    for host, start, verdict in rules:
        verdicts[host + start] = max(verdict, verdicts.get(host + start, ""))
    expected = []
    for host, start in places:
        fits = [(len(h + p), len(h), h + p) for h, p, _ in rules if ("." + host).endswith("." + h) and start.startswith(p)]
        rule = max(fits)[2] if fits else None
        expected.append((host, start, rule, verdicts.get(rule, "block")))
    for most in (1, 1 << 20):
        monkeypatch.setattr(bloom, "MOST_BLOCKS", most)
        found = judged(spark, [f"http://{host}{start}" for host, start in places], rules, unlisted="block")
        assert found == expected


def test_odd_tables(spark):
    assert judged(spark, ["http://a/b"], [(None, "/", "block")]) == [("a", "/b", None, "allow")]
    pages = spark.createDataFrame([(1, "http://a/b", "r"), (1, "http://a/b", "r")], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("a", "/", "block"), ("a", "/", "allow")], RULES)
    assert [tuple(r) for r in judge_urls(pages, rules).collect()] == [(1, "a", "/b", "a/", "block")] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
