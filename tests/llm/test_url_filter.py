import random

import pytest

from courtside.llm.url_filter import Rule, filter_urls, fit

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "a.example.net", "/en/x")]


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("https://Example.NET/en/1?x=/#y", "example.net", "/en/1", "example.net/en/"),
        ("http://a.b.example.net/EN/1", "a.b.example.net", "/EN/1", "net/"),
        ("http://a.example.net/en/xy", "a.example.net", "/en/xy", "a.example.net/en/x"),
        ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://example.net?/en/", "example.net", "", None),
        ("ftp://u@x.net:80/a//b://c", "u@x.net:80", "/a//b://c", None),
        ("//example.net/en/", "", "", None),
        ("x://", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_parts_and_longest_rule(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "other")], "id long, url string, Host string")
    (row,) = filter_urls(pages, RULES).collect()
    verdict = {r.name: r.verdict for r in RULES}.get(rule, row["verdict"])
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)
    assert verdict in ("allow", "block")


def addresses(n: int, seed: int) -> list[tuple[str, bool]]:
    """Made-up addresses: blocked ones have long hosts of digits and hyphens or many parameters."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        name = "".join(rng.choices("aeiourstln", k=rng.randrange(5, 12)))
        top = rng.choice(["com", "org", "info"])
        kind = rng.randrange(4)
        if kind == 0:
            rows.append((f"http://{name}-{rng.randrange(10**8)}-win.{top}/{i}", True))
        elif kind == 1:
            rows.append((f"http://{name}.{top}/p?" + "&".join(f"{c}={i}" for c in "abcdefg"), True))
        else:
            rows.append((f"http://www.{name}.{top}/news/{i}" + ("?page=2" if kind == 2 else ""), False))
    return rows


def test_learned_verdicts_on_held_out_addresses(spark):
    schema = "url string, blocked boolean"
    model = fit(spark.createDataFrame([*addresses(600, 1), (None, None)], schema), rounds=5)
    judged = model.judge(spark.createDataFrame(addresses(400, 2), "url string, label boolean")).collect()
    assert len(judged) == 400
    assert sum(r["label"] == r["blocked"] for r in judged) >= 380


def test_labels_of_one_kind_or_none(spark):
    pages = spark.createDataFrame([("http://a.org/",)] * 2, "url string")
    labelled = spark.createDataFrame([("http://b.org/", True), ("http://c.org/", True)], "url string, blocked boolean")
    assert [r["verdict"] for r in filter_urls(pages, [], labelled).collect()] == ["block", "block"]
    assert [r["verdict"] for r in filter_urls(pages, []).collect()] == ["allow", "allow"]
    assert filter_urls(pages.limit(0), RULES).collect() == []
