"""Url rules equal a plain loop, names split like a full search, and unlisted urls follow the listed ones."""

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from peerval.llm.url_filter import judge_urls, matching_rule, split_name, split_url

# Made-up shops and addresses.
RULES = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False}


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        for end in "?#":
            rest = rest.split(end, 1)[0]
        host, slash, path = rest.partition("/")
        path = slash + path
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fit = [r for r in RULES if (host == r[: r.index("/")] or host.endswith("." + r[: r.index("/")])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fit, key=len, default=None)


def test_rules(spark):
    urls = [
        None, "", "no scheme/en/", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?x=/a", "https://example.com/en/a/b#c", "x://a.net/es/",
        "x://a.net/esp/", "x://notexample.com/en/", "x://m.example.com/en", "http://a.com?u=http://b.net/es/", "http://ÄB.com/É\n/?", "a://b://c.com/", "http://x.org/en/", "http://example.com:80/en/",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = split_url(F.col("url"))
    out = df.select("url", host.alias("h"), path.alias("p"), matching_rule(host, path, list(RULES)).alias("r")).collect()
    assert {r.url: (r.h, r.p, r.r) for r in out} == {u: plain(u) for u in urls}


def test_names_split_into_the_most_probable_words():
    rng = random.Random(2)
    counts = {"".join(rng.choice("ab") for _ in range(rng.randrange(1, 5))): rng.randrange(1, 99) for _ in range(12)}
    total = sum(counts.values())
    score = lambda words: sum((math.log10(counts[w]) if w in counts else 1 - len(w)) - math.log10(total) for w in words)
    for _ in range(60):
        name = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 9)))
        ways = [[name[i:j] for i, j in zip((0, *cut), (*cut, len(name)))] for k in range(len(name)) for cut in combinations(range(1, len(name)), k)]
        got = split_name(name, counts, total)
        assert "".join(got) == name and math.isclose(score(got), max(map(score, ways)))


def test_unlisted_urls_follow_the_words_of_listed_ones(spark):
    rng = random.Random(4)
    good, bad = ["garden", "history", "music", "school", "river"], ["casino", "pills", "cheap", "poker", "loan"]
    text = "<p>" + " ".join(good + bad) * 3 + "</p><script>casinopills</script>"
    pages, want = [], {}
    for i in range(600):
        words = good if i % 2 else bad
        # A third is not listed, and its names are new.
        top = "org" if i % 3 == 0 else "com" if i % 2 else "net"
        url = f"http://{''.join(rng.sample(words, 3))}.{top}/{rng.choice(words)}/{i}"
        pages.append((url, text, 1))
        want[url] = i % 2 == 1
    pages += [(None, None, 1), ("http://xyz.org/", "", 1), (pages[0][0], text, 2), ("http://" + "q" * 5000 + ".org/" + "w" * 5000, "<p", 3)]
    out = judge_urls(spark, spark.createDataFrame(pages, "url string, html string, score int"), {"com/": True, "net/": False}).collect()
    assert len(out) == len({u for u, *_ in pages})
    got = {r.url: r for r in out}
    assert sum(got[u].allowed == allow for u, allow in want.items()) >= 0.98 * len(want)
    assert all((r.score is None) == (r.rule is not None) for r in out)
    assert got[""].host == "" and got[""].path == ""


def test_no_pages_and_one_sided_rules(spark):
    none = spark.createDataFrame([], "url string, html string")
    assert judge_urls(spark, none, {"com/": True}).count() == 0
    pages = spark.createDataFrame([("http://a.com/b", "a b"), ("http://a.org/b", "a b")], "url string, html string")
    assert {r.url: r.allowed for r in judge_urls(spark, pages, {"com/": False}).collect()} == {"http://a.com/b": False, "http://a.org/b": True}
