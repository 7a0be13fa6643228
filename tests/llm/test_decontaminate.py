"""Benchmark text found by winnowing equals a brute-force search."""

import random
import re

from pyspark.sql.functions import lit

from peerval.llm.decontaminate import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, run):
    windows = {}
    for item, text in items:
        w = words(text)
        if item is not None and w:
            n = min(run, len(w))
            for i in range(len(w) - n + 1):
                windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= ids
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Ça", "d9", "été", "F"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "-", ", "]) for _ in range(n))
    items = [(i, text(rng.randint(10, 30))) for i in range(12)] + [(20, "b b d9 F été"), (21, "Zed"), (22, None), (23, ""), (None, "d9 d9 d9"), (24, "zed")]
    items += [items[0]]
    docs = [(i, text(rng.choice([0, 3, 9, 60, 300])) + items[i % 12][1] + text(20)) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "..."), (53, "x zed"), docs[0], (None, items[3][1]), (54, items[2][1][3:60].upper())]
    rows = find_benchmark_text(
        spark, spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", lit("clash")), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=str) == brute(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_text(spark, docs, items).collect()] == [0]
    assert find_benchmark_text(spark, docs.limit(0), items).count() == 0
