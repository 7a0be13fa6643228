"""Pasted passages are found wherever they stand."""

import random

from pyspark.sql import functions as F

from peerval.llm import passages
from peerval.llm.passages import find_repeated_passages
from peerval.session import materialize


def test_pasted_passages(spark):
    rng = random.Random(8)
    text = lambda n: [f"{rng.choice('abcdeé')}{rng.randint(0, 99)}" for _ in range(n)]
    pasted = [text(80) for _ in range(10)]
    docs, places = [], {}
    for i in range(60):
        words = text(rng.randint(5, 300))
        if i % 3 == 0:
            at, passage = rng.randint(0, len(words)), list(pasted[i // 3 % 10])
            if i % 2:
                passage[40] = "changed"
            words[at:at] = passage
            places[i] = (at, at + 80)
        docs.append((i, " ".join(words)))
    docs += [(100, None), (101, ""), (102, "a b"), (None, " ".join(pasted[0])), (103, "x y " * 100)]
    rows = find_repeated_passages(spark, spark.createDataFrame(docs, "doc_id long, text string").withColumn("start", F.lit("clash"))).collect()
    found = {r.doc_id for r in rows}
    assert found - {None} == set(places)
    for r in rows:
        if r.doc_id is not None:
            start, stop = places[r.doc_id]
            assert start - 4 <= r.start and r.stop <= stop + 4
    assert {r.keep for r in rows} == {True, False}


def test_short_and_changed_passages(spark):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    docs, places = [], {}
    for i in range(300):
        passage = text(rng.choice([16, 20, 51, 60, 80]))
        changed = list(passage)
        if i % 2 and len(passage) > 50:
            changed[len(passage) // 2] = "changed"
        for doc_id, words in ((2 * i, passage), (2 * i + 1, changed)):
            before = text(rng.randint(0, 40))
            docs.append((doc_id, " ".join(before + words + text(rng.randint(0, 40)))))
            places[doc_id] = (len(before), len(before) + len(words))
    rows = find_repeated_passages(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.start, r.stop) for r in rows} == places and len(rows) == len(docs)
    names = {r.doc_id: r.passage for r in rows}
    assert all(names[2 * i] == names[2 * i + 1] for i in range(300)) and len(set(names.values())) == 300
    assert sum(r.keep for r in rows) == 300


def test_family_with_an_unlike_first_member(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    docs = []
    for i in range(100):
        half, rest = text(20), text(20)
        docs += [(3 * i, " ".join(half + text(20))), (3 * i + 1, " ".join(half + rest)), (3 * i + 2, " ".join(half + rest))]
    rows = find_repeated_passages(spark, spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    found = {(r.doc_id % 3, r.start, r.stop, r.keep) for r in rows}
    assert found == {(0, 0, 20, True), (1, 0, 20, False), (1, 20, 40, True), (2, 0, 40, False)} and len(rows) == 400


def test_empty_table(spark):
    assert find_repeated_passages(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_copies_are_counted_in_blocks(spark, monkeypatch):
    written = {}

    def keep(df, spark, name):
        written[name] = materialize(df, spark, name)
        return written[name]

    monkeypatch.setattr(passages, "materialize", keep)
    words = [f"w{i}" for i in range(4000)]
    docs = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(["new", *words[1990:2010]]))]
    rows = find_repeated_passages(spark, spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.start, r.stop, r.keep) for r in rows) == [(1, 0, 4000, True), (2, 0, 4000, False), (3, 1, 21, False)]
    # One row for each run of words would be nearly 4,000.
    assert written["repeated-runs"].count() < 4000 / 3
