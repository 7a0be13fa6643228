"""The similarity join equals comparing all pairs."""

import random

from pyspark.sql import functions as F

from peerval.llm.components import connected_components
from peerval.llm.jaccard import keep_one_of_each, link_near_copies


def shingles(text, size):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def classes(docs, size, percent):
    sets = [shingles(t, size) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    return sets, [find(i) for i in range(len(docs))]


def corpus():
    rng = random.Random(11)
    vocabulary = [f"{c}{i}" for c in "abé" for i in range(20)]
    docs = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([2, 20, 60, 150]))]
        for _ in range(rng.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    docs += ["", None, "one", "ONE", "  "]
    return [*enumerate(docs), (0, docs[0])]


def test_matches_all_pairs(spark):
    docs = corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("component", F.lit("clash"))
    for size, percent in ((3, 90), (5, 80)):
        sets, roots = classes(docs, size, percent)
        linked = link_near_copies(spark, frame, size, percent)
        rows = linked.collect()
        assert len(rows) == len(docs)
        found, expected = {}, {}
        for r in rows:
            assert r.n_shingles == len(sets[r.doc_id])
            found.setdefault(r.component, set()).add(r.doc_id)
        for (i, _), root in zip(docs, roots):
            expected.setdefault(root, set()).add(i)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
        kept = keep_one_of_each(frame, linked)
        assert kept.columns == frame.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(min(x) for x in expected.values())


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(0, 200)] + [(500, 501), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_near_copies(spark, docs).count() == 0
