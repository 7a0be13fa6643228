"""Trees separate what they were trained on and score odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from peerval.llm.quality import fit_trees, score_quality, text_statistics, train_quality


def test_flat_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert len(model.scores(x[:0])) == 0


def test_held_out_documents(spark):
    rng = random.Random(0)
    good = lambda: " ".join(rng.choice(["one", "two", "Three", "four", "fives,"]) + str(rng.choice("abcdefgh")) for _ in range(rng.randint(5, 90))) + "."
    bad = lambda: "BUY!! " * rng.randint(5, 90)
    docs = [(i, good() if i % 3 else bad(), "x") for i in range(600)] + [(900, None, "x"), (901, "", "x"), (None, "a", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None), (7, 1)], "doc_id long, quality int")
    rows = score_quality(frame, train_quality(frame, labels)).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score > 0.5) == (r.doc_id % 3 > 0) for r in rows if r.doc_id and 300 <= r.doc_id < 600]) > 0.97


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = train_quality(docs, labels)
    assert score_quality(docs, model).first().score == 0.5 and score_quality(docs.limit(0), model).count() == 0
    assert text_statistics(None) == text_statistics("")
