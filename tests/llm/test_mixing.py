"""Targets, word flow and the documents taken."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from peerval.llm.mixing import mix_documents, route_words, share_targets


def test_capped_targets_leave_their_rest_to_others():
    assert share_targets([10, 100, 100], [3, 1, 1], 3) == [30.0, 90.0, 90.0]
    assert share_targets([0, 0], [1, 2], 3) == [0.0, 0.0]


def test_shared_documents_go_where_they_save_a_repetition():
    groups = [(frozenset("a"), 10), (frozenset("ab"), 10), (frozenset("b"), 30)]
    assert route_words(groups, {"a": 20, "b": 30}, 3) == [10, 10, 30]
    assert route_words(groups, {"a": 30, "b": 30}, 3)[2] == 30


def test_each_source_gives_its_target(spark):
    texts = [None, "", "  ", "a b c", "w " * 50, "x\ty\nz " * 40]
    docs = [(i, s, texts[(i * 7 + j) % 6]) for i in range(60) for j, s in enumerate(["b", "a", None, "é"])]
    docs += [docs[9]] * 30 + [(None, "a", "n " * 9)] * 20
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("target", F.lit("clash")).withColumn("bin", F.lit(1))
    rows = mix_documents(spark, frame, F.array("source")).collect()
    assert len(rows) == len(docs)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    expected = share_targets([size[s] for s in ["a", "b", "é", None]], [1, 2, 3, 1], 3)
    for s, t in zip(["a", "b", "é", None], expected):
        assert abs(target[s] - t) < 1e-6 and abs(taken[s] - t) <= 20
    again = mix_documents(spark, frame.repartition(5), F.array("source")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_documents(spark, docs, F.array("source")).count() == 0
