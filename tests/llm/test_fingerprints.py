"""Fingerprints estimate what sets of shingles have in common."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from peerval.llm import fingerprints as fp


def shingles(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_edits_and_estimates(spark):
    rng = random.Random(2)
    docs = [(i * 3, " ".join(rng.choice("abcdefghijklmnop") for _ in range(rng.choice([0, 2, 7, 100, 900]))) + "é" * (i % 4)) for i in range(60)]
    docs += [(1000, None), (1001, ""), (1002, docs[3][1]), (None, "no id")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("edited", F.lit("clash"))
    order = sorted(docs, key=lambda d: (d[0] is None, -(d[0] or 0)))
    for buckets in (1, 7):
        rows = {r.doc_id: r for r in fp.fingerprint_edits(frame, buckets).collect()}
        assert len(rows) == len(docs)
        for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
            text, after, r = text or "", after or "", rows[doc]
            cut = len(text) // 3
            edited = text[: len(text) - cut] + after[:cut]
            assert r.n_chars == len(text) and r.edited_sha256 == sha256(edited.encode()).hexdigest()
            for other, near in ((edited, r.near_edited), (after, r.near_next)):
                a, b = shingles(text), shingles(other)
                assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.3
                if len(a | b) < 64:
                    assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
    assert rows[9].fingerprint == rows[1002].fingerprint != "" == rows[1000].fingerprint


def test_merge_count_and_containment(spark):
    rng = random.Random(4)
    a, b = (" ".join(rng.choice("abcdefghijklmnop") for _ in range(n)) for n in (3000, 1000))
    row = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, c string").select(*(fp.fingerprint(F.col(c)).alias(c) for c in "abc"))
    r = row.select(
        fp.distinct_shingles(F.col("a")).alias("n"), fp.containment(F.col("b"), F.col("c")).alias("inside"), fp.resemblance(fp.merge(F.col("a"), F.col("b")), F.col("c")).alias("same")
    ).first()
    assert abs(r.n / len(shingles(a)) - 1) < 0.4 and r.inside > 0.6 and r.same > 0.9


def test_empty_table(spark):
    assert fp.fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
