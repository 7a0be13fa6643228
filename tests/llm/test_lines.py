"""Similar lines stay once."""

import random

from pyspark.sql import functions as F

from peerval.llm.lines import dedup_lines


def test_repeated_and_changed_lines(spark):
    rng = random.Random(6)
    line = lambda: " ".join("".join(rng.choice("abcdefé") for _ in range(rng.randint(2, 9))) for _ in range(14))
    shared = [line() for _ in range(6)]
    docs, expected = [], {}
    for i in range(40):
        own = [line(), "short"]
        repeated = shared[i % 6]
        if i % 2:
            words = repeated.split()
            repeated = " ".join(words[:7] + ["zz"] + words[8:])
        docs.append((i, "\n".join([own[0], f" {repeated} ", own[1]]), 7))
        expected[i] = "\n".join([own[0], f" {repeated} "] if i < 6 else own[:1])
    docs += [(50, None, 0), (51, "", 0), (None, "short\nshort", 0)]
    expected |= {50: None, 51: "", None: "short"}
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_chars long").withColumn("removed", F.lit("clash")).drop("removed").withColumn("at", F.lit("clash"))
    out = dedup_lines(spark, frame)
    rows = out.collect()
    assert out.columns == [*frame.columns, "n_removed"] and len(rows) == len(docs)
    for r in rows:
        assert r.text == expected[r.doc_id] and r.n_chars == len(r.text or "") and r.at == "clash"


def _left(spark, lines):
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {r.doc_id for r in dedup_lines(spark, frame).where("n_removed = 0").collect()}


def test_near_copies_around_a_common_phrase(spark):
    rng = random.Random(3)
    text = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    phrase, lines = text(14), []
    for _ in range(150):
        own = text(8)
        lines += [" ".join(phrase + own), " ".join(phrase + own[:7] + text(1))]
    assert _left(spark, lines) == set(range(0, 300, 2))


def test_near_copies_without_blanks(spark):
    rng = random.Random(2)
    lines = []
    for _ in range(40):
        own = [chr(rng.randint(0x4E00, 0x9000)) for _ in range(120)]
        lines += ["".join(own), "".join(["x", *own[1:]])]
    assert _left(spark, lines) == set(range(0, 80, 2))


def test_empty_table(spark):
    assert dedup_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blank_lines_columns_and_order_stay(spark):
    text = "The first paragraph has some words.\r\n\r\nThe second one has others.\r\n\r\nThe first paragraph has some words.\r"
    frame = spark.createDataFrame([(1, text, "mine", 3)], "doc_id long, text string, removed string, n_removed int").withColumn("found", F.lit("too")).withColumn("doc", F.lit(1))
    row = dedup_lines(spark, frame).first()
    assert row.text == text.rsplit("\n", 1)[0] and (row.removed, row.found, row.doc, row.n_removed) == ("mine", "too", 1, 1)


def test_recall_against_all_pairs(spark):
    rng = random.Random(11)
    sets = lambda x: {x[i : i + 5] for i in range(len(x) - 4)}
    lines, similar = [], 0
    for i in range(400):
        words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(30)]
        other = list(words)
        for at in rng.sample(range(30), rng.randint(1, 3)):
            other[at] = "changed"
        a, b = sets(" ".join(words)), sets(" ".join(other))
        if len(a & b) >= 0.8 * len(a | b):
            lines += [" ".join(words), " ".join(other)]
            similar += 1
    assert similar > 200 and len(_left(spark, lines)) - similar <= 0.05 * similar


def test_many_lines_in_one_text(spark):
    rows = [f"line number {i} of a very long text" for i in range(100_000)]
    text = "\n".join(["same"] * 100_000 + rows[:10])
    out = dedup_lines(spark, spark.createDataFrame([(1, text)], "doc_id long, text string"), min_chars=1000).first()
    assert out.n_removed == 99_999 and out.text == "\n".join(["same", *rows[:10]])
