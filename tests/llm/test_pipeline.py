"""The corpus pipeline's stages take effect and keep clean documents."""

import random
import tempfile

import corpus_pipeline


def test_stages(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choice(["One", "two,", "three", "four", "five."]) + rng.choice("abcdefghijklmnopqrst") for _ in range(n))
    item = text(30)
    clean = [(i, text(120)) for i in range(200)]
    copies = [(300 + i, clean[i][1] + " End.") for i in range(20)]
    leaks = [(400 + i, text(50) + " " + item + " " + text(50)) for i in range(5)]
    junk = [(500 + i, "BUY!! NOW!! " * 40) for i in range(60)]
    odd = [(600, None), (None, text(40))]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in clean + copies + leaks + junk + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 500)) for i, *_ in rows if i is not None], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert {i for i, _ in clean} | {None} <= kept
    assert not kept & {i for i, _ in copies + leaks + junk}

    out = corpus_pipeline.run(spark, folder)
    mixed = out.collect()
    assert {r.doc_id for r in mixed} <= kept
    assert {"text", "size", "target", "taken"} <= set(out.columns)
    # The mix takes each source's words up to its target and drops only what it takes nothing from.
    for source in ("s0", "s1", "s2"):
        rows = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 0.01 * rows[0].target + 1


def test_mix_drops_what_it_does_not_take(spark):
    docs = [(i, f"word{i} " * 50, f"s{i % 3}") for i in range(300)] + [(900, None, "s0")]
    out = corpus_pipeline.mix_sources(spark, spark.createDataFrame(docs, "doc_id long, text string, source string"), "").collect()
    assert 900 in {r.doc_id for r in out} and len(out) < len(docs)
    assert all(r.taken > 0 for r in out if r.doc_id != 900)
