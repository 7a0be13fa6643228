"""Spans of personal data.  All addresses and numbers here are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from peerval.llm.personal_data import features, find_personal_data, find_spans, is_valid, pattern_matches, train_field

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_linear_matching_equals_the_plain_patterns():
    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choice("a1.2@+- (0)é\n") for _ in range(rng.randint(0, 30)))
        plain = sorted((m.start(), m.end(), k) for k, p in PATTERNS.items() for m in re.finditer(p, text))
        assert sorted(pattern_matches(text)) == plain, text


def test_validity():
    assert is_valid("card", "4111 1111 1111 1111") and not is_valid("card", "4111 1111 1111 1112")
    assert is_valid("ip", "0255.1.1.1") and not is_valid("ip", "1.1.1.256") and not is_valid("ip", "9" * 5000 + ".1.1.1")
    assert is_valid("phone", "+1 (202) 555-0143") and not is_valid("phone", "+12345678")


def _docs(spark, n=300):
    rng = random.Random(5)
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    make = [
        lambda: f"{rng.choice(['ann', 'bo.b'])}.{number(2)}@mail{number(1)}.example.com",
        lambda: f"+1 ({number(3)}) 555-{number(4)}",
        lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        lambda: next(x for x in iter(lambda: "4" + number(15), None) if is_valid("card", x)),
        lambda: f"version {number(1)}.0.",
    ]
    rows = [(i, f"word {rng.choice(make)()} and then {rng.choice(make)()} end. " * 2) for i in range(n)]
    return spark.createDataFrame(rows + [(None, "x@y.zz"), (7000, None), (7001, "")], "doc_id long, text string").withColumn("spans", F.lit("clash"))


def test_field_parts_data_that_touch(spark):
    docs = _docs(spark)
    field = train_field(docs)
    text = "call +1 (202) 555-0143 4111111111111111 now, version 4.0."
    base, spans = find_spans(text, field)
    assert base == [] and [text[s:e] for s, e, _ in spans] == ["+1 (202) 555-0143", "4111111111111111"]
    assert [k for _, _, k in spans] == ["phone", "card"]
    assert find_spans("in 1999 there were 12 of 300 left", field) == ([], [])
    rows = find_personal_data(docs, field).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[None].spans == "email:0:6" and by_id[7000].spans == by_id[7001].spans == ""
    assert all(set(filter(None, r.base_spans.split(","))) <= set(r.spans.split(",")) for r in rows)


def test_long_segments_and_texts(spark):
    """A number after a very long address is found too, and a long text of addresses takes linear time."""
    field = train_field(_docs(spark))
    address = "a" * 400 + "@example.com"
    text = f"{address} +1 (202) 555-0143 4111111111111111"
    assert f"email {True}" in features(address)
    base, spans = find_spans(text, field)
    assert (0, len(address), "email") in base and {text[s:e] for s, e, _ in spans} >= {address}
    many = " ".join(f"a{i}@example.com" for i in range(20000))
    assert len(find_spans(many, field)[0]) == 20000


def test_empty_table(spark):
    assert find_personal_data(_docs(spark).limit(0)).count() == 0
