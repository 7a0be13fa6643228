"""The trie of conversations equals one built from every prefix in plain Python.

All turns here are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

from peerval.llm.prefix_trie import build_prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out = {}
    for path in sorted(members, key=len, reverse=True):
        below = [out[x] for x in children[path]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        ends = sorted(c for c in members[path] if len(convs[c]) == len(path))
        out[path] = (
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
            sum(x[5] for x in below) or 1, sum(x[6] for x in below) + (len(members[path]) - 1) * words,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return sorted(out.values(), key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def frame(spark, convs):
    data = [(c, i, role, text, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(data)
    return spark.createDataFrame(data, SCHEMA)


def test_equals_all_prefixes(spark):
    rng = random.Random(5)
    turn = lambda i: ("user" if i % 2 else "assistant", " ".join(rng.choice("ab") for _ in range(rng.randrange(3))))
    convs = {c - 5: [turn(i) for i in range(rng.randrange(1, 9))] for c in range(300)}
    common = [("system", "be kind"), ("user", "hello there"), ("assistant", "hi")]
    convs |= {c: common for c in range(1000, 1200)}
    convs |= {c: common + [("user", f"question {c % 50}")] * (c % 7) for c in range(2000, 2200)}
    turns, empty = frame(spark, convs), spark.createDataFrame([(9_999_999_999,), (3,)], "conv_id long")
    want = brute(convs | {9_999_999_999: []})
    for container_turns in (1, 40, 20_000):
        assert rows(build_prefix_trie(spark, turns, empty, container_turns)) == want


def test_odd_rows(spark):
    data = [(1, None, "user", "first"), (1, 1, None, "then"), (2, 0, "user", "first"), (2, 3, "", "then"), (2, 3, "", "then"), (None, 1, "user", "lost"), (3, 0, "user", None)]
    turns = spark.createDataFrame([(*r, "x") for r in data], SCHEMA)
    first, then = ("user", "first"), ("", "then")
    assert rows(build_prefix_trie(spark, turns)) == brute({1: [first, then], 2: [first, then, then], 3: [("user", "")]})
    assert build_prefix_trie(spark, turns.limit(0)).count() == 0
    one = {7: [first]}
    assert rows(build_prefix_trie(spark, frame(spark, one))) == brute(one)


def test_long_conversation_and_its_copies(spark):
    long = [("user", f"turn {i}") for i in range(3000)]
    convs = {1: long, 2: long, 3: long[:2000] + [("user", "other")], 4: [("user", "other")]}
    assert rows(build_prefix_trie(spark, frame(spark, convs), container_turns=500)) == brute(convs)
