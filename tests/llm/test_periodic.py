"""Periodic runs equal a search that tries every period at every place."""

import random
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from peerval.llm.periodic import find_periodic_runs, periodic_runs


def brute(words, min_words=24, min_periods=3):
    found, n = [], len(words)
    for q in range(1, n // min_periods + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            if length >= max(min_words, min_periods * q):
                part = words[start:j]
                if all(part[d:] != part[:-d] for d in range(1, q)):
                    found.append((start, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=14), st.integers(1, 9)), max_size=6), st.sampled_from([(24, 3), (6, 3), (10, 4)]))
def test_runs_equal_brute_force(parts, limits):
    words = [w for block, times in parts for w in block * times]
    assert [tuple(r) for r in periodic_runs(np.array(words, np.int64), *limits).tolist()] == brute(words, *limits)


def test_long_periods_equal_brute_force():
    rng = random.Random(3)
    for _ in range(20):
        block = [rng.randrange(4) for _ in range(rng.randrange(20, 90))]
        words = [rng.randrange(4) for _ in range(rng.randrange(30))] + block * 4 + block[: rng.randrange(len(block))] + [9] + [1] * 40
        assert [tuple(r) for r in periodic_runs(np.array(words)).tolist()] == brute(words)


def test_documents(spark):
    text = "start " + "buy now! " * 12 + "end"
    docs = [(1, text), (2, None), (3, " \t\n"), (4, "one\xa0two three"), (1, text), (None, "a\x1fb " * 30)]
    out = find_periodic_runs(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, runs string")).collect()
    rows = sorted(((r.doc_id or 0, r.n_kept, [tuple(x) for x in r.runs], r.collapsed) for r in out), key=str)
    assert rows == sorted(
        [
            (0, 1, [(0, 30, 1)], "a\x1fb"),
            (1, 4, [(1, 24, 2)], "start buy now! end"),
            (1, 4, [(1, 24, 2)], "start buy now! end"),
            (2, 0, [], ""),
            (3, 0, [], ""),
            (4, 2, [], "one\xa0two three"),
        ],
        key=str,
    )
    empty = find_periodic_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0


def test_very_long_texts_take_time_in_proportion():
    began = time.perf_counter()
    for words in (np.zeros(1_000_000, np.int64), np.tile(np.arange(250_000), 4), np.arange(1_000_000) % 7):
        assert len(periodic_runs(words)) == 1
    assert time.perf_counter() - began < 60
