"""Later returns of past calls, total returns, regression and hit-rate ranges against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerval.operators import evidence, returns, suggestions

D = dt.date
AS_OF = D(2020, 1, 15)


def quarter(i):
    """Quarter end number i from 31 March 2010 on."""
    first = D(2010 + (i + 1) // 4, 3 * ((i + 1) % 4) + 1, 1)
    return first - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def market(spark):
    """Made-up prices with gaps, and past fair values of three tickers."""
    rng = random.Random(8)
    prices, history = [], []
    for ticker, last in (("A", 38), ("B", 20), ("C", 38)):
        day = D(2010, 2, 1)
        while day <= quarter(last):
            if not (ticker == "C" and 2013 <= day.year < 2015):
                prices.append((ticker, day, rng.uniform(5, 50), rng.choice([None, None, 0.5, 2.0])))
            day += dt.timedelta(days=rng.randrange(9, 40))
    prices.append(("A", quarter(38), 30.0, 1.0))
    for i in range(39):
        for ticker in "ABCX":
            fv = rng.choice([None, 0.0, rng.uniform(5, 50), rng.uniform(5, 50)])
            history += [(1, ticker, quarter(i), "00 year", quarter(i), fv), (1, ticker, quarter(i), "00 year", quarter(i + 1), 99.0)]
    return (
        spark.createDataFrame(prices, "ticker string, price_date date, close double, dividend double"),
        spark.createDataFrame(history, "group_id long, target string, valued_at date, horizon string, quarter date, fv_ttm double"),
        prices, [h for h in history if h[2] == h[4] and h[5]],
    )


def latest(prices, ticker, day):
    dated = [p for p in prices if p[0] == ticker and p[1] <= day]
    return max(dated, key=lambda p: p[1])[2] if dated else None


def paid(prices, ticker, after, until):
    return sum(p[3] or 0 for p in prices if p[0] == ticker and after < p[1] <= until)


def close_to(got, want):
    assert got.keys() == want.keys()
    for k in want:
        assert all(a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_a_split_leaves_total_returns_unchanged(spark):
    rng = random.Random(1)
    price, plain = 100.0, []
    for i in range(60):
        price *= rng.uniform(0.96, 1.04)
        plain.append(("A", D(2020, 1, 1) + dt.timedelta(days=i), price, 1.0 if i % 20 == 7 else None, 1e6))
    halved = [(t, d, c / 2, v and v / 2, s * 2) if i >= 30 else (t, d, c, v, s) for i, (t, d, c, v, s) in enumerate(plain)]
    issued = [(t, d, c, v, s * 2 if i >= 30 else s) for i, (t, d, c, v, s) in enumerate(plain)]
    index = lambda rows: [(r.split, r.total_return) for r in returns.total_return_index(
        spark.createDataFrame(rows, "ticker string, price_date date, close double, dividend double, shares_outstanding double")).orderBy("price_date").collect()]
    base, split = index(plain), index(halved)
    assert [s for s, _ in split] == [2.0 if i == 30 else 1.0 for i in range(60)]
    assert np.allclose([x for _, x in base], [x for _, x in split]) and base[0] == (1.0, 1.0)
    assert index(issued) == base


def test_ranges_cover_a_known_rate():
    """Independent dates: the range is that of a plain resampling, and covers the true rate."""
    rng = np.random.default_rng(5)
    covered = 0
    for _ in range(200):
        n = rng.integers(50, 60, 60)
        low, high = evidence.rate_range(n, rng.binomial(n, 0.6), 1, rng, 4000)
        covered += low <= 0.6 <= high
    assert covered >= 180
    assert evidence.rate_range(np.ones(7), np.ones(7), 4, rng, 10) == (None, None)


def test_rate_ranges_equal_a_plain_loop():
    rng = np.random.default_rng(6)
    n, hits, block = rng.integers(1, 9, 11), np.zeros(11, int), 4
    hits = np.minimum(n, rng.integers(0, 9, 11))
    rates = []
    for _ in range(40_000):
        at = [(s + i) % 11 for s in rng.integers(0, 11, 3) for i in range(block)][:11]
        rates.append(hits[at].sum() / n[at].sum())
    got = evidence.rate_range(n, hits, block, np.random.default_rng(7), 100_000)
    assert np.quantile(rates, 0.02) <= got[0] <= np.quantile(rates, 0.03) and np.quantile(rates, 0.97) <= got[1] <= np.quantile(rates, 0.98)


def test_confidence_does_not_depend_on_row_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["p", "00 Wtd Peers"]), "01 Year", "02 year", quarter(rng.randrange(30)), rng.choice([1, -1]), rng.choice([1, -1])) for _ in range(900)]
    schema = "peer string, return_window string, horizon string, report_date date, p int, r int"
    run = lambda x: sorted(map(tuple, evidence.hit_rate_confidence(spark.createDataFrame(x, schema), draws=2000).collect()))
    first = run(rows)
    assert first == run(rows[::-1]) and len(first) == 2
    assert all(r[5] == pytest.approx(sum(x[4] == x[5] for x in rows if (x[0] == "p") == (r[2] == "single")) / r[4]) and r[6] < r[5] < r[7] for r in first)


def test_one_typing_error_shares_a_form(spark):
    def distance(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, before = [i], last
            for j, y in enumerate(b, 1):
                last.append(min(before[j] + 1, last[-1] + 1, before[j - 1] + (x != y)))
        return last[-1]

    rng = random.Random(4)
    words = sorted({"".join(rng.choice("ABÄ") for _ in range(rng.randrange(5))) for _ in range(60)})
    df = spark.createDataFrame([(w,) for w in words], "w string")
    forms = {r.w: set(r.f) for r in df.select("w", suggestions.with_one_deleted(F.col("w")).alias("f")).collect()}
    assert all(forms[a] & forms[b] for a in words for b in words if distance(a, b) <= 1)
