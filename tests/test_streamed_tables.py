"""Streamed price tables after a batch that was stopped and run again."""

from __future__ import annotations

import datetime as dt

import pytest

from peerval.session import work_path
from peerval.sources.tables import ddl
from peerval.streaming import estimates, prices, tables
from peerval.streaming.tables import write_batch

COLUMNS = [c.split()[0] for c in ddl("daily_prices").split(", ")]


def _delivery(spark, load, *rows):
    """Made-up deliveries of (ticker, day, close)."""
    at = dt.datetime(2025, 1, 1, load)
    full = [
        {"ticker": t, "price_date": d, "close": c, "dividend": 0.0, "load_id": load, "loaded_at": at}
        for t, d, c in rows
    ]
    return spark.createDataFrame([[r.get(c) for c in COLUMNS] for r in full], ddl("daily_prices"))


def _closes(spark, out):
    return {(r.ticker, r.price_date.month): r.close for r in prices.current_prices(spark, out).collect()}


def test_a_stopped_batch_is_not_read_and_loses_nothing(spark, monkeypatch):
    out = work_path(spark, "stopped-stream")
    march, june = dt.date(2024, 3, 1), dt.date(2024, 6, 3)
    prices.apply_price_batch(spark, _delivery(spark, 1, ("A", march, 1.0), ("B", march, 2.0), ("A", june, 3.0)), 0, out)
    before = {("A", 3): 1.0, ("B", 3): 2.0, ("A", 6): 3.0}
    assert _closes(spark, out) == before

    def stop_at_sums(df, path, *args):
        if path.endswith("quarter_sums"):
            raise RuntimeError("stopped")
        write_batch(df, path, *args)

    second = _delivery(spark, 2, ("A", march, 9.0), ("A", march, 9.0))
    with monkeypatch.context() as m:
        m.setattr(prices, "write_batch", stop_at_sums)
        try:
            prices.apply_price_batch(spark, second, 1, out)
        except RuntimeError:
            pass
    assert _closes(spark, out) == before
    prices.apply_price_batch(spark, second, 1, out)
    assert _closes(spark, out) == before | {("A", 3): 9.0}
    # The quarter without news has no new version.
    written = spark.read.parquet(f"{out}/current/batch=1").select("quarter_end").distinct().collect()
    assert [r[0] for r in written] == [dt.date(2024, 3, 31)]
    prices.apply_price_batch(spark, second.limit(0), 2, out)
    assert _closes(spark, out) == before | {("A", 3): 9.0}


def test_current_prices_are_computed_once(spark, monkeypatch):
    """A batch's rows are dealt by partition and slice, as looking for ranges computes them twice."""
    out, day = work_path(spark, "sliced-stream"), dt.date(2024, 3, 1)
    ranged = []

    def watched(df, path, part_col, batch_id, cluster_cols=()):
        if cluster_cols is not None:
            ranged.append(path.rsplit("/", 1)[1])
        write_batch(df, path, part_col, batch_id, cluster_cols)

    monkeypatch.setattr(prices, "write_batch", watched)
    monkeypatch.setattr(tables, "SLICE", 2)
    prices.apply_price_batch(spark, _delivery(spark, 1, *[(t, day, 1.0) for t in "ABCDEFGH"]), 0, out)
    prices.apply_price_batch(spark, _delivery(spark, 2, *[(t, day, 2.0) for t in "ABCD"]), 1, out)
    assert ranged == ["quarter_sums"] * 2
    rows = prices.current_prices(spark, out).collect()
    assert {r.ticker: (r.close, r.revisions) for r in rows} == {t: (2.0, 1) if t < "E" else (1.0, 0) for t in "ABCDEFGH"}
    assert len(rows) == 8


def _responses(spark, *tickers):
    """Made-up symbol responses."""
    at = dt.datetime(2025, 1, 1)
    rows = [(i, "symbol", t, 200, '{"data":{"id":"1"}}', at) for i, t in enumerate(tickers)]
    return spark.createDataFrame(rows, ddl("api_responses"))


@pytest.mark.parametrize("stream", ["prices", "estimates"])
def test_all_landed_files_make_one_batch(spark, stream):
    work, day = work_path(spark, "landed-files"), dt.date(2024, 3, 1)
    if stream == "prices":
        rows, start = _delivery(spark, 1, *[(t, day, 1.0) for t in "ABC"]), prices.start_price_stream
    else:
        rows, start = _responses(spark, *"ABC"), estimates.start_estimate_stream
    for ticker in "ABC":
        rows.where(rows.ticker == ticker).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    start(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint").awaitTermination()
    assert [r.batch for r in spark.read.parquet(f"{work}/out/finished").collect()] == [0]
