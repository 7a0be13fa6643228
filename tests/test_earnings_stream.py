"""Forecasts, early reports and statements replace each other in any order of arrival."""

from __future__ import annotations

import datetime as dt
import itertools

from peerval.operators.earnings import REPORT_KEY
from peerval.session import work_path
from peerval.sources.tables import ddl
from peerval.streaming import earnings

Q1, Q2 = dt.date(2025, 3, 31), dt.date(2025, 6, 30)
SCHEMA = "source string, group_id bigint, ticker string, family string, report_date date, version timestamp, eps double"


def _report(source, group, ticker, family, quarter, day, eps):
    return (source, group, ticker, family, quarter, dt.datetime(2025, 7, day), eps)


def _stored(spark, out):
    return {(r.group_id, r.ticker, r.report_date): (r.source, r.eps, r.provisional_eps) for r in earnings.stored_eps(spark, out).collect()}


def test_any_order_of_arrival_gives_the_same_table(spark):
    # Made-up reports, in three batches that arrive in every order.
    batches = [
        [_report("forecast", 1, "A", None, Q1, 1, 1.0), _report("forecast", 2, "A", None, Q1, 1, 1.5), _report("statement", None, "A", "bank", Q2, 1, 7.0)],
        [_report("breaking", 1, "A", None, Q1, 2, None), _report("forecast", 1, "A", None, Q1, 3, 1.2), _report("forecast", 1, "A", None, Q2, 3, 2.0)],
        [_report("statement", None, "A", "normal", Q1, 4, 3.0), _report("statement", None, "A", "normal", Q1, 5, None), _report("forecast", 1, "B", None, Q1, 1, 4.0)],
    ]
    # The normal family goes before the bank's, so no statement is left for the second quarter.
    expected = {
        (1, "A", Q1): ("statement", None, None),
        (2, "A", Q1): ("statement", None, 1.5),
        (1, "A", Q2): ("forecast", 2.0, 2.0),
        (1, "B", Q1): ("forecast", 4.0, 4.0),
    }
    for order in itertools.permutations(batches):
        out = work_path(spark, "eps-order")
        for i, rows in enumerate(order):
            batch = spark.createDataFrame(rows + rows[:1], SCHEMA)
            earnings.apply_report_batch(spark, batch, i, out)
        assert _stored(spark, out) == expected


def test_a_batch_stopped_midway_is_not_read_and_runs_again(spark, monkeypatch):
    out = work_path(spark, "eps-stopped")
    first = spark.createDataFrame([_report("forecast", 1, "A", None, Q1, 1, 1.0)], SCHEMA)
    second = spark.createDataFrame([_report("statement", None, "A", "normal", Q1, 2, 2.0)], SCHEMA)
    earnings.apply_report_batch(spark, first, 0, out)
    before = {(1, "A", Q1): ("forecast", 1.0, 1.0)}
    assert _stored(spark, out) == before

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(earnings, "finish_batch", stop)
        try:
            earnings.apply_report_batch(spark, second, 1, out)
        except RuntimeError:
            pass
    assert _stored(spark, out) == before
    earnings.apply_report_batch(spark, second, 1, out)
    assert _stored(spark, out) == {(1, "A", Q1): ("statement", 2.0, 1.0)}
    earnings.apply_report_batch(spark, second.limit(0), 2, out)
    assert _stored(spark, out) == {(1, "A", Q1): ("statement", 2.0, 1.0)}


def test_stream_reads_three_folders_and_resumes(spark):
    work = work_path(spark, "eps-folders")
    folders = {t: f"{work}/{t}" for t in ("income_statements", "breaking_reports", "forecast_history")}

    def land(table, **row):
        names = [c.split()[0] for c in ddl(table).split(", ")]
        spark.createDataFrame([[row.get(c) for c in names]], ddl(table)).write.mode("append").parquet(folders[table])

    def run():
        earnings.start_eps_stream(spark, *folders.values(), f"{work}/out", f"{work}/checkpoint").awaitTermination()
        return _stored(spark, f"{work}/out")

    land("income_statements", ticker="A", family="unheard", report_date=Q1, restated_date=Q2, net_income=8.0, shares_diluted=2.0)
    land("breaking_reports", group_id=1, ticker="A", report_date=Q1, eps=3.0, entered_at=dt.datetime(2025, 4, 2))
    land("forecast_history", group_id=1, ticker="A", report_date=Q1, eps=2.0, forecast_date=Q1)
    assert run() == {(1, "A", Q1): ("breaking", 3.0, 3.0)}
    land("income_statements", ticker="A", family="bank", report_date=Q1, restated_date=Q2, net_income=8.0, shares_diluted=2.0)
    assert run() == {(1, "A", Q1): ("statement", 4.0, 3.0)}
    assert run() == {(1, "A", Q1): ("statement", 4.0, 3.0)}
    latest = spark.read.parquet(f"{work}/out/latest")
    assert latest.groupBy("batch", *REPORT_KEY).count().where("count > 1").count() == 0
