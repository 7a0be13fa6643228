"""Hand-worked examples of each formula, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peerval.constants import WEIGHTED_PEERS
from peerval.operators import (
    backtest,
    bases,
    catalog,
    comparables,
    estimates,
    forecasts,
    resample,
    returns,
    roster,
    valuation,
)

D = dt.date


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def approx_rows(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-6, abs=1e-9), (g, e)
            else:
                assert a == b, (g, e)


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(
        [("T", D(2020, 1, 2), 10.0, None), ("T", D(2020, 2, 1), 14.0, 0.5),
         ("T", D(2020, 3, 1), None, 0.25), ("T", D(2020, 8, 1), 20.0, None)],
        "ticker string, price_date date, close double, dividend double",
    )


def test_quarterly_mean_keeps_empty_quarters(daily):
    got = rows_of(resample.resample_mean(daily, "Q"), "quarter_end")
    assert got == [("T", D(2020, 3, 31), 12.0, 0.375), ("T", D(2020, 6, 30), None, None),
                   ("T", D(2020, 9, 30), 20.0, None)]


def test_quarterly_last_takes_last_non_null(daily):
    got = rows_of(resample.resample_last(daily, "quarterly", measures=("close", "dividend")), "quarter_end")
    assert got == [("T", D(2020, 3, 31), 14.0, 0.25), ("T", D(2020, 6, 30), None, None),
                   ("T", D(2020, 9, 30), 20.0, None)]


def test_monthly_mean_labels_month_ends(daily):
    got = rows_of(resample.resample_mean(daily, "m"), "month_end")
    assert [r[1] for r in got] == [D(2020, m, d) for m, d in
                                   [(1, 31), (2, 29), (3, 31), (4, 30), (5, 31), (6, 30), (7, 31), (8, 31)]]
    assert got[2][2] is None and got[2][3] == 0.25


def test_unknown_period_raises(daily):
    with pytest.raises(ValueError):
        resample.resample_mean(daily, "weekly")


QUARTERS = [D(2020, 3, 31), D(2020, 6, 30), D(2020, 9, 30), D(2020, 12, 31), D(2021, 3, 31)]


@pytest.fixture(scope="module")
def series(spark):
    """One member with EPS 1, 1, 2, 2, 3 and prices 40, 44, 48, 60, 72, dividend 0.5 a quarter."""
    members = spark.createDataFrame([(1, "T")], "group_id bigint, ticker string")
    groups = spark.createDataFrame([(1, -1)], "group_id bigint, years_requested int")
    routed = spark.createDataFrame(
        [("T", q, e, 100.0) for q, e in zip(QUARTERS, [1.0, 1.0, 2.0, 2.0, 3.0])],
        "ticker string, report_date date, eps double, revenue double",
    )
    means = spark.createDataFrame(
        [("T", q, p, 0.5) for q, p in zip(QUARTERS, [40.0, 44.0, 48.0, 60.0, 72.0])],
        "ticker string, quarter_end date, close double, dividend double",
    )
    breaking = spark.createDataFrame(
        [], "group_id bigint, ticker string, report_date date, eps double, revenue double, dividend double"
    )
    return bases.build_quarterly_bases(members, groups, routed, means, breaking)


def test_trailing_sums_and_pe(series):
    got = rows_of(series.select("ttm_eps", "qtr_pe", "ttm_pe", "report_date"), "report_date")
    approx_rows([r[:3] for r in got], [
        (None, 10.0, None), (None, 11.0, None), (None, 6.0, None), (6.0, 7.5, 10.0), (8.0, 6.0, 9.0)
    ])


def test_mean_multiples_horizons(series):
    mm = {(r.horizon, r.basis): r.mean_pe for r in bases.mean_multiples(series).collect()}
    assert mm[("00 year", "qtr")] == 6.0
    assert mm[("01 year", "qtr")] == pytest.approx(7.625)
    assert mm[("05 year", "qtr")] == pytest.approx(8.1)
    assert mm[("max year", "qtr")] == pytest.approx(8.1)
    assert mm[("00 year", "ttm")] == 9.0
    assert mm[("10 year", "ttm")] == pytest.approx(9.5)


def test_forward_returns(spark, series):
    targets = spark.createDataFrame([(1, "T")], "group_id bigint, ticker string")
    fr = returns.forward_returns(series, targets)
    one = rows_of(fr.filter(F.col("return_window") == "01 Year").select("aroi", "report_date"), "report_date")
    approx_rows([(r[0],) for r in one], [(0.55,), (0.6818181818,), (None,), (None,), (None,)])
    whole = rows_of(fr.filter(F.col("return_window") == "Max Year").select("aroi", "report_date"), "report_date")
    approx_rows([(r[0],) for r in whole], [(0.644663,), (None,), (None,), (None,), (None,)])


def test_history_limit_then_breaking_row_then_ttm(spark):
    """Two years kept from ten quarters, then the breaking quarter is appended and summed."""
    quarters = [D(2019, 3, 31), D(2019, 6, 30), D(2019, 9, 30), D(2019, 12, 31)] + QUARTERS
    members = spark.createDataFrame([(1, "T")], "group_id bigint, ticker string")
    groups = spark.createDataFrame([(1, 1)], "group_id bigint, years_requested int")
    routed = spark.createDataFrame([("T", q, 1.0, 1.0) for q in quarters],
                                   "ticker string, report_date date, eps double, revenue double")
    means = spark.createDataFrame([("T", q, 10.0, None) for q in quarters + [D(2021, 6, 30)]],
                                  "ticker string, quarter_end date, close double, dividend double")
    breaking = spark.createDataFrame(
        [(1, "T", D(2021, 6, 30), 2.0, 5.0, None), (1, "T", D(2021, 12, 31), 9.0, 9.0, None)],
        "group_id bigint, ticker string, report_date date, eps double, revenue double, dividend double",
    )
    got = rows_of(bases.build_quarterly_bases(members, groups, routed, means, breaking).select(
        "report_date", "ttm_eps", "dividend", "is_breaking"), "report_date")
    assert [r[0] for r in got] == QUARTERS[1:] + [D(2021, 6, 30)]
    assert [r[1] for r in got] == [None, None, None, 4.0, 5.0]
    assert [r[2] for r in got] == [0.0] * 5
    assert [r[3] for r in got] == [False] * 4 + [True]


def k_frame(spark, values):
    return spark.createDataFrame(
        [(1, "A", "B", D(2000 + i, 3, 31), float(v), None) for i, v in enumerate(values)],
        "group_id bigint, target string, peer string, report_date date, k_qtr double, k_ttm double",
    )


def test_outliers_at_exactly_two_are_kept(spark):
    got = rows_of(comparables.outlier_flags(k_frame(spark, [1, 1, 1, 1, 6])).select("z", "kept", "report_date"), "report_date")
    assert all(r[1] for r in got)
    assert got[-1][0] == pytest.approx(2.0)


def test_outlier_beyond_two_is_dropped(spark):
    got = rows_of(comparables.outlier_flags(k_frame(spark, [1, 1, 1, 1, 1, 7])).select("z", "kept", "report_date"), "report_date")
    assert [r[1] for r in got] == [True] * 5 + [False]
    assert got[-1][0] == pytest.approx(2.236068, rel=1e-6)


def test_no_variance_after_truncation_drops_all(spark):
    got = comparables.outlier_flags(k_frame(spark, [1.00001, 1.00002])).collect()
    assert [r.kept for r in got] == [False, False]
    assert all(r.z is None for r in got)


def admission_of(spark, rows):
    return spark.createDataFrame(
        rows, "group_id bigint, ticker string, status string, weight_score double, is_target boolean"
    )


def test_peer_weights_exclude_the_target(spark):
    adm = admission_of(spark, [(1, "T", "admitted", 5.0, True), (1, "A", "admitted", 1.0, False),
                               (1, "B", "admitted", 3.0, False), (1, "X", "unknown_company", 9.0, False)])
    got = rows_of(roster.peer_pairs(adm).select("peer", "weight"), "peer")
    assert got == [("A", 0.25), ("B", 0.75)]


def test_null_and_zero_scores(spark):
    adm = admission_of(spark, [(1, "T", "admitted", 5.0, True), (1, "A", "admitted", None, False),
                               (1, "B", "admitted", 0.0, False)])
    got = rows_of(roster.peer_pairs(adm).select("peer", "weight"), "peer")
    assert got == [("A", None), ("B", None)]


def factors_frame(spark, fa, fb):
    return spark.createDataFrame(
        [(1, "T", "A", "01 year", "qtr", fa, 0.25), (1, "T", "B", "01 year", "qtr", fb, 0.75)],
        "group_id bigint, target string, peer string, horizon string, basis string, factor double, weight double",
    )


@pytest.mark.parametrize("fa, fb, expected, covered", [(2.0, 1.0, 1.25, 1.0), (2.0, None, 0.5, 0.25),
                                                        (None, None, 0.0, 0.0)])
def test_target_factor_does_not_renormalise(spark, fa, fb, expected, covered):
    row = comparables.target_factors(factors_frame(spark, fa, fb)).collect()[0]
    assert row.factor == pytest.approx(expected) and row.weight_covered == pytest.approx(covered)


def test_comparable_pes(spark):
    targets = spark.createDataFrame([(1, "T")], "group_id bigint, ticker string")
    pairs = spark.createDataFrame([(1, "T", "A", 1.0, 0.25), (1, "T", "B", 3.0, 0.75)],
                                  "group_id bigint, target string, peer string, weight_score double, weight double")
    mm = spark.createDataFrame([(1, "A", "01 year", "qtr", 10.0), (1, "B", "01 year", "qtr", 20.0)],
                               "group_id bigint, ticker string, horizon string, basis string, mean_pe double")
    cv = comparables.comparable_valuation(targets, pairs, mm, factors_frame(spark, 2.0, 1.0))
    row = cv.filter((F.col("horizon") == "01 year") & (F.col("basis") == "qtr")).collect()[0]
    assert (row.peer_mean_pe, row.weighted_pe, row.adjusted_pe) == pytest.approx((15.0, 17.5, 21.875))
    assert cv.count() == 24
    stale = cv.filter((F.col("horizon") == "02 year") & (F.col("basis") == "qtr")).collect()[0]
    assert stale.weighted_pe == 0.0 and stale.weight_covered == 0.0 and stale.peer_mean_pe is None


def test_target_without_peers_gets_nulls(spark):
    targets = spark.createDataFrame([(1, "T")], "group_id bigint, ticker string")
    pairs = spark.createDataFrame([], "group_id bigint, target string, peer string, weight_score double, weight double")
    mm = spark.createDataFrame([(1, "T", "01 year", "qtr", 10.0)],
                               "group_id bigint, ticker string, horizon string, basis string, mean_pe double")
    pf = spark.createDataFrame([], "group_id bigint, target string, peer string, horizon string, basis string, factor double, weight double")
    row = comparables.comparable_valuation(targets, pairs, mm, pf).filter(
        (F.col("horizon") == "01 year") & (F.col("basis") == "qtr")).collect()[0]
    assert row.own_pe == 10.0
    assert (row.peer_mean_pe, row.weighted_pe, row.adjusted_pe, row.weight_covered) == (None, None, None, None)


def test_forecast_splice_and_fair_value(spark):
    dates = [D(2021, 3, 31), D(2021, 6, 30), D(2021, 9, 30)]
    b = spark.createDataFrame(
        [(1, "T", d, e, 10.0, 0.0, None) for d, e in zip(dates, [2.0, 2.0, 3.0])],
        "group_id bigint, ticker string, report_date date, eps double, revenue double, dividend double, ttm_eps double",
    )
    f = spark.createDataFrame([(1, "T", D(2021, 12, 31), 4.0, 1.0, None), (1, "T", D(2022, 3, 31), 5.0, 1.0, None)],
                              "group_id bigint, ticker string, report_date date, eps double, revenue_millions double, dividend double")
    cov = forecasts.forecast_coverage(f, b)
    assert cov.collect()[0].usable
    ef = forecasts.extended_forecasts(cov, f, b)
    got = rows_of(ef.select("report_date", "ttm_eps", "revenue", "is_actual"), "report_date")
    assert got == [(D(2021, 12, 31), 11.0, 1e6, False), (D(2022, 3, 31), 14.0, 1e6, False)]
    targets = spark.createDataFrame([(1, "T")], "group_id bigint, ticker string")
    quarters = spark.createDataFrame([(1, D(2021, 12, 31))], "group_id bigint, quarter date")
    cv = spark.createDataFrame([(1, "T", "01 year", "qtr", 21.875), (1, "T", "01 year", "ttm", 21.875)],
                               "group_id bigint, target string, horizon string, basis string, adjusted_pe double")
    row = valuation.fair_value(targets, quarters, b, ef, cv).collect()[0]
    assert (row.fv_ttm, row.fv_qtr) == pytest.approx((240.625, 350.0))


def test_forecasts_skipping_the_next_quarter_are_unusable(spark):
    b = spark.createDataFrame([(1, "T", D(2021, 9, 30))], "group_id bigint, ticker string, report_date date")
    f = spark.createDataFrame([(1, "T", D(2022, 3, 31), 4.0, 1.0, None)],
                              "group_id bigint, ticker string, report_date date, eps double, revenue_millions double, dividend double")
    row = forecasts.forecast_coverage(f, b).collect()[0]
    assert row.next_quarter == D(2021, 12, 31) and not row.usable


def test_peer_signal_ties_score_minus_one(spark):
    flags = spark.createDataFrame(
        [(1, "T", "A", "qtr", D(2000 + i, 3, 31), float(k), True) for i, k in enumerate([1, 2, 3, 2, 1])],
        "group_id bigint, target string, peer string, basis string, report_date date, k double, kept boolean",
    )
    got = rows_of(backtest.peer_signals(flags).filter(F.col("horizon") == "01 year").select("signal", "report_date"), "report_date")
    assert [r[0] for r in got] == [None, None, None, -1, 1]


def test_weighted_mean_divides_by_all_present_scores(spark):
    signals = spark.createDataFrame(
        [(1, "T", "A", "01 year", D(2020, 3, 31), 1.0, 2.0, -1), (1, "T", "B", "01 year", D(2020, 3, 31), 1.0, None, None)],
        "group_id bigint, target string, peer string, horizon string, report_date date, k double, trailing_mean double, signal int",
    )
    pairs = spark.createDataFrame([(1, "T", "A", 1.0, 0.25), (1, "T", "B", 3.0, 0.75)],
                                  "group_id bigint, target string, peer string, weight_score double, weight double")
    row = backtest.weighted_peer_signals(signals, pairs).collect()[0]
    assert (row.peer, row.k, row.trailing_mean, row.signal) == (WEIGHTED_PEERS, 1.0, 0.5, -1)


def test_hit_rate(spark):
    dates = [D(2000 + i, 3, 31) for i in range(5)]
    p = spark.createDataFrame([(1, "T", "A", "01 year", d, s) for d, s in zip(dates, [1, 1, -1, -1, None])],
                              "group_id bigint, target string, peer string, horizon string, report_date date, signal int")
    r = spark.createDataFrame([(1, "T", "01 Year", "01 year", d, s) for d, s in zip(dates, [1, -1, -1, -1, 1])],
                              "group_id bigint, ticker string, return_window string, horizon string, report_date date, signal int")
    row = backtest.backtest_hit_rates(r, p).collect()[0]
    assert (row.n, row.under, row.over, row.hit_rate) == (4, 1, 2, 0.75)


def test_watchlist_split_keeps_order_and_repeats(spark):
    groups = spark.createDataFrame([(1, "V,  INTC  , CAT,V"), (2, None), (3, "A,,B")], "group_id bigint, watchlist string")
    got = rows_of(estimates.explode_watchlists(groups), "group_id", "position")
    assert got == [(1, 0, "V"), (1, 1, "INTC"), (1, 2, "CAT"), (1, 3, "V"), (3, 0, "A"), (3, 1, ""), (3, 2, "B")]


def test_symbol_ids(spark):
    # Made-up response bodies for the test: a string id, a numeric id, a 404, a
    # truncated body, an HTML error page and a fractional id.
    bodies = [(1, 200, '{"data":{"id":"9691"}}'), (2, 200, '{"data":{"id":9691}}'),
              (3, 404, '{"data":{"id":"1"}}'), (4, 200, '{"data":{"id":"1"'),
              (5, 500, "<html>error</html>"), (6, 200, '{"data":{"id":12.5}}')]
    df = spark.createDataFrame([(i, "symbol", "V", s, b, dt.datetime(2026, 1, 1)) for i, s, b in bodies],
                               "response_id bigint, endpoint string, ticker string, status int, body string, fetched_at timestamp")
    got = [r.symbol_id for r in estimates.symbol_ids(df).orderBy("response_id").collect()]
    assert got == [9691, 9691, None, None, None, None]


def test_catalog_update_keeps_other_columns(spark):
    groups = spark.createDataFrame([(5, 7, "Peers", 22, "A,B", dt.datetime(2024, 1, 1))],
                                   "group_id bigint, user_id bigint, name string, years_requested int, watchlist string, created_at timestamp")
    changes = spark.createDataFrame(
        [(1, "UPDATE", 5, None, None, 33, dt.datetime(2026, 1, 2)),
         (2, "insert", None, 8, "New", 10, dt.datetime(2026, 1, 3)),
         (3, "Insert", None, 9, "Newer", 3, dt.datetime(2026, 1, 4)),
         (4, "delete", 99, None, None, None, dt.datetime(2026, 1, 5))],
        "change_id bigint, op string, id bigint, user_id bigint, name string, years_requested int, changed_at timestamp",
    )
    got = rows_of(catalog.apply_catalog_changes(groups, changes).select("group_id", "user_id", "name", "years_requested"), "group_id")
    assert got == [(5, 7, "Peers", 33), (6, 8, "New", 10), (7, 9, "Newer", 3)]
    counts = {r.op: r.affected for r in catalog.change_counts(groups, changes).collect()}
    assert counts == {"update": 1, "insert": 2, "delete": 0}


def test_sequence_numbers_span_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 3).alias("k"))
    got = [r.seq for r in catalog.sequence_numbers(df, "k").orderBy("k").collect()]
    assert got == list(range(1, 1001))
