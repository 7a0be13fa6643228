"""Jobs whose result has no SQL statement: checked against a plain-Python
version of the same rule, or by an exact round trip."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peerval.operators import estimates
from peerval.plans import queries
from peerval.sources.tables import read_csv
from tests.compare import assert_same_rows, duck_tables
from tests.conftest import data_dir

ITEMS = {
    "low": "eps_normalized_consensus_low",
    "high": "eps_normalized_consensus_high",
    "mean": "eps_normalized_consensus_mean",
    "actual": "eps_normalized_actual",
}
COUNT_ITEM = "eps_normalized_num_of_estimates"
ESTIMATE_COLUMNS = [
    "ticker", "sequence", "period_end_date", "period_type", "fiscal_quarter", "fiscal_year",
    "calendar_quarter", "calendar_year", "num_estimates", "low", "high", "mean", "actual",
]


def _as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.strip().lstrip("-").isdigit():
        return int(v)
    return None


def _as_float(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _first(entry, key):
    if not isinstance(entry, dict):
        return None
    values = entry.get(key)
    if isinstance(values, list) and values and isinstance(values[0], dict):
        return values[0]
    return None


def brute_force_estimates(responses: pd.DataFrame) -> pd.DataFrame:
    """The estimate-flattening rule written out in plain Python, row by row."""
    latest = {}
    for r in responses.itertuples(index=False):
        if r.status != 200:
            continue
        try:
            doc = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        key = (r.ticker, r.endpoint)
        rank = (r.fetched_at, r.response_id)
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, doc)
    out = []
    for (ticker, endpoint), (_, doc) in latest.items():
        if endpoint != "estimates" or (ticker, "symbol") not in latest:
            continue
        sym = latest[(ticker, "symbol")][1]
        data = sym.get("data") if isinstance(sym, dict) else None
        symbol_id = _as_int(data.get("id")) if isinstance(data, dict) else None
        if symbol_id is None:
            continue
        est = doc.get("estimates") if isinstance(doc, dict) else None
        items = est.get(str(symbol_id)) if isinstance(est, dict) else None
        if not isinstance(items, dict) or not isinstance(items.get(COUNT_ITEM), dict):
            continue
        for key, _ in items[COUNT_ITEM].items():
            seq = _as_int(key)
            if seq is None:
                continue
            first = _first(items[COUNT_ITEM], key) or {}
            period = first.get("period") if isinstance(first.get("period"), dict) else {}
            end = period.get("periodenddate")
            count = _as_float(first.get("dataitemvalue"))
            row = {
                "ticker": ticker,
                "sequence": seq,
                "period_end_date": pd.Timestamp(end[:10]) if isinstance(end, str) else None,
                "period_type": None if period.get("periodtypeid") is None else str(period["periodtypeid"]),
                "fiscal_quarter": _as_int(period.get("fiscalquarter")),
                "fiscal_year": _as_int(period.get("fiscalyear")),
                "calendar_quarter": _as_int(period.get("calendarquarter")),
                "calendar_year": _as_int(period.get("calendaryear")),
                "num_estimates": None if count is None else int(count),
            }
            for name, item in ITEMS.items():
                value = _first(items.get(item), key)
                row[name] = None if value is None else _as_float(value.get("dataitemvalue"))
            out.append(row)
    frame = pd.DataFrame(out, columns=ESTIMATE_COLUMNS)
    for c in ("low", "high", "mean", "actual"):
        frame[c] = frame[c].astype(float)
    return frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimate_history_matches_plain_python(spark, folder):
    root = data_dir(folder)
    responses = duck_tables(root).sql("SELECT * FROM api_responses").df()
    expected = brute_force_estimates(responses)
    got = queries.estimate_history(spark, root)
    assert got.columns == ESTIMATE_COLUMNS
    assert len(expected) > 0
    assert_same_rows(got, expected)


def test_estimates_on_odd_payloads(spark):
    # Made-up responses for the test: a numeric id, a string id, a 404, a
    # truncated body, a quoted value, a missing low period and an orphan actual.
    t0 = dt.datetime(2026, 1, 5)
    period = {"periodenddate": "2026-03-31T00:00:00", "periodtypeid": "quarterly",
              "fiscalquarter": 1, "fiscalyear": 2026, "calendarquarter": 1, "calendaryear": 2026}
    body = {"estimates": {"7": {
        COUNT_ITEM: {"0": [{"dataitemvalue": "4", "period": period}],
                     "1": [{"dataitemvalue": 2.0, "period": dict(period, periodenddate="2026-06-30")}]},
        ITEMS["low"]: {"1": [{"dataitemvalue": "0.5"}]},
        ITEMS["mean"]: {"0": [{"dataitemvalue": "1.25"}], "1": [{"dataitemvalue": "n/a"}]},
        ITEMS["high"]: {"0": [{"dataitemvalue": 1.5}]},
        ITEMS["actual"]: {"5": [{"dataitemvalue": 9.0}]},
    }}}
    rows = [
        (1, "symbol", "AAA", 200, json.dumps({"data": {"id": 7}}), t0),
        (2, "estimates", "AAA", 200, json.dumps(body), t0),
        (3, "estimates", "AAA", 500, "<html>error</html>", t0 + dt.timedelta(days=1)),
        (4, "estimates", "AAA", 200, json.dumps(body)[:40], t0 + dt.timedelta(days=2)),
        (5, "symbol", "BBB", 200, json.dumps({"data": {"id": "abc"}}), t0),
        (6, "estimates", "BBB", 200, json.dumps(body), t0),
        (7, "symbol", "CCC", 404, "", t0),
    ]
    schema = "response_id bigint, endpoint string, ticker string, status int, body string, fetched_at timestamp"
    got = estimates.estimate_history(spark.createDataFrame(rows, schema))
    assert [tuple(r) for r in got.orderBy("sequence").collect()] == [
        ("AAA", 0, dt.date(2026, 3, 31), "quarterly", 1, 2026, 1, 2026, 4, None, 1.5, 1.25, None),
        ("AAA", 1, dt.date(2026, 6, 30), "quarterly", 1, 2026, 1, 2026, 2, 0.5, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watchlist_estimates_is_the_join_of_its_parts(spark, folder):
    root = data_dir(folder)
    con = duck_tables(root)
    lists = con.sql(
        "SELECT group_id, CAST(pos - 1 AS INTEGER) AS position, t AS ticker FROM peer_groups, "
        "unnest(string_split(replace(watchlist, ' ', ''), ',')) WITH ORDINALITY AS u(t, pos) "
        "WHERE watchlist IS NOT NULL"
    ).df()
    est = brute_force_estimates(con.sql("SELECT * FROM api_responses").df())
    expected = lists.merge(est, on="ticker")[
        ["group_id", "position", "ticker", "sequence", "period_end_date", "num_estimates",
         "low", "mean", "high", "actual"]
    ]
    got = queries.watchlist_estimates(spark, root)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peer_lists_round_trip_to_pairs(spark, folder):
    root = data_dir(folder)
    lists = queries.peer_lists(spark, root)
    pairs = queries.peer_pairs(spark, root).select("group_id", "target", "peer", "weight")
    targets = queries.select_targets(spark, root)
    assert lists.count() == targets.select("group_id", "ticker").distinct().count()
    sorted_ok = lists.filter(F.col("peers") != F.array_sort("peers")).count()
    assert sorted_ok == 0
    back = lists.select(
        "group_id", "target", F.explode("peers").alias("peer"),
        F.col("weights"),
    ).select("group_id", "target", "peer", F.col("weights")[F.col("peer")].alias("weight"))
    assert_same_rows(back, pairs.toPandas())
    sizes = lists.filter(F.size("peers") != F.size(F.map_keys("weights"))).count()
    assert sizes == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fair_value_report_round_trips_to_fair_value(spark, folder):
    root = data_dir(folder)
    report = queries.fair_value_report(spark, root)
    value_cols = [c for c in report.columns if c.startswith("fv_")]
    assert value_cols, "the report has no value columns"
    cells = []
    for c in value_cols:
        measure, quarter = c[:6], c[7:]
        cells.append(F.struct(
            F.lit(measure).alias("measure"),
            F.to_date(F.lit(quarter), "yyyy_MM_dd").alias("quarter"),
            F.col(c).cast("double").alias("v"),
        ))
    long = report.select("group_id", "target", "horizon", F.inline(F.array(*cells)))
    back = (
        long.groupBy("group_id", "target", "horizon", "quarter")
        .pivot("measure", ["fv_qtr", "fv_ttm"]).agg(F.first("v"))
    )
    fair = queries.fair_value(spark, root)
    present = fair.select("group_id", "target", "horizon", "quarter")
    back = back.join(present, ["group_id", "target", "horizon", "quarter"], "left_semi")
    assert_same_rows(back.select(*fair.columns), fair.toPandas())
    extra = long.join(present, ["group_id", "target", "horizon", "quarter"], "left_anti")
    assert extra.filter(F.col("v").isNotNull()).count() == 0
    assert report.count() == fair.select("group_id", "target", "horizon").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_round_trip(spark, folder, tmp_path):
    root = data_dir(folder)
    out = str(tmp_path / "export")
    counts = queries.export_ticker_subset(spark, root, out).toPandas()
    con = duck_tables(root)
    expected = con.sql(
        """WITH s AS (SELECT DISTINCT ticker FROM roster
                      WHERE group_id = (SELECT min(group_id) FROM roster))
        SELECT 'daily_prices' AS dataset, ticker, count(*) AS rows FROM daily_prices WHERE ticker IN (SELECT ticker FROM s) GROUP BY ALL
        UNION ALL SELECT 'daily_ratios', ticker, count(*) FROM daily_ratios WHERE ticker IN (SELECT ticker FROM s) GROUP BY ALL
        UNION ALL SELECT 'income_statements', ticker, count(*) FROM income_statements WHERE ticker IN (SELECT ticker FROM s) GROUP BY ALL
        UNION ALL SELECT 'quarterly_ratios', ticker, count(*) FROM quarterly_ratios WHERE ticker IN (SELECT ticker FROM s) GROUP BY ALL"""
    ).df()
    assert len(expected) > 0
    assert_same_rows(spark.createDataFrame(counts), expected)
    # Every written statement row reads back equal to its input row.
    written = read_csv(spark, f"{out}/income_statements", "income_statements")
    source = con.sql(
        "SELECT * FROM income_statements WHERE ticker IN (SELECT DISTINCT ticker FROM roster "
        "WHERE group_id = (SELECT min(group_id) FROM roster))"
    ).df()
    assert_same_rows(written, source[written.columns])


def test_export_reads_back_with_duckdb(spark, tmp_path):
    root = data_dir("sf0.01")
    out = str(tmp_path / "export")
    queries.export_ticker_subset(spark, root, out).collect()
    n = duckdb.sql(
        f"SELECT count(*) FROM read_csv('{out}/daily_prices/*.csv', delim=';', header=true)"
    ).fetchall()[0][0]
    assert n > 0
