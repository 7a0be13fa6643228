"""Publishing a valuation, loading vendor files and comparing forecasts with the consensus."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from peerval.operators.forecasts import forecast_consensus_check
from peerval.plans import queries
from peerval.plans.publish import PUBLISHED, read_published
from peerval.plans.valuation import Valuation
from peerval.session import work_path
from peerval.sources import export
from peerval.sources.tables import Tables
from peerval.sources.vendor import column_name, load_company_quarters
from tests.conftest import data_dir

AS_OF = dt.date(2026, 1, 15)


def test_a_second_run_replaces_the_first(spark):
    out = work_path(spark, "published-test")
    first = {tuple(r) for r in queries.publish_valuation(spark, data_dir("sf0.001"), out).collect()}
    second = {tuple(r) for r in queries.publish_valuation(spark, data_dir("sf0.001"), out).collect()}
    assert first == second
    assert {t for t, _, _ in first} <= set(PUBLISHED)
    for name in ("build_quarterly_bases", "fair_value"):
        rows = read_published(spark, out, AS_OF, name).groupBy("group_id").count().collect()
        assert {(name, g, n) for g, n in rows} == {r for r in first if r[0] == name}


def test_vendor_headers():
    assert [column_name(h) for h in ("Report Date", "Shares (Diluted)", "ticker")] == ["report_date", "shares_diluted", "ticker"]


def test_unreadable_cells_are_set_aside(spark, tmp_path):
    # Made-up vendor files: headers in another order, quotes and semicolons in a ticker, one bad number.
    income = tmp_path / "income.csv"
    income.write_text(
        'Net Income;Ticker;Report Date;Restated Date;Revenue;Shares (Diluted)\n'
        '10;"A;""B""";2024-03-31;2024-05-01;100;5\n'
        'oops;C;2024-03-31;2024-05-01;100;5\n'
    )
    ratios = tmp_path / "ratios.csv"
    ratios.write_text("Report Date;Ticker;Net Margin\n2024-06-30; D ;0.5\n")
    rows, aside = load_company_quarters(spark, {"bank": str(income)}, {"normal": str(ratios)})
    got = {(r.ticker, r.family, r.report_date.month, r.eps, r.net_margin) for r in rows.collect()}
    assert got == {('A;"B"', "bank", 3, 2.0, None), (" D ", "normal", 6, None, 0.5)}
    assert [(r.family, '"oops"' in r.row) for r in aside.collect()] == [("bank", True)]


def test_consensus_sides_and_range(spark):
    day = dt.date(2026, 3, 31)
    later = dt.date(2026, 6, 30)
    forecasts = spark.createDataFrame([(1, "A", day, 3.0), (1, "B", day, None), (1, "C", day, 1.0)], "group_id long, ticker string, report_date date, eps double")
    roster = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B")], "group_id long, ticker string")
    estimates = spark.createDataFrame(
        [("A", 1, day, 0.0, 9.0, 5.0, None), ("A", 2, day, 1.0, 2.0, 1.5, None), ("A", 3, later, 1.0, 2.0, 1.5, None), ("A", 0, dt.date(2025, 12, 31), 1.0, 2.0, 1.5, 1.7), ("B", 1, day, 1.0, 2.0, 1.5, None)],
        "ticker string, sequence int, period_end_date date, low double, high double, mean double, actual double",
    )
    got = {(r.ticker, r.report_date, r.source, r.high, r.outside) for r in forecast_consensus_check(forecasts, roster, estimates).collect()}
    assert got == {("A", day, "both", 2.0, True), ("A", later, "consensus", 2.0, None), ("B", day, "both", 2.0, None), ("C", day, "forecast", None, None)}


def test_each_later_delete_of_a_group_affects_nothing(spark):
    from peerval.operators.catalog import change_results

    groups = spark.createDataFrame([(4,), (5,)], "group_id long")
    changes = spark.createDataFrame(
        [(1, "INSERT", None), (2, "delete", 5), (3, "update", 5), (4, "Delete", 5), (5, "update", 6), (6, "insert", None), (7, "merge", 4), (8, "update", None)],
        "change_id long, op string, id long",
    )
    got = [tuple(r) for r in change_results(groups, changes).orderBy("change_id").collect()]
    assert got == [(1, "insert", 6, 1), (2, "delete", 5, 1), (3, "update", 5, 0), (4, "delete", 5, 0), (5, "update", 6, 0), (6, "insert", 7, 1), (7, "merge", 4, 0), (8, "update", None, 0)]


def test_tables_are_written_with_what_they_set_aside(spark):
    root, out = data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = queries.forecast_inputs(spark, root, f"{out}/forecasts")
    aside = spark.read.parquet(f"{out}/forecasts/forecasts_set_aside")
    assert rows.count() == spark.read.parquet(f"{root}/forecasts.parquet").count()
    assert aside.count() == rows.where("not in_roster").count()


def test_export_keeps_outer_blanks(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = Tables(spark, data_dir("sf0.001"))
    ticker = " AB "  # made up
    odd = {name: tables[name].limit(3).withColumn("ticker", F.lit(ticker)) for name in export.MARKET_DATASETS}
    counts = export.export_ticker_subset(spark, tables.replaced(**odd), spark.createDataFrame([(ticker,)], "ticker string"), out)
    assert {(r.dataset, r.ticker, r.rows) for r in counts.collect()} == {(name, ticker, 3) for name in export.MARKET_DATASETS}
    assert (ticker + ";").encode() in b"".join(p.read_bytes() for p in Path(f"{out}/daily_prices").glob("*.csv"))


def test_bases_can_use_summed_dividends(spark):
    root = data_dir("sf0.01")
    mean, total = (Valuation(spark, root, dividends=d).member_means.where("dividend is not null") for d in ("mean", "sum"))
    paid = {(r.ticker, r.quarter_end): (r.dividend_mean, r.dividend_sum) for r in queries.quarterly_dividends(spark, root).collect()}
    for i, means in enumerate((mean, total)):
        assert all(abs(r.dividend - paid[r.ticker, r.quarter_end][i]) < 1e-9 for r in means.collect())
    assert any(a != b for a, b in paid.values())
