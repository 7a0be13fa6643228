"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``{root}/{table}.parquet``) and returns the job's result as a DataFrame,
with the columns its docstring names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.constants import DEFAULT_AS_OF
from peerval.operators import (
    audits,
    backtest,
    catalog,
    earnings,
    estimates,
    evidence,
    forecasts,
    ingest,
    lookups,
    published,
    reactions,
    resample,
    returns,
    roster,
    screen,
    statements,
    suggestions,
)
from peerval.plans import publish, refresh
from peerval.plans.valuation import Valuation
from peerval.session import work_path
from peerval.sources import export
from peerval.sources.tables import Tables


def _v(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> Valuation:
    return Valuation(spark, root, as_of)


def _write(
    spark: SparkSession, out_dir: str | None, name: str, rows: DataFrame, set_aside: DataFrame | None = None
) -> DataFrame:
    """Write a job's table, by default to a new folder under the session's checkpoint folder."""
    return publish.write_table(spark, out_dir or work_path(spark, name), name, rows, set_aside)


# Ingest ---------------------------------------------------------------------
def ingest_daily_prices(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """ticker, price_date, close, dividend, load_id, revisions: current prices.

    Written to ``out_dir`` with the unusable rows beside them.
    """
    v = _v(spark, root)
    return _write(spark, out_dir, "daily_prices", v.prices, ingest.quarantined_prices(v.tables.daily_prices))


def price_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered price row whose close is null, NaN or not positive, with ``reason``.

    These are the rows the current price table leaves out; repeated rows stay
    repeated, so the counts match the deliveries.
    """
    return ingest.quarantined_prices(Tables(spark, root).daily_prices)


def ingest_income_statements(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """ticker, family, report_date, revenue, net_income, shares_diluted, eps, restatements.

    Written to ``out_dir`` with the rows of unknown families beside them.
    """
    v = _v(spark, root)
    rejected = ingest.quarantined_statements(v.tables.income_statements)
    return _write(spark, out_dir, "income_statements", v.statements, rejected)


def statement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered statement row the current statement table leaves out, with ``reason``.

    A row is set aside when its family is not one of normal, bank and
    insurance (compared exactly); repeated rows stay repeated.
    """
    return ingest.quarantined_statements(Tables(spark, root).income_statements)


def daily_ratios_current(spark: SparkSession, root: str) -> DataFrame:
    """ticker, price_date and the five vendor ratios, one row per day."""
    return ingest.daily_ratios_current(Tables(spark, root).daily_ratios)


def current_breaking_reports(spark: SparkSession, root: str) -> DataFrame:
    """group_id, ticker, report_date, eps, revenue, dividend, entered_at, corrections."""
    return _v(spark, root).breaking


def eps_current(spark: SparkSession, root: str) -> DataFrame:
    """group_id, ticker, report_date, source, eps, provisional_eps: the best EPS known of each quarter.

    A statement goes before an early report, and that before a forecast.
    """
    t = Tables(spark, root)
    reports = earnings.eps_reports(t.income_statements, t.breaking_reports, t.forecast_history)
    return earnings.current_eps(earnings.latest_reports(reports))


def forecast_inputs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """group_id, ticker, report_date, eps, revenue (units), dividend, in_roster.

    Forecasts of tickers outside the group's roster are also set aside in ``out_dir``.
    """
    t = Tables(spark, root)
    rows = ingest.forecast_inputs(t.forecasts, t.roster)
    return _write(spark, out_dir, "forecasts", rows, rows.where("not in_roster"))


# Resampling -------------------------------------------------------------------
def quarterly_price_means(spark: SparkSession, root: str) -> DataFrame:
    """ticker, quarter_end, close, dividend: quarterly means, empty quarters kept."""
    return _v(spark, root).quarter_means


def monthly_price_means(spark: SparkSession, root: str) -> DataFrame:
    """ticker, month_end, close, dividend: monthly means, empty months kept."""
    return resample.resample_mean(_v(spark, root).prices, "monthly")


def quarterly_dividends(spark: SparkSession, root: str) -> DataFrame:
    """ticker, quarter_end, payments, dividend_mean, dividend_sum."""
    return resample.quarterly_dividends(_v(spark, root).prices)


def quarterly_last_ratios(spark: SparkSession, root: str) -> DataFrame:
    """ticker, quarter_end and each ratio's last non-null value in the quarter."""
    return resample.resample_last(Tables(spark, root).daily_ratios, "quarterly")


def monthly_last_ratios(spark: SparkSession, root: str) -> DataFrame:
    """ticker, month_end and each ratio's last non-null value in the month."""
    return resample.resample_last(Tables(spark, root).daily_ratios, "monthly")


# Statements -------------------------------------------------------------------
def statement_family(spark: SparkSession, root: str) -> DataFrame:
    """ticker, family, families."""
    return _v(spark, root).families


def routed_income(spark: SparkSession, root: str) -> DataFrame:
    """Current statements of each ticker's own family."""
    return _v(spark, root).routed


def quarterly_ratios_routed(spark: SparkSession, root: str) -> DataFrame:
    """Vendor quarterly ratios of each ticker's statement family."""
    v = _v(spark, root)
    return statements.routed_ratios(v.tables.quarterly_ratios, v.families)


def report_span(spark: SparkSession, root: str) -> DataFrame:
    """ticker, first_report_date, last_report_date, years_available."""
    return _v(spark, root).span


def standard_calendar(spark: SparkSession, root: str) -> DataFrame:
    """ticker, is_standard."""
    return _v(spark, root).calendar


def statement_quarter_prices(spark: SparkSession, root: str) -> DataFrame:
    """ticker, report_date, eps, price, has_price."""
    v = _v(spark, root)
    return statements.statement_quarter_prices(v.routed, v.quarter_means)


def trailing_pe_history(spark: SparkSession, root: str) -> DataFrame:
    """ticker, report_date, price, eps, ttm_eps, ttm_pe over each whole history."""
    v = _v(spark, root)
    return statements.trailing_pe_history(v.routed, v.quarter_means)


# Roster -----------------------------------------------------------------------
def roster_admission(spark: SparkSession, root: str) -> DataFrame:
    """Status, flags and company facts of every distinct roster member."""
    return _v(spark, root).admission


def select_targets(spark: SparkSession, root: str) -> DataFrame:
    """group_id, ticker, evaluate of members flagged for valuation."""
    return _v(spark, root).targets


def peer_pairs(spark: SparkSession, root: str) -> DataFrame:
    """group_id, target, peer, weight_score, weight."""
    return _v(spark, root).pairs


def peer_lists(spark: SparkSession, root: str) -> DataFrame:
    """group_id, target, peers (sorted), weights (map)."""
    v = _v(spark, root)
    return roster.peer_lists(v.targets, v.pairs)


def company_lookup(spark: SparkSession, root: str) -> DataFrame:
    """ticker, found, company_id, company_name, industry_id per roster ticker."""
    t = Tables(spark, root)
    return roster.company_lookup(t.roster, t.companies)


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Companies with industry and sector names."""
    t = Tables(spark, root)
    return roster.company_profiles(t.companies, t.industries)


def companies_by_industry(spark: SparkSession, root: str, industry_id: int = 103) -> DataFrame:
    """Companies of one industry."""
    return roster.companies_by_industry(Tables(spark, root).companies, industry_id)


def group_catalog(spark: SparkSession, root: str) -> DataFrame:
    """group_id, found, user_id, name, years_requested, members."""
    t = Tables(spark, root)
    return roster.group_catalog(t.peer_groups, t.roster)


# Bases and comparables ------------------------------------------------------
def build_quarterly_bases(spark: SparkSession, root: str) -> DataFrame:
    """The bases table per group, member and quarter."""
    return _v(spark, root).bases


def breaking_usage(spark: SparkSession, root: str) -> DataFrame:
    """Current breaking reports marked used or not."""
    return _v(spark, root).breaking_usage


def mean_multiples(spark: SparkSession, root: str) -> DataFrame:
    """group_id, ticker, horizon, basis, mean_pe."""
    return _v(spark, root).mean_multiples


def forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """group_id, ticker, return_window, report_date, aroi."""
    return _v(spark, root).forward_returns


def relative_multiples(spark: SparkSession, root: str) -> DataFrame:
    """group_id, target, peer, report_date, k_qtr, k_ttm."""
    return _v(spark, root).relative_multiples


def outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """group_id, target, peer, basis, report_date, k, z, kept."""
    return _v(spark, root).outlier_flags


def peer_factors(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """group_id, target, peer, horizon, basis, factor, weight."""
    return _v(spark, root, as_of).peer_factors


def target_factors(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """group_id, target, horizon, basis, factor, weight_covered."""
    return _v(spark, root, as_of).target_factors


def comparable_valuation(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Own, peer-mean, weighted and adjusted P/E per target, horizon and basis; written to ``out_dir``."""
    return _write(spark, out_dir, "comparable_valuation", _v(spark, root, as_of).comparable_valuation)


def comparable_valuation_renormalized(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """As comparable_valuation with weights rescaled over peers that have a value."""
    return _v(spark, root, as_of).comparable_valuation_renormalized


def valuation_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Dense, ordered target-by-horizon grid of comparable P/Es."""
    return _v(spark, root, as_of).valuation_report


# Forecasts and fair value ---------------------------------------------------
def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    """group_id, ticker, last_bases_date, next_quarter, usable, forecast_quarters."""
    return _v(spark, root).forecast_coverage


def extended_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast quarters with trailing sums spliced onto the last actuals."""
    return _v(spark, root).extended_forecasts


def valuation_quarters(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """group_id, quarter."""
    return _v(spark, root, as_of).valuation_quarters


def fair_value(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """group_id, target, horizon, quarter, fv_qtr, fv_ttm; written to ``out_dir``."""
    return _write(spark, out_dir, "fair_value", _v(spark, root, as_of).fair_value)


def fair_value_upside(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """group_id, target, horizon, price_date, price, fv_ttm, upside."""
    return _v(spark, root, as_of).fair_value_upside


def fair_value_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Target-by-horizon grid with a fair-value column per basis and quarter."""
    return _v(spark, root, as_of).fair_value_report


# Back-test ------------------------------------------------------------------
def return_signals(spark: SparkSession, root: str) -> DataFrame:
    """Return signals per target, window, horizon and date."""
    return _v(spark, root).return_signals


def peer_signals(spark: SparkSession, root: str) -> DataFrame:
    """Peer signals per pair, horizon and date."""
    return _v(spark, root).peer_signals


def weighted_peer_signals(spark: SparkSession, root: str) -> DataFrame:
    """Score-weighted peer signals per target, horizon and date."""
    return _v(spark, root).weighted_peer_signals


def all_peer_signals(spark: SparkSession, root: str) -> DataFrame:
    """Single and weighted peer signals together."""
    return _v(spark, root).all_peer_signals


def backtest_hit_rates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """n, under, over, hit_rate per pair, return window and horizon; written to ``out_dir``."""
    return _write(spark, out_dir, "backtest_hit_rates", _v(spark, root).backtest_hit_rates)


def hit_rate_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Market-wide hit rates per return window, horizon and peer kind."""
    return _v(spark, root).hit_rate_by_horizon


# Estimates and watchlists -----------------------------------------------------
def symbol_ids(spark: SparkSession, root: str) -> DataFrame:
    """response_id, ticker, symbol_id of every logged symbol response."""
    return estimates.symbol_ids(Tables(spark, root).api_responses)


def estimate_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flattened analyst estimates per ticker and relative period; written to ``out_dir``."""
    return _write(spark, out_dir, "estimates", estimates.estimate_history(Tables(spark, root).api_responses))


def explode_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """group_id, position, ticker of every watchlist piece."""
    return estimates.explode_watchlists(Tables(spark, root).peer_groups)


def watchlist_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimates of every watchlist ticker."""
    t = Tables(spark, root)
    return estimates.watchlist_estimates(
        estimates.explode_watchlists(t.peer_groups), estimates.estimate_history(t.api_responses)
    )


def watchlist_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current daily prices of each group's watchlist tickers."""
    v = _v(spark, root)
    return estimates.watchlist_prices(estimates.explode_watchlists(v.tables.peer_groups), v.prices)


def prices_for_tickers(spark: SparkSession, root: str) -> DataFrame:
    """ticker, price_date, close, dividend: current prices of every ticker admitted to a group.

    The ticker set is the admitted members of all peer groups, i.e. the
    companies the valuation prices; each price row appears once however many
    groups admit its ticker.
    """
    v = _v(spark, root)
    return lookups.prices_for_tickers(v.prices, roster.admitted_members(v.admission))


def ratios_for_tickers(spark: SparkSession, root: str) -> DataFrame:
    """ticker, price_date and the five vendor ratios of every ticker admitted to a group."""
    v = _v(spark, root)
    return lookups.ratios_for_tickers(
        ingest.daily_ratios_current(v.tables.daily_ratios), roster.admitted_members(v.admission)
    )


# Catalog ----------------------------------------------------------------------
def apply_catalog_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The peer-group catalog after applying the change batch; the snapshot is written to ``out_dir``."""
    t = Tables(spark, root)
    return _write(spark, out_dir, "peer_groups", catalog.apply_catalog_changes(t.peer_groups, t.group_changes))


def catalog_change_results(spark: SparkSession, root: str) -> DataFrame:
    """change_id, op, group_id, affected: what each catalog change did."""
    t = Tables(spark, root)
    return catalog.change_results(t.peer_groups, t.group_changes)


# Audits and summaries ---------------------------------------------------------
def price_revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: rows, copies, new keys, revised, unchanged, mean_abs_change."""
    return audits.price_revision_audit(Tables(spark, root).daily_prices)


def income_restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Restated statements with first and latest net income."""
    return audits.income_restatement_audit(Tables(spark, root).income_statements)


def vendor_pe_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Vendor trailing P/E against the computed one per ticker and quarter."""
    v = _v(spark, root)
    return audits.vendor_pe_reconciliation(
        resample.resample_last(v.tables.daily_ratios, "quarterly"),
        statements.trailing_pe_history(v.routed, v.quarter_means),
    )


def industry_pe(spark: SparkSession, root: str) -> DataFrame:
    """industry_id, sector, tickers, mean_ttm_pe."""
    v = _v(spark, root)
    return audits.industry_pe(
        statements.trailing_pe_history(v.routed, v.quarter_means),
        v.tables.companies, v.tables.industries,
    )


def group_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per roster group: member statuses, targets, pairs, usable forecasts, used breaking rows."""
    v = _v(spark, root)
    return audits.group_coverage_report(
        v.tables.roster, v.admission, v.targets, v.pairs, v.forecast_coverage, v.breaking_usage
    )


def export_ticker_subset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the first roster group's market rows as CSV; rows written per dataset and ticker."""
    t = Tables(spark, root)
    target = out_dir or work_path(spark, "export")
    return export.export_ticker_subset(spark, t, export.first_group_tickers(t.roster), target)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Error of past EPS forecasts per group, ticker and quarters looked ahead."""
    v = _v(spark, root)
    return forecasts.forecast_accuracy(v.tables.forecast_history, v.routed)


def forecast_consensus_check(spark: SparkSession, root: str) -> DataFrame:
    """The groups' EPS forecasts beside the web service's consensus."""
    t = Tables(spark, root)
    return forecasts.forecast_consensus_check(
        t.forecasts, t.roster, estimates.estimate_history(t.api_responses)
    )


def quarterly_ratios_last_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Vendor quarterly ratios per ticker, family and calendar quarter, with is_own_family."""
    v = _v(spark, root)
    measures = ("gross_margin", "operating_margin", "net_margin", "return_on_equity", "debt_to_equity")
    last = resample.resample_last(
        v.tables.quarterly_ratios, "quarterly", measures, ("ticker", "family"), "report_date"
    )
    return statements.ratios_by_family(last, v.families)


def published_pe_history(spark: SparkSession, root: str) -> DataFrame:
    """Trailing P/E of every company on every trading day, from statements published by then."""
    v = _v(spark, root)
    last_year = v.tables.daily_prices.agg(F.year(F.max("price_date"))).scalar()
    earnings = published.published_earnings(v.tables.income_statements, v.families)
    return published.published_pe_history(v.prices, earnings, v.families, last_year)


def target_scorecard(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each target's present signal, its past hit rate and its fair-value upside."""
    return _v(spark, root, as_of).target_scorecard


def publish_valuation(
    spark: SparkSession, root: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Write every result table of one date; table_name, group_id, rows."""
    return publish.publish_valuation(spark, root, out_dir or work_path(spark, "published"), as_of)


def total_return_index(spark: SparkSession, root: str) -> DataFrame:
    """ticker, price_date, close, split, total_return: each share's worth with dividends reinvested."""
    return returns.total_return_index(ingest.ingest_daily_prices(Tables(spark, root).daily_prices, ("shares_outstanding",)))


def return_regression(spark: SparkSession, root: str) -> DataFrame:
    """Line of each target's later returns on its P/E relative to each peer."""
    v = _v(spark, root)
    return evidence.return_regression(v.outlier_flags, v.forward_returns)


def hit_rate_confidence(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Market-wide hit rates with the middle 95% of their resampled values."""
    v = _v(spark, root)
    return evidence.hit_rate_confidence(backtest.signal_matches(v.return_signals, v.all_peer_signals), seed)


def roster_ticker_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers that the roster's unknown ones may stand for."""
    v = _v(spark, root)
    return suggestions.roster_ticker_suggestions(v.admission, v.tables.companies, v.tables.roster)


def peer_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten companies outside each target's group with the most similar business descriptions."""
    v = _v(spark, root)
    able = v.families.join(v.calendar.where("is_standard"), "ticker", "left_semi").select("ticker")
    return suggestions.peer_suggestions(v.targets, v.tables.roster, v.tables.companies, able)


def earnings_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Earnings surprises, and how prices moved at the announcement and in the 90 days after."""
    v = _v(spark, root)
    return reactions.earnings_reactions(v.tables.income_statements, v.families, v.tables.forecast_history, v.prices)


def market_screen(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fair value and upside of every company on each horizon, valued against its whole industry."""
    return _v(spark, root, as_of).market_screen


def refresh_valuation(
    spark: SparkSession, root: str, table: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Bring fair values up to date with the latest price delivery; new beside previous values.

    The fair values without that delivery are stored in ``table`` first, a new
    folder by default; then only the groups that it touches are valued.
    """
    t = Tables(spark, root)
    prices = t.daily_prices
    latest = F.col("loaded_at") == F.lit(prices.agg(F.max("loaded_at")).first()[0])
    before = t.replaced(daily_prices=prices.where(~latest))
    table = table or work_path(spark, "fair-values")
    refresh.store_fair_values(spark, Valuation(spark, root, as_of, tables=before).fair_value, table)
    return refresh.refresh_valuation(spark, before, prices.where(latest), table, as_of)
