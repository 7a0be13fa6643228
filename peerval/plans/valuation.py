"""The valuation pipeline over one folder of input tables.

``Valuation`` builds each stage lazily, once, and shares it between the
stages that read it.  Stages read by several later ones -- quarterly mean
prices, routed statements, the roster admission and the bases table -- are
written once per run under the shared checkpoint folder and read back.
That cuts the plans, keeps the raw deliveries from being scanned again by
every consumer, and lets a lost executor recompute from a written table
instead of from the raw files.  The current price and statement tables are
not written: each is as large as its raw deliveries and is read by one
later stage in a run, so a copy would cost a full write for no reuse.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from peerval.constants import DEFAULT_AS_OF
from peerval.operators import (
    backtest,
    bases,
    comparables,
    forecasts,
    ingest,
    resample,
    returns,
    roster,
    screen,
    statements,
    valuation,
)
from peerval.session import apply_session_conf, materialize
from peerval.sources.tables import Tables


class Valuation:
    """All stages of peer valuation over the tables under ``root``, or over ``tables``.

    ``dividends`` says how a quarter's payments count in the bases: by their
    "mean" or their "sum".
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.date = DEFAULT_AS_OF,
        fmt: str = "parquet",
        write_intermediate: bool = True,
        tables: Tables | None = None,
        dividends: str = "mean",
    ):
        apply_session_conf(spark)
        self.spark = spark
        self.tables = tables or Tables(spark, root, fmt)
        self.dividends = dividends
        self.as_of = as_of
        self.write_intermediate = write_intermediate

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self.write_intermediate:
            return materialize(df, self.spark, name)
        return df

    # Current inputs -------------------------------------------------------
    @cached_property
    def prices(self) -> DataFrame:
        return ingest.ingest_daily_prices(self.tables.daily_prices)

    @cached_property
    def statements(self) -> DataFrame:
        return ingest.ingest_income_statements(self.tables.income_statements)

    @cached_property
    def breaking(self) -> DataFrame:
        return ingest.current_breaking_reports(self.tables.breaking_reports)

    @cached_property
    def member_prices(self) -> DataFrame:
        """Current prices of the tickers that a roster names; the others are dropped before the shuffle."""
        tickers = self.tables.roster.select("ticker").distinct()
        return ingest.ingest_daily_prices(self.tables.daily_prices.join(tickers, "ticker", "left_semi"))

    @cached_property
    def member_means(self) -> DataFrame:
        totals = ("dividend",) if self.dividends == "sum" else ()
        return self._keep(resample.resample_mean(self.member_prices, "quarterly", totals=totals), "member_means")

    @cached_property
    def quarter_means(self) -> DataFrame:
        return self._keep(resample.resample_mean(self.prices, "quarterly"), "quarter_means")

    # Statements and roster ------------------------------------------------
    @cached_property
    def families(self) -> DataFrame:
        return statements.statement_family(self.tables.income_statements)

    @cached_property
    def routed(self) -> DataFrame:
        return self._keep(statements.routed_income(self.statements, self.families), "routed")

    @cached_property
    def span(self) -> DataFrame:
        return statements.report_span(self.routed)

    @cached_property
    def calendar(self) -> DataFrame:
        return statements.standard_calendar(
            self.tables.companies, self.tables.income_statements, self.routed
        )

    @cached_property
    def admission(self) -> DataFrame:
        return self._keep(
            roster.roster_admission(
                self.tables.roster, self.tables.companies, self.families, self.calendar, self.span
            ),
            "admission",
        )

    @cached_property
    def targets(self) -> DataFrame:
        return roster.select_targets(self.admission)

    @cached_property
    def pairs(self) -> DataFrame:
        return roster.peer_pairs(self.admission)

    # Bases ------------------------------------------------------------------
    @cached_property
    def bases(self) -> DataFrame:
        df = bases.build_quarterly_bases(
            roster.admitted_members(self.admission),
            self.tables.peer_groups,
            self.routed,
            self.member_means,
            self.breaking,
        )
        return self._keep(df, "bases")

    @cached_property
    def breaking_usage(self) -> DataFrame:
        return bases.breaking_usage(self.breaking, self.bases)

    @cached_property
    def mean_multiples(self) -> DataFrame:
        return bases.mean_multiples(self.bases)

    @cached_property
    def forward_returns(self) -> DataFrame:
        return returns.forward_returns(self.bases, self.targets)

    # Comparables --------------------------------------------------------
    @cached_property
    def relative_multiples(self) -> DataFrame:
        return comparables.relative_multiples(self.pairs, self.bases)

    @cached_property
    def outlier_flags(self) -> DataFrame:
        return comparables.outlier_flags(self.relative_multiples)

    @cached_property
    def peer_factors(self) -> DataFrame:
        return comparables.peer_factors(self.outlier_flags, self.pairs, self.as_of)

    @cached_property
    def target_factors(self) -> DataFrame:
        return comparables.target_factors(self.peer_factors)

    @cached_property
    def comparable_valuation(self) -> DataFrame:
        return comparables.comparable_valuation(
            self.targets, self.pairs, self.mean_multiples, self.peer_factors
        )

    @cached_property
    def comparable_valuation_renormalized(self) -> DataFrame:
        return comparables.comparable_valuation(
            self.targets, self.pairs, self.mean_multiples, self.peer_factors, renormalize=True
        )

    @cached_property
    def market_screen(self) -> DataFrame:
        """Every company against its industry, over all history and without early reports."""
        t = self.tables
        members = self._keep(screen.industry_members(t.companies, t.industries, self.families, self.calendar), "industry_members")
        series = bases.build_quarterly_bases(members, t.peer_groups.limit(0), self.routed, self.quarter_means, self.breaking.limit(0))
        return screen.market_screen(members, self._keep(series, "industry_bases"), self.prices, self.as_of)

    # Forecasts and fair value ------------------------------------------
    @cached_property
    def forecasts(self) -> DataFrame:
        return self.tables.forecasts

    @cached_property
    def forecast_coverage(self) -> DataFrame:
        return forecasts.forecast_coverage(self.forecasts, self.bases)

    @cached_property
    def extended_forecasts(self) -> DataFrame:
        return forecasts.extended_forecasts(
            self.forecast_coverage, self.forecasts, self.bases
        )

    @cached_property
    def valuation_quarters(self) -> DataFrame:
        return forecasts.valuation_quarters(self.extended_forecasts, self.targets, self.as_of)

    @cached_property
    def fair_value(self) -> DataFrame:
        return valuation.fair_value(
            self.targets, self.valuation_quarters, self.bases, self.extended_forecasts,
            self.comparable_valuation,
        )

    @cached_property
    def fair_value_upside(self) -> DataFrame:
        return valuation.fair_value_upside(self.targets, self.fair_value, self.member_prices, self.as_of)

    @cached_property
    def valuation_report(self) -> DataFrame:
        return valuation.valuation_report(self.targets, self.comparable_valuation)

    @cached_property
    def fair_value_report(self) -> DataFrame:
        return valuation.fair_value_report(self.fair_value, self.valuation_quarters)

    # Back-test ------------------------------------------------------------
    @cached_property
    def return_signals(self) -> DataFrame:
        return backtest.return_signals(self.forward_returns)

    @cached_property
    def written_flags(self) -> DataFrame:
        """K and its outlier flags, written once for the single and the weighted signals."""
        return self._keep(self.outlier_flags, "outlier_flags")

    @cached_property
    def peer_signals(self) -> DataFrame:
        return backtest.peer_signals(self.written_flags)

    @cached_property
    def weighted_peer_signals(self) -> DataFrame:
        return backtest.weighted_peer_signals(self.peer_signals, self.pairs)

    @cached_property
    def all_peer_signals(self) -> DataFrame:
        return backtest.all_peer_signals(self.peer_signals, self.weighted_peer_signals)

    @cached_property
    def backtest_hit_rates(self) -> DataFrame:
        return backtest.backtest_hit_rates(self.return_signals, self.all_peer_signals)

    @cached_property
    def target_scorecard(self) -> DataFrame:
        return backtest.target_scorecard(
            self.targets, backtest.renormalized_signals(self.peer_signals, self.pairs),
            self.return_signals, self.fair_value_upside,
        )

    @cached_property
    def hit_rate_by_horizon(self) -> DataFrame:
        return backtest.hit_rate_by_horizon(self.backtest_hit_rates)
