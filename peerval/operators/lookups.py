"""Set-at-a-time getters: the rows of a daily table for a set of tickers.

A ticker set is a DataFrame with a ``ticker`` column, so one job serves a
single ticker, a watchlist or every valued company alike.  The set is
applied as a semi join: each daily row is kept at most once, whatever the set
repeats, and no column of the set is carried into the result.  Both sides reach
the join straight from their shuffle, so Spark can split a ticker with very
many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _for_tickers(daily: DataFrame, tickers: DataFrame) -> DataFrame:
    return daily.join(tickers.select("ticker"), "ticker", "left_semi")


def prices_for_tickers(prices_current: DataFrame, tickers: DataFrame) -> DataFrame:
    """Current daily prices (ticker, price_date, close, dividend) of the tickers in the set."""
    return _for_tickers(prices_current, tickers).select("ticker", "price_date", "close", "dividend")


def ratios_for_tickers(ratios_current: DataFrame, tickers: DataFrame) -> DataFrame:
    """Current vendor daily ratios of the tickers in the set, every measure kept."""
    return _for_tickers(ratios_current, tickers)
