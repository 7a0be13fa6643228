"""peerval: peer-relative equity valuation as Spark DataFrame jobs.

From daily prices, quarterly income statements, analyst peer rosters and
forecasts, the package derives quarterly earnings bases, trailing P/E
multiples, peer-relative multiples (K), outlier-filtered peer factors,
comparable P/Es and fair values, and back-tests how often the resulting
under- and overvaluation signals agreed with later returns.

Every stage is a pure function from DataFrames to DataFrames; peer groups,
tickers and horizons are columns, so one job values a whole market.
"""

from peerval.plans.valuation import Valuation

__all__ = ["Valuation"]
