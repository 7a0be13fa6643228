"""How well relative P/Es explained later returns, and how sure the hit rates are."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.constants import RETURN_WINDOW_YEARS
from peerval.operators.backtest import PAIR, peer_kind

RATE_KEY = ["return_window", "horizon", "kind"]


def return_regression(flags: DataFrame, returns: DataFrame) -> DataFrame:
    """Least-squares line of a target's forward returns on its K against each peer.

    Points are the dates with a surviving quarterly K of the pair and a return
    of the target.  The line is null when all K are equal, r2 also when all
    returns are.  ``expected_return`` is the line's value at the pair's latest K.
    """
    kept = flags.where("kept and basis = 'qtr'").select(*PAIR, "report_date", "k")
    latest = kept.groupBy(*PAIR).agg(F.max("report_date").alias("latest_date"), F.max_by("k", "report_date").alias("latest_k"))
    later = returns.where(F.col("aroi").isNotNull() & F.col("return_window").isin(*RETURN_WINDOW_YEARS)).select(
        "group_id", F.col("ticker").alias("target"), "return_window", "report_date", "aroi"
    )
    line = F.min("k") < F.max("k")
    fits = kept.join(later, ["group_id", "target", "report_date"]).groupBy(*PAIR, "return_window").agg(
        F.count("*").alias("n"),
        F.when(line, F.regr_slope("aroi", "k")).alias("slope"),
        F.when(line, F.regr_intercept("aroi", "k")).alias("intercept"),
        F.when(line & (F.min("aroi") < F.max("aroi")), F.regr_r2("aroi", "k")).alias("r2"),
    )
    expected = F.col("intercept") + F.col("slope") * F.col("latest_k")
    return fits.join(latest, PAIR).select(*fits.columns, "latest_date", "latest_k", expected.alias("expected_return"))


def rate_range(n: np.ndarray, hits: np.ndarray, block: int, rng: np.random.Generator, draws: int) -> tuple[float | None, float | None]:
    """Middle 95% of the hit rate when blocks of consecutive dates are drawn anew from their ring."""
    dates = len(n)
    if dates < 2 * block:
        return None, None
    blocks = math.ceil(dates / block)
    rest = dates - block * (blocks - 1)
    starts = rng.integers(0, dates, (draws, blocks))

    def drawn(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(np.tile(values, 2))))
        of = lambda size: total[size : size + dates] - total[:dates]
        return of(block)[starts[:, :-1]].sum(axis=1) + of(rest)[starts[:, -1]]

    low, high = np.quantile(drawn(hits) / drawn(n), [0.025, 0.975], method="inverted_cdf")
    return float(low), float(high)


def hit_rate_confidence(matches: DataFrame, seed: int = 1, draws: int = 100_000) -> DataFrame:
    """Market-wide hit rates with the range that resampling their dates gives.

    Neighbouring quarters share most of their return window, so whole blocks of
    dates as long as the window are drawn.  The matches are first summed by
    date; a rate then has one row a quarter, and its resampling is one small task.
    """
    by_date = matches.withColumn("kind", peer_kind()).groupBy(*RATE_KEY, "report_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("p") == F.col("r")).alias("hits")
    )

    def resample(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("report_date")
        n, hits = rows["n"].to_numpy(), rows["hits"].to_numpy()
        rng = np.random.default_rng([seed, zlib.crc32("|".join(key).encode())])
        low, high = rate_range(n, hits, 4 * RETURN_WINDOW_YEARS[key[0]], rng, draws)
        columns = [*RATE_KEY, "dates", "n", "hit_rate", "low", "high"]
        return pd.DataFrame([(*key, len(n), n.sum(), hits.sum() / n.sum(), low, high)], columns=columns)

    schema = "return_window string, horizon string, kind string, dates long, n long, hit_rate double, low double, high double"
    return by_date.where(F.col("return_window").isin(*RETURN_WINDOW_YEARS)).groupBy(*RATE_KEY).applyInPandas(resample, schema)
