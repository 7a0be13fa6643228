"""Value every company against its whole industry, without hand-made peer groups.

The relative P/E of two companies is cleaned of outliers pair by pair, so the
work grows with the square of an industry.  The rows don't: each company's P/E
history is one row, histories meet in blocks, and a block returns sums only.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.constants import HORIZONS, OUTLIER_SCALE, OUTLIER_Z, YEAR_HORIZONS
from peerval.functions import safe_div
from peerval.functions.dates import previous_quarter_end_of
from peerval.operators.bases import mean_multiples
from peerval.operators.blocks import in_blocks

EPOCH = dt.date(1970, 1, 1)


def industry_members(companies: DataFrame, industries: DataFrame, families: DataFrame, calendar: DataFrame) -> DataFrame:
    """(group_id, ticker): the companies of each listed industry that report on quarter ends."""
    return (
        companies.select("industry_id", "ticker").distinct()
        .join(industries.select("industry_id"), "industry_id", "left_semi")
        .join(families, "ticker", "left_semi")
        .join(calendar.where("is_standard"), "ticker", "left_semi")
        .select(F.col("industry_id").alias("group_id"), "ticker")
    )


def mean_factors(own: np.ndarray, peers: np.ndarray, days: np.ndarray, end: int, starts: list[int]) -> np.ndarray:
    """Mean P/E of one company relative to each peer, per horizon; NaN where there is none.

    ``own`` has one P/E a day and ``peers`` one row of them for each peer.  The
    outlier rule and the horizons are those of rostered peer groups.
    """
    k = np.where(peers == 0, np.nan, own / peers)
    x = k * OUTLIER_SCALE
    x = np.where(np.abs(x) < 2.0**53, np.trunc(x), x)
    seen = ~np.isnan(k)
    count = np.maximum(seen.sum(1, keepdims=True), 1)
    squares = (x - np.nansum(x, 1, keepdims=True) / count) ** 2
    variance = np.nansum(squares, 1, keepdims=True) / count
    kept = seen & (variance > 0) & (squares <= OUTLIER_Z**2 * (1 + 1e-12) * variance)
    last = len(days) - 1 - np.argmax(kept[:, ::-1], 1)
    columns = [np.where(kept.any(1), k[np.arange(len(k)), last], np.nan)]
    for inside in [(days > start) & (days <= end) for start in starts] + [np.ones(len(days), bool)]:
        used = kept & inside
        columns.append(np.where(used, k, 0).sum(1) / np.where(used.any(1), used.sum(1), np.nan))
    return np.stack(columns, 1)


def _sum_block(as_of: dt.date):
    """Sums over a block's peers, per target and horizon."""
    quarter = previous_quarter_end_of(as_of)
    end = (quarter - EPOCH).days
    starts = [(quarter.replace(year=quarter.year - n) - EPOCH).days for n in range(1, len(YEAR_HORIZONS) + 1)]

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        days = np.unique(np.concatenate([*rows["days"], np.zeros(0, np.int64)]))
        pe = np.full((len(rows), len(days)), np.nan)
        for i, (at, values) in enumerate(zip(rows["days"], rows["pe"])):
            pe[i, np.searchsorted(days, at)] = values
        peer = ~rows["is_target"].to_numpy(bool)
        tickers, means = rows["ticker"].to_numpy(), np.array([np.asarray(x, float) for x in rows["means"]])
        valued, factors, pes = [], [], []
        with np.errstate(all="ignore"):
            for i in np.flatnonzero(~peer):
                others = np.flatnonzero(peer & (tickers != tickers[i]))
                if len(others) and len(days):
                    valued.append(tickers[i])
                    factors.extend(np.nansum(mean_factors(pe[i], pe[others], days, end, starts), 0))
                    pes.extend(np.nansum(means[others], 0))
        return pd.DataFrame({
            "ticker": [t for t in valued for _ in HORIZONS], "horizon": list(HORIZONS) * len(valued),
            "factor": factors, "pe": pes, "group_id": rows["group_id"].iloc[0],
        }).astype({"ticker": object, "horizon": object})

    return sums


def market_screen(members: DataFrame, bases: DataFrame, prices: DataFrame, as_of: dt.date, block: int = 128) -> DataFrame:
    """Fair value and upside of every member on each horizon, all others of its industry being its peers.

    Peers weigh the same.  A company alone in its industry has rows without a
    fair value.  Tasks hold about ``block`` companies beside as many peers.
    """
    means = mean_multiples(bases).where("basis = 'ttm'").groupBy("group_id", "ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("horizon", "mean_pe"))).alias("_m")
    ).select("group_id", "ticker", F.array(*(F.col("_m")[h] for h in HORIZONS)).alias("means"))
    series = bases.groupBy("group_id", "ticker").agg(
        F.collect_list(F.when(F.col("ttm_pe").isNotNull(), F.struct(F.unix_date("report_date").cast("long").alias("day"), "ttm_pe"))).alias("_s")
    ).select("group_id", "ticker", F.col("_s.day").alias("days"), F.col("_s.ttm_pe").alias("pe"))
    histories = series.join(means, ["group_id", "ticker"])
    sums = in_blocks(histories, histories, "group_id", block).groupBy("group_id", "block_row", "block_column").applyInPandas(
        _sum_block(as_of), "ticker string, horizon string, factor double, pe double, group_id long"
    ).groupBy("group_id", "ticker", "horizon").agg(F.sum("factor").alias("factor"), F.sum("pe").alias("pe"))

    sizes = members.groupBy("group_id").agg((F.count("*") - 1).alias("peers"))
    latest = bases.groupBy("group_id", "ticker").agg(F.max("report_date").alias("report_date"), F.max_by("ttm_eps", "report_date").alias("ttm_eps"))
    last_price = prices.where(F.col("price_date") <= F.lit(as_of)).groupBy("ticker").agg(
        F.max("price_date").alias("price_date"), F.max_by("close", "price_date").alias("price")
    )
    rows = members.join(sizes, "group_id").withColumn("horizon", F.explode(F.lit(list(HORIZONS))))
    rows = rows.join(latest, ["group_id", "ticker"], "left").join(sums, ["group_id", "ticker", "horizon"], "left").join(last_price, "ticker", "left")
    # With peers but without any usable P/E the sums are 0, as in rostered groups.
    part = lambda c: safe_div(F.coalesce(c, F.lit(0.0)), F.col("peers"))
    fair = F.col("ttm_eps") * (part("pe") * part("factor"))
    return rows.withColumn("fair_value", fair).select(
        "ticker", F.col("group_id").alias("industry_id"), "horizon", "peers", "report_date", "ttm_eps", "fair_value",
        "price_date", "price", (safe_div("fair_value", "price") - 1).alias("upside"),
    )
