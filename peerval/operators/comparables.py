"""Peer-relative multiples and comparable P/Es.

K is a target's P/E over a peer's P/E in the same quarter.  Per pair, K is
cleaned of outliers, averaged over look-back horizons (peer factors) and
weighted across peers (target factors); the peers' mean P/Es weighted the
same way, times the target factor, give the adjusted comparable P/E.

The pair stages share one hash partitioning on (group_id, target, peer):
every later window and aggregate groups by a superset of those keys, so
the K rows are shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.constants import (
    BASES,
    HORIZON_LATEST,
    HORIZON_MAX,
    HORIZONS,
    OUTLIER_SCALE,
    OUTLIER_Z,
    YEAR_HORIZONS,
)
from peerval.functions import safe_div
from peerval.functions.dates import valuation_quarter
from peerval.operators.bases import unpivot_horizons

PAIR = ["group_id", "target", "peer"]


def relative_multiples(pairs: DataFrame, bases: DataFrame) -> DataFrame:
    """K on both bases per pair and date, over the union of both tickers' dates.

    Each pair is split into its two sides and joined to the bases once; the
    sides then meet again in one aggregation per (pair, date).
    """
    sides = pairs.select(
        *PAIR,
        F.explode(F.array(
            F.struct(F.lit(True).alias("is_target"), F.col("target").alias("ticker")),
            F.struct(F.lit(False).alias("is_target"), F.col("peer").alias("ticker")),
        )).alias("side"),
    ).select(*PAIR, "side.is_target", "side.ticker")
    pe = bases.select("group_id", "ticker", "report_date", "qtr_pe", "ttm_pe")
    rows = sides.join(pe, ["group_id", "ticker"]).repartition(*PAIR)

    def side(is_target: bool, c: str) -> F.Column:
        return F.max(F.when(F.col("is_target") == F.lit(is_target), F.col(c)))

    per_date = rows.groupBy(*PAIR, "report_date").agg(
        side(True, "qtr_pe").alias("t_qtr"), side(False, "qtr_pe").alias("p_qtr"),
        side(True, "ttm_pe").alias("t_ttm"), side(False, "ttm_pe").alias("p_ttm"),
    )
    return per_date.select(
        *PAIR, "report_date",
        safe_div("t_qtr", "p_qtr").alias("k_qtr"),
        safe_div("t_ttm", "p_ttm").alias("k_ttm"),
    )


def long_k(k: DataFrame) -> DataFrame:
    """One row per pair, basis and date with a non-null K."""
    cells = F.array(
        F.struct(F.lit("qtr").alias("basis"), F.col("k_qtr").alias("k")),
        F.struct(F.lit("ttm").alias("basis"), F.col("k_ttm").alias("k")),
    )
    return k.select(*PAIR, "report_date", F.inline(cells)).filter(F.col("k").isNotNull())


def outlier_flags(k: DataFrame) -> DataFrame:
    """z-score of each pair's K on each basis, and whether it is kept (z <= 2).

    ``x = trunc(K * 10000)``; mean and population standard deviation of x
    over the pair's whole history, first the mean and then the mean squared
    distance from it, so that K of any size counts.  The keep test allows for
    rounding in its last digits.  A pair without variance (a single row
    included) keeps nothing and has null z.
    """
    scaled = F.col("k") * F.lit(float(OUTLIER_SCALE))
    # From 2^53 on every double is whole.
    x = F.when(F.abs(scaled) < F.lit(float(2**53)), scaled.try_cast("bigint").cast("double")).otherwise(scaled)
    w = Window.partitionBy(*PAIR, "basis")
    rows = long_k(k).withColumn("_x", x)
    centred = rows.withColumn("_dev", F.col("_x") - F.avg("_x").over(w))
    stats = centred.withColumn("_var", F.avg(F.col("_dev") * F.col("_dev")).over(w))
    spread = F.col("_var") > 0
    z = F.when(spread, F.abs("_dev") / F.sqrt("_var"))
    limit = F.lit(OUTLIER_Z * OUTLIER_Z * (1 + 1e-12)) * F.col("_var")
    kept = F.coalesce(spread & (F.col("_dev") * F.col("_dev") <= limit), F.lit(False))
    return stats.select(*PAIR, "basis", "report_date", "k", z.alias("z"), kept.alias("kept"))


def peer_factors(flags: DataFrame, pairs: DataFrame, as_of: dt.date | F.Column) -> DataFrame:
    """Mean surviving K per pair, basis and horizon, with the peer's weight.

    '00 year' is K on the latest surviving date; 'nn year' averages
    survivors dated in (end - nn years, end], end being the last quarter end
    before ``as_of`` (a date range, unlike the row counts of mean P/Es);
    'max year' averages all survivors.  Every pair gets all 24 rows.
    """
    end = valuation_quarter(as_of)
    survivors = flags.filter(F.col("kept"))
    date = F.col("report_date")
    aggs = [F.max_by("k", "report_date").alias("f_latest")]
    for n in range(1, len(YEAR_HORIZONS) + 1):
        in_range = (date > F.add_months(end, -12 * n)) & (date <= end)
        aggs.append(F.avg(F.when(in_range, F.col("k"))).alias(f"f_{n}"))
    aggs.append(F.avg("k").alias("f_max"))
    per_pair = survivors.groupBy(*PAIR, "basis").agg(*aggs)
    grid = pairs.select(*PAIR, "weight", F.explode(F.array(*[F.lit(b) for b in BASES])).alias("basis"))
    wide = grid.join(per_pair, [*PAIR, "basis"], "left")
    entries = (
        [(HORIZON_LATEST, "f_latest")]
        + [(h, f"f_{n}") for n, h in enumerate(YEAR_HORIZONS, start=1)]
        + [(HORIZON_MAX, "f_max")]
    )
    cells = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(c).alias("factor")) for h, c in entries
    ])
    return wide.select(*PAIR, "basis", "weight", F.inline(cells)).select(
        *PAIR, "horizon", "basis", "factor", "weight"
    )


def _weighted(value: str, weight: str = "weight") -> tuple[F.Column, F.Column]:
    """Sum of weight * value and sum of weight over rows where both exist."""
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    return (
        F.sum(F.when(both, F.col(weight) * F.col(value))),
        F.sum(F.when(both, F.col(weight))),
    )


def target_factors(factors: DataFrame) -> DataFrame:
    """Weighted sum of peer factors per target, horizon and basis, not renormalised."""
    total, covered = _weighted("factor")
    return factors.groupBy("group_id", "target", "horizon", "basis").agg(
        F.coalesce(total, F.lit(0.0)).alias("factor"),
        F.coalesce(covered, F.lit(0.0)).alias("weight_covered"),
    )


def _target_grid(targets: DataFrame) -> DataFrame:
    return targets.select(
        "group_id",
        F.col("ticker").alias("target"),
        F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon"),
    ).withColumn("basis", F.explode(F.array(*[F.lit(b) for b in BASES])))


def _peer_pe(pairs: DataFrame, multiples: DataFrame) -> DataFrame:
    """Each pair's peer mean P/E on every horizon and basis, null when absent."""
    grid = pairs.select("group_id", "target", "peer", "weight").withColumn(
        "horizon", F.explode(F.array(*[F.lit(h) for h in HORIZONS]))
    ).withColumn("basis", F.explode(F.array(*[F.lit(b) for b in BASES])))
    pe = multiples.select(
        "group_id", F.col("ticker").alias("peer"), "horizon", "basis", F.col("mean_pe").alias("pe")
    )
    return grid.join(pe, ["group_id", "peer", "horizon", "basis"], "left")


def comparable_valuation(
    targets: DataFrame,
    pairs: DataFrame,
    multiples: DataFrame,
    factors: DataFrame,
    renormalize: bool = False,
) -> DataFrame:
    """Own, peer-mean, weighted and adjusted P/E per target, horizon and basis.

    Without renormalising, peers lacking a value add nothing to the weighted
    sums, an all-null sum is 0, and stale peers therefore pull values toward
    zero.  With ``renormalize`` the weights are rescaled over the peers that
    have a value, for the P/E and for the target factor alike.
    """
    key = ["group_id", "target", "horizon", "basis"]
    total, covered = _weighted("pe")
    peer = _peer_pe(pairs, multiples).groupBy(*key).agg(
        F.avg("pe").alias("peer_mean_pe"), total.alias("_wsum"), covered.alias("_wcov"),
        F.lit(True).alias("_has_peers"),
    )
    own = multiples.select(
        "group_id", F.col("ticker").alias("target"), "horizon", "basis", F.col("mean_pe").alias("own_pe")
    )
    grid = _target_grid(targets).join(own, key, "left").join(peer, key, "left")
    if renormalize:
        ftotal, fcovered = _weighted("factor")
        factor = factors.groupBy(*key).agg(safe_div(ftotal, fcovered).alias("_factor"))
        joined = grid.join(factor, key, "left")
        weighted = safe_div("_wsum", "_wcov")
        return joined.select(
            *key, "own_pe", "peer_mean_pe", weighted.alias("weighted_pe"),
            (weighted * F.col("_factor")).alias("adjusted_pe"),
        )
    factor = target_factors(factors).select(*key, F.col("factor").alias("_factor"))
    joined = grid.join(factor, key, "left")
    has_peers = F.coalesce("_has_peers", F.lit(False))
    weighted = F.when(has_peers, F.coalesce("_wsum", F.lit(0.0)))
    return joined.select(
        *key, "own_pe",
        F.when(has_peers, F.col("peer_mean_pe")).alias("peer_mean_pe"),
        weighted.alias("weighted_pe"),
        (weighted * F.col("_factor")).alias("adjusted_pe"),
        F.when(has_peers, F.coalesce("_wcov", F.lit(0.0))).alias("weight_covered"),
    )
