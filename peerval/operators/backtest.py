"""Back-test of the valuation signals against later returns.

A return signal says a target's forward return beat its own trailing mean;
a peer signal says its K sat below its trailing mean (undervalued).  The
hit rate counts how often both agree.  It is in-sample: outliers are judged
on the full history and earnings are dated at period end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.constants import RETURN_WINDOW_YEARS, WEIGHTED_PEERS, YEAR_HORIZONS
from peerval.functions import safe_div

PAIR = ["group_id", "target", "peer"]


def _trailing_means(df: DataFrame, key: list[str], value: str) -> DataFrame:
    """Mean of ``value`` over the last 4h rows, null when fewer exist, as long rows per horizon."""
    w = Window.partitionBy(*key).orderBy("report_date")
    means = []
    for h in range(1, len(YEAR_HORIZONS) + 1):
        frame = w.rowsBetween(-(4 * h - 1), 0)
        mean = F.when(F.count(value).over(frame) == 4 * h, F.avg(value).over(frame))
        means.append(mean.alias(f"_m{h}"))
    wide = df.select(*key, "report_date", value, *means)
    cells = F.array(*[
        F.struct(F.lit(label).alias("horizon"), F.col(f"_m{h}").alias("trailing_mean"))
        for h, label in enumerate(YEAR_HORIZONS, start=1)
    ])
    return wide.select(*key, "report_date", value, F.inline(cells))


def return_signals(returns: DataFrame) -> DataFrame:
    """+1 when a finite-window forward return beats its trailing mean, -1 otherwise."""
    rows = returns.filter(
        F.col("return_window").isin(*RETURN_WINDOW_YEARS) & F.col("aroi").isNotNull()
    )
    means = _trailing_means(rows, ["group_id", "ticker", "return_window"], "aroi")
    signal = F.when(F.col("trailing_mean").isNull(), F.lit(None)).when(
        F.col("aroi") > F.col("trailing_mean"), F.lit(1)
    ).otherwise(F.lit(-1)).cast("int")
    return means.select(
        "group_id", "ticker", "return_window", "horizon", "report_date", "aroi",
        "trailing_mean", signal.alias("signal"),
    )


def _below(k: F.Column, mean: F.Column) -> F.Column:
    return F.when(k.isNull() | mean.isNull(), F.lit(None)).when(k < mean, F.lit(1)).otherwise(
        F.lit(-1)
    ).cast("int")


def peer_signals(flags: DataFrame) -> DataFrame:
    """+1 (undervalued) when a pair's surviving quarterly K is below its trailing mean."""
    rows = flags.filter((F.col("basis") == "qtr") & F.col("kept"))
    means = _trailing_means(rows, PAIR, "k")
    return means.select(
        *PAIR, "horizon", "report_date", "k", "trailing_mean",
        _below(F.col("k"), F.col("trailing_mean")).alias("signal"),
    )


def weighted_peer_signals(signals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score-weighted K and trailing mean over the peers present on each date.

    The mean's denominator is the scores of all present peers, including
    those whose own mean is still null, which pulls it toward zero.
    """
    scored = signals.join(pairs.select(*PAIR, F.col("weight_score").alias("score")), PAIR)
    has_mean = F.col("trailing_mean").isNotNull()
    agg = scored.groupBy("group_id", "target", "horizon", "report_date").agg(
        F.sum("score").alias("_s"),
        F.sum(F.col("score") * F.col("k")).alias("_sk"),
        F.sum(F.when(has_mean, F.col("score") * F.col("trailing_mean"))).alias("_sm"),
        F.count("trailing_mean").alias("_means"),
    )
    k = safe_div("_sk", "_s")
    mean = F.when(F.col("_means") > 0, safe_div("_sm", "_s"))
    return agg.select(
        "group_id", "target", F.lit(WEIGHTED_PEERS).alias("peer"), "horizon", "report_date",
        k.alias("k"), mean.alias("trailing_mean"),
    ).withColumn("signal", _below(F.col("k"), F.col("trailing_mean")))


def all_peer_signals(signals: DataFrame, weighted: DataFrame) -> DataFrame:
    """Single-peer and weighted-peer signals in one table."""
    return signals.unionByName(weighted)


def signal_matches(returns_scored: DataFrame, peer_scored: DataFrame) -> DataFrame:
    """Peer signals ``p`` beside the return signals ``r`` of the same target, horizon and date."""
    r = returns_scored.filter(F.col("signal").isNotNull()).select(
        "group_id", F.col("ticker").alias("target"), "return_window", "horizon", "report_date",
        F.col("signal").alias("r"),
    )
    p = peer_scored.filter(F.col("signal").isNotNull()).select(
        *PAIR, "horizon", "report_date", F.col("signal").alias("p")
    )
    return p.join(r, ["group_id", "target", "horizon", "report_date"])


def backtest_hit_rates(returns_scored: DataFrame, peer_scored: DataFrame) -> DataFrame:
    """How often peer signals and return signals agreed, per pair, window and horizon."""
    agg = signal_matches(returns_scored, peer_scored).groupBy(*PAIR, "return_window", "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("p") == 1) & (F.col("r") == 1)).alias("under"),
        F.count_if((F.col("p") == -1) & (F.col("r") == -1)).alias("over"),
    )
    return agg.withColumn("hit_rate", (F.col("under") + F.col("over")) / F.col("n"))


def peer_kind() -> F.Column:
    """Whether a row is about one peer or all of them, weighted."""
    return F.when(F.col("peer") == WEIGHTED_PEERS, F.lit("weighted")).otherwise(F.lit("single"))


def hit_rate_by_horizon(rates: DataFrame) -> DataFrame:
    """Market-wide hit rate per return window, horizon and peer kind."""
    agg = rates.withColumn("kind", peer_kind()).groupBy("return_window", "horizon", "kind").agg(
        F.count(F.lit(1)).alias("combinations"),
        F.sum("n").alias("n"),
        F.sum("under").alias("under"),
        F.sum("over").alias("over"),
    )
    return agg.withColumn("hit_rate", safe_div(F.col("under") + F.col("over"), F.col("n")))


def renormalized_signals(signals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score-weighted signal of the peers that have a trailing mean; the others are left out."""
    scores = pairs.select(*PAIR, F.col("weight_score").alias("score")).filter("score is not null")
    agg = signals.filter(F.col("trailing_mean").isNotNull()).join(scores, PAIR).groupBy(
        "group_id", "target", "horizon", "report_date"
    ).agg(
        F.sum("score").alias("_s"),
        F.sum(F.col("score") * F.col("k")).alias("_sk"),
        F.sum(F.col("score") * F.col("trailing_mean")).alias("_sm"),
    )
    return agg.filter(F.col("_s") != 0).select(
        "group_id", "target", "horizon", "report_date",
        _below(F.col("_sk") / F.col("_s"), F.col("_sm") / F.col("_s")).alias("signal"),
    )


def target_scorecard(
    targets: DataFrame, weighted: DataFrame, returns_scored: DataFrame, upside: DataFrame
) -> DataFrame:
    """Each target's latest weighted signal, its past hit rate and the fair-value upside.

    One row per target, year horizon and return window, also where nothing is known.
    """
    key = ["group_id", "target", "horizon"]
    grid = targets.select(
        "group_id", F.col("ticker").alias("target"),
        F.explode(F.array(*[F.lit(h) for h in YEAR_HORIZONS])).alias("horizon"),
    ).withColumn("return_window", F.explode(F.array(*[F.lit(w) for w in RETURN_WINDOW_YEARS])))
    latest = weighted.groupBy(*key).agg(
        F.max("report_date").alias("signal_date"), F.max_by("signal", "report_date").alias("signal")
    )
    scored = returns_scored.filter(F.col("signal").isNotNull()).select(
        "group_id", F.col("ticker").alias("target"), "horizon", "return_window", "report_date",
        F.col("signal").alias("r"),
    )
    hits = weighted.join(scored, [*key, "report_date"]).groupBy(*key, "return_window").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("signal") == F.col("r")).cast("int")).alias("hit_rate")
    )
    return (
        grid.join(latest, key, "left").join(hits, [*key, "return_window"], "left")
        .join(upside.select(*key, "upside"), key, "left")
        .select(
            *key, "return_window", "signal_date", "signal",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "hit_rate", "upside",
        )
    )
