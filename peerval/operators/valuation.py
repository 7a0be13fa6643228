"""Fair values per share and the valuation reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.constants import HORIZONS
from peerval.functions import safe_div
from peerval.functions.dates import previous_quarter_end_of


def _adjusted_by_horizon(comparables: DataFrame) -> DataFrame:
    return comparables.groupBy("group_id", "target", "horizon").agg(
        F.max(F.when(F.col("basis") == "qtr", F.col("adjusted_pe"))).alias("adj_qtr"),
        F.max(F.when(F.col("basis") == "ttm", F.col("adjusted_pe"))).alias("adj_ttm"),
    )


def fair_value(
    targets: DataFrame,
    quarters: DataFrame,
    bases: DataFrame,
    extended: DataFrame,
    comparables: DataFrame,
) -> DataFrame:
    """Fair value per target, horizon and valuation quarter on both bases.

    EPS comes from the target's bases row for the quarter when one exists
    (even if its EPS is null), else from its extended forecast row, else it
    is null.  ``fv_ttm = ttm_eps * adjusted ttm P/E``;
    ``fv_qtr = eps * adjusted qtr P/E * 4``.
    """
    keys = ["group_id", "target", "quarter"]
    rows = targets.select("group_id", F.col("ticker").alias("target")).join(quarters, "group_id")
    actual = bases.select(
        "group_id", F.col("ticker").alias("target"), F.col("report_date").alias("quarter"),
        F.col("eps").alias("b_eps"), F.col("ttm_eps").alias("b_ttm"), F.lit(True).alias("_b"),
    )
    planned = extended.select(
        "group_id", F.col("ticker").alias("target"), F.col("report_date").alias("quarter"),
        F.col("eps").alias("f_eps"), F.col("ttm_eps").alias("f_ttm"),
    )
    has_actual = F.col("_b").isNotNull()
    eps = rows.join(actual, keys, "left").join(planned, keys, "left").select(
        *keys,
        F.when(has_actual, F.col("b_eps")).otherwise(F.col("f_eps")).alias("eps"),
        F.when(has_actual, F.col("b_ttm")).otherwise(F.col("f_ttm")).alias("ttm_eps"),
    )
    adjusted = _adjusted_by_horizon(comparables)
    return eps.join(adjusted, ["group_id", "target"]).select(
        "group_id", "target", "horizon", "quarter",
        (F.col("eps") * F.col("adj_qtr") * F.lit(4.0)).alias("fv_qtr"),
        (F.col("ttm_eps") * F.col("adj_ttm")).alias("fv_ttm"),
    )


def latest_prices(prices_current: DataFrame, tickers: DataFrame, as_of: dt.date) -> DataFrame:
    """The latest current close of each listed ticker dated at or before ``as_of``."""
    dated = prices_current.filter(F.col("price_date") <= F.lit(as_of))
    latest = F.max_by(F.struct("price_date", "close"), "price_date")
    newest = dated.groupBy("ticker").agg(latest.alias("p"))
    return newest.join(tickers, "ticker", "left_semi").select(
        "ticker", "p.price_date", F.col("p.close").alias("price")
    )


def fair_value_upside(
    targets: DataFrame, values: DataFrame, prices_current: DataFrame, as_of: dt.date
) -> DataFrame:
    """Latest close against the trailing fair value at the current valuation quarter."""
    end = previous_quarter_end_of(as_of)
    grid = targets.select(
        "group_id", F.col("ticker").alias("target"),
        F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon"),
    )
    prices = latest_prices(prices_current, targets.select("ticker").distinct(), as_of)
    current = values.filter(F.col("quarter") == F.lit(end)).select(
        "group_id", "target", "horizon", "fv_ttm"
    )
    joined = grid.join(
        prices.withColumnRenamed("ticker", "target"), "target", "left"
    ).join(current, ["group_id", "target", "horizon"], "left")
    return joined.select(
        "group_id", "target", "horizon", "price_date", "price", "fv_ttm",
        (safe_div("fv_ttm", "price") - F.lit(1.0)).alias("upside"),
    )


def horizon_rank() -> F.Column:
    """Position 1 to 12 of the horizon label in report order."""
    rank = F.lit(None).cast("int")
    for pos, h in reversed(list(enumerate(HORIZONS, start=1))):
        rank = F.when(F.col("horizon") == h, F.lit(pos)).otherwise(rank)
    return rank


def valuation_report(targets: DataFrame, comparables: DataFrame) -> DataFrame:
    """Dense target-by-horizon grid of the comparable P/Es, one column per basis and measure."""
    grid = targets.select(
        "group_id", F.col("ticker").alias("target"),
        F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon"),
    )
    measures = [("own_pe", "own"), ("peer_mean_pe", "peer_mean"), ("weighted_pe", "weighted"),
                ("adjusted_pe", "adjusted")]
    aggs = [
        F.max(F.when(F.col("basis") == basis, F.col(src))).alias(f"{name}_{basis}_pe")
        for basis in ("qtr", "ttm") for src, name in measures
    ]
    wide = comparables.groupBy("group_id", "target", "horizon").agg(*aggs)
    return (
        grid.join(wide, ["group_id", "target", "horizon"], "left")
        .withColumn("rank", horizon_rank())
        .select("group_id", "target", "horizon", "rank", *[a for a in wide.columns[3:]])
        .orderBy("group_id", "target", "rank")
    )


def fair_value_report(values: DataFrame, quarters: DataFrame) -> DataFrame:
    """Target-by-horizon grid with one fair-value column per basis and valuation quarter.

    Column names are ``fv_qtr_YYYY_MM_DD`` and ``fv_ttm_YYYY_MM_DD``.
    ``quarters`` are the valuation quarters, a few dates that name the columns.
    """
    label = F.date_format("quarter", "yyyy_MM_dd")
    names = sorted(r[0] for r in quarters.select(label).distinct().collect() if r[0])
    labelled = values.withColumn("_q", label)
    wide = labelled.groupBy("group_id", "target", "horizon").pivot("_q", names).agg(
        F.first("fv_qtr").alias("fv_qtr"), F.first("fv_ttm").alias("fv_ttm")
    )
    renamed = wide
    for c in wide.columns[3:]:
        quarter, measure = c.split("_fv_")
        renamed = renamed.withColumnRenamed(c, f"fv_{measure}_{quarter}")
    ordered = sorted(renamed.columns[3:], key=lambda c: (c[7:], c[:6]))
    return (
        renamed.withColumn("rank", horizon_rank())
        .select("group_id", "target", "horizon", "rank", *ordered)
        .orderBy("group_id", "target", "rank")
    )
