"""Quarterly earnings bases per peer group and member.

For each admitted member of each group: statement quarters aligned with
quarterly mean prices, limited to the group's requested history, extended by
at most one hand-entered breaking quarter, then trailing sums and P/E
ratios.  The order matters: limit, append, then sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.constants import HORIZON_LATEST, HORIZON_MAX, YEAR_HORIZONS
from peerval.functions import next_quarter_end, safe_div
from peerval.operators.statements import trailing_sum

SERIES_KEY = ["group_id", "ticker"]
BASES_COLUMNS = [
    "group_id", "ticker", "report_date", "price", "eps", "revenue", "dividend",
    "ttm_eps", "ttm_revenue", "ttm_dividend", "qtr_pe", "ttm_pe", "is_breaking",
]


def aligned_quarters(routed: DataFrame, quarter_means: DataFrame) -> DataFrame:
    """Every routed statement quarter of a ticker with its price bucket, if any.

    ``has_bucket`` tells the quarters found in both (used with a history
    limit) from statement-only quarters (used when all history is requested).
    """
    buckets = quarter_means.select(
        "ticker",
        F.col("quarter_end").alias("report_date"),
        F.col("close").alias("price"),
        F.col("dividend").alias("bucket_dividend"),
        F.lit(True).alias("has_bucket"),
    )
    return routed.select("ticker", "report_date", "eps", "revenue").join(
        buckets, ["ticker", "report_date"], "left"
    ).withColumn("has_bucket", F.coalesce("has_bucket", F.lit(False)))


def build_quarterly_bases(
    members: DataFrame,
    peer_groups: DataFrame,
    routed: DataFrame,
    quarter_means: DataFrame,
    breaking_current: DataFrame,
) -> DataFrame:
    """The bases table: one row per (group_id, ticker, report_date).

    ``members`` are admitted roster rows.  A group's ``years_requested`` of
    -1 or 0 (or none) keeps every statement quarter, priced or not;
    otherwise only quarters with a price bucket, the latest ``4 * years`` of
    them.  The breaking row is the next quarter end after the last kept row
    when it has a price bucket and the group entered a report for it.
    """
    years = peer_groups.select("group_id", "years_requested")
    member_keys = members.select(*SERIES_KEY).join(years, "group_id", "left").withColumn(
        "limit_rows", F.when(F.col("years_requested") > 0, F.col("years_requested") * 4)
    )
    series = aligned_quarters(routed, quarter_means)
    joined = member_keys.join(series, "ticker").filter(
        F.col("limit_rows").isNull() | F.col("has_bucket")
    )
    latest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.col("report_date").desc())
    kept = joined.withColumn("_rn", F.row_number().over(latest_first)).filter(
        F.col("limit_rows").isNull() | (F.col("_rn") <= F.col("limit_rows"))
    )
    actual = kept.select(
        *SERIES_KEY, "report_date", "price", "eps", "revenue",
        F.col("bucket_dividend").alias("dividend"), F.lit(False).alias("is_breaking"),
    )

    last = kept.filter(F.col("_rn") == 1).select(
        *SERIES_KEY, next_quarter_end("report_date").alias("report_date")
    )
    buckets = quarter_means.select(
        "ticker", F.col("quarter_end").alias("report_date"), F.col("close").alias("price")
    )
    reports = breaking_current.select(*SERIES_KEY, "report_date", "eps", "revenue", "dividend")
    breaking = (
        last.join(reports, [*SERIES_KEY, "report_date"])
        .join(buckets, ["ticker", "report_date"])
        .select(
            *SERIES_KEY, "report_date", "price", "eps", "revenue", "dividend",
            F.lit(True).alias("is_breaking"),
        )
    )

    rows = actual.unionByName(breaking).withColumn(
        "dividend", F.coalesce("dividend", F.lit(0.0))
    )
    w = Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    with_ttm = rows.select(
        *SERIES_KEY, "report_date", "price", "eps", "revenue", "dividend",
        trailing_sum("eps", w).alias("ttm_eps"),
        trailing_sum("revenue", w).alias("ttm_revenue"),
        trailing_sum("dividend", w).alias("ttm_dividend"),
        "is_breaking",
    )
    return with_ttm.select(
        *SERIES_KEY, "report_date", "price", "eps", "revenue", "dividend",
        "ttm_eps", "ttm_revenue", "ttm_dividend",
        safe_div(safe_div("price", "eps"), F.lit(4.0)).alias("qtr_pe"),
        safe_div("price", "ttm_eps").alias("ttm_pe"),
        "is_breaking",
    )


def breaking_usage(breaking_current: DataFrame, bases: DataFrame) -> DataFrame:
    """Each current breaking report, marked used when a bases series ends with it."""
    used = bases.filter(F.col("is_breaking")).select(
        *SERIES_KEY, "report_date", F.lit(True).alias("used")
    )
    return breaking_current.join(used, [*SERIES_KEY, "report_date"], "left").select(
        *SERIES_KEY, "report_date", "eps", "revenue", "dividend",
        F.coalesce("used", F.lit(False)).alias("used"),
    )


def mean_multiples(bases: DataFrame) -> DataFrame:
    """Mean quarterly and trailing P/E of each series over the twelve horizons.

    '00 year' is the last row's value even if null; 'nn year' averages the
    non-null values of the last 4*nn rows (rows, not calendar time); 'max
    year' averages all.  Outliers are kept.
    """
    rn = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(F.col("report_date").desc()))
    ranked = bases.select(*SERIES_KEY, "report_date", "qtr_pe", "ttm_pe", rn.alias("_rn"))
    aggs, entries = [], []
    for basis in ("qtr", "ttm"):
        pe = F.col(f"{basis}_pe")
        aggs.append(F.max_by(pe, "report_date").alias(f"{basis}_latest"))
        entries.append((HORIZON_LATEST, basis, f"{basis}_latest"))
        for n, horizon in enumerate(YEAR_HORIZONS, start=1):
            aggs.append(F.avg(F.when(F.col("_rn") <= 4 * n, pe)).alias(f"{basis}_{n}"))
            entries.append((horizon, basis, f"{basis}_{n}"))
        aggs.append(F.avg(pe).alias(f"{basis}_max"))
        entries.append((HORIZON_MAX, basis, f"{basis}_max"))
    wide = ranked.groupBy(*SERIES_KEY).agg(*aggs)
    return unpivot_horizons(wide, SERIES_KEY, entries, "mean_pe")


def unpivot_horizons(
    wide: DataFrame, key: list[str], entries: list[tuple[str, str, str]], value: str
) -> DataFrame:
    """Turn (horizon, basis, column) triples of a wide row into long rows."""
    cells = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(b).alias("basis"), F.col(c).cast("double").alias(value))
        for h, b, c in entries
    ])
    return wide.select(*key, F.inline(cells))
