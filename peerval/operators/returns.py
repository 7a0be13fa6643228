"""Returns with dividends: forward from every bases quarter, and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.constants import RETURN_WINDOW_MAX, RETURN_WINDOW_YEARS
from peerval.functions import finite_or_null, safe_div

SERIES_KEY = ["group_id", "ticker"]


def annualised(end_value: F.Column, start_price: F.Column, years: F.Column) -> F.Column:
    """``(end_value / start_price) ** (1 / years) - 1``, null unless finite."""
    growth = safe_div(end_value, start_price)
    return finite_or_null(F.pow(growth, F.lit(1.0) / years) - F.lit(1.0))


def forward_returns(bases: DataFrame, targets: DataFrame) -> DataFrame:
    """Forward returns of every target's bases rows over each return window.

    For n years the window is the 4n rows starting at this one:
    ``((last price + the 4n dividends) / this price) ** (1/n) - 1``, null
    unless all 4n rows exist and are priced.  'Max Year' applies the same
    formula over the whole series with n = rows / 4, on its first row only.
    Frame bounds are literals, so each window is its own column of one
    shared Window node.
    """
    rows = bases.join(
        targets.select("group_id", "ticker"), SERIES_KEY, "left_semi"
    ).select(*SERIES_KEY, "report_date", "price", "dividend")
    w = Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    cols = []
    for label, n in RETURN_WINDOW_YEARS.items():
        span = 4 * n
        frame = w.rowsBetween(0, span - 1)
        value = F.when(
            F.count("price").over(frame) == span,
            annualised(
                F.lead("price", span - 1).over(w) + F.sum("dividend").over(frame),
                F.col("price"),
                F.lit(float(n)),
            ),
        )
        cols.append((label, value))
    whole = Window.partitionBy(*SERIES_KEY)
    length = F.count(F.lit(1)).over(whole)
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.when(
        (F.row_number().over(w) == 1) & (F.count("price").over(whole) == length),
        annualised(
            F.last("price").over(everything) + F.sum("dividend").over(whole),
            F.col("price"),
            length / F.lit(4.0),
        ),
    )
    cols.append((RETURN_WINDOW_MAX, full))
    wide = rows.select(
        *SERIES_KEY, "report_date", *[v.alias(f"_r{i}") for i, (_, v) in enumerate(cols)]
    )
    cells = F.array(*[
        F.struct(F.lit(label).alias("return_window"), F.col(f"_r{i}").alias("aroi"))
        for i, (label, _) in enumerate(cols)
    ])
    return wide.select(*SERIES_KEY, "report_date", F.inline(cells)).select(
        *SERIES_KEY, "return_window", "report_date", "aroi"
    )


def total_return_index(prices: DataFrame) -> DataFrame:
    """Worth of one unit put into each share on its first day, dividends reinvested.

    ``prices`` are current rows with shares_outstanding.  A jump in the number
    of shares counts as a split if it is by a quarter up or a fifth down at
    least and the price moves against it, to within a tenth; so new shares
    issued without a matching price drop are none.  A ticker has one row a
    day at most, so its series stays small enough for one window.
    """
    w = Window.partitionBy("ticker").orderBy("price_date")
    known = lambda c: F.when(~F.isnan(c) & (c > 0), c)
    shares, before = F.col("shares_outstanding"), F.lag("close").over(w)
    ratio = known(shares) / F.lag(known(shares)).over(w)
    jump = (ratio >= 1.25) | (ratio <= 0.8)
    rows = prices.select("ticker", "price_date", "close", "dividend", before.alias("_before"), ratio.alias("_ratio"), jump.alias("_jump"))
    matched = F.abs(F.col("close") * F.col("_ratio") - F.col("_before")) <= 0.1 * F.col("_before")
    split = F.when(F.col("_jump") & matched, F.col("_ratio")).otherwise(F.lit(1.0))
    growth = F.col("split") * (F.col("close") + F.coalesce("dividend", F.lit(0.0))) / F.col("_before")
    return rows.withColumn("split", split).withColumn("_growth", F.coalesce(growth, F.lit(1.0))).select(
        "ticker", "price_date", "close", "split", F.product("_growth").over(w).alias("total_return")
    )
