"""Trailing P/E as it could be known on each trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.functions import safe_div


def published_earnings(statements: DataFrame, families: DataFrame) -> DataFrame:
    """Trailing EPS of each ticker from every day on which a statement was published or restated.

    A statement version is known from its ``restated_date`` on.  ``ttm_eps`` sums
    the four latest report dates known then, each in its latest version; it is
    null unless all four have an EPS.  ``known_until`` is the next such day.
    A ticker's distinct versions are few (its quarters and their restatements),
    so one window can gather them.
    """
    own = statements.join(families.select("ticker", "family"), ["ticker", "family"], "left_semi")
    versions = own.filter("restated_date is not null").groupBy(
        "ticker", "report_date", "restated_date"
    ).agg(F.max("net_income").alias("income"), F.max("shares_diluted").alias("shares"))
    version = F.struct("report_date", "restated_date", safe_div("income", "shares").alias("eps"))
    by_day = Window.partitionBy("ticker").orderBy("restated_date")
    so_far = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = versions.select(
        "ticker", "restated_date", F.collect_list(version).over(so_far).alias("known")
    ).dropDuplicates(["ticker", "restated_date"])
    newest = known.withColumn("known", F.reverse(F.array_sort("known")))
    current = F.filter(
        "known", lambda v, i: (i == 0) | (F.get("known", i - 1)["report_date"] != v["report_date"])
    )
    last = newest.withColumn("last", F.slice(current, 1, 4))
    complete = (F.size("last") == 4) & F.forall("last", lambda v: v["eps"].isNotNull())
    total = F.aggregate("last", F.lit(0.0), lambda s, v: s + v["eps"])
    return last.select(
        "ticker", F.col("restated_date").alias("known_from"),
        F.lead("restated_date").over(by_day).alias("known_until"),
        F.get("last", F.lit(0))["report_date"].alias("report_date"),
        F.when(complete, total).alias("ttm_eps"),
    )


def published_pe_history(
    prices_current: DataFrame, earnings: DataFrame, families: DataFrame, last_year: F.Column
) -> DataFrame:
    """Close over the trailing EPS known on that day, for every ticker with statements.

    Earnings are repeated for each year in which they held, up to ``last_year``,
    so prices meet them by ticker and year and no ticker's history is one group.
    """
    from_year = F.year("known_from")
    to_year = F.greatest(from_year, F.coalesce(F.year("known_until"), last_year))
    held = earnings.withColumn("year", F.explode(F.sequence(from_year, to_year))).alias("e")
    priced = prices_current.join(families.select("ticker"), "ticker", "left_semi").select(
        "ticker", "price_date", "close", F.year("price_date").alias("year")
    ).alias("p")
    same = (
        (F.col("p.ticker") == F.col("e.ticker")) & (F.col("p.year") == F.col("e.year"))
        & (F.col("price_date") >= F.col("known_from"))
        & (F.col("known_until").isNull() | (F.col("price_date") < F.col("known_until")))
    )
    return priced.join(held, same, "left").select(
        "p.ticker", "price_date", "close", "report_date", "ttm_eps",
        safe_div("close", "ttm_eps").alias("pe"),
    )
