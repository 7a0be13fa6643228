"""How share prices moved when earnings were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.operators.ingest import statement_eps

EVENT = ["ticker", "report_date"]
DRIFT_DAYS = 90


def first_reports(statements: DataFrame, families: DataFrame) -> DataFrame:
    """(ticker, report_date, announced, eps) of each statement as it was first published."""
    own = statements.join(families.select("ticker", "family"), ["ticker", "family"], "left_semi")
    report = F.struct("net_income", "shares_diluted", F.coalesce("publish_date", "restated_date").alias("announced"))
    first = own.groupBy(*EVENT).agg(F.min_by(report, "restated_date").alias("w"))
    return first.select(*EVENT, "w.announced", statement_eps("w.").alias("eps"))


def expected_eps(reports: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Mean over groups of each group's last forecast made before the announcement."""
    made = forecasts.where("eps is not null").select(*EVENT, "group_id", "forecast_date", F.col("eps").alias("_eps"))
    before = reports.select(*EVENT, "announced").join(made, EVENT).where("forecast_date < announced")
    latest = before.groupBy(*EVENT, "group_id").agg(F.max_by("_eps", F.struct("forecast_date", "_eps")).alias("_eps"))
    return latest.groupBy(*EVENT).agg(F.avg("_eps").alias("expected_eps"))


def closes_around(reports: DataFrame, prices: DataFrame) -> DataFrame:
    """Closes just before and after each announcement and ``DRIFT_DAYS`` days on.

    Each announcement puts marks between its ticker's prices, and one pass in
    each direction hands every mark the price next to it.  The close after the
    announcement is null if there is none; the one at the end needs a price on
    or after that day and one between the two days.
    """
    end = F.date_add("announced", DRIFT_DAYS)
    mark = lambda name, day, at: F.struct(F.lit(name).alias("mark"), day.alias("day"), F.lit(at).alias("at"))
    marks = reports.where("announced is not null").select(*EVENT, F.inline(F.array(
        mark("before", F.col("announced"), 0), mark("after", F.col("announced"), 2), mark("end", end, 2), mark("reached", end, 0),
    )))
    closes = prices.select("ticker", F.col("price_date").alias("day"), F.lit(1).alias("at"), F.struct("price_date", "close").alias("price"))
    line = marks.unionByName(closes, allowMissingColumns=True)
    past = F.last("price", ignorenulls=True).over(Window.partitionBy("ticker").orderBy("day", "at"))
    coming = F.last("price", ignorenulls=True).over(Window.partitionBy("ticker").orderBy(F.desc("day"), F.desc("at")))
    seen = line.select(*EVENT, "mark", past.alias("past"), coming.alias("coming")).where("mark is not null")
    of = lambda name, c: F.max(F.when(F.col("mark") == name, F.col(c)))
    found = seen.groupBy(*EVENT).agg(of("before", "past").alias("before"), of("after", "coming").alias("after"), of("end", "past").alias("end"), of("reached", "coming").alias("reached"))
    # The last price up to the end is not older than the first one after the announcement if that one is in time.
    in_time = F.col("reached").isNotNull() & (F.col("after.price_date") <= F.col("end.price_date"))
    return found.select(*EVENT, F.col("before.close").alias("before"), F.col("after.close").alias("after"), F.when(in_time, F.col("end.close")).alias("end"))


def earnings_reactions(statements: DataFrame, families: DataFrame, forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Surprise, price reaction and later drift of every first published statement.

    ``reaction`` compares the closes around the announcement, ``drift`` the one
    after it with the last one within 90 days.  What lacks a part is null.
    """
    reports = first_reports(statements, families)
    rows = reports.join(expected_eps(reports, forecasts), EVENT, "left").join(closes_around(reports, prices), EVENT, "left")
    return rows.select(
        *EVENT, "announced", "eps", "expected_eps", (F.col("eps") - F.col("expected_eps")).alias("surprise"),
        (F.col("after") / F.col("before") - 1).alias("reaction"), (F.col("end") / F.col("after") - 1).alias("drift"),
    )
