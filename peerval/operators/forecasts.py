"""Analyst forecasts spliced onto the latest actual quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.constants import FORECAST_REVENUE_UNIT
from peerval.functions import next_quarter_end
from peerval.functions.dates import valuation_quarter
from peerval.operators.statements import trailing_sum

SERIES_KEY = ["group_id", "ticker"]


def forecast_coverage(forecasts: DataFrame, bases: DataFrame) -> DataFrame:
    """Whether each (group, ticker)'s forecasts start right after its last bases row."""
    counts = forecasts.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("forecast_quarters")
    )
    last = bases.groupBy(*SERIES_KEY).agg(F.max("report_date").alias("last_bases_date"))
    covered = counts.join(last, SERIES_KEY, "left").withColumn(
        "next_quarter", next_quarter_end("last_bases_date")
    )
    starts = forecasts.select(
        *SERIES_KEY, F.col("report_date").alias("next_quarter"), F.lit(True).alias("_hit")
    )
    return covered.join(starts, [*SERIES_KEY, "next_quarter"], "left").select(
        *SERIES_KEY, "last_bases_date", "next_quarter",
        F.coalesce("_hit", F.lit(False)).alias("usable"), "forecast_quarters",
    )


def extended_forecasts(coverage: DataFrame, forecasts: DataFrame, bases: DataFrame) -> DataFrame:
    """Forecast quarters with trailing sums over the last three actual quarters.

    The series of a usable (group, ticker) is the dates of its last three
    bases rows plus all its forecast dates.  A bases row's non-null value
    wins over the forecast, cell by cell.  After the trailing sums the first
    three rows by date are dropped.
    """
    usable = coverage.filter(F.col("usable")).select(*SERIES_KEY)
    own_bases = bases.join(usable, SERIES_KEY, "left_semi")
    recent = Window.partitionBy(*SERIES_KEY).orderBy(F.col("report_date").desc())
    last_three = own_bases.withColumn("_rn", F.row_number().over(recent)).filter(
        F.col("_rn") <= 3
    ).select(*SERIES_KEY, "report_date")
    planned = forecasts.join(usable, SERIES_KEY, "left_semi").select(
        *SERIES_KEY, "report_date",
        F.col("eps").alias("f_eps"),
        (F.col("revenue_millions") * F.lit(float(FORECAST_REVENUE_UNIT))).alias("f_revenue"),
        F.col("dividend").alias("f_dividend"),
    )
    actual = own_bases.select(
        *SERIES_KEY, "report_date",
        F.col("eps").alias("a_eps"), F.col("revenue").alias("a_revenue"),
        F.col("dividend").alias("a_dividend"), F.lit(True).alias("is_actual"),
    )
    dates = last_three.union(planned.select(*SERIES_KEY, "report_date")).distinct()
    keys = [*SERIES_KEY, "report_date"]
    series = dates.join(actual, keys, "left").join(planned, keys, "left").select(
        *keys,
        F.coalesce("a_eps", "f_eps").alias("eps"),
        F.coalesce("a_revenue", "f_revenue").alias("revenue"),
        F.coalesce("a_dividend", "f_dividend").alias("dividend"),
        F.coalesce("is_actual", F.lit(False)).alias("is_actual"),
    )
    w = Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    return series.select(
        *keys, "eps", "revenue", "dividend",
        trailing_sum("eps", w).alias("ttm_eps"),
        trailing_sum("revenue", w).alias("ttm_revenue"),
        trailing_sum("dividend", w).alias("ttm_dividend"),
        "is_actual",
        F.row_number().over(w).alias("_pos"),
    ).filter(F.col("_pos") > 3).drop("_pos")


def valuation_quarters(extended: DataFrame, targets: DataFrame, as_of: dt.date | F.Column) -> DataFrame:
    """Per group with a target: its extended forecast dates plus the current valuation quarter."""
    groups = targets.select("group_id").distinct()
    current = groups.select("group_id", valuation_quarter(as_of).alias("quarter"))
    dated = extended.select("group_id", F.col("report_date").alias("quarter")).join(
        groups, "group_id", "left_semi"
    )
    return dated.union(current).distinct()


def _quarter_number(c: str) -> F.Column:
    return F.year(c) * 4 + F.quarter(c)


def forecast_accuracy(history: DataFrame, routed: DataFrame) -> DataFrame:
    """Mean error of each group's past EPS forecasts by the quarters they looked ahead.

    ``quarters_ahead`` counts the quarter ends from the forecast's date up to
    the report date, which is not counted.  The latest forecast made that many
    quarters ahead is the one compared; forecasts made after the quarter are not.
    """
    made = history.filter(
        F.col("eps").isNotNull() & (F.col("forecast_date") <= F.col("report_date"))
    ).withColumn("quarters_ahead", _quarter_number("report_date") - _quarter_number("forecast_date"))
    latest = made.groupBy(*SERIES_KEY, "report_date", "quarters_ahead").agg(
        F.max(F.struct("forecast_date", "eps"))["eps"].alias("planned")
    )
    reported = routed.filter(F.col("eps").isNotNull()).select("ticker", "report_date", "eps")
    error = F.col("planned") - F.col("eps")
    return latest.join(reported, ["ticker", "report_date"]).groupBy(
        *SERIES_KEY, "quarters_ahead"
    ).agg(
        F.count(F.lit(1)).alias("n"), F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
    )


def forecast_consensus_check(
    forecasts: DataFrame, roster: DataFrame, estimates: DataFrame
) -> DataFrame:
    """The groups' own EPS forecasts beside the web service's consensus for the same quarters.

    Only estimates of quarters without an actual count.  ``source`` tells which
    side has the quarter; ``outside`` marks forecasts beyond the consensus range.
    """
    open_quarters = estimates.filter(
        F.col("actual").isNull() & F.col("period_end_date").isNotNull()
    ).groupBy("ticker", F.col("period_end_date").alias("report_date")).agg(
        F.max_by(F.struct("low", "mean", "high"), "sequence").alias("e")
    )
    keys = [*SERIES_KEY, "report_date"]
    consensus = roster.select(*SERIES_KEY).distinct().join(open_quarters, "ticker").select(
        *keys, "e.low", "e.mean", "e.high", F.lit(True).alias("_c")
    )
    own = forecasts.groupBy(*keys).agg(F.max("eps").alias("forecast_eps")).withColumn(
        "_f", F.lit(True)
    )
    both = F.col("_c").isNotNull() & F.col("_f").isNotNull()
    source = F.when(both, "both").when(F.col("_f").isNotNull(), "forecast").otherwise("consensus")
    eps, low, high = F.col("forecast_eps"), F.col("low"), F.col("high")
    outside = F.when(
        eps.isNotNull() & low.isNotNull() & high.isNotNull(), (eps < low) | (eps > high)
    )
    return own.join(consensus, keys, "full").select(
        *keys, source.alias("source"), "forecast_eps", "low", "mean", "high",
        outside.alias("outside"),
    )
