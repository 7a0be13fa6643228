"""Calendar resampling of daily series into quarters or months.

Periods are labelled by their last day.  Empty periods between a ticker's
first and last observation are kept as rows with null measures, generated
from each bucket and the next one, so no calendar table is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.functions import nan_to_null
from peerval.functions.dates import period_end, period_months


def fill_empty_periods(
    buckets: DataFrame, key: list[str], label: str, months: int, measures: list[str]
) -> DataFrame:
    """Add null rows for periods missing between consecutive buckets of a key.

    ``buckets`` holds one row per key and period end ``label``.  Each bucket
    emits itself plus the missing periods up to the next bucket of its key.
    """
    w = Window.partitionBy(*key).orderBy(label)
    with_next = buckets.withColumn("_next", F.lead(label).over(w))
    start = F.trunc(F.col(label), "month")
    next_start = F.trunc(F.col("_next"), "month")
    missing = (F.months_between(next_start, start) / months - 1).cast("int")
    steps = F.when(missing >= 1, F.sequence(F.lit(1), missing)).otherwise(
        F.array().cast("array<int>")
    )
    expanded = with_next.withColumn("_step", F.explode(F.concat(F.array(F.lit(0)), steps)))
    first = F.col("_step") == 0
    return expanded.select(
        *key,
        F.when(first, F.col(label))
        .otherwise(F.last_day(F.add_months(F.trunc(F.col(label), "month"), F.col("_step") * months)))
        .alias(label),
        *[F.when(first, F.col(m)).alias(m) for m in measures],
    )


def resample_mean(
    daily: DataFrame,
    period: str = "quarterly",
    measures: tuple[str, ...] = ("close", "dividend"),
    key: tuple[str, ...] = ("ticker",),
    date_col: str = "price_date",
    label: str | None = None,
    totals: tuple[str, ...] = (),
) -> DataFrame:
    """Mean of each measure per key and calendar period, nulls skipped.

    A quarter with two dividend payments gets their mean, not their sum,
    unless ``totals`` names the measure.
    ``period`` is 'quarterly', 'q', 'monthly' or 'm' in any case.
    """
    months = period_months(period)
    label = label or ("quarter_end" if months == 3 else "month_end")
    buckets = daily.groupBy(*key, period_end(date_col, period).alias(label)).agg(
        *[(F.sum(m) if m in totals else F.avg(m)).alias(m) for m in measures]
    )
    return fill_empty_periods(buckets, list(key), label, months, list(measures))


def resample_last(
    daily: DataFrame,
    period: str = "quarterly",
    measures: tuple[str, ...] = ("market_cap", "pe_ttm", "ps_ttm", "pb", "ev_to_ebitda"),
    key: tuple[str, ...] = ("ticker",),
    date_col: str = "price_date",
    label: str | None = None,
) -> DataFrame:
    """Each measure's value on the latest date of the period where it is not null.

    NaN counts as null; infinite and negative values are kept.  Each measure
    is chosen separately, so one row can mix values of different days.
    """
    months = period_months(period)
    label = label or ("quarter_end" if months == 3 else "month_end")
    clean = daily.select(*key, date_col, *[nan_to_null(m).alias(m) for m in measures])
    aggs = [
        F.max_by(F.col(m), F.when(F.col(m).isNotNull(), F.col(date_col))).alias(m)
        for m in measures
    ]
    buckets = clean.groupBy(*key, period_end(date_col, period).alias(label)).agg(*aggs)
    return fill_empty_periods(buckets, list(key), label, months, list(measures))


def quarterly_dividends(prices_current: DataFrame) -> DataFrame:
    """Dividend payments per ticker and quarter: count, mean and sum."""
    paid = prices_current.filter(F.col("dividend").isNotNull())
    return paid.groupBy("ticker", period_end("price_date", "q").alias("quarter_end")).agg(
        F.count("dividend").cast("int").alias("payments"),
        F.avg("dividend").alias("dividend_mean"),
        F.sum("dividend").alias("dividend_sum"),
    )
