"""Statement-family routing and statement-derived facts per ticker.

A ticker's statements come from one family only: the first of normal, bank
and insurance whose income table holds it.  Its quarterly ratios are taken
from that same family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.constants import FAMILIES
from peerval.functions import is_quarter_end, safe_div


def statement_family(statements: DataFrame) -> DataFrame:
    """The family each ticker's statements are read from, and how many it has."""
    known = statements.filter(F.col("family").isin(*FAMILIES))
    flags = [F.max(F.when(F.col("family") == f, 1).otherwise(0)).alias(f) for f in FAMILIES]
    per_ticker = known.groupBy("ticker").agg(*flags)
    chosen = F.when(F.col(FAMILIES[0]) == 1, F.lit(FAMILIES[0]))
    for fam in FAMILIES[1:]:
        chosen = chosen.when(F.col(fam) == 1, F.lit(fam))
    return per_ticker.select(
        "ticker",
        chosen.alias("family"),
        sum(F.col(f) for f in FAMILIES).cast("int").alias("families"),
    )


def routed_income(current_statements: DataFrame, families: DataFrame) -> DataFrame:
    """Current statements of each ticker's own family; a second family is left out."""
    return current_statements.join(
        families.select("ticker", "family"), ["ticker", "family"], "left_semi"
    )


def routed_ratios(quarterly_ratios: DataFrame, families: DataFrame) -> DataFrame:
    """Vendor quarterly ratios of each ticker's statement family only."""
    return quarterly_ratios.join(
        families.select("ticker", "family"), ["ticker", "family"], "left_semi"
    )


def ratios_by_family(quarter_ratios: DataFrame, families: DataFrame) -> DataFrame:
    """Quarterly ratios of every family, marked where it is the ticker's own."""
    own = families.select("ticker", "family", F.lit(True).alias("_own"))
    return quarter_ratios.join(own, ["ticker", "family"], "left").withColumn(
        "is_own_family", F.coalesce("_own", F.lit(False))
    ).drop("_own")


def report_span(routed: DataFrame) -> DataFrame:
    """First and last report date per ticker and the whole years between them."""
    return (
        routed.groupBy("ticker")
        .agg(
            F.min("report_date").alias("first_report_date"),
            F.max("report_date").alias("last_report_date"),
        )
        .withColumn(
            "years_available",
            F.floor(F.datediff("last_report_date", "first_report_date") / 365).cast("int"),
        )
    )


def standard_calendar(companies: DataFrame, statements: DataFrame, routed: DataFrame) -> DataFrame:
    """Whether every report date of a ticker's own family is a calendar quarter end.

    Covers every ticker of companies or of the statements; one without
    statements of a known family is not standard.
    """
    tickers = companies.select("ticker").union(statements.select("ticker")).distinct()
    standard = routed.groupBy("ticker").agg(
        F.bool_and(is_quarter_end("report_date")).alias("is_standard")
    )
    return tickers.join(standard, "ticker", "left").select(
        "ticker", F.coalesce("is_standard", F.lit(False)).alias("is_standard")
    )


def statement_quarter_prices(routed: DataFrame, quarter_means: DataFrame) -> DataFrame:
    """Every routed statement quarter with its quarterly mean close, priced or not."""
    buckets = quarter_means.select(
        "ticker",
        F.col("quarter_end").alias("report_date"),
        F.col("close").alias("price"),
        F.lit(True).alias("has_price"),
    )
    return routed.join(buckets, ["ticker", "report_date"], "left").select(
        "ticker",
        "report_date",
        "eps",
        "price",
        F.coalesce("has_price", F.lit(False)).alias("has_price"),
    )


def trailing_sum(c: str, w: Window, rows: int = 4) -> F.Column:
    """Sum of ``c`` over this and the previous ``rows - 1`` rows; null unless all exist."""
    frame = w.rowsBetween(-(rows - 1), 0)
    return F.when(F.count(c).over(frame) == rows, F.sum(c).over(frame))


def trailing_pe_history(routed: DataFrame, quarter_means: DataFrame) -> DataFrame:
    """Trailing twelve-month EPS and P/E of every priced statement quarter.

    Rows, not calendar time, define the four-quarter window, so a gap in the
    statements lets a sum span five quarters.
    """
    buckets = quarter_means.select(
        "ticker", F.col("quarter_end").alias("report_date"), F.col("close").alias("price")
    )
    priced = routed.join(buckets, ["ticker", "report_date"], "inner")
    w = Window.partitionBy("ticker").orderBy("report_date")
    return priced.select(
        "ticker", "report_date", "price", "eps", trailing_sum("eps", w).alias("ttm_eps")
    ).withColumn("ttm_pe", safe_div("price", "ttm_eps"))
