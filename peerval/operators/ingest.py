"""Current-row selection over delivered vendor files and hand-entered inputs.

Vendors re-deliver rows (revisions, late loads, exact copies); analysts
correct their entries.  These operators turn each input into one current
row per business key and set aside the rows that cannot be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.constants import FAMILIES, FORECAST_REVENUE_UNIT
from peerval.functions import nan_to_null, safe_div

PRICE_KEY = ["ticker", "price_date"]
STATEMENT_KEY = ["ticker", "family", "report_date"]
BREAKING_KEY = ["group_id", "ticker", "report_date"]


def close_problem(close: F.Column) -> F.Column:
    """Why a delivered close cannot be used, or null when it can."""
    return (
        F.when(close.isNull(), F.lit("close_null"))
        .when(F.isnan(close), F.lit("close_nan"))
        .when(close <= 0, F.lit("close_not_positive"))
    )


def ingest_daily_prices(
    prices: DataFrame, also: tuple[str, ...] = (), dealt_by: tuple[str, ...] = ()
) -> DataFrame:
    """One current row per (ticker, price_date) from every delivered row.

    Unusable closes (null, NaN, not positive) never win.  Among usable rows
    the latest ``loaded_at`` wins, ties going to the larger ``load_id``.
    ``revisions`` counts the key's other distinct usable deliveries; rows of
    one load and key are exact copies, so a delivery is a distinct load_id.
    ``also`` names further columns to take from the winning row.  ``dealt_by``
    names columns that follow from the key; they are kept, and rows are dealt to
    tasks by them instead of the key.

    The table is shuffled and sorted once: counting distinct loads and choosing
    the winner both follow the order of the key and its loads.
    """
    usable = prices.filter(close_problem(F.col("close")).isNull())
    winner = F.max_by(
        F.struct("close", "dividend", "load_id", *also), F.struct("loaded_at", "load_id")
    )
    key = [*dealt_by, *PRICE_KEY]
    return (
        usable.select(*key, "load_id", "loaded_at", "close", "dividend", *also)
        .repartition(*(dealt_by or PRICE_KEY))
        .groupBy(*key)
        .agg(winner.alias("w"), (F.count_distinct("load_id") - 1).cast("int").alias("revisions"))
        .select(*key, "w.close", "w.dividend", "w.load_id", "revisions", *(f"w.{c}" for c in also))
    )


def quarantined_prices(prices: DataFrame) -> DataFrame:
    """Delivered price rows whose close is unusable, with the reason."""
    reason = close_problem(F.col("close"))
    return prices.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def statement_versions(statements: DataFrame) -> DataFrame:
    """One row per version (restated_date) of each statement of the three known families.

    Rows of one version are exact copies.
    """
    known = statements.filter(F.col("family").isin(*FAMILIES))
    return (
        known.select(*STATEMENT_KEY, "restated_date", "revenue", "net_income", "shares_diluted")
        .repartition(*STATEMENT_KEY)
        .groupBy(*STATEMENT_KEY, "restated_date")
        .agg(
            F.max("revenue").alias("revenue"),
            F.max("net_income").alias("net_income"),
            F.max("shares_diluted").alias("shares_diluted"),
        )
    )


def statement_eps(prefix: str = "") -> F.Column:
    """Net income per diluted share; null without shares."""
    return safe_div(f"{prefix}net_income", f"{prefix}shares_diluted")


def ingest_income_statements(statements: DataFrame) -> DataFrame:
    """One current statement per (ticker, family, report_date).

    Only the three known families are read; the latest ``restated_date``
    wins, and ``restatements`` counts the key's earlier versions.
    """
    winner = F.max_by(F.struct("revenue", "net_income", "shares_diluted"), "restated_date")
    current = statement_versions(statements).groupBy(*STATEMENT_KEY).agg(
        winner.alias("w"), (F.count(F.lit(1)) - 1).cast("int").alias("restatements")
    )
    return current.select(
        *STATEMENT_KEY,
        "w.revenue",
        "w.net_income",
        "w.shares_diluted",
        statement_eps("w.").alias("eps"),
        "restatements",
    )


def quarantined_statements(statements: DataFrame) -> DataFrame:
    """Statement rows of a family other than normal, bank or insurance."""
    known = F.col("family").isin(*FAMILIES)
    return statements.filter(~F.coalesce(known, F.lit(False))).withColumn(
        "reason", F.lit("unknown_family")
    )


def daily_ratios_current(ratios: DataFrame) -> DataFrame:
    """Vendor daily ratios, one row per (ticker, price_date), NaN as null.

    Rows sharing a key are exact copies, so keeping any one is exact.
    """
    measures = [c for c in ratios.columns if c not in PRICE_KEY]
    return ratios.dropDuplicates(PRICE_KEY).select(
        *PRICE_KEY, *[nan_to_null(c).alias(c) for c in measures]
    )


def current_breaking_reports(breaking: DataFrame) -> DataFrame:
    """Latest entry per (group_id, ticker, report_date); ``corrections`` counts the rest."""
    latest = F.max_by(F.struct("eps", "revenue", "dividend", "entered_at"), "entered_at")
    return (
        breaking.groupBy(*BREAKING_KEY)
        .agg(latest.alias("w"), (F.count(F.lit(1)) - 1).cast("int").alias("corrections"))
        .select(*BREAKING_KEY, "w.eps", "w.revenue", "w.dividend", "w.entered_at", "corrections")
    )


def forecast_inputs(forecasts: DataFrame, roster: DataFrame) -> DataFrame:
    """Forecasts with revenue in units, flagged when the group's roster lists the ticker."""
    listed = roster.select("group_id", "ticker").distinct().withColumn("in_roster", F.lit(True))
    return forecasts.join(listed, ["group_id", "ticker"], "left").select(
        "group_id",
        "ticker",
        "report_date",
        "eps",
        (F.col("revenue_millions") * F.lit(float(FORECAST_REVENUE_UNIT))).alias("revenue"),
        "dividend",
        F.coalesce("in_roster", F.lit(False)).alias("in_roster"),
    )
