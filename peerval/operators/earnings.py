"""One current EPS per group, ticker and quarter from three kinds of reports.

Analysts forecast a quarter, enter its result early when it breaks, and the
vendor publishes the statement last.  Each kind takes the place of the one
before it, and within a kind the latest version wins, so the answer does not
depend on the order in which reports arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.constants import FAMILIES
from peerval.operators.ingest import BREAKING_KEY, statement_eps
from peerval.operators.statements import routed_income, statement_family

REPORT_KEY = ["source", "group_id", "ticker", "family", "report_date"]


def eps_reports(statements: DataFrame, breaking: DataFrame, forecasts: DataFrame) -> DataFrame:
    """All reports in one shape: REPORT_KEY, version (when it was made) and eps.

    Statements have no group and the others no family.  Statements of an
    unknown family are left out.  Works on streams too.
    """
    no_group, no_family = F.lit(None).cast("bigint").alias("group_id"), F.lit(None).cast("string").alias("family")
    published = statements.filter(F.col("family").isin(*FAMILIES)).select(
        F.lit("statement").alias("source"), no_group, "ticker", "family", "report_date",
        F.col("restated_date").cast("timestamp").alias("version"), statement_eps().alias("eps"),
    )
    early = breaking.select(
        F.lit("breaking").alias("source"), "group_id", "ticker", no_family, "report_date",
        F.col("entered_at").alias("version"), "eps",
    )
    forecast = forecasts.select(
        F.lit("forecast").alias("source"), "group_id", "ticker", no_family, "report_date",
        F.col("forecast_date").cast("timestamp").alias("version"), "eps",
    )
    return published.unionByName(early).unionByName(forecast)


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest version of each report; rows of one version are exact copies."""
    return reports.groupBy(*REPORT_KEY).agg(
        F.max("version").alias("version"), F.max_by("eps", "version").alias("eps")
    )


def current_eps(latest: DataFrame) -> DataFrame:
    """group_id, ticker, report_date, source, eps, provisional_eps from ``latest_reports``.

    One row per quarter that a group forecast or reported early.
    ``provisional_eps`` is the early report's, or else the forecast's; ``eps``
    is the statement's once the ticker's own family has one.  A report counts
    by being there, even if its eps is null.
    """
    statements = latest.filter(F.col("source") == "statement")
    published = routed_income(statements, statement_family(statements)).select(
        "ticker", "report_date", F.struct("source", "eps").alias("published")
    )
    best = F.max_by(F.struct("source", "eps"), (F.col("source") == "breaking").cast("int"))
    provisional = latest.filter(F.col("source") != "statement").groupBy(*BREAKING_KEY).agg(best.alias("provisional"))
    current = F.when(F.col("published").isNotNull(), F.col("published")).otherwise(F.col("provisional"))
    return provisional.join(published, ["ticker", "report_date"], "left").select(
        *BREAKING_KEY,
        current["source"].alias("source"),
        current["eps"].alias("eps"),
        F.col("provisional.eps").alias("provisional_eps"),
    )
