"""Peer-group rosters: admission, targets, peer pairs and company lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.constants import TARGET_FLAGS
from peerval.functions import safe_div

ADMITTED = "admitted"


def is_target_flag(evaluate: F.Column) -> F.Column:
    """True when the flag, lower-cased but not trimmed, is y or yes; null is false."""
    return F.coalesce(F.lower(evaluate).isin(*TARGET_FLAGS), F.lit(False))


def roster_admission(
    roster: DataFrame,
    companies: DataFrame,
    families: DataFrame,
    calendar: DataFrame,
    span: DataFrame,
) -> DataFrame:
    """Admit or reject each distinct (group_id, ticker) of the roster.

    Reasons are checked in order: unknown company, no financials (no
    statement family), non-standard calendar.  Admitted rows carry company
    facts, family and reporting span; rejected rows carry nulls there.
    Rows sharing (group_id, ticker) are copies, so any one represents them.
    """
    members = roster.dropDuplicates(["group_id", "ticker"]).select(
        "group_id", "ticker", "weight_score", "evaluate"
    )
    facts = (
        companies.select("ticker", "company_name", "industry_id", F.lit(True).alias("_known"))
        .join(families.select("ticker", "family"), "ticker", "left")
        .join(calendar, "ticker", "left")
        .join(span, "ticker", "left")
    )
    joined = members.join(facts, "ticker", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_company"))
        .when(F.col("family").isNull(), F.lit("no_financials"))
        .when(~F.coalesce("is_standard", F.lit(False)), F.lit("nonstandard_calendar"))
        .otherwise(F.lit(ADMITTED))
    )
    admitted = F.col("status") == ADMITTED
    kept = ["company_name", "industry_id", "family", "first_report_date", "last_report_date",
            "years_available"]
    return joined.withColumn("status", status).select(
        "group_id",
        "ticker",
        "status",
        "weight_score",
        "evaluate",
        (admitted & is_target_flag(F.col("evaluate"))).alias("is_target"),
        *[F.when(admitted, F.col(c)).alias(c) for c in kept],
    )


def admitted_members(admission: DataFrame) -> DataFrame:
    """Admitted members of each group."""
    return admission.filter(F.col("status") == ADMITTED)


def select_targets(admission: DataFrame) -> DataFrame:
    """Admitted members flagged for valuation."""
    return admission.filter(F.col("is_target")).select("group_id", "ticker", "evaluate")


def peer_pairs(admission: DataFrame) -> DataFrame:
    """Each target with every other admitted member of its group, and the peer's weight.

    ``weight`` is the peer's score over the sum of the target's peer scores
    (the target's own score excluded); null scores are skipped and a zero or
    null sum gives null weights.  Groups are bounded rosters, so the
    self-join on group_id grows with members squared per group only.
    """
    members = admitted_members(admission)
    targets = members.filter(F.col("is_target")).select("group_id", F.col("ticker").alias("target"))
    peers = members.select(
        "group_id", F.col("ticker").alias("peer"), "weight_score"
    )
    pairs = targets.join(peers, "group_id").filter(F.col("target") != F.col("peer"))
    total = F.sum("weight_score").over(Window.partitionBy("group_id", "target"))
    return pairs.select(
        "group_id", "target", "peer", "weight_score",
        safe_div(F.col("weight_score"), total).alias("weight"),
    )


def peer_lists(targets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per target, its peers sorted by code point and a map of their weights."""
    lists = pairs.groupBy("group_id", "target").agg(
        F.array_sort(F.collect_list("peer")).alias("peers"),
        F.map_from_entries(F.collect_list(F.struct("peer", "weight"))).alias("weights"),
    )
    base = targets.select("group_id", F.col("ticker").alias("target"))
    return base.join(lists, ["group_id", "target"], "left").select(
        "group_id",
        "target",
        F.coalesce("peers", F.array().cast("array<string>")).alias("peers"),
        F.coalesce("weights", F.create_map().cast("map<string,double>")).alias("weights"),
    )


def company_lookup(roster: DataFrame, companies: DataFrame) -> DataFrame:
    """Company attributes of every distinct roster ticker, or nulls when unknown."""
    tickers = roster.select("ticker").distinct()
    found = companies.select(
        "ticker", "company_id", "company_name", "industry_id", F.lit(True).alias("found")
    )
    return tickers.join(found, "ticker", "left").select(
        "ticker",
        F.coalesce("found", F.lit(False)).alias("found"),
        "company_id",
        "company_name",
        "industry_id",
    )


def company_profiles(companies: DataFrame, industries: DataFrame) -> DataFrame:
    """Every company with its industry and sector names."""
    return companies.join(industries, "industry_id", "left").select(
        "ticker", "company_id", "company_name", "industry_id", "sector", "industry"
    )


def companies_by_industry(companies: DataFrame, industry_id: int = 103) -> DataFrame:
    """Companies whose industry_id equals ``industry_id``."""
    return companies.filter(F.col("industry_id") == F.lit(industry_id)).select(
        "ticker", "company_id", "company_name", "industry_id"
    )


def group_catalog(peer_groups: DataFrame, roster: DataFrame) -> DataFrame:
    """Every group named in the catalog or a roster, with its entry and member count."""
    ids = peer_groups.select("group_id").union(roster.select("group_id")).distinct()
    entries = peer_groups.select(
        "group_id", "user_id", "name", "years_requested", F.lit(True).alias("found")
    )
    counts = roster.select("group_id", "ticker").distinct().groupBy("group_id").agg(
        F.count(F.lit(1)).alias("members")
    )
    return ids.join(entries, "group_id", "left").join(counts, "group_id", "left").select(
        "group_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        "user_id",
        "name",
        "years_requested",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
    )
