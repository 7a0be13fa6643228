"""Data-quality audits and market-wide summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.functions import finite_or_null, safe_div


def price_revision_audit(prices: DataFrame) -> DataFrame:
    """Per delivery: rows, exact copies, new keys, revised and unchanged rows.

    A row revises its key when an earlier load delivered the key with a
    different close (compared null-safely) than in the latest earlier load.
    """
    key = ["ticker", "price_date"]
    # Copies of a row follow it in this order, so one sort serves to count and to compare.
    order = Window.partitionBy(*key).orderBy("loaded_at", "load_id")
    prev_load = F.lag("load_id").over(order)
    prev_close = F.lag("close").over(order)
    marked = prices.select(
        "load_id", "loaded_at", "close",
        prev_load.isNotNull().alias("_seen"), prev_close.alias("_prev"),
        F.col("load_id").eqNullSafe(prev_load).alias("_copy"),
    )
    same = F.col("close").eqNullSafe(F.col("_prev"))
    compared = F.col("_seen") & ~F.col("_copy")
    revised = compared & ~same

    def positive(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0)

    change = F.when(
        revised & positive("close") & positive("_prev"),
        F.abs(F.col("close") / F.col("_prev") - F.lit(1.0)),
    )
    return marked.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_copy").alias("copies"),
        F.count_if(~F.col("_seen")).alias("new_keys"),
        F.count_if(revised).alias("revised"),
        F.count_if(compared & same).alias("unchanged"),
        F.avg(change).alias("mean_abs_change"),
    )


def income_restatement_audit(statements: DataFrame) -> DataFrame:
    """Statements with more than one restated_date, with first and latest net income."""
    key = ["ticker", "family", "report_date"]
    versions = statements.groupBy(*key, "restated_date").agg(
        F.max("net_income").alias("net_income")
    )
    per_key = versions.groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min_by("net_income", "restated_date").alias("first_net_income"),
        F.max_by("net_income", "restated_date").alias("latest_net_income"),
    )
    return per_key.filter(F.col("versions") > 1).withColumn(
        "change", safe_div("latest_net_income", "first_net_income") - F.lit(1.0)
    )


def vendor_pe_reconciliation(quarter_ratios: DataFrame, trailing: DataFrame) -> DataFrame:
    """The vendor's trailing P/E against the one computed from prices and statements."""
    vendor = quarter_ratios.select("ticker", "quarter_end", F.col("pe_ttm").alias("vendor_pe"))
    computed = trailing.select(
        "ticker", F.col("report_date").alias("quarter_end"), F.col("ttm_pe").alias("computed_pe")
    )
    joined = vendor.join(computed, ["ticker", "quarter_end"])
    rel = safe_div(finite_or_null("computed_pe"), finite_or_null("vendor_pe")) - F.lit(1.0)
    return joined.select("ticker", "quarter_end", "vendor_pe", "computed_pe", rel.alias("rel_diff"))


def industry_pe(trailing: DataFrame, companies: DataFrame, industries: DataFrame) -> DataFrame:
    """Mean of each company's latest trailing P/E per industry."""
    latest = trailing.groupBy("ticker").agg(
        F.max_by("ttm_pe", F.when(F.col("ttm_pe").isNotNull(), F.col("report_date"))).alias("pe")
    ).filter(F.col("pe").isNotNull())
    per_industry = latest.join(companies.select("ticker", "industry_id"), "ticker").groupBy(
        "industry_id"
    ).agg(F.count(F.lit(1)).alias("tickers"), F.avg("pe").alias("mean_ttm_pe"))
    return per_industry.join(
        industries.select("industry_id", "sector"), "industry_id", "left"
    ).select("industry_id", "sector", "tickers", "mean_ttm_pe")


def group_coverage_report(
    roster: DataFrame,
    admission: DataFrame,
    targets: DataFrame,
    pairs: DataFrame,
    coverage: DataFrame,
    usage: DataFrame,
) -> DataFrame:
    """Per roster group: members by status, targets, pairs, usable forecasts, used breaking rows."""
    statuses = ["admitted", "unknown_company", "no_financials", "nonstandard_calendar"]
    members = admission.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.count_if(F.col("status") == s).alias(s) for s in statuses],
    )
    counts = [
        members,
        targets.groupBy("group_id").agg(F.count(F.lit(1)).alias("targets")),
        pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias("pairs")),
        coverage.groupBy("group_id").agg(F.count_if("usable").alias("usable_forecasts")),
        usage.groupBy("group_id").agg(F.count_if("used").alias("breaking_used")),
    ]
    out = roster.select("group_id").distinct()
    for c in counts:
        out = out.join(c, "group_id", "left")
    names = ["members", *statuses, "targets", "pairs", "usable_forecasts", "breaking_used"]
    return out.select(
        "group_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )
