"""Logged responses of the analyst-estimates web service, and watchlists.

Bodies are parsed with ``try_parse_json`` into Spark's VARIANT type, which
rejects truncated or non-JSON bodies as a whole; nested values are then
read with ``try_variant_get`` so a malformed leaf becomes null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Item names of the estimates body, one per measure of a relative period.
ITEM_COUNT = "eps_normalized_num_of_estimates"
ITEM_LOW = "eps_normalized_consensus_low"
ITEM_MEAN = "eps_normalized_consensus_mean"
ITEM_HIGH = "eps_normalized_consensus_high"
ITEM_ACTUAL = "eps_normalized_actual"

ESTIMATE_COLUMNS = [
    "ticker", "sequence", "period_end_date", "period_type", "fiscal_quarter", "fiscal_year",
    "calendar_quarter", "calendar_year", "num_estimates", "low", "high", "mean", "actual",
]


def parsed(responses: DataFrame) -> DataFrame:
    """Responses with their body parsed, or a null ``doc`` when it is not valid JSON."""
    return responses.withColumn("doc", F.try_parse_json("body"))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a valid JSON body."""
    return parsed(responses).filter((F.col("status") == 200) & F.col("doc").isNotNull())


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Responses set aside, with the reason: a status other than 200, or invalid JSON."""
    reason = F.when(F.col("status") != 200, F.lit("status")).when(
        F.col("doc").isNull(), F.lit("invalid_json")
    )
    return parsed(responses).withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    ).drop("doc")


def id_of(doc: F.Column) -> F.Column:
    """``data.id`` as a 64-bit integer, written as a string or a number; else null."""
    return F.try_variant_get(doc, "$.data.id", "string").try_cast("bigint")


def symbol_ids(responses: DataFrame) -> DataFrame:
    """The numeric symbol id read from every logged symbol response."""
    rows = parsed(responses.filter(F.col("endpoint") == "symbol"))
    return rows.select(
        "response_id", "ticker",
        F.when(F.col("status") == 200, id_of(F.col("doc"))).alias("symbol_id"),
    )


def latest_usable(responses: DataFrame) -> DataFrame:
    """The latest usable response per (ticker, endpoint), by fetched_at then response_id."""
    latest = F.max_by("body", F.struct("fetched_at", "response_id"))
    return (
        usable_responses(responses)
        .groupBy("ticker", "endpoint")
        .agg(latest.alias("body"))
        .withColumn("doc", F.try_parse_json("body"))
    )


def _first_value(periods: F.Column) -> F.Column:
    """The first list element's ``dataitemvalue`` of a period entry, as a number."""
    return F.try_variant_get(periods, "$[0].dataitemvalue", "string").try_cast("double")


def flatten_estimates(latest: DataFrame) -> DataFrame:
    """One row per ticker and relative period present under the analyst-count item."""
    ids = latest.filter(F.col("endpoint") == "symbol").select(
        "ticker", id_of(F.col("doc")).alias("symbol_id")
    ).filter(F.col("symbol_id").isNotNull())
    bodies = latest.filter(F.col("endpoint") == "estimates").select("ticker", "doc")
    by_symbol = F.try_variant_get(F.col("doc"), "$.estimates", "map<string,variant>")
    items = ids.join(bodies, "ticker").select(
        "ticker",
        F.try_element_at(by_symbol, F.col("symbol_id").cast("string")).alias("items"),
    )

    def item(name: str) -> F.Column:
        return F.try_variant_get(F.col("items"), f"$.{name}", "map<string,variant>")

    periods = items.select(
        "ticker",
        item(ITEM_LOW).alias("_low"), item(ITEM_MEAN).alias("_mean"),
        item(ITEM_HIGH).alias("_high"), item(ITEM_ACTUAL).alias("_actual"),
        F.explode(item(ITEM_COUNT)).alias("_key", "_count"),
    )
    first = F.col("_count")

    def field(path: str, kind: str) -> F.Column:
        return F.try_variant_get(first, f"$[0].period.{path}", kind)

    def measure(name: str) -> F.Column:
        return _first_value(F.try_element_at(F.col(name), F.col("_key")))

    end = F.substring(field("periodenddate", "string"), 1, 10)
    return periods.select(
        "ticker",
        F.col("_key").try_cast("int").alias("sequence"),
        F.try_to_timestamp(end, F.lit("yyyy-MM-dd")).cast("date").alias("period_end_date"),
        field("periodtypeid", "string").alias("period_type"),
        field("fiscalquarter", "int").alias("fiscal_quarter"),
        field("fiscalyear", "int").alias("fiscal_year"),
        field("calendarquarter", "int").alias("calendar_quarter"),
        field("calendaryear", "int").alias("calendar_year"),
        _first_value(first).try_cast("int").alias("num_estimates"),
        measure("_low").alias("low"),
        measure("_high").alias("high"),
        measure("_mean").alias("mean"),
        measure("_actual").alias("actual"),
    ).filter(F.col("sequence").isNotNull())


def estimate_history(responses: DataFrame) -> DataFrame:
    """Flattened estimates of each ticker from its latest usable responses."""
    return flatten_estimates(latest_usable(responses))


def explode_watchlists(peer_groups: DataFrame) -> DataFrame:
    """One row per position of each group's comma-separated watchlist, spaces removed."""
    listed = peer_groups.filter(F.col("watchlist").isNotNull())
    pieces = F.split(F.regexp_replace("watchlist", " ", ""), ",", -1)
    return listed.select("group_id", F.posexplode(pieces).alias("position", "ticker")).select(
        "group_id", F.col("position").cast("int").alias("position"), "ticker"
    )


def watchlist_estimates(watchlists: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates of every watchlist ticker, one row per position and relative period."""
    return watchlists.join(estimates, "ticker").select(
        "group_id", "position", "ticker", "sequence", "period_end_date", "num_estimates",
        "low", "mean", "high", "actual",
    )


def watchlist_prices(watchlists: DataFrame, prices_current: DataFrame) -> DataFrame:
    """Current daily prices of each group's watchlist tickers, once per group."""
    listed = watchlists.select("group_id", "ticker").distinct()
    return listed.join(prices_current, "ticker").select(
        "group_id", "ticker", "price_date", "close", "dividend"
    )
