"""Keep a stored table of fair values up to date by valuing only what a delivery touches.

The table is kept as versions of its peer groups: a refresh writes the groups
it values anew, readers take each group's latest version, and the files of all
other groups stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.operators import ingest, roster
from peerval.plans.valuation import Valuation
from peerval.session import materialize
from peerval.sources.tables import Tables
from peerval.streaming.tables import current_partitions, finish_batch, last_finished, read_batches, write_batch

VALUE_KEY = ["group_id", "target", "horizon", "quarter"]
VALUES_DDL = "group_id bigint, target string, horizon string, quarter date, fv_qtr double, fv_ttm double"


def store_fair_values(spark: SparkSession, values: DataFrame, table: str) -> int:
    """Write the groups of ``values`` as their latest version; the version's number."""
    version = last_finished(spark, table) + 1
    write_batch(values, f"{table}/values", "group_id", version, ("target",))
    finish_batch(spark, version, table)
    return version


def stored_fair_values(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, by default the latest."""
    last = last_finished(spark, table) if version is None else version
    return current_partitions(read_batches(spark, f"{table}/values", VALUES_DDL, last), "group_id").select(*VALUE_KEY, "fv_qtr", "fv_ttm")


def changed_tickers(before: DataFrame, delivery: DataFrame) -> DataFrame:
    """Tickers for which a delivery of prices adds a current row or changes its close."""
    days = delivery.select(*ingest.PRICE_KEY).distinct()
    of_days = lambda rows: ingest.ingest_daily_prices(rows.join(days, ingest.PRICE_KEY, "left_semi"))
    old = of_days(before).select(*ingest.PRICE_KEY, F.col("close").alias("_old"))
    new = of_days(before.unionByName(delivery)).join(old, ingest.PRICE_KEY, "left")
    return new.where(~F.col("close").eqNullSafe(F.col("_old"))).select("ticker").distinct()


def refresh_valuation(spark: SparkSession, before: Tables, delivery: DataFrame, table: str, as_of: dt.date) -> DataFrame:
    """Value the groups that ``delivery`` touches and replace them in ``table``.

    ``before`` are the inputs without the delivery, of which ``table`` holds the
    fair values.  Returns the new rows beside the values they replace.
    """
    members = roster.admitted_members(Valuation(spark, before.root, as_of, tables=before).admission)
    changed = changed_tickers(before.daily_prices, delivery)
    touched = materialize(members.join(changed, "ticker", "left_semi").select("group_id").distinct(), spark, "touched_groups")
    now = before.replaced(
        daily_prices=before.daily_prices.unionByName(delivery), roster=before.roster.join(touched, "group_id", "left_semi")
    )
    version = store_fair_values(spark, Valuation(spark, before.root, as_of, tables=now).fair_value, table)
    new, old = stored_fair_values(spark, table), stored_fair_values(spark, table, version - 1)
    old = old.select(*VALUE_KEY, F.col("fv_qtr").alias("previous_fv_qtr"), F.col("fv_ttm").alias("previous_fv_ttm"))
    return new.join(touched, "group_id", "left_semi").join(old, VALUE_KEY, "left")
