"""A refreshed table of fair values equals a full run, and untouched groups keep their files."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from peerval.constants import DEFAULT_AS_OF
from peerval.plans import queries, refresh
from peerval.plans.valuation import Valuation
from peerval.sources.tables import Tables, ddl
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_only_touched_groups_are_valued(spark):
    root, table = data_dir("sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/values"
    before = Tables(spark, root)
    admitted = Valuation(spark, root).admission.where("status = 'admitted'").select("group_id", "ticker").collect()
    groups = {}
    for r in admitted:
        groups.setdefault(r.ticker, set()).add(r.group_id)
    ticker = min((t for t in groups if len(groups[t]) == 1), default=min(groups, key=lambda t: len(groups[t])))
    refresh.store_fair_values(spark, Valuation(spark, root).fair_value, table)
    first = refresh.stored_fair_values(spark, table).toPandas()

    # A made-up correction: one ticker's last months trade at double the price; another row comes again unchanged.
    day = dt.date(2025, 12, 30)
    own = before.daily_prices.where((F.col("ticker") == ticker) & (F.col("close") > 0))
    last = own.where(F.col("price_date") >= own.agg(F.max("price_date")).first()[0] - dt.timedelta(days=200))
    other = next(t for t in groups if t != ticker)
    same = queries.ingest_daily_prices(spark, root).where((F.col("ticker") == other) & (F.col("price_date") <= day)).orderBy(F.desc("price_date")).first()
    repeated = before.daily_prices.where((F.col("ticker") == other) & (F.col("price_date") == same.price_date) & (F.col("load_id") == same.load_id))
    sent = last.withColumn("close", F.col("close") * 2).unionByName(repeated)
    sent = sent.withColumn("load_id", F.lit(10**9)).withColumn("loaded_at", F.lit(dt.datetime(2030, 1, 1)))
    delivery = spark.createDataFrame(sent.select(before.daily_prices.columns).collect(), ddl("daily_prices"))

    moved = refresh.refresh_valuation(spark, before, delivery, table, DEFAULT_AS_OF).toPandas()
    assert set(moved.group_id) == groups[ticker]
    assert ((moved.fv_ttm - moved.previous_fv_ttm).abs() > 0).any()
    now = before.replaced(daily_prices=before.daily_prices.unionByName(delivery))
    full = Valuation(spark, root, tables=now).fair_value.toPandas()
    assert_same_rows(refresh.stored_fair_values(spark, table), full)
    assert {int(p.name.split("=")[1]) for p in Path(table).glob("values/batch=1/group_id=*")} == groups[ticker]
    assert_same_rows(refresh.stored_fair_values(spark, table, 0), first)

    again = refresh.refresh_valuation(spark, now, delivery, table, DEFAULT_AS_OF)
    assert again.count() == 0
    assert_same_rows(refresh.stored_fair_values(spark, table), full)
