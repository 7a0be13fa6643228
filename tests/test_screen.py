"""The market screen equals the valuation of rosters that hold whole industries."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peerval.constants import DEFAULT_AS_OF
from peerval.operators import screen, suggestions
from peerval.operators.blocks import in_blocks
from peerval.plans.oracles import oracle_queries
from peerval.plans.valuation import Valuation
from peerval.sources.tables import Tables
from tests.compare import assert_same_rows, duck_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder, as_of", [("sf0.01", DEFAULT_AS_OF), ("odd", DEFAULT_AS_OF), ("sf0.1", dt.date(2021, 5, 3))])
def test_equals_rosters_of_whole_industries(spark, folder, as_of):
    t = Tables(spark, data_dir(folder))
    if folder != "sf0.1":  # So few companies that each industry has one: put all of them into one industry.
        t = t.replaced(companies=t.companies.withColumn("industry_id", F.lit(t.industries.agg(F.min("industry_id")).first()[0])))
    roster = t.companies.join(t.industries, "industry_id", "left_semi").select(
        F.col("industry_id").alias("group_id"), "ticker", F.lit(1.0).alias("weight_score"), F.lit("y").alias("evaluate"), F.lit(None).cast("timestamp").alias("added_at")
    )
    plain = Valuation(spark, data_dir(folder), as_of, tables=t.replaced(roster=roster, peer_groups=t.peer_groups.limit(0), breaking_reports=t.breaking_reports.limit(0)))
    fair = plain.comparable_valuation.where("basis = 'ttm'").select(F.col("group_id").alias("industry_id"), F.col("target").alias("ticker"), "horizon", "adjusted_pe").toPandas()
    eps = plain.bases.groupBy(F.col("group_id").alias("industry_id"), "ticker").agg(F.max("report_date").alias("report_date"), F.max_by("ttm_eps", "report_date").alias("ttm_eps")).toPandas()
    last = plain.prices.where(F.col("price_date") <= F.lit(as_of)).groupBy("ticker").agg(F.max("price_date").alias("price_date"), F.max_by("close", "price_date").alias("price")).toPandas()
    want = fair.merge(eps, how="left").merge(last, how="left")
    want["peers"] = want.groupby("industry_id")["ticker"].transform("nunique") - 1
    want["fair_value"] = want["ttm_eps"] * want["adjusted_pe"]
    want["upside"] = want["fair_value"] / want["price"] - 1
    assert want["fair_value"].notna().any()
    assert_same_rows(Valuation(spark, data_dir(folder), as_of, tables=t).market_screen, want)


def test_each_pair_meets_once(spark):
    """Also in a group of many blocks, and with an empty side."""
    rows = spark.createDataFrame([(g, f"{g}-{i}") for g, n in ((1, 1), (2, 70)) for i in range(n)], "group_id long, ticker string")
    met = in_blocks(rows, rows.where("group_id = 2 or ticker = 'none'"), "group_id", 8)

    def pairs(x: pd.DataFrame) -> pd.DataFrame:
        return x[x.is_target][["ticker"]].merge(x[~x.is_target][["ticker"]].rename(columns={"ticker": "other"}), how="cross")

    found = met.groupBy("group_id", "block_row", "block_column").applyInPandas(pairs, "ticker string, other string")
    assert found.count() == found.distinct().count() == 70 * 70
    assert met.groupBy("block_row", "block_column", "is_target").count().agg(F.max("count")).first()[0] < 30


def test_suggestions_equal_exact_search(spark):
    """On more companies than the small folders have, and in many blocks."""
    v = Valuation(spark, data_dir("sf0.1"))
    able = v.families.join(v.calendar.where("is_standard"), "ticker", "left_semi").select("ticker")
    found = suggestions.peer_suggestions(v.targets, v.tables.roster, v.tables.companies, able, block=3)
    assert_same_rows(found, duck_tables(data_dir("sf0.1")).sql(oracle_queries()["peer_suggestions"]).df())


def test_small_blocks_change_nothing(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2016 + i // 4, 3 * (i % 4) + 1, 1) - dt.timedelta(days=1) for i in range(36)]
    rows = [(1, f"t{i}", d, float(rng.uniform(-1, 4)), float(rng.uniform(5, 30)) if rng.random() > 0.1 else None) for i in range(25) for d in days]
    bases = spark.createDataFrame(rows, "group_id long, ticker string, report_date date, ttm_eps double, ttm_pe double").withColumn("qtr_pe", F.col("ttm_pe"))
    prices = spark.createDataFrame([(f"t{i}", dt.date(2024, 1, 2), 10.0) for i in range(25)], "ticker string, price_date date, close double")
    run = lambda block: screen.market_screen(bases.select("group_id", "ticker").distinct(), bases, prices, dt.date(2024, 11, 5), block)
    assert_same_rows(run(4), run(1000).toPandas())
