"""Extreme and malformed values change their own rows only.  All values are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from peerval.operators import comparables, estimates
from peerval.operators.catalog import CATALOG_COLUMNS, apply_catalog_changes
from peerval.sources.tables import ddl
from peerval.streaming.catalog import apply_change_batch, current_catalog


def kept_by_k(spark, values):
    rows = [(1, "T", "P", dt.date(2000 + i, 3, 31), float(v), None) for i, v in enumerate(values)]
    k = spark.createDataFrame(rows, "group_id bigint, target string, peer string, report_date date, k_qtr double, k_ttm double")
    return [(r.k, r.kept) for r in comparables.outlier_flags(k).orderBy("report_date").collect()]


@pytest.mark.parametrize("huge", [5e12, 5e14, 1e17, 1e100])
def test_a_huge_k_is_an_outlier_and_others_are_kept(spark, huge):
    got = kept_by_k(spark, [1, 1, 1, 2, 1, 1, 1, 1, 1, huge])
    assert got == [(k, k != huge) for k in [1.0, 1, 1, 2, 1, 1, 1, 1, 1, huge]]


@pytest.mark.parametrize("count, expected", [("NaN", None), (99999999999, None), ("7", 7)])
def test_unusable_counts_are_null(spark, count, expected):
    entry = [{"dataitemvalue": count, "period": {"periodenddate": "2026-03-31"}}]
    body = {"estimates": {"7": {"eps_normalized_num_of_estimates": {"0": entry}}}}
    rows = [(1, "symbol", "A", 200, '{"data":{"id":7}}', dt.datetime(2026, 1, 1)), (2, "estimates", "A", 200, json.dumps(body), dt.datetime(2026, 1, 1))]
    out = estimates.estimate_history(spark.createDataFrame(rows, ddl("api_responses"))).collect()
    assert [(r.sequence, r.num_estimates) for r in out] == [(0, expected)]


def test_streamed_changes_to_an_inserted_group_are_ignored_as_in_one_batch(spark, tmp_path):
    when = dt.datetime(2026, 1, 1)
    base = spark.createDataFrame([(5, 1, "old", 3, None, when)], ddl("peer_groups"))
    changes = [(1, "insert", None, 1, "new", 2, when), (2, "delete", 6, None, None, None, when)]
    frames = [spark.createDataFrame([c], ddl("group_changes")) for c in changes]
    for i, frame in enumerate(frames):
        apply_change_batch(spark, base, frame, i, str(tmp_path))
    streamed = current_catalog(spark, str(tmp_path)).select("group_id", "name").orderBy("group_id").collect()
    batch = apply_catalog_changes(base, frames[0].unionByName(frames[1])).select(*CATALOG_COLUMNS).select("group_id", "name")
    assert streamed == batch.orderBy("group_id").collect() and len(streamed) == 2
