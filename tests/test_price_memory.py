"""Price deliveries are sorted once per task, not also held in a hash table."""

from __future__ import annotations

import pytest

from peerval.operators import audits, ingest
from peerval.plans import queries
from peerval.session import LEAST_PARTITIONS
from peerval.sources.tables import ddl

from .conftest import data_dir


@pytest.mark.parametrize("job, most", [(ingest.ingest_daily_prices, 0), (audits.price_revision_audit, 2)])
def test_a_task_holds_its_prices_once(spark, capsys, job, most):
    job(spark.createDataFrame([], ddl("daily_prices"))).explain()
    plan = capsys.readouterr().out
    assert plan.count(" Sort [") == 1
    # The audit's own result, one row per delivery, may be hashed.
    assert plan.count("HashAggregate(") == most


def test_tasks_do_not_grow_with_few_shuffle_partitions(spark, capsys):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < LEAST_PARTITIONS
    queries.total_return_index(spark, data_dir("sf0.001")).explain()
    assert f", {LEAST_PARTITIONS})" in capsys.readouterr().out
