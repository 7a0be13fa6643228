"""Write all result tables of one valuation date.

Under ``{out}/as_of=DATE`` each run has a folder of its own, and ``runs``
lists the finished ones.  Readers take the latest finished run, so a run
replaces the one before it at once and a stopped run is never seen.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.plans.valuation import Valuation
from peerval.streaming.tables import exists

# In the order in which one table is made from another.
PUBLISHED = (
    "build_quarterly_bases", "mean_multiples", "relative_multiples", "peer_factors",
    "target_factors", "comparable_valuation", "extended_forecasts", "fair_value",
    "forward_returns", "return_signals", "all_peer_signals", "backtest_hit_rates",
)
RUNS_DDL = "number int, run string"


def _latest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    if not exists(spark, f"{folder}/runs"):
        return 0, None
    last = spark.read.schema(RUNS_DDL).parquet(f"{folder}/runs").agg(F.max(F.struct("number", "run")))
    return tuple(last.first()[0] or (0, None))


def publish_valuation(spark: SparkSession, root: str, out: str, as_of: dt.date) -> DataFrame:
    """Write the twelve tables and return table_name, group_id and the rows written."""
    v = Valuation(spark, root, as_of)
    folder = f"{out}/as_of={as_of.isoformat()}"
    run = uuid.uuid4().hex
    counts = []
    for name in PUBLISHED:
        stage = "bases" if name == "build_quarterly_bases" else name
        getattr(v, stage).write.parquet(f"{folder}/{run}/{name}")
        written = spark.read.parquet(f"{folder}/{run}/{name}")
        setattr(v, stage, written)  # later tables are made from the written one
        counts.append(
            written.groupBy("group_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "group_id", "rows")
        )
    number, _ = _latest(spark, folder)
    spark.createDataFrame([(number + 1, run)], RUNS_DDL).write.mode("append").parquet(f"{folder}/runs")
    return reduce(DataFrame.unionByName, counts)


def write_table(spark: SparkSession, out: str, name: str, rows: DataFrame, set_aside: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to ``{out}/{name}`` and ``set_aside`` to ``{out}/{name}_set_aside``; the written rows.

    Neither folder may exist yet, so no run replaces another's tables.
    """
    if set_aside is not None:
        set_aside.write.mode("errorifexists").parquet(f"{out}/{name}_set_aside")
    rows.write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def read_published(spark: SparkSession, out: str, as_of: dt.date, table: str) -> DataFrame:
    """A result table of the latest finished run for ``as_of``."""
    folder = f"{out}/as_of={as_of.isoformat()}"
    _, run = _latest(spark, folder)
    if run is None:
        raise FileNotFoundError(f"no finished valuation for {as_of} under {out}")
    return spark.read.parquet(f"{folder}/{run}/{table}")
