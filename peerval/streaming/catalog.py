"""The peer-group catalog kept current from a stream of change batches.

Each micro-batch N writes snapshot ``snapshots/batch=N`` from the snapshot
of the batch before it (or the base catalog), plus a one-row ``progress``
record: the base's largest id and the number of inserts numbered so far.
Replaying batch N rewrites the same snapshot, so each change applies once.
Within a batch changes apply in change_id order, so their files may come in
any order; batches must follow it for insert ids to do so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerval.operators.catalog import CATALOG_COLUMNS, apply_catalog_changes
from peerval.sources.tables import ddl
from peerval.streaming.tables import exists

PROGRESS_DDL = "batch bigint, base_max bigint, inserts bigint"


def _previous(spark: SparkSession, out_dir: str, batch_id: int):
    """The latest committed snapshot and progress strictly before ``batch_id``."""
    path = f"{out_dir}/progress"
    if exists(spark, path):
        done = spark.read.schema(PROGRESS_DDL).parquet(path).filter(F.col("batch") < batch_id)
        last = done.orderBy(F.col("batch").desc()).limit(1).collect()
        if last:
            row = last[0]
            snap = spark.read.schema(ddl("peer_groups")).parquet(
                f"{out_dir}/snapshots/batch={row['batch']}"
            )
            return snap, row["base_max"], row["inserts"]
    return None, None, 0


def apply_change_batch(
    spark: SparkSession, base: DataFrame, batch: DataFrame, batch_id: int, out_dir: str
) -> None:
    """Apply one batch of changes to the previous snapshot and record progress."""
    snapshot, base_max, inserts = _previous(spark, out_dir, batch_id)
    if snapshot is None:
        snapshot = base
        base_max = base.agg(F.coalesce(F.max("group_id"), F.lit(0))).first()[0]
    # Groups that this stream inserted are not open to its later changes, as in one batch.
    batch = batch.filter((F.lower("op") == "insert") | (F.col("id") <= F.lit(base_max)))
    new = apply_catalog_changes(
        snapshot, batch, insert_base=F.lit(base_max), insert_offset=F.lit(inserts)
    )
    new.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/snapshots/batch={batch_id}"
    )
    added = batch.filter(F.lower("op") == "insert").count()
    spark.createDataFrame(
        [(batch_id, base_max, inserts + added)], PROGRESS_DDL
    ).write.mode("append").parquet(f"{out_dir}/progress")


def start_catalog_stream(
    spark: SparkSession, base: DataFrame, source_dir: str, out_dir: str, checkpoint_dir: str,
) -> StreamingQuery:
    """Consume every change file now in ``source_dir`` as one batch, then stop."""
    stream = spark.readStream.schema(ddl("group_changes")).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: apply_change_batch(spark, base, df, batch_id, out_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest committed snapshot."""
    progress = spark.read.schema(PROGRESS_DDL).parquet(f"{out_dir}/progress")
    last = progress.agg(F.max("batch")).first()[0]
    return spark.read.schema(ddl("peer_groups")).parquet(f"{out_dir}/snapshots/batch={last}")
