"""Current EPS per group, ticker and quarter, kept from three streams of reports.

Tables under ``out_dir``, both partitioned by ``bucket`` (a hash of the
ticker): ``latest`` holds the latest version of every report, ``current`` the
EPS that follows from them.  A batch writes new versions of the buckets of the
tickers it carries, so a published statement replaces the provisional rows of
every group, and a ticker's first statement of a family that goes before
another one replaces what that family's statements gave.

No watermark is used: a report may arrive at any time, before or after those
that it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerval.operators.earnings import current_eps, eps_reports, latest_reports
from peerval.sources.tables import ddl
from peerval.streaming.estimates import bucket_of
from peerval.streaming.tables import (
    current_partitions,
    finish_batch,
    last_finished,
    partition_values,
    read_batches,
    write_batch,
)

LATEST_DDL = (
    "source string, group_id bigint, ticker string, family string, report_date date, "
    "version timestamp, eps double, bucket int"
)
CURRENT_DDL = (
    "group_id bigint, ticker string, report_date date, source string, eps double, "
    "provisional_eps double, bucket int"
)


def apply_report_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Fold one batch of ``eps_reports`` rows into both tables."""
    bucket = bucket_of(F.col("ticker")).alias("bucket")
    buckets = partition_values(batch.select(bucket), "bucket")
    earlier = read_batches(spark, f"{out_dir}/latest", LATEST_DDL, batch_id - 1)
    stored = current_partitions(earlier.filter(F.col("bucket").isin(buckets)), "bucket").drop("bucket")
    latest = latest_reports(stored.unionByName(batch)).select("*", bucket)
    write_batch(latest, f"{out_dir}/latest", "bucket", batch_id, ("ticker", "report_date"))
    touched = spark.read.schema(LATEST_DDL).parquet(f"{out_dir}/latest/batch={batch_id}")
    write_batch(
        current_eps(touched).select("*", bucket), f"{out_dir}/current", "bucket", batch_id, ("ticker", "report_date")
    )
    finish_batch(spark, batch_id, out_dir)


def start_eps_stream(
    spark: SparkSession, statements_dir: str, breaking_dir: str, forecasts_dir: str, out_dir: str, checkpoint_dir: str,
) -> StreamingQuery:
    """Consume every file now in the three landing folders as one batch, then stop."""
    landed = [
        spark.readStream.schema(ddl(table)).parquet(path)
        for table, path in (
            ("income_statements", statements_dir), ("breaking_reports", breaking_dir), ("forecast_history", forecasts_dir),
        )
    ]
    return (
        eps_reports(*landed).writeStream.foreachBatch(
            lambda df, batch_id: apply_report_batch(spark, df, batch_id, out_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stored_eps(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained table, one row per group, ticker and quarter."""
    rows = read_batches(spark, f"{out_dir}/current", CURRENT_DDL, last_finished(spark, out_dir))
    return current_partitions(rows, "bucket").drop("bucket")
