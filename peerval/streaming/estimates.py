"""Flattened analyst estimates kept current from a stream of logged responses.

Tables under ``out_dir``, both partitioned by ``bucket`` (a hash of the
ticker): ``latest`` holds the latest usable response per (ticker, endpoint),
``estimates`` the flattened rows of each ticker.  A batch writes new versions
of only the buckets of the tickers it carries, so a newer response replaces the
ticker's periods, removing those it no longer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerval.operators.estimates import flatten_estimates, unusable_responses, usable_responses
from peerval.sources.tables import ddl
from peerval.streaming.tables import (
    current_partitions,
    finish_batch,
    last_finished,
    partition_values,
    read_batches,
    write_batch,
)

BUCKETS = 64
LATEST_DDL = (
    "ticker string, endpoint string, fetched_at timestamp, response_id bigint, body string, "
    "bucket int"
)
ESTIMATES_DDL = (
    "ticker string, sequence int, period_end_date date, period_type string, fiscal_quarter int, "
    "fiscal_year int, calendar_quarter int, calendar_year int, num_estimates int, low double, "
    "high double, mean double, actual double, bucket int"
)


def bucket_of(ticker: F.Column) -> F.Column:
    """Stable hash bucket of a ticker."""
    return F.pmod(F.xxhash64(ticker), F.lit(BUCKETS)).cast("int")


def apply_response_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Fold one batch of logged responses into the latest-response and estimate tables."""
    unusable_responses(batch).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine/batch={batch_id}"
    )
    fresh = usable_responses(batch).select(
        "ticker", "endpoint", "fetched_at", "response_id", "body",
        bucket_of(F.col("ticker")).alias("bucket"),
    )
    buckets = partition_values(fresh, "bucket")
    earlier = read_batches(spark, f"{out_dir}/latest", LATEST_DDL, batch_id - 1)
    stored = current_partitions(earlier.filter(F.col("bucket").isin(buckets)), "bucket")
    newest = F.max_by(F.struct("fetched_at", "response_id", "body"), F.struct("fetched_at", "response_id"))
    latest = (
        stored.select(*fresh.columns).unionByName(fresh)
        .groupBy("bucket", "ticker", "endpoint")
        .agg(newest.alias("r"))
        .select("ticker", "endpoint", "r.fetched_at", "r.response_id", "r.body", "bucket")
    )
    write_batch(latest, f"{out_dir}/latest", "bucket", batch_id, ("ticker", "endpoint"))
    touched = spark.read.schema(LATEST_DDL).parquet(f"{out_dir}/latest/batch={batch_id}")
    flat = flatten_estimates(touched.withColumn("doc", F.try_parse_json("body"))).withColumn(
        "bucket", bucket_of(F.col("ticker"))
    )
    # Buckets whose tickers lost every period still need their old rows replaced.
    empty = spark.createDataFrame([(b,) for b in buckets], "bucket int")
    keep = flat.unionByName(
        empty.select(*[F.lit(None).cast(flat.schema[c].dataType).alias(c) for c in flat.columns
                       if c != "bucket"], "bucket"),
    )
    write_batch(keep, f"{out_dir}/estimates", "bucket", batch_id, ("ticker",))
    finish_batch(spark, batch_id, out_dir)


def start_estimate_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Consume every response file now in ``source_dir`` as one batch, then stop.

    Each batch writes all buckets of its tickers again: ``files_per_batch``
    makes batches smaller, at that price for each of them.
    """
    reader = spark.readStream.schema(ddl("api_responses"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(source_dir).writeStream.foreachBatch(
            lambda df, batch_id: apply_response_batch(spark, df, batch_id, out_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_estimates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained estimates, one row per ticker and relative period."""
    rows = read_batches(
        spark, f"{out_dir}/estimates", ESTIMATES_DDL, last_finished(spark, out_dir)
    )
    return current_partitions(rows, "bucket").filter(F.col("ticker").isNotNull()).drop("bucket")
