"""Current prices and quarterly mean prices maintained from a delivery stream.

Tables under ``out_dir``, all partitioned by ``quarter_end``, the last day of
the price's calendar quarter:

* ``deliveries`` -- usable delivered rows, appended batch by batch;
* ``current`` -- the winning row per (ticker, price_date) with its revision count;
* ``quarter_sums`` -- per ticker and quarter, sums and counts of close and dividend;
* ``quarantine/batch=N`` -- unusable rows of batch N with their reason.

A late or revised row writes a new version of the quarter it falls in; other
quarters, and all stored deliveries, stay as they are.  No quarter is ever closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerval.functions import quarter_end
from peerval.operators.ingest import PRICE_KEY, close_problem, ingest_daily_prices, quarantined_prices
from peerval.operators.resample import fill_empty_periods
from peerval.sources.tables import ddl
from peerval.streaming.tables import (
    current_partitions,
    finish_batch,
    last_finished,
    partition_sizes,
    read_batches,
    slice_of,
    write_batch,
)

DELIVERY_DDL = (
    "ticker string, price_date date, load_id bigint, loaded_at timestamp, close double, "
    "dividend double, quarter_end date"
)
CURRENT_DDL = (
    "ticker string, price_date date, close double, dividend double, load_id bigint, "
    "revisions int, quarter_end date"
)
SUMS_DDL = (
    "ticker string, sum_close double, n_close bigint, sum_dividend double, "
    "n_dividend bigint, quarter_end date"
)


def apply_price_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Fold one batch of delivered price rows into the stored tables."""
    quarantined_prices(batch).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine/batch={batch_id}"
    )
    fresh = batch.filter(close_problem(F.col("close")).isNull()).select(
        "ticker", "price_date", "load_id", "loaded_at", "close", "dividend",
        quarter_end("price_date").alias("quarter_end"),
    )
    sizes = partition_sizes(fresh, "quarter_end")
    dealt = fresh.repartition("quarter_end", slice_of(sizes, *PRICE_KEY))
    write_batch(dealt, f"{out_dir}/deliveries", "quarter_end", batch_id, None)

    delivered = read_batches(spark, f"{out_dir}/deliveries", DELIVERY_DDL, batch_id)
    touched = delivered.filter(F.col("quarter_end").isin(list(sizes)))
    part = slice_of(partition_sizes(touched, "quarter_end"), *PRICE_KEY)
    current = ingest_daily_prices(touched.withColumn("slice", part), dealt_by=("quarter_end", "slice"))
    write_batch(current.drop("slice"), f"{out_dir}/current", "quarter_end", batch_id, None)

    written = spark.read.schema(CURRENT_DDL).parquet(f"{out_dir}/current/batch={batch_id}")
    sums = written.groupBy("ticker", "quarter_end").agg(
        F.sum("close").alias("sum_close"), F.count("close").alias("n_close"),
        F.sum("dividend").alias("sum_dividend"), F.count("dividend").alias("n_dividend"),
    )
    write_batch(sums, f"{out_dir}/quarter_sums", "quarter_end", batch_id, ("ticker",))
    finish_batch(spark, batch_id, out_dir)


def start_price_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Consume every delivery file now in ``source_dir`` as one batch, then stop.

    Run it again after new files land, or after a stop; the checkpoint
    carries the progress across runs.  Deliveries revise old quarters, so each
    batch writes most of the table again: ``files_per_batch`` makes batches
    smaller, at that price for each of them.
    """
    reader = spark.readStream.schema(ddl("daily_prices"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(source_dir).writeStream.foreachBatch(
            lambda df, batch_id: apply_price_batch(spark, df, batch_id, out_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained current price table."""
    rows = read_batches(spark, f"{out_dir}/current", CURRENT_DDL, last_finished(spark, out_dir))
    return current_partitions(rows, "quarter_end").drop("quarter_end")


def quarterly_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarterly mean close and dividend from the maintained sums, empty quarters kept."""
    rows = read_batches(spark, f"{out_dir}/quarter_sums", SUMS_DDL, last_finished(spark, out_dir))
    sums = current_partitions(rows, "quarter_end")
    buckets = sums.select(
        "ticker", "quarter_end",
        F.try_divide("sum_close", "n_close").alias("close"),
        F.try_divide("sum_dividend", "n_dividend").alias("dividend"),
    )
    return fill_empty_periods(buckets, ["ticker"], "quarter_end", 3, ["close", "dividend"])
