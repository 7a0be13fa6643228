"""Partitioned Parquet tables kept current by micro-batches.

Batch N writes the partitions it changes to ``{table}/batch=N`` and never
touches what earlier batches wrote.  A partition's current rows are those of
the latest finished batch that wrote it.  A batch that was stopped is not in
``finished``, so nobody reads it, and its replay writes the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a partition that one task writes, about.
SLICE = 1 << 19


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def partition_values(df: DataFrame, part_col: str) -> list:
    """Distinct partition values a batch touches (quarters or buckets: a bounded list)."""
    return [r[0] for r in df.select(part_col).distinct().collect()]


def partition_sizes(df: DataFrame, part_col: str) -> dict:
    """Rows per partition value (quarters or buckets: a bounded list)."""
    return {value: rows for value, rows in df.groupBy(part_col).count().collect()}


def slice_of(sizes: dict, *key: str) -> F.Column:
    """The slice of its partition that a row belongs to by its key.

    There are as many slices as the largest partition needs.  Rows dealt by
    partition and slice can be written at once, without looking for ranges.
    """
    return F.pmod(F.hash(*key), F.lit(-(-max(sizes.values(), default=1) // SLICE)))


def write_batch(
    df: DataFrame, path: str, part_col: str, batch_id: int, cluster_cols: tuple[str, ...] | None = ()
) -> None:
    """Write the partitions that batch ``batch_id`` changes.

    Rows are range-partitioned by the partition column and then by
    ``cluster_cols``, so each task writes a contiguous slice of one or a few
    partitions (few files), and a large partition -- or one hot ticker within
    it -- is split over several tasks instead of landing in a single one.
    Finding the ranges computes ``df`` twice; with None for ``cluster_cols``
    its rows are written as they are dealt, for example by ``slice_of``.
    """
    dealt = df if cluster_cols is None else df.repartitionByRange(part_col, *cluster_cols)
    dealt.write.mode("overwrite").partitionBy(part_col).parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, last: int) -> DataFrame:
    """All rows, with their ``batch``, that the batches up to ``last`` wrote.

    Spark starts a batch only after the one before it ended, so all batches
    before the running one are whole.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").parquet(path).filter(F.col("batch") <= last)


def last_finished(spark: SparkSession, out_dir: str) -> int:
    """The latest finished batch, -1 before the first."""
    if not exists(spark, f"{out_dir}/finished"):
        return -1
    done = spark.read.schema("batch bigint").parquet(f"{out_dir}/finished")
    return done.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def current_partitions(rows: DataFrame, part_col: str) -> DataFrame:
    """Of rows from ``read_batches``, those of each partition's latest batch.

    The latest batches are one row per partition, so broadcasting them is bounded.
    """
    latest = rows.groupBy(part_col).agg(F.max("batch").alias("batch"))
    return rows.join(F.broadcast(latest), [part_col, "batch"], "left_semi").drop("batch")


def finish_batch(spark: SparkSession, batch_id: int, out_dir: str) -> None:
    """Let readers see what batch ``batch_id`` wrote."""
    spark.createDataFrame([(batch_id,)], "batch bigint").coalesce(1).write.mode("append").parquet(
        f"{out_dir}/finished"
    )
