"""Session construction and the shared working folder.

Intermediate tables (the bases table, change snapshots, exported files) are
written under the folder the cluster names in ``spark.checkpoint.dir``, so a
lost executor never loses a stage that later stages read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every peerval job relies on: UTC calendar dates, adaptive execution
# with skew splitting, and Arrow transfer for the rare pandas step.
#
# Exchange reuse is off: in the fair-value plans, where several branches read
# the same written stage under different projections, Spark 4.1 was seen to
# answer one exchange with another's output now and then, so a left join
# matched nothing and fair values came back null.  The stages that several
# branches share are written once per run instead, so little work is repeated.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.exchange.reuse": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Shuffles start with at least so many partitions and are then put together to
# the advisory size, so a task's share does not grow with the input.
LEAST_PARTITIONS = 1000
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "peerval") -> SparkSession:
    """A local session with peerval's settings, for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply peerval's runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    own = spark.conf.get(_FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(_FIRST_PARTITIONS, str(max(int(own), LEAST_PARTITIONS)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would not
    survive the loss of an executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder, naming ``fallback`` only when none is set.

    ``spark.checkpoint.dir`` is fixed when the session starts, so an unset
    session gets its folder through the context instead.  For local runs and
    tests; a cluster names a shared folder in its configuration.
    """
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark)}/peerval/{name}-{uuid.uuid4().hex}"


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage so that later stages read a written table instead of
    recomputing (or losing) the plan behind it.
    """
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
