"""Connected components of a graph of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its least node.

    Each round hangs a node's neighbours on the least of them, first the
    greater and then the lesser neighbours, until every node hangs on the least
    node of its component.  A node with very many links is met by partial
    aggregates only.  Links to itself or to null are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    edges = materialize(edges, spark, "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("low").alias("component")).unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = now
        # A node's greater neighbours hang on its least neighbour or itself.
        least = edges.groupBy("node").agg(F.min("low").alias("least"))
        large = (
            edges.withColumnRenamed("node", "child").withColumnRenamed("low", "node").join(least, "node", "left")
            .select(F.col("child").alias("node"), F.coalesce("least", "node").alias("low"))
            .distinct()
        )
        # So do its lesser neighbours and the node itself.
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        moved = large.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = materialize(moved.unionByName(least.withColumnRenamed("least", "low")).distinct(), spark, "links")
