"""Peer-group catalog: applying a batch of inserts, updates and deletes.

Parquet tables are immutable, so a change batch produces a new snapshot:
deletes by anti-join, updates by a left join with per-column coalesce, and
inserts appended with ids above the base snapshot's largest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["group_id", "user_id", "name", "years_requested", "watchlist", "created_at"]
UPDATABLE = ["user_id", "name", "years_requested"]


def sequence_numbers(df: DataFrame, order_col: str, name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... by ``order_col`` (unique) without a single-task sort.

    Rows are range-partitioned and checkpointed so each keeps its partition;
    a row's number is its position in its partition plus the row counts of
    the partitions before it.  Only the per-partition counts are gathered,
    one row per partition.
    """
    ranged = (
        df.repartitionByRange(order_col)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(order_col)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.row_number().over(within))
        .drop("_pid", "_off")
    )


def normalised_changes(changes: DataFrame) -> DataFrame:
    """Change rows with ``op`` lower-cased."""
    return changes.withColumn("op", F.lower("op"))


def apply_catalog_changes(
    groups: DataFrame, changes: DataFrame, insert_base: F.Column | None = None,
    insert_offset: F.Column | None = None,
) -> DataFrame:
    """The catalog snapshot after applying ``changes`` to ``groups``.

    ``insert_base`` is the id above which inserts are numbered (by default
    the largest group_id of ``groups``); ``insert_offset`` counts inserts
    already numbered from that base, for batches applied one after another.
    """
    ch = normalised_changes(changes)
    deletes = ch.filter(F.col("op") == "delete").select(F.col("id").alias("group_id"))
    # Of several updates of one group, each column's latest supplied value counts.
    updates = ch.filter(F.col("op") == "update").groupBy(F.col("id").alias("group_id")).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("change_id"))).alias(f"_u_{c}")
        for c in UPDATABLE
    ])
    inserts = ch.filter(F.col("op") == "insert")
    kept = groups.select(*CATALOG_COLUMNS).join(deletes, "group_id", "left_anti")
    updated = kept.join(updates, "group_id", "left").select(
        "group_id",
        *[F.coalesce(f"_u_{c}", c).alias(c) for c in UPDATABLE],
        "watchlist", "created_at",
    )
    base = insert_base if insert_base is not None else F.coalesce(
        groups.agg(F.max("group_id")).scalar(), F.lit(0)
    )
    offset = insert_offset if insert_offset is not None else F.lit(0)
    added = sequence_numbers(inserts, "change_id").select(
        (base + offset + F.col("seq")).cast("bigint").alias("group_id"),
        "user_id", "name", "years_requested",
        F.lit(None).cast("string").alias("watchlist"),
        F.col("changed_at").alias("created_at"),
    )
    return updated.unionByName(added).select(*CATALOG_COLUMNS)


def change_counts(groups: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows affected per operation: inserts, and updates and deletes naming an existing id."""
    ch = normalised_changes(changes)
    existing = groups.select(F.col("group_id").alias("id"), F.lit(True).alias("_exists"))
    marked = ch.join(existing, "id", "left")
    hits = F.when(F.col("op") == "insert", F.lit(True)).otherwise(
        F.coalesce("_exists", F.lit(False))
    )
    return marked.groupBy("op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(hits).alias("affected")
    )


def change_results(groups: DataFrame, changes: DataFrame) -> DataFrame:
    """The group each change concerned and how many rows it affected (0 or 1).

    An insert names the id that ``apply_catalog_changes`` gives its group.  An
    update or delete affects a group of ``groups`` that no earlier change deleted.
    """
    ch = normalised_changes(changes).select("change_id", "op", "id")
    base = F.coalesce(groups.agg(F.max("group_id")).scalar(), F.lit(0))
    inserted = sequence_numbers(
        ch.filter(F.col("op") == "insert").select("change_id"), "change_id"
    ).select("change_id", (base + F.col("seq")).alias("_new"))
    gone = ch.filter(F.col("op") == "delete").groupBy("id").agg(F.min("change_id").alias("_gone"))
    existing = groups.select(F.col("group_id").alias("id")).distinct().join(gone, "id", "left")
    marked = ch.join(existing.withColumn("_exists", F.lit(True)), "id", "left").join(
        inserted, "change_id", "left"
    )
    found = F.col("op").isin("update", "delete") & F.col("_exists").isNotNull() & (
        F.col("_gone").isNull() | (F.col("change_id") <= F.col("_gone"))
    )
    hit = F.coalesce((F.col("op") == "insert") | found, F.lit(False))
    return marked.select(
        "change_id", "op", F.coalesce("_new", "id").cast("bigint").alias("group_id"),
        hit.cast("int").alias("affected"),
    )
