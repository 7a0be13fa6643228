"""Hold every row of one table against every row of another, in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(targets: DataFrame, others: DataFrame, key: str, size: int) -> DataFrame:
    """The rows of both tables, dealt so that each two of one ``key`` meet in one block.

    Both tables have the same columns, ``ticker`` among them.  A block, named by
    ``key``, ``block_row`` and ``block_column``, holds about ``size`` rows of each
    table, marked by ``is_target``; so no task grows with the size of a group, and
    pairs exist only inside a task.
    """
    blocks = lambda df, name: df.groupBy(key).agg(F.ceil(F.count("*") / size).alias(name))
    shape = blocks(targets, "_rows").join(blocks(others, "_columns"), key)
    own = lambda n: F.pmod(F.xxhash64("ticker"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    row, column = targets.join(shape, key), others.join(shape, key)
    return row.select(*targets.columns, own("_rows").alias("block_row"), every("_columns").alias("block_column"), F.lit(True).alias("is_target")).unionByName(
        column.select(*targets.columns, every("_rows").alias("block_row"), own("_columns").alias("block_column"), F.lit(False).alias("is_target"))
    )
