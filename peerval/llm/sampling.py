"""Bounded random samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str | Column, at_most: int) -> DataFrame:
    """About ``at_most`` rows or all, never more; chosen by a hash of ``key``, so reruns agree."""
    total = rows.count()
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000))
    share = 1_000_000 if total <= at_most else int(950_000 * at_most / total)
    return rows.where(place < share).limit(at_most)
