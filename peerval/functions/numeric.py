"""Null-safe arithmetic on double columns.

Spark orders NaN above every number and raises on division by zero under
ANSI mode, so measures pass through these helpers before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, infinities included, pass through."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def finite_or_null(c: Column | str) -> Column:
    """Null unless the value is a finite number."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``; null when either side is null or ``den`` is zero."""
    return F.try_divide(_col(num), _col(den))
