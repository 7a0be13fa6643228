"""Calendar-period expressions on date columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_end(d: Column | str) -> Column:
    """Last day of the calendar quarter holding ``d``."""
    return F.last_day(F.add_months(F.trunc(_col(d), "quarter"), 2))


def month_end(d: Column | str) -> Column:
    """Last day of the calendar month holding ``d``."""
    return F.last_day(_col(d))


def next_quarter_end(d: Column | str) -> Column:
    """First calendar quarter end strictly after ``d`` (30 Sep -> 31 Dec)."""
    return quarter_end(F.date_add(_col(d), 1))


def previous_quarter_end(d: Column | str) -> Column:
    """Last calendar quarter end strictly before ``d``."""
    return F.date_sub(F.trunc(_col(d), "quarter"), 1)


def is_quarter_end(d: Column | str) -> Column:
    """True when ``d`` is 31 March, 30 June, 30 September or 31 December."""
    return _col(d) == quarter_end(d)


def previous_quarter_end_of(day: dt.date) -> dt.date:
    """Python twin of :func:`previous_quarter_end` for a literal valuation date."""
    first_month = 3 * ((day.month - 1) // 3) + 1
    return dt.date(day.year, first_month, 1) - dt.timedelta(days=1)


def quarter_ends(since: Column, until: Column) -> Column:
    """Array of the quarter ends of the quarters holding ``since`` to ``until``; null when none."""
    start, stop = F.trunc(since, "quarter"), F.trunc(until, "quarter")
    months = F.sequence(start, stop, F.expr("interval 3 months"))
    return F.when(start <= stop, F.transform(months, lambda m: quarter_end(m)))


def valuation_quarter(as_of: dt.date | Column) -> Column:
    """Last quarter end strictly before ``as_of``, one date or a column of dates."""
    return previous_quarter_end(F.lit(as_of) if isinstance(as_of, dt.date) else as_of)


def period_end(d: Column | str, period: str) -> Column:
    """Period-end label of ``d`` for ``period`` in {'quarterly', 'q', 'monthly', 'm'}."""
    return month_end(d) if period_months(period) == 1 else quarter_end(d)


def period_months(period: str) -> int:
    """Length in months of a resampling period name, accepted in any case."""
    name = period.lower() if isinstance(period, str) else period
    if name in ("quarterly", "q"):
        return 3
    if name in ("monthly", "m"):
        return 1
    raise ValueError(f"unknown period {period!r}; use 'quarterly', 'q', 'monthly' or 'm'")
