"""Calendar expressions and period predicates.

Period filters are written as ranges on the raw column (never as
``year(col) = n``) so that Spark can push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _lit_bound(value, like_timestamp: bool) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value) if len(value) == 10 else dt.datetime.fromisoformat(value)
    if like_timestamp and isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value)


def in_period(col: Column | str, start, end, closed: bool = False, timestamp: bool = False) -> Column:
    """``start <= col < end``, or ``start <= col <= end`` with ``closed``.

    Pass ``timestamp=True`` when ``col`` is a timestamp so the bounds are typed
    to match and the comparison stays pushable.
    """
    c = _c(col)
    lo = _lit_bound(start, timestamp)
    hi = _lit_bound(end, timestamp)
    return (c >= lo) & ((c <= hi) if closed else (c < hi))


def trailing_days(col: Column | str, n: int, as_of) -> Column:
    """``col >= as_of - n days``, with no upper bound."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return _c(col) >= F.lit(as_of - dt.timedelta(days=n))


def week_start(col: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.to_date(F.date_trunc("week", _c(col)))


def month_start(col: Column | str) -> Column:
    return F.to_date(F.date_trunc("month", _c(col)))


def quarter_start(col: Column | str) -> Column:
    return F.to_date(F.date_trunc("quarter", _c(col)))


def period_start(col: Column | str, grain: str) -> Column:
    """Start of the ``day``, ``week``, ``month``, ``quarter`` or ``year`` holding the date."""
    if grain == "day":
        return F.to_date(_c(col))
    return F.to_date(F.date_trunc(grain, _c(col)))


def quarter_label(col: Column | str) -> Column:
    """``'Q1'`` .. ``'Q4'``."""
    return F.concat(F.lit("Q"), F.quarter(_c(col)).cast("string"))


def is_weekend(col: Column | str) -> Column:
    """Saturday or Sunday (``dayofweek`` numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_c(col)).isin(1, 7)
