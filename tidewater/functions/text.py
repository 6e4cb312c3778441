"""Text clean-up expressions: canonical spellings, case folding, predicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The canonical sales regions, in their official spelling.
REGIONS = ("North America", "Europe", "Asia Pacific", "Latin America", "Middle East & Africa")

# The canonical sales channels, in their official spelling.
CHANNELS = ("Online", "In-Store", "Mobile", "Partner")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def canonical(col: Column | str, names: Iterable[str]) -> Column:
    """Trim, match case-insensitively against ``names``, return the official spelling, else null."""
    key = F.lower(F.trim(_c(col)))
    expr = None
    for name in names:
        expr = (F.when(key == name.lower(), F.lit(name)) if expr is None
                else expr.when(key == name.lower(), F.lit(name)))
    return expr


def folded(col: Column | str) -> Column:
    """Trimmed and lower-cased text (status codes, emails)."""
    return F.lower(F.trim(_c(col)))


def matches(col: Column | str, pattern: str) -> Column:
    """Case-insensitive SQL LIKE pattern match."""
    return _c(col).ilike(pattern)


def one_of(col: Column | str, values: Iterable) -> Column:
    """List membership; null never passes."""
    return _c(col).isin(list(values))


def differs(col: Column | str, value, keep_nulls: bool = False) -> Column:
    """``col != value``; rows where ``col`` is null pass only with ``keep_nulls``."""
    c = _c(col)
    return (~c.eqNullSafe(F.lit(value))) if keep_nulls else (c != F.lit(value))


def bucket(col: Column | str, bounds: Iterable[float], labels: Iterable[str]) -> Column:
    """Searched CASE: the first label whose upper bound exceeds the value; the last label otherwise.

    ``labels`` has one more entry than ``bounds``.
    """
    bounds, labels = list(bounds), list(labels)
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    c = _c(col)
    expr = F.when(c < F.lit(bounds[0]), F.lit(labels[0]))
    for b, lab in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(b), F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))
