"""Money and ratio expressions.

Per-line amounts are carried as DECIMAL(18,6): sums of them are exact and do
not depend on the order rows meet in a shuffle, so a rounded total is the
same on every run and every partitioning. Totals are rounded half-up (away
from zero) only at the end. Ratios divide exact sums as decimals, so a mean that
ends in half a cent rounds up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_DECIMAL = "decimal(18,6)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def net_revenue(quantity: Column | str, unit_price: Column | str,
                discount: Column | str | None = None, kind: str = "percent") -> Column:
    """Line revenue as an exact decimal.

    ``kind`` says what the discount column holds: ``percent`` (0-100),
    ``fraction`` (0-1) or ``amount`` (money taken off the line). A null
    discount counts as none.
    """
    gross = _c(quantity).cast("double") * _c(unit_price).cast("double")
    if discount is None:
        value = gross
    else:
        d = F.coalesce(_c(discount).cast("double"), F.lit(0.0))
        if kind == "percent":
            value = gross * (F.lit(1.0) - d / F.lit(100.0))
        elif kind == "fraction":
            value = gross * (F.lit(1.0) - d)
        elif kind == "amount":
            value = gross - d
        else:
            raise ValueError(f"unknown discount kind {kind!r}")
    return value.cast(LINE_DECIMAL)


def as_line_decimal(col: Column | str) -> Column:
    return _c(col).cast(LINE_DECIMAL)


def money(col: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half-up and return it as a double."""
    return F.round(_c(col).cast("decimal(38,6)"), places).cast("double")


def half_up(col: Column | str, places: int) -> Column:
    """Half-up (away from zero) rounding of a double by its decimal digits: 1.005 gives 1.01."""
    return F.round(_c(col).cast("decimal(38,12)"), places).cast("double")


def ratio(num: Column | str, den: Column | str, places: int, scale: float = 1.0) -> Column:
    """``num / den * scale`` rounded half-up; null when ``den`` is 0 or null."""
    exact = _c(num).cast("decimal(24,6)")
    if scale != 1.0:
        exact = (_c(num).cast("decimal(20,6)") * F.lit(Decimal(int(scale)))).cast("decimal(24,6)")
    return F.round(F.try_divide(exact, _c(den).cast("decimal(20,6)")), places).cast("double")


def sum_if(cond: Column, value: Column | str) -> Column:
    """Conditional sum over a group; 0 when no row of the group matches."""
    v = _c(value)
    return F.sum(F.when(cond, v).otherwise(F.lit(0)))


def count_if(cond: Column) -> Column:
    """Rows of the group where ``cond`` holds; 0 when none."""
    return F.count(F.when(cond, F.lit(1)))
