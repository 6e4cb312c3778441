"""Window operators over per-entity time series.

They are meant for aggregated series (one row per entity and day or week),
where each window partition is small. Frames are row frames: a "7-day"
mean is the mean of this row and the six rows before it, whatever the gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.money import half_up, ratio


def rolling_avg(df: DataFrame, value: str, keys: Sequence[str], order: str, n: int,
                name: str = "rolling_avg", places: int = 2) -> DataFrame:
    """Mean of ``value`` over this row and the ``n - 1`` rows before it within ``keys``.

    Computed as an exact windowed sum over a windowed count.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    return df.withColumn(name, ratio(F.sum(value).over(w), F.count(F.lit(1)).over(w), places))


def running_total(df: DataFrame, value: str, keys: Sequence[str], order: str,
                  name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` within ``keys`` (unrounded)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(w))


def vs_group_avg(df: DataFrame, value: str, keys: Sequence[str], places: int = 2,
                 avg_name: str = "group_avg", diff_name: str = "vs_average") -> DataFrame:
    """The group's mean of ``value`` and each row's difference from it, rounded half-up."""
    w = Window.partitionBy(*keys)
    mean = F.col("__sum").cast("double") / F.col("__n").cast("double")
    return (df.withColumn("__sum", F.sum(value).over(w)).withColumn("__n", F.count(F.lit(1)).over(w))
            .withColumn(avg_name, half_up(mean, places))
            .withColumn(diff_name, half_up(F.col(value).cast("double") - mean, places))
            .withColumn("__diff", F.col(value).cast("double") - mean))


def prior_period(df: DataFrame, value: str, keys: Sequence[str], order: str,
                 name: str = "prior") -> DataFrame:
    """The previous row's ``value`` in ``order`` within ``keys``; null on the first row."""
    return df.withColumn(name, F.lag(value).over(Window.partitionBy(*keys).orderBy(order)))


def growth_class(growth_pct: Column) -> Column:
    """Growth class: >= 10 Strong Growth, >= 0 Stable, >= -10 Slight Decline, else Significant Decline."""
    return (F.when(growth_pct >= 10, "Strong Growth").when(growth_pct >= 0, "Stable")
            .when(growth_pct >= -10, "Slight Decline").otherwise("Significant Decline"))


def period_growth(df: DataFrame, value: str, keys: Sequence[str], order: str) -> DataFrame:
    """Growth percent (1 place) over the prior row, its class; rows without a usable prior are dropped."""
    out = prior_period(df, value, keys, order, "__prior")
    out = out.filter(F.col("__prior").isNotNull() & (F.col("__prior") != 0))
    out = out.withColumn("growth_pct", ratio(F.col(value) - F.col("__prior"), F.col("__prior"), 1, 100.0))
    return out.withColumn("performance", growth_class(F.col("growth_pct")))


def spike_days(df: DataFrame, value: str, keys: Sequence[str], factor: float, k: int,
               tiebreak: Sequence[Column]) -> DataFrame:
    """Rows whose ``value`` exceeds ``factor`` times their group's mean; the ``k`` with the largest excess.

    The comparison ``value * n > factor * sum`` is exact on decimals.
    """
    out = vs_group_avg(df, value, keys, avg_name="group_avg", diff_name="vs_average")
    from decimal import Decimal
    cond = F.col(value) * F.col("__n") > F.lit(Decimal(str(factor))) * F.col("__sum")
    return out.filter(cond).orderBy(F.col("__diff").desc(), *tiebreak).limit(k)


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str, n: int = 1) -> DataFrame:
    """Rows ranked ``<= n`` on ``measure`` (descending) within ``keys``; ties kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn("__rk", F.rank().over(w)).filter(F.col("__rk") <= n).drop("__rk")
