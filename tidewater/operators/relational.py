"""Relational building blocks: dedup, window filters, top-k, checked joins.

Joins to dimensions go through ``lookup_join``: a side is broadcast only
when the optimizer's size estimate for it is below a cap; larger sides use a
shuffle join, where adaptive execution splits partitions of hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side that may be broadcast.
BROADCAST_CAP_BYTES = 64 * 1024 * 1024


def _cols(cols: Iterable[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def project(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select and rename: ``{new_name: old_name_or_expression}``. Unlisted columns are dropped."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per ``keys`` in ``order`` (``row_number() = 1``)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return qualify(df, F.row_number().over(w) == 1)


def qualify(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter on a window expression after other filters, adding no column."""
    tmp = "__qualify"
    return df.withColumn(tmp, predicate).filter(F.col(tmp)).drop(tmp)


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], largest: bool = True) -> DataFrame:
    """Per key, the ``values`` of the row with the largest (or smallest) ``order`` tuple.

    An aggregate of ``max(struct(order..., values...))``: it combines partially
    before the shuffle, so a key holding a large share of the rows is reduced
    in every map task instead of landing whole in one window partition.
    """
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in values])
    agg = (F.max if largest else F.min)(packed).alias("__pick")
    return df.groupBy(*keys).agg(agg).select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in values])


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """First ``k`` rows in ``order``; put a unique column last for a stable answer."""
    return df.orderBy(*_cols(order)).limit(k)


def rank_by(df: DataFrame, measure: Column | str, name: str = "rank",
            descending: bool = True, partition: Sequence[str] = ()) -> DataFrame:
    """Rank rows on ``measure``; ties share a rank and leave gaps.

    Without ``partition`` this runs in one task, so apply it to aggregated rows.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    w = Window.partitionBy(*partition).orderBy(m.desc() if descending else m.asc())
    return df.withColumn(name, F.rank().over(w))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def key_sample(df: DataFrame, key: str, m: int) -> DataFrame:
    """Repeatable 1-in-``m`` sample chosen by the value of ``key``."""
    return df.filter(F.pmod(F.col(key), F.lit(m)) == 0)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df``."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, cap: int = BROADCAST_CAP_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is under ``cap``."""
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= cap else df


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                how: str = "left", cap: int = BROADCAST_CAP_BYTES) -> DataFrame:
    """Join a fact to a dimension, broadcasting the dimension only when it is proven small."""
    return fact.join(broadcast_if_small(dim, cap), on, how)


# Most keys treated as hot by ``hot_key_join``; their dimension rows are broadcast.
HOT_KEY_LIMIT = 1000


def hot_keys(fact: DataFrame, key: str, min_share: float = 0.001, limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """The at most ``limit`` keys holding more than ``min_share`` of the fact's rows (exact counts).

    Counts are combined partially before the shuffle, and only the top
    ``limit`` keys per partition travel to the final top-k.
    """
    counts = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return (counts.filter(F.col("_rows") > total * F.lit(min_share))
            .orderBy(F.col("_rows").desc(), F.col(key)).limit(limit).select(key))


def hot_key_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                 min_share: float = 0.001, limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """Many-to-one join that splits off keys holding a large share of the fact.

    Rows of hot keys join a broadcast of just those keys' dimension rows
    (at most ``limit`` keys, so the broadcast has a fixed bound); all other
    rows take an ordinary shuffle join, where no partition is dominated by
    one key. The two parts are unioned. ``how`` is ``inner`` or ``left``.
    """
    hot = F.broadcast(hot_keys(fact, key, min_share, limit))
    hot_dim = dim.join(hot, key, "left_semi")
    part_hot = fact.join(hot, key, "left_semi").join(F.broadcast(hot_dim), key, how)
    part_cold = fact.join(hot, key, "left_anti").join(dim, key, how)
    return part_hot.unionByName(part_cold)


def dimension_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   cap: int = BROADCAST_CAP_BYTES) -> DataFrame:
    """Many-to-one join of a fact to a dimension that may grow with the data.

    Broadcast when the dimension's size estimate is under ``cap``; otherwise
    split hot keys off (``hot_key_join``). A streaming fact, which cannot be
    counted ahead of the join, joins the static dimension directly.
    """
    try:
        small = estimated_bytes(dim) <= cap
    except Exception:
        small = False
    if small:
        return fact.join(F.broadcast(dim), key, how)
    if fact.isStreaming:
        return fact.join(dim, key, how)
    return hot_key_join(fact, dim, key, how)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]],
              how: str = "left") -> DataFrame:
    """Join a fact to several dimensions in turn."""
    out = fact
    for dim, on in dims:
        out = lookup_join(out, dim, on, how)
    return out


def layer_counts(layers: dict[str, DataFrame], label: str = "layer",
                 order_col: str | None = "layer_order") -> DataFrame:
    """Row counts of several frames as one result, one row per label."""
    frames = []
    for i, (name, df) in enumerate(layers.items(), start=1):
        cols = [F.lit(name).alias(label)]
        if order_col:
            cols.append(F.lit(i).alias(order_col))
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(*cols, "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_audit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total rows, distinct keys and the rows beyond one per key."""
    return (df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_distinct(*keys).alias("distinct_keys"))
            .withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_keys")))
