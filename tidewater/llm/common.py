"""Helpers shared by the corpus operators: staged tables, words, running totals."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, ship_package

# A word is a run of characters other than space, tab, newline, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps start from the stored rows: nothing is computed twice, a lost
    executor costs no recomputation, and the optimizer knows the real size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one struct ``row``, so that no name of theirs can clash with one used inside."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("row"))


def unpacked(df: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The reverse of ``packed``: the original columns in their order."""
    return df.select(*[F.col(c) if c in used else F.col("row").getField(c).alias(c) for c in columns])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def running_totals(df: DataFrame, group: str, order: str, value: str, ranges_log2: int = 12) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the group that precede the row.

    ``order`` holds uniform 64-bit hashes. Each group is cut into equal ranges of
    the hash, ranges are summed with partial aggregation, and only those few sums
    are accumulated per group; rows are ordered inside their range. So a group of
    any size is spread over all tasks. ``group`` must not be null. Rows with equal
    ``order`` are told apart by ``value``.
    """
    cut = df.withColumn("_range", F.shiftrightunsigned(order, 64 - ranges_log2))
    in_group = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(in_group), F.lit(0)).alias("_start")))
    in_range = (Window.partitionBy(group, "_range").orderBy(order, value)
                .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(starts, [group, "_range"])
            .withColumn("before", F.col("_start") + F.coalesce(F.sum(value).over(in_range), F.lit(0)))
            .drop("_range", "_start"))


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place from 0 in its group by ``order``, and ``total``, the rows of the group.

    Rows are sorted by range over all tasks, so a group of any size is spread out; only
    the row counts of the sorted parts are added up in one place. Equal rows get places
    next to each other. ``df`` should be a stored table, as it is read twice.
    """
    keys = [group, *order, "_tie"]
    placed = staged(df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .drop("_tie").withColumn("_id", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_id", 33)
    parts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (placed.withColumn("_part", part).join(parts.select("_part", before.alias("_before")), "_part")
              .withColumn("at", F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))))
    # Stored, so that it is known to be small where there are few groups, and no group is gathered for the join.
    firsts = staged(placed.groupBy(group).agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("total")), "group-starts")
    return placed.join(firsts, group).select(*df.columns, (F.col("at") - F.col("_first")).alias("at"), "total")
