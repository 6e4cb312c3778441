"""Connected components of links by repeated large-star and small-star steps on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import staged


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Join neighbours of each node to its smallest neighbour: the larger ones, or the smaller ones and itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger_only else both.where("b < a")
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = around.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        least.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links (a, b), component being the smallest node reachable.

    Rounds end when all links run from a node straight to its component; each round
    is stored, so no round is computed twice.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    before = mark(links)
    while before[0]:
        links = _toward_smallest(links, larger_only=True).where("a != b").distinct()
        links = staged(_toward_smallest(links, larger_only=False).where("a != b").distinct(), "links")
        now = mark(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
