"""Assign documents to shards by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At each level every branch
draws a hash-random score scaled by its weight, and the lowest score wins, so a
branch receives documents in proportion to its weight. When a weight changes,
documents move only into or out of that branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import running_totals, staged
from tidewater.sources.tables import load

SHARDS = 24
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
FIRST_SHARDS = 24        # shards of the first build; each later one opens its own region


def shard_tree(shards: int) -> list[list[list[tuple[int, float]]]]:
    """Regions of racks of (shard, weight) for a number of equal shards.

    The first build fills racks and regions. Every later shard opens a region of
    its own, so growing by one shard moves documents only to the new shard.
    """
    first = list(range(min(shards, FIRST_SHARDS)))
    racks = [first[i:i + SHARDS_PER_RACK] for i in range(0, len(first), SHARDS_PER_RACK)]
    regions = [racks[i:i + RACKS_PER_REGION] for i in range(0, len(racks), RACKS_PER_REGION)]
    regions += [[[s]] for s in range(FIRST_SHARDS, shards)]
    return [[[(s, 1.0) for s in rack] for rack in region] for region in regions]


def _draw(key: Column, branches: list[tuple[str, float, Column]]) -> Column:
    """The value of the branch with the lowest -ln(u) / weight, u hashed from key and branch name."""
    if len(branches) == 1:
        return branches[0][2]
    scores = []
    for i, (name, weight, _) in enumerate(branches):
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        scores.append(F.struct((-F.log(u) / F.lit(weight)).alias("score"), F.lit(i).alias("branch")))
    picked = F.least(*scores)["branch"]
    out = branches[-1][2]
    for i, (_, _, value) in reversed(list(enumerate(branches[:-1]))):
        out = F.when(picked == i, value).otherwise(out)
    return out


def shard_of(key: Column, tree) -> Column:
    """The shard a hashed key descends to in a tree of regions, racks and weighted shards."""
    weigh = lambda node: node[1] if isinstance(node, tuple) else sum(weigh(x) for x in node)
    regions = []
    for r, region in enumerate(tree):
        racks = []
        for k, rack in enumerate(region):
            shards = [(f"shard {s}", w, F.lit(s)) for s, w in rack]
            racks.append((f"rack {r}.{k}", weigh(rack), _draw(key, shards)))
        regions.append((f"region {r}", weigh(region), _draw(key, racks)))
    return _draw(key, regions)


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 5) -> DataFrame:
    """Place every document in a shard and give it a slot there.

    Only doc_id and the number of shards decide the shard (``law`` is "key").
    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32 (of the UTF-8
    text), law, shard, slot (0, 1, 2, ... within the shard, in hash-random order) and
    grown_shard (the shard with one more shard). A null text counts as empty. Rows
    that repeat a doc_id share its shard but have slots of their own; rows with a
    null doc_id are placed by their text.
    """
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    placed = staged(docs.select("doc_id", "text", key.alias("_key")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("_key"), shard_tree(shards)).alias("shard"),
        shard_of(F.col("_key"), shard_tree(shards + 1)).alias("grown_shard"),
        F.xxhash64("_key", F.lit("slot")).alias("_order"), F.lit(1).cast("long").alias("_one")), "shards")
    return (running_totals(placed, "shard", "_order", "_one")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("before").cast("long").alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the shard it would have after growth by one."""
    return shard_documents(load(spark, "documents", folder))
