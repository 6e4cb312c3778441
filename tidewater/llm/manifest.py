"""A Merkle manifest of a document table, with a witness for every document.

Documents are leaves, in order of their id, of one tree per language; the roots of
these trees are in turn the leaves of the tree that has the manifest's root. Pairs of
nodes are hashed together; a node without a partner is hashed alone.

Trees grow by appending. A task appends the leaves of one aligned block one by one and
keeps the subtrees still open. When an append completes a sibling, the partial witness
of every leaf under both subtrees is extended by the digest of the other. The roots of
the blocks are further appends, to the next level's blocks, until one node is left.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import map_arrow, ranked, staged
from tidewater.session import ship_package
from tidewater.sources.tables import load

BLOCK_BITS = 10                       # a task appends up to two to the power of this many nodes at a time
LEFT, RIGHT, ALONE = b"L", b"R", b"."  # where a node's sibling stands at a level
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: bytes) -> bytes:
    """SHA-256 of the parts one after another, as hexadecimal text."""
    return sha256(b"".join(parts)).hexdigest().encode()


def leaf_digest(fields: dict[str, Column] | None = None) -> Column:
    """A document's digest: every field is hashed with its byte length before it, and null as a dash.

    ``fields`` replaces columns of the document.
    """
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[framed((fields or {}).get(name, F.col(name))) for name in FIELDS]), 256)


class Appender:
    """The open subtrees over appended nodes, and the witness that each node has so far."""

    def __init__(self, most: int, height: int):
        self.height = height
        self.open: list[tuple[int, int, int, bytes]] = []   # level, first node, end, digest
        self.sides = np.full((most, height), ALONE, "S1")
        self.siblings = np.zeros((most, height, 32), np.uint8)

    def append(self, node: bytes) -> None:
        at = self.open[-1][2] if self.open else 0
        self.open.append((0, at, at + 1, node))
        self._complete()

    def _complete(self) -> None:
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            level, middle, end, right = self.open.pop()
            _, start, _, left = self.open.pop()
            self.sides[start:middle, level], self.siblings[start:middle, level] = RIGHT, np.frombuffer(bytes.fromhex(right.decode()), np.uint8)
            self.sides[middle:end, level], self.siblings[middle:end, level] = LEFT, np.frombuffer(bytes.fromhex(left.decode()), np.uint8)
            self.open.append((level + 1, start, end, digest(left, right)))

    def close(self) -> bytes:
        """The root at full height; subtrees that get no sibling any more are hashed alone."""
        while self.open[-1][0] < self.height:
            level, start, end, node = self.open.pop()
            self.open.append((level + 1, start, end, digest(node)))
            self._complete()
        return self.open[0][3]


def _append_block(table: pa.Table, most_height: int) -> pa.Table:
    table = table.sort_by("at")
    total = table["total"][0].as_py()
    tree = Appender(len(table), min(most_height, (total - 1).bit_length()))
    for node in table["node"].to_pylist():
        tree.append(node.encode())
    root = tree.close().decode()
    there = tree.sides != ALONE
    return (table.append_column("root", pa.array([root] * len(table)))
            .append_column("sides", pa.array([b"".join(row.tolist()).decode() for row in tree.sides] if tree.height else [""] * len(table)))
            .append_column("siblings", pa.array([s[t].tobytes() for s, t in zip(tree.siblings, there, strict=True)], pa.binary())))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Append the nodes (tree, at, total, node, ...) block by block, then the block roots, until each tree has one node.

    Returns the table of every level, lowest first: its nodes with the ``root`` of their
    block, and ``sides`` and ``siblings`` of the path to it.
    """
    ship_package(nodes.sparkSession)
    levels, bits = [], BLOCK_BITS

    def append(table: pa.Table) -> pa.Table:
        return _append_block(table, bits)

    while True:
        schema = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes) + ", root string, sides string, siblings binary"
        block = F.shiftright("at", bits)
        levels.append(staged(nodes.repartition("tree", block).groupBy("tree", block).applyInArrow(append, schema), "manifest"))
        if (levels[-1].agg(F.max("total")).first()[0] or 0) <= 1 << bits:
            return levels
        nodes = (levels[-1].groupBy("tree", block.alias("at"))
                 .agg(F.shiftright(F.first("total") + (1 << bits) - 1, bits).alias("total"), F.first("root").alias("node")))


def _lengthen(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level's nodes with their whole paths; ``above`` has (tree, at, sides, siblings, ...) from each tree's root on."""
    for level in reversed(levels):
        more = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("sides").alias("_sides"),
                            F.col("siblings").alias("_siblings"), "subroot", "top")
        above = (level.join(more, (F.col("tree") == F.col("_tree")) & (F.shiftright("at", BLOCK_BITS) == F.col("_at")))
                 .withColumns({"sides": F.concat("sides", "_sides"), "siblings": F.concat("siblings", "_siblings")})
                 .drop("_tree", "_at", "_sides", "_siblings", "root"))
    return above


def witness_leaves(leaves: DataFrame) -> DataFrame:
    """Witnesses of leaves (doc_id, lang, leaf, and ``claimed``, which is carried along).

    Returns these columns without lang, and ``subroot``, ``root``, ``sides`` (one letter for each
    level: where the sibling stands, or a dot) and ``siblings`` (their raw digests, lowest first).
    Null is a language of its own and comes first, as do null ids. Rows with the same id are
    ordered by digest; equal rows are separate leaves.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    leaves = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "claimed")
    low = _grow(ranked(staged(leaves, "leaves"), "tree", ["doc_id", "node"]))
    subroots = low[-1].groupBy("tree").agg(F.first("root").alias("node")).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    high = _grow(ranked(staged(subroots, "subroots"), "tree", ["of"]))
    top = high[-1].groupBy("tree").agg(F.first("root").alias("top")).withColumns({
        "at": F.lit(0).cast("long"), "sides": F.lit(""), "siblings": F.lit(b""), "subroot": F.lit("")})
    above = _lengthen(high, top).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "sides", "siblings", F.col("node").alias("subroot"), "top")
    return _lengthen(low, above).select("doc_id", F.col("node").alias("leaf"), "claimed", "subroot", F.col("top").alias("root"), "sides", "siblings")


def fold(leaf: bytes, sides: str, siblings: list[bytes]) -> bytes:
    """The root that a leaf and its witness lead to."""
    siblings = iter(siblings)
    for side in sides:
        if side == ".":
            leaf = digest(leaf)
        else:
            leaf = digest(leaf, next(siblings)) if side == "R" else digest(next(siblings), leaf)
    return leaf


def verify_claims(witnesses: DataFrame) -> DataFrame:
    """Fold each ``claimed`` digest up its witness: ``folded_root``, ``verified`` when that is the root, and a digest of the witness."""
    def check(batches):
        for batch in batches:
            roots, proofs = [], []
            for claimed, sides, packed in zip(*(batch.column(c).to_pylist() for c in ("claimed", "sides", "siblings")), strict=True):
                text = packed.hex().encode()
                proofs.append(digest(text).decode())
                roots.append(fold(claimed.encode(), sides, [text[i:i + 64] for i in range(0, len(text), 64)]).decode())
            kept = batch.select(["doc_id", "leaf", "subroot", "root"])
            yield pa.record_batch([*kept.columns, pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                                  [*kept.schema.names, "proof_sha256", "folded_root"])
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return map_arrow(witnesses, check, schema).withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_documents(docs: DataFrame, changed: Column, fields: dict[str, Column]) -> DataFrame:
    """Build the manifest of ``docs`` and verify every document against it, those where ``changed`` holds with ``fields`` in place of theirs.

    Every row gives one row, repeated ones too; any column may be null. An empty table gives none.
    """
    claimed = F.when(changed, leaf_digest(fields)).otherwise(F.col("leaf"))
    return verify_claims(witness_leaves(docs.withColumn("leaf", leaf_digest()).select("doc_id", "lang", "leaf", claimed.alias("claimed"))))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, audited with the length of every seventh one, by checksum of the id, off by one."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return audit_documents(load(spark, "documents", folder), changed, {"n_chars": F.col("n_chars").cast("decimal(20,0)") + 1})
