"""Find documents whose word n-gram sets have a high Jaccard similarity.

Each set is put in one global order, rare n-grams first. Two similar sets must
share an n-gram among the first few of that order (the prefix), so only documents
that meet on a prefix n-gram are compared. Length, position and a parity signature,
which bounds the symmetric difference from below, rule out most of those pairs;
the rest are verified on their texts, once each.

Only groups are wanted, so pairs inside a group already found need no check. Every
document first verifies its closest candidate; then all candidate pairs
that still lie in different groups are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import map_arrow, packed, staged, unpacked
from tidewater.llm.components import components
from tidewater.llm.words import find_words, hash_words, runs, shingles, text_bytes
from tidewater.sources.tables import load

WIDTH = 4
PERCENT = 85
FREQUENT = 1 << 16       # how many of the most frequent n-grams are ranked; it only steers the order
BLOCK = 512              # documents that share an n-gram meet in blocks of about this size
SIGNATURE_BITS = 512
WIDE_BITS = 4096         # longer signature of sets with at least LONG n-grams, checked before texts are fetched
LONG = 1000
BROADCAST_ROWS = 2_000_000    # lists of document ids up to this length are sent to all tasks; longer ones are shuffled


def _sets(col, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ordered by text and hash, and the text of each."""
    data, offsets = text_bytes(col)
    starts, ends, before = find_words(data, offsets)
    grams, of = shingles(hash_words(data, starts, ends), before, width)
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], of[new]


def _signatures(grams: np.ndarray, of: np.ndarray, texts: int, bits: int) -> list[bytes]:
    """Per text, whether an odd number of its n-grams falls on each of ``bits`` places."""
    odd = np.bincount(of * bits + (grams >> np.uint64(40)).astype(np.int64) % bits, minlength=texts * bits) & 1
    packed, size = np.packbits(odd.astype(bool)).tobytes(), bits // 8
    return [packed[i * size:(i + 1) * size] for i in range(texts)]


def frequent_ngrams(docs: DataFrame, width: int, most: int = FREQUENT) -> np.ndarray:
    """Hashes of the most frequent n-grams, most frequent last.

    Tasks report n-grams that several of their documents share; at most ``most``
    hashes reach the driver. Any order gives right results, so a missed n-gram costs
    time only.
    """
    def count(batches):
        for batch in batches:
            grams = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [_sets(r.column("text"), width)[0] for r in runs(batch)]))
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
            times = np.diff(np.append(first, len(grams)))
            yield pa.record_batch({"gram": grams[first[times > 2]].view(np.int64), "times": times[times > 2]})
    rows = (map_arrow(docs.select("text"), count, "gram long, times long")
            .groupBy("gram").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "gram").limit(most).collect())
    return np.array([r.gram for r in reversed(rows)], np.int64).view(np.uint64)


def document_sets(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: set size, a fingerprint of the set, its signature and its prefix, of which the first ``rare`` are not frequent."""
    by_hash = np.argsort(frequent)
    table = frequent[by_hash]

    def describe(batches):
        for batch in batches:
            for run in runs(batch):
                grams, of = _sets(run.column("text"), width)
                docs_here = run.num_rows
                n = np.bincount(of, minlength=docs_here)
                begin = np.concatenate([[0], np.cumsum(n)])
                total = np.concatenate([[np.uint64(0)], np.cumsum(grams)])
                square = np.concatenate([[np.uint64(0)], np.cumsum(grams * (grams >> np.uint64(7) | np.uint64(1)))])
                signature = _signatures(grams, of, docs_here, SIGNATURE_BITS)
                is_long = np.flatnonzero(n >= LONG)
                held = n[of] >= LONG
                wide = np.full(docs_here, None, object)
                wide[is_long] = _signatures(grams[held], np.searchsorted(is_long, of[held]), len(is_long), WIDE_BITS)
                rank = np.zeros(len(grams), np.int64)
                if len(table):
                    at = np.minimum(np.searchsorted(table, grams), len(table) - 1)
                    rank = np.where(table[at] == grams, by_hash[at] + 1, 0)
                rare_first = np.lexsort((rank, of))
                length = np.where(n > 0, n + (-percent * n) // 100 + 1, 0)
                place = np.arange(len(grams)) - begin[of]
                in_prefix = place < length[of]
                prefix = grams[rare_first][in_prefix].view(np.int64)
                rare = np.bincount(of[in_prefix & (rank[rare_first] == 0)], minlength=docs_here)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": run.column("doc_id"), "n": n,
                    "sum1": (total[begin[1:]] - total[begin[:-1]]).view(np.int64),
                    "sum2": (square[begin[1:]] - square[begin[:-1]]).view(np.int64),
                    "signature": pa.array(signature, pa.binary()), "wide": pa.array(wide, pa.binary()),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(prefix)), "rare": rare})
    return map_arrow(
        docs.select("doc_id", "text"), describe, "doc_id long, n long, sum1 long, sum2 long, signature binary, wide binary, prefix array<long>, rare long")


def _blocks(reps: DataFrame) -> DataFrame:
    """Documents that share a prefix n-gram, dealt into cells of bounded size.

    A popular n-gram's documents are hashed into blocks, and every pair of blocks
    meets in a cell; within a cell of two blocks only rows of different ``side``
    are compared.
    """
    entries = reps.select("rep", "rare", F.posexplode("prefix").alias("at", "gram"))
    # No n-gram outside the list of frequent ones is common enough to overload a task,
    # so its documents are counted where they meet, and entries move once.
    rare = (entries.where("at < rare").select("gram", "rep", "at")
            .withColumn("docs", F.count(F.lit(1)).over(Window.partitionBy("gram"))))
    frequent = entries.where("at >= rare").select("gram", "rep", "at")
    counts = frequent.groupBy("gram").agg(F.count(F.lit(1)).alias("docs"))    # at most FREQUENT rows
    shared = (rare.union(frequent.join(F.broadcast(counts), "gram")).where("docs > 1")
              .withColumn("blocks", F.ceil(F.col("docs") / BLOCK).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return shared.select(
        F.xxhash64("gram", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "rep", "at",
        F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"))


def _candidates(cells: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (a, b, apart) of different groups that no filter rules out; or only each row's closest one."""
    def compare(cell, rep, n, at, side, group, signature):
        best = np.full(len(cell), 1 << 30)
        partner = np.full(len(cell), -1)
        found = []
        rows = np.arange(len(cell))
        for step in range(1, len(cell)):
            rows = rows[rows + step < len(cell)]
            rows = rows[cell[rows] == cell[rows + step]]
            if not len(rows):
                break
            i, j = rows, rows + step
            small, large = np.minimum(n[i], n[j]), np.maximum(n[i], n[j])
            needed = -(-percent * (small + large) // (100 + percent))
            ok = (group[i] != group[j]) & (100 * small >= percent * large) & ((side[i] < 0) | (side[i] != side[j]))
            ok &= np.minimum(n[i] - at[i], n[j] - at[j]) >= needed
            i, j, apart_most = i[ok], j[ok], (small + large - 2 * needed)[ok]
            apart = np.bitwise_count(signature[i] ^ signature[j]).sum(1, dtype=np.int64)
            ok = apart <= apart_most
            i, j, apart = i[ok], j[ok], apart[ok]
            if not closest:
                found.append(np.stack([np.minimum(rep[i], rep[j]), np.maximum(rep[i], rep[j]), apart], 1))
                continue
            for x, y in ((i, j), (j, i)):
                nearer = apart < best[x]
                best[x[nearer]], partner[x[nearer]] = apart[nearer], rep[y[nearer]]
        if closest:
            has = partner >= 0
            found = [np.stack([rep[has], partner[has], best[has]], 1)]
        return np.unique(np.concatenate([np.zeros((0, 3), np.int64), *found]), axis=0)

    def scan(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            cell = table.column("cell").to_numpy()
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            held = table.slice(whole)
            if whole:
                yield from emit(table.slice(0, whole))
        if held is not None and held.num_rows:
            yield from emit(held)

    def emit(table):
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(table.num_rows, -1)
        pairs = compare(*[table.column(c).to_numpy() for c in ("cell", "rep", "n", "at", "side", "group")], signature)
        yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1], "apart": pairs[:, 2]})

    return map_arrow(
        cells.repartition("cell").sortWithinPartitions("cell")
        .select("cell", "rep", "n", F.col("at").cast("long"), F.col("side").cast("long"), "group", "signature"),
        scan, "a long, b long, apart long")


def _without_far_apart(pairs: DataFrame, wide: DataFrame, percent: int) -> DataFrame:
    """The pairs without those of long texts whose wide signatures differ too much."""
    def near(batches):
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            both = np.flatnonzero(batch.column("wide_a").is_valid().to_numpy(False) & batch.column("wide_b").is_valid().to_numpy(False))
            if len(both):
                a, b = (np.frombuffer(b"".join(batch.column(c).take(pa.array(both)).to_pylist()), np.uint64).reshape(len(both), -1)
                        for c in ("wide_a", "wide_b"))
                size = (batch.column("n_a").to_numpy(False) + batch.column("n_b").to_numpy(False))[both].astype(np.int64)
                most = size - 2 * -(-percent * size // (100 + percent))
                keep[both] = np.bitwise_count(a ^ b).sum(1, dtype=np.int64) <= most
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    for side in ("a", "b"):
        pairs = pairs.join(wide.select(F.col("rep").alias(side), F.col("wide").alias(f"wide_{side}"), F.col("n").alias(f"n_{side}")), side, "left")
    return map_arrow(pairs.select("a", "b", "wide_a", "wide_b", "n_a", "n_b"), near, "a long, b long")


def _verify(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a stored table) whose whole n-gram sets are similar enough; only texts in a pair are moved."""
    def similar(batches):
        for batch in batches:
            for run in runs(batch, "text_a"):
                a, of_a = _sets(run.column("text_a"), width)
                b, of_b = _sets(run.column("text_b"), width)
                grams, of = np.concatenate([a, b]), np.concatenate([of_a, of_b])
                order = np.lexsort((grams, of))
                grams, of = grams[order], of[order]
                both = np.bincount(of[1:][(grams[1:] == grams[:-1]) & (of[1:] == of[:-1])], minlength=run.num_rows)
                union = np.bincount(of, minlength=run.num_rows) - both
                keep = pa.array(100 * both >= percent * union)
                yield run.select(["a", "b"]).filter(keep)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ends = F.broadcast(ends) if 2 * pairs.count() <= BROADCAST_ROWS else ends
    texts = docs.join(ends, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_arrow(with_both.select("a", "b", "text_a", "text_b"), similar, "a long, b long")


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The group of every document under "shares at least ``percent`` of all n-grams of both".

    Returns doc_id, n_shingles (distinct n-grams of ``width`` words, A-Z lower-cased; a
    shorter text is one n-gram) and component_id (the smallest doc_id reachable over
    links). Texts that are null or have no word link with nothing. Rows that repeat
    a doc_id count as one document; rows with a null doc_id are left out of groups.
    """
    docs = docs.select("doc_id", "text")
    sets = staged(document_sets(docs, width, percent, frequent_ngrams(docs, width)), "ngram-sets")
    held = sets.where("n > 0 and doc_id is not null")
    same = held.groupBy("n", "sum1", "sum2").agg(F.min("doc_id").alias("rep"))
    members = staged(held.select("doc_id", "n", "sum1", "sum2").join(same, ["n", "sum1", "sum2"]).select("doc_id", "sum1", "rep"), "ngram-members")
    copies = members.where("doc_id != rep").select("doc_id", "sum1").distinct()
    few = copies.count() <= BROADCAST_ROWS
    reps = held.join(F.broadcast(copies) if few else copies, ["doc_id", "sum1"], "left_anti").withColumnRenamed("doc_id", "rep")
    reps = reps if few else staged(reps, "ngram-representatives")
    # Kept in order of documents, so that equal signatures lie together and compress when they are shuffled.
    cells = staged(_blocks(reps).repartition("rep").sortWithinPartitions("rep"), "ngram-cells")
    signatures = reps.select("rep", "n", "signature").dropDuplicates(["rep"])
    wide = reps.where("wide is not null").select("rep", "n", "wide").dropDuplicates(["rep"])
    links, groups = None, None
    for closest in (True, True, False):
        if groups is None:
            grouped = signatures.withColumn("group", F.col("rep"))
        else:
            grouped = staged(signatures.join(groups, F.col("rep") == F.col("node"), "left").select(
                "rep", "n", "signature", F.coalesce("component", "rep").alias("group")), "ngram-groups")
        pairs = _candidates(cells.join(grouped, "rep"), percent, closest)
        if closest:
            pairs = pairs.groupBy("a").agg(F.min(F.struct("apart", "b"))["b"].alias("b"))
        pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "ngram-pairs")
        if groups is None:
            # Documents without any candidate now have none later either.
            wanted = pairs.select("a").union(pairs.select("b")).distinct()
            signatures = staged(signatures.join(wanted, F.col("rep") == F.col("a"), "left_semi"), "ngram-signatures")
        pairs = staged(_without_far_apart(pairs, wide, percent), "ngram-near")
        found = staged(_verify(pairs, docs, width, percent), "ngram-links")
        links = found if links is None else links.union(found)
        groups = components(links)
    return (sets.select("doc_id", F.col("n").alias("n_shingles"))
            .join(members.join(groups, F.col("rep") == F.col("node"), "left")
                  .groupBy("doc_id").agg(F.min(F.coalesce("component", "rep")).alias("_group")), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(load(spark, "documents", folder))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of every group the one with the smallest doc_id stays.

    Rows with a null doc_id are in no group and stay, as do texts without words. Rows that
    repeat a doc_id are one document, which stays or goes as a whole.
    """
    groups = similar_groups(docs, width, percent)
    kept = groups.where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = packed(docs, "doc_id")
    return unpacked(rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi"), docs.columns, "doc_id")
