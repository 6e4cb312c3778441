"""Exact ranked search for a set of queries over all documents, with ball trees.

Documents become sparse vectors of whole-number term weights, so a score is an inner
product and exact. Every task builds balanced trees over its vectors. A node of a tree
knows a centre and how far its vectors lie from it, which bounds the score of any
document below; subtrees are visited best bound first and left out once the bound,
rounded up, is below the worst of the results held. Terms that no query has cannot add
to a score and are left out of the vectors.

Distances are kept apart for bands of terms: terms of one query only are in a band of
that query, the others in bands by frequency. A document that shares no rare term with
a query is therefore not made to look close by its other terms.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import map_arrow, staged
from tidewater.llm.words import find_words, hash_words, runs, text_bytes
from tidewater.sources.tables import load

RESULTS = 50               # documents returned for a query
BLOCK_TERMS = 1 << 14      # about the most query terms that are searched for at once; more queries take more passes
TREE_DOCUMENTS = 1 << 13   # documents in one tree
TREE_TERMS = 1 << 22       # a tree is closed early once its documents hold so many terms
LEAF = 32                  # most documents in a leaf
SHARED_BANDS, OWN_BANDS = 128, 112
BANDS_OF_FREQUENCY = 8     # bands for shared terms that about as many documents have
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
NO_ID = np.iinfo(np.int64).min   # stands for a null doc_id, which comes first
_SLACK = 1e-6              # bounds are raised by this share, far above the error of sums of doubles


def _terms(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and the terms before each text. A-Z count as a-z."""
    data, offsets = text_bytes(col)
    starts, ends, before = find_words(data, offsets, _BETWEEN)
    return hash_words(data, starts, ends), before


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct (item_id, term) of queries (item_id, text). Rows with the same item_id are one query."""
    def read(batches):
        for batch in batches:
            for run in runs(batch):
                terms, before = _terms(run.column("text"))
                items = np.repeat(np.arange(run.num_rows), np.diff(before))
                yield pa.record_batch({"item_id": run.column("item_id").take(pa.array(items)), "term": terms.view(np.int64)})
    return map_arrow(queries.select("item_id", "text"), read, "item_id long, term long").distinct()


def term_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, times): all terms of a document counted, and how often it has each of the sorted hashes ``wanted``, by place."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        wanted = shared.value
        possible = np.zeros(1 << 20, bool)
        possible[wanted >> np.uint64(44)] = True
        for batch in batches:
            for run in runs(batch):
                terms, before = _terms(run.column("text"))
                near = np.flatnonzero(possible[terms >> np.uint64(44)])
                at = np.minimum(np.searchsorted(wanted, terms[near]), len(wanted) - 1)
                hit = wanted[at] == terms[near]
                of = np.searchsorted(before, near[hit], "right") - 1
                pairs, times = np.unique(of * len(wanted) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(run.num_rows + 1) * len(wanted)).astype(np.int32))
                found = pa.record_batch({
                    "doc_id": run.column("doc_id"), "n": np.diff(before),
                    "terms": pa.ListArray.from_arrays(ends, pa.array((pairs % len(wanted)).astype(np.int32))),
                    "times": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))})
                yield found.filter(pa.array(np.diff(before) > 0))
    return map_arrow(docs.select("doc_id", "text"), count, "doc_id long, n long, terms array<int>, times array<int>")


class BallTree:
    """A balanced tree over sparse vectors, given as entries (term, value) and the entries before each vector."""

    def __init__(self, before: np.ndarray, terms: np.ndarray, values: np.ndarray, band: np.ndarray):
        self.before, self.terms, self.values, self.band = before, terms, values, band
        self.bands = SHARED_BANDS + OWN_BANDS
        self.centres: list[np.ndarray] = []
        self.radii: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.ranges: list[tuple[int, int]] = []
        self.order = np.arange(len(before) - 1)
        self._split(0, len(self.order))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)
        # Vectors move to the order of the leaves.
        entries, sizes = self._entries(self.order)
        self.before = np.concatenate([[0], np.cumsum(sizes)])
        self.terms, self.values = terms[entries], values[entries]

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.before[rows + 1] - self.before[rows]
        return np.repeat(self.before[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes

    def _split(self, start: int, end: int) -> int:
        """Add the node of the vectors from start to end of the order, with all below it."""
        rows = self.order[start:end]
        entries, sizes = self._entries(rows)
        terms, values, of = self.terms[entries], self.values[entries].astype(float), np.repeat(np.arange(len(rows)), sizes)
        centre = (np.bincount(terms, values, len(self.band)) / len(rows)).astype(np.float32)
        held = centre.astype(float)
        length = np.bincount(self.band, held ** 2, self.bands)
        far = np.bincount(of * self.bands + self.band[terms], values * (values - 2 * held[terms]), len(rows) * self.bands)
        far = np.maximum(far.reshape(len(rows), self.bands) + length, 0)
        most = np.bincount(of * self.bands + self.band[terms], values ** 2, len(rows) * self.bands).reshape(far.shape).max(0)
        me = len(self.centres)
        self.centres.append(centre)
        self.radii.append(np.sqrt(far.max(0) + 1e-12 * (most + length)))
        self.ranges.append((start, end))
        self.children.append(None)
        if len(rows) > LEAF:
            # Towards the vector farthest from the centre, and away from the one farthest from that.
            axis = np.zeros(len(self.band))
            one = slice(*self.before[rows[far.sum(1).argmax()] + np.arange(2)])
            axis[self.terms[one]] = self.values[one]
            lengths = np.bincount(of, values ** 2, len(rows))
            other = slice(*self.before[rows[(lengths - 2 * np.bincount(of, values * axis[terms], len(rows))).argmax()] + np.arange(2)])
            axis[self.terms[other]] -= self.values[other]
            half = len(rows) // 2
            self.order[start:end] = rows[np.argpartition(np.bincount(of, values * axis[terms], len(rows)), half)]
            self.children[me] = self._split(start, start + half), self._split(start + half, end)
        return me

    def leaves(self, terms: np.ndarray, weights: np.ndarray, floor) -> Iterator[tuple[int, int]]:
        """Ranges of vectors, best bound first, as long as their product with the query may reach ``floor()``."""
        sizes = np.sqrt(np.bincount(self.band[terms], weights.astype(float) ** 2, self.bands))
        touched = np.flatnonzero(sizes)
        bounds = self.centres[:, terms].astype(float) @ weights + self.radii[:, touched] @ sizes[touched]
        bounds = bounds * (1 + _SLACK) + 1
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < floor():
                return
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (max(bound, -bounds[child]), child))
            else:
                yield self.ranges[node]

    def products(self, start: int, end: int, weight: np.ndarray) -> np.ndarray:
        """Exact inner products of the vectors in a range with a query given as a weight for every term."""
        entries = slice(self.before[start], self.before[end])
        return np.add.reduceat(weight[self.terms[entries]] * self.values[entries], self.before[start:end] - self.before[start])


class Best:
    """The highest scores so far, equal ones by the lower id."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.scores, self.rows = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            self.scores, self.rows = np.concatenate([self.scores, scores[good]]), np.concatenate([self.rows, ids[good]])
            if len(self.scores) > self.most:
                order = np.lexsort((self.rows, -self.scores))[:self.most]
                self.scores, self.rows = self.scores[order], self.rows[order]
                self.least = self.scores[-1]


def _vectors(batches, texts: int, terms: int) -> Iterator[tuple]:
    """Documents of many batches with their query terms, gathered into the sets that trees are built over."""
    held, rows, entries = [], 0, 0
    for batch in batches:
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        batch = batch.filter(pa.array(sizes > 0))
        sizes = sizes[sizes > 0]
        start = 0
        while start < len(sizes):
            end = start + max(1, min(texts - rows, int(np.searchsorted(np.cumsum(sizes[start:]), terms - entries))))
            held.append(batch.slice(start, end - start))
            rows, entries, start = rows + end - start, entries + int(sizes[start:end].sum()), end
            if rows >= texts or entries >= terms or start < len(sizes):
                yield pa.Table.from_batches(held).combine_chunks()
                held, rows, entries = [], 0, 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _search_block(docs: DataFrame, queries: pa.Table, most: int) -> DataFrame:
    """Candidates (item_id, doc_id, score) for a bounded set of queries: the best of every task."""
    spark = docs.sparkSession
    wanted, places = np.unique(queries["term"].to_numpy().view(np.uint64), return_inverse=True)
    items = queries["item_id"].to_pylist()
    names = {item: k for k, item in enumerate(dict.fromkeys(items))}
    numbers = np.array([names[item] for item in items])
    vectors = staged(term_counts(docs, wanted), "term-counts")
    texts, length = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(wanted), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    owners = np.bincount(places, minlength=len(wanted))
    owner = np.zeros(len(wanted), np.int64)
    owner[places] = numbers
    rarity = np.minimum(np.log2((texts + 1) / (holding + 1)), SHARED_BANDS // BANDS_OF_FREQUENCY - 1).astype(int)
    alike = rarity * BANDS_OF_FREQUENCY + np.arange(len(wanted)) % BANDS_OF_FREQUENCY
    order = np.argsort(numbers, kind="stable")
    shared = spark.sparkContext.broadcast({
        "names": list(names), "weights": weights, "band": np.where(owners > 1, alike, SHARED_BANDS + owner % OWN_BANDS),
        "queries": np.split(places[order], np.cumsum(np.bincount(numbers))[:-1])})

    def search(batches):
        index = shared.value
        best = [Best(most) for _ in index["names"]]
        for table in _vectors(batches, TREE_DOCUMENTS, TREE_TERMS):
            ids = table["doc_id"].combine_chunks()
            ids = ids.fill_null(NO_ID).to_numpy()
            terms, times = (table[c].combine_chunks() for c in ("terms", "times"))
            before = terms.offsets.to_numpy().astype(np.int64)
            terms, times = terms.values.to_numpy(), times.values.to_numpy().astype(np.int64)
            terms, times, before = terms[before[0]:before[-1]], times[before[0]:before[-1]], before - before[0]
            spread = 50 + 50 * table["n"].to_numpy() * texts // length
            values = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(spread, np.diff(before)))
            tree = BallTree(before, terms, values, index["band"])
            weight, ids = np.zeros(len(index["weights"]), np.int64), ids[tree.order]
            for query, found in zip(index["queries"], best, strict=True):
                weight[query] = index["weights"][query]
                for start, end in tree.leaves(query, weight[query], lambda found=found: found.least):
                    found.add(tree.products(start, end, weight), ids[start:end])
                weight[query] = 0
        for name, found in zip(index["names"], best, strict=True):
            ids = pa.array(found.rows, mask=found.rows == NO_ID)
            yield pa.record_batch({"item_id": pa.array([name] * len(ids), pa.int64()), "doc_id": ids, "score": found.scores})
    return map_arrow(vectors.select("doc_id", "n", "terms", "times"), search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, most: int = RESULTS) -> DataFrame:
    """The ``most`` best documents of every query: item_id, rank, doc_id and score, all scores above 0.

    Equal scores are ordered by doc_id, null first. Null texts have no terms; a query without
    terms, or with none that a document has, gets no rows. Repeated documents each count.
    """
    terms = staged(query_terms(queries), "query-terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    best = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(blocks):
        block = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        if len(block):
            best = best.unionByName(_search_block(docs, block, most))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item, to see which items the corpus holds."""
    return search_documents(load(spark, "documents", folder), load(spark, "benchmark", folder))
