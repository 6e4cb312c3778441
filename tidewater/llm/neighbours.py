"""Near-duplicate vectors by navigable small-world graphs.

Vectors are dealt to shards, and each shard builds a layered graph of near
neighbours. Equal vectors are one entry with a count, so copies cannot fill the
lists. Every vector is then searched in every shard, in blocks. A search keeps
a beam of the best vectors seen; beams widen for vectors whose beam is full of
links, and for a whole block when an audit against all vectors of the shard shows
that links were missed. Found pairs are checked by cosine in double precision.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import map_arrow, staged
from tidewater.llm.components import components
from tidewater.sources.tables import load

SIMILARITY = 0.9
LEAST_SHARDS = 8
SHARD_ROWS = 250_000     # a shard holds about this many vectors at most
BLOCK_ROWS = 2048        # vectors searched together
TASK_ROWS = 32_768       # vectors that a task searches in one graph; each task gets its own copy of the graph
NEIGHBOURS = 16          # links of a graph node
BEAM = 32                # first width of a search
WIDEST = 128             # searches that need a wider beam compare all vectors of the shard instead
AUDITED = 64             # vectors of a block compared with the whole shard
RECALL = 0.98            # a mean share of found links below this, over audited vectors, widens the beam
OFTEN = 1024             # vectors with more than this fraction of all rows as copies are sent to the rows
VISITED_BYTES = 64 << 20


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` closest vectors found for each query, best first, and their cosines; -1 where none.

    ``layers`` are neighbour tables from the top layer down; layer i covers the first
    len(layers[i]) vectors. Above the first table, the few top vectors are all compared.
    """
    top = min(len(vectors), len(layers[0]) if layers else len(vectors), 256)
    scores = queries @ vectors[:top].T
    keep = min(top, width if not layers else 8)
    ids = np.argpartition(-scores, keep - 1, axis=1)[:, :keep] if keep < top else np.tile(np.arange(top), (len(queries), 1))
    for depth, table in enumerate(layers):
        ids, near = _beam(vectors, table, queries, ids, width if depth == len(layers) - 1 else 8)
    if not layers:
        near = np.take_along_axis(scores, ids, 1)
        order = np.argsort(-near, axis=1)
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    return ids, near


def _beam(vectors, table, queries, start, width):
    """Follow neighbour links from ``start``, always from the best vector not yet followed."""
    rows = max(1, VISITED_BYTES // max(1, len(table)))
    if len(queries) > rows:
        parts = [_beam(vectors, table, queries[i:i + rows], start[i:i + rows], width) for i in range(0, len(queries), rows)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    count = len(queries)
    width = max(width, start.shape[1])
    ids = np.full((count, width), -1)
    near = np.full((count, width), -np.inf, np.float32)
    ids[:, :start.shape[1]] = start
    valid = start >= 0
    near[:, :start.shape[1]] = np.where(valid, np.einsum("qd,qkd->qk", queries, vectors[start]), -np.inf)
    seen = np.zeros((count, len(table)), bool)
    seen[np.arange(count)[:, None].repeat(start.shape[1], 1)[valid], start[valid]] = True
    done = ids < 0
    active = np.arange(count)
    while len(active):
        open_near = np.where(done[active], -np.inf, near[active])
        pick = open_near.argmax(1)
        going = open_near[np.arange(len(active)), pick] > -np.inf
        active, pick = active[going], pick[going]
        if not len(active):
            break
        done[active, pick] = True
        found = table[ids[active, pick]]
        fresh = (found >= 0) & ~seen[active[:, None], found]
        r, c = np.nonzero(fresh)
        seen[active[r], found[r, c]] = True
        score = np.full(found.shape, -np.inf, np.float32)
        score[r, c] = np.einsum("id,id->i", queries[active[r]], vectors[found[r, c]])
        better = (score > near[active].min(1)[:, None]).any(1)
        rows = active[better]
        all_ids = np.concatenate([ids[rows], np.where(fresh, found, -1)[better]], 1)
        all_near = np.concatenate([near[rows], score[better]], 1)
        all_done = np.concatenate([done[rows], ~fresh[better]], 1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        ids[rows], near[rows], done[rows] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_near, all_done))
    order = np.argsort(-near, axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _choose(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to NEIGHBOURS of the candidates of each node: first those closer to it than to any chosen one, then the closest."""
    order = np.argsort(-near, axis=1)
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    usable = (ids >= 0) & (ids != own[:, None])
    usable[:, 1:] &= ids[:, 1:] != ids[:, :-1]
    spots = vectors[ids]
    between = np.einsum("nid,njd->nij", spots, spots)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        covered = (chosen & (between[:, k] > near[:, k, None])).any(1)
        chosen[:, k] = usable[:, k] & ~covered & (chosen.sum(1) < NEIGHBOURS * 3 // 4)
    rank = np.where(chosen, 0, np.where(usable, 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :NEIGHBOURS]
    out = np.where(np.take_along_axis(usable, first, 1), np.take_along_axis(ids, first, 1), -1)
    return np.pad(out, ((0, 0), (0, NEIGHBOURS - out.shape[1])), constant_values=-1)


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour tables for unit vectors in random order, top layer first.

    A layer covers the first n / NEIGHBOURS**i vectors. Nodes are inserted in growing batches:
    each looks for neighbours among those already linked and within its batch.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 256:
        sizes.append(max(1, sizes[-1] // NEIGHBOURS))
    layers: list[np.ndarray] = []
    for size in reversed(sizes[:-1]):
        table = np.full((size, NEIGHBOURS), -1)
        at = len(layers[-1]) if layers else 0
        table[:at] = layers[-1] if layers else -1
        while at < size:
            step = min(size - at, max(256, min(at, 1024)))
            new = np.arange(at, at + step)
            scores = vectors[new] @ vectors[new].T
            np.fill_diagonal(scores, -np.inf)
            ids = np.argpartition(-scores, min(NEIGHBOURS, step - 1), axis=1)[:, :NEIGHBOURS]
            near = np.take_along_axis(scores, ids, 1)
            ids = ids + at
            if at:
                far, far_near = search(vectors, [*layers, table[:at]], vectors[new], BEAM)
                ids, near = np.concatenate([ids, far], 1), np.concatenate([near, far_near], 1)
            table[new] = _choose(vectors, new, ids, near)
            _link_back(vectors, table, new)
            at += step
        layers.append(table)
    return layers


def _link_back(vectors: np.ndarray, table: np.ndarray, new: np.ndarray) -> None:
    """Add the new nodes to the neighbours of those they point to, keeping each list short."""
    to = table[new].ravel()
    source = new.repeat(NEIGHBOURS)[to >= 0]
    to = to[to >= 0]
    near = np.einsum("id,id->i", vectors[to], vectors[source])
    order = np.lexsort((-near, to))
    to, source = to[order], source[order]
    targets, first, counts = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - first.repeat(counts)
    extra = np.full((len(targets), 2 * NEIGHBOURS), -1)
    fits = place < 2 * NEIGHBOURS
    extra[np.arange(len(targets)).repeat(counts)[fits], place[fits]] = source[fits]
    ids = np.concatenate([table[targets], extra], 1)
    scores = np.where(ids >= 0, np.einsum("nd,nkd->nk", vectors[targets], vectors[ids]), -np.inf)
    table[targets] = _choose(vectors, targets, ids, scores)


def linked(index: dict, own: np.ndarray, queries: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (query, vector) of all pairs found at or above the similarity; ``own`` has the queries' ids.

    A query whose beam holds nothing but links is searched again with twice the
    width, and beyond WIDEST compared with every vector. Audited queries are compared with every vector of the shard; if they miss
    links, the whole block starts over with a wider beam. Each audited query that has
    links to others counts alike, however many they are.
    """
    unit, layers = index["unit"], index["layers"]
    length = np.linalg.norm(queries, axis=1)
    small = (queries / length[:, None]).astype(np.float32)
    near_enough = similarity - 1e-4
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = ((small[audited] @ unit.T >= near_enough) & (own[audited, None] != index["ids"])).sum(1)
    has = truth > 0
    beam = BEAM
    while True:
        left, width, pairs = np.arange(len(queries)), beam, []
        while len(left):
            if width > WIDEST:
                step = max(1, VISITED_BYTES // (4 * len(unit)))
                for some in (left[i:i + step] for i in range(0, len(left), step)):
                    near = small[some] @ unit.T
                    r, c = np.nonzero(near >= near_enough)
                    pairs.append((some[r], c, near[r, c]))
                break
            ids, near = search(unit, layers, small[left], min(width, len(unit)))
            full = (near[:, -1] >= near_enough) & (ids.shape[1] < len(unit))
            r, c = np.nonzero((near >= near_enough) & ~full[:, None])
            pairs.append((left[r], ids[r, c], near[r, c]))
            left, width = left[full], 2 * width
        q, v, near = (np.concatenate(p) for p in zip(*pairs, strict=True))
        hits = np.bincount(q[own[q] != index["ids"][v]], minlength=len(queries))[audited]
        if beam > WIDEST or beam >= len(unit) or not has.any() or np.minimum(hits[has] / truth[has], 1).mean() >= RECALL:
            break
        beam *= 2
    # Only pairs close to the similarity need double precision to be told apart.
    keep = near >= similarity + 1e-4
    close = np.flatnonzero(~keep)
    a, b = q[close], v[close]
    keep[close] = np.einsum("id,id->i", queries[a], index["vectors"][b]) / (length[a] * index["length"][b]) >= similarity
    return q[keep], v[keep]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect the same nodes as the links (a, b)."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = flat[:len(a)], flat[len(a):]
    low = np.arange(len(nodes))
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        for side in (a, b, low[a], low[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    moved = low != np.arange(len(nodes))
    return nodes[moved], nodes[low[moved]]


def _matrix(packed: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = packed.values
    values = rows.field("embedding")
    return rows.field("vec_id").to_numpy(), rows.field("copies").to_numpy(), values.flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)


def _build_shards(batches):
    for batch in batches:
        for size, shard, packed in zip(*(batch.column(c).to_pylist() for c in ("size", "shard")), batch.column("rows"), strict=True):
            ids, copies, vectors = _matrix(packed)
            order = np.random.default_rng(7).permutation(np.argsort(ids))
            ids, copies, vectors = ids[order], copies[order], vectors[order]
            length = np.linalg.norm(vectors, axis=1)
            unit = (vectors / length[:, None]).astype(np.float32)
            index = {"ids": ids, "copies": copies, "vectors": vectors, "length": length, "unit": unit, "layers": [table.astype(np.int32) for table in build(unit)]}
            yield pa.record_batch({"size": pa.array([size], pa.int32()), "shard": pa.array([shard], pa.int32()), "index": pa.array([pickle.dumps(index)], pa.binary())})


def link_vectors(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Near-duplicate groups of vectors by cosine.

    ``rows`` has vec_id and embedding. Returns vec_id, n_links (other vectors at or above
    ``similarity``), component_id (smallest vec_id reachable over links) and kept
    (vec_id = component_id). Vectors that are null, all zero, or hold null or non-finite
    values link with nothing. Vectors are compared with those of their own length. Rows
    that repeat a vec_id are counted once.
    """
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    good = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    fit = staged(rows.where(good.isNotNull() & ~F.isnan(good) & (good > 0) & (good < float("inf")) & F.col("vec_id").isNotNull())
                 .dropDuplicates(["vec_id"]), "vectors")
    count = fit.count()
    ids = rows.select("vec_id").distinct()
    # Two hashes of 64 bits stand for a vector's values.
    same = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    if not count:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    unique = staged(fit.groupBy(*same).agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("vec_id"),
                                           F.count(F.lit(1)).alias("copies")), "unique-vectors")
    shards = max(LEAST_SHARDS, math.ceil(count / SHARD_ROWS))
    blocks = math.ceil(count / TASK_ROWS)
    packed = lambda name, parts: (
        unique.groupBy(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(parts)).cast("int").alias(name))
        .agg(F.collect_list(F.struct("vec_id", "copies", "embedding")).alias("rows")))
    index = staged(map_arrow(packed("shard", shards), _build_shards, "size int, shard int, index binary"), "vector-graphs")

    def look_up(batches):
        for batch in batches:
            for graph, packed_rows in zip(batch.column("index"), batch.column("rows"), strict=True):
                index = pickle.loads(graph.as_buffer())
                ids, _, vectors = _matrix(packed_rows)
                for start in range(0, len(ids), BLOCK_ROWS):
                    own = ids[start:start + BLOCK_ROWS]
                    q, v = linked(index, own, vectors[start:start + BLOCK_ROWS], similarity)
                    other = own[q] != index["ids"][v]
                    a, b = own[q[other]], index["ids"][v[other]]
                    node, low = _forest(a, b)
                    yield pa.record_batch({"a": np.concatenate([own, node]), "b": np.concatenate([own, low]),
                                           "links": np.concatenate([np.bincount(q[other], index["copies"][v[other]], len(own)).astype(np.int64), np.zeros(len(node), int)])})

    tasks = (packed("block", blocks).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .join(index, ["size", "shard"]).repartition(blocks * shards, "block", "shard"))
    found = staged(map_arrow(tasks.select("index", "rows"), look_up, "a long, b long, links long"), "vector-links")
    counts = found.groupBy("a").agg(F.sum("links").alias("n_links"))
    groups = components(found.where("a != b").select("a", "b"))
    answers = staged(
        unique.drop("embedding").join(counts, F.col("vec_id") == F.col("a"), "left").join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("h1", "h2", "copies", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component")), "vector-answers")
    often = F.col("copies") > count / OFTEN
    hashed = fit.select("vec_id", *same)
    near = hashed.join(F.broadcast(answers.where(often)), ["h1", "h2"])
    far = hashed.join(F.broadcast(answers.where(often).select("h1", "h2")), ["h1", "h2"], "left_anti").join(answers.where(~often), ["h1", "h2"])
    found = near.unionByName(far).select(F.col("vec_id").alias("_id"), "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return (ids.join(found, F.col("vec_id") == F.col("_id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(load(spark, "embeddings", folder))
