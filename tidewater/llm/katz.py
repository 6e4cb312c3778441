"""Score texts with a Katz backoff model of word pairs.

Seen pairs get Good-Turing discounted probabilities, and the mass set free goes to the
words not seen after the history, in proportion to their own probability, so that every
history sums to exactly one.

Every pair of neighbouring words is sent once, with the text it stands in, to the bucket
where it is counted and scored. A bucket holds all pairs of a rare history, or a share of
those of frequent ones, whose sums are added up over all buckets. Entries travel packed:
sorted, as differences, compressed. So the whole model takes a few bytes for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import map_arrow, staged
from tidewater.llm.words import find_words, hash_words, mix, runs, text_bytes
from tidewater.sources.tables import load

LOOKED_UP = 1 << 17      # most frequent words that tasks hold in memory
START = 1 << 18          # number of the history at the start of a text; frequent words have lower ones
DISCOUNTED = 5           # counts up to this are discounted
RUN_BYTES = 4 << 20      # texts whose pairs are packed together
PART_BYTES = 1 << 19     # texts whose words are found together
COUNT_ROWS = 1 << 18     # counts of rare words that are packed together
HELD_TEXTS = 1 << 19     # texts whose scores a task adds up over its buckets
BUCKET_WORDS = 1 << 19   # words whose pairs meet in one bucket, on average
RARE = np.uint64(1 << 63)     # marks the hash of a word that has no number
END = np.uint64(0x5851F42D4C957F2D)   # stands for the end of a text, which counts as a word
SUMS = ["times", *(f"with_{r}" for r in range(1, DISCOUNTED + 2)), "alone"]   # facts of a history that add up
TEXTS = ["ids", "sizes", "known", "base"]   # facts of the texts of a run


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Share of a count r that is kept, for r from 0 to DISCOUNTED, by Good and Turing as Katz scales it.

    Where the counts of counts give no share between 0 and 1, half a count is taken off.
    """
    n = [0.0, *(float(counts_of_counts.get(r, 0)) for r in range(1, DISCOUNTED + 2))]
    kept = np.ones(DISCOUNTED + 1)
    for r in range(1, DISCOUNTED + 1):
        rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
        share = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest != 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


def _kept(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, shares[np.minimum(counts, DISCOUNTED).astype(int)], 1.0)


def _tokens(run: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by its end, and the tokens before each text.

    Bytes take far more memory than words, so they are handled in smaller parts.
    """
    tokens, counts = [], [np.zeros(1, np.int64)]
    for part in runs(run, most=PART_BYTES):
        data, offsets = text_bytes(part.column("text"))
        starts, ends, before = find_words(data, offsets)
        tokens.append(np.insert(hash_words(data, starts, ends) | RARE, before[1:], END | RARE))
        counts.append(np.diff(before) + 1)
    return np.concatenate(tokens), np.cumsum(np.concatenate(counts))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, seen, times): how often each word occurs in all texts and in those where ``train`` holds.

    ``word`` is a 64-bit hash. Null texts are an end only.
    """
    def count(batches):
        for batch in batches:
            for run in runs(batch, most=RUN_BYTES):
                tokens, before = _tokens(run)
                words, which, seen = np.unique(tokens, return_inverse=True, return_counts=True)
                times = np.bincount(which, np.repeat(run.column("train").to_numpy(zero_copy_only=False), np.diff(before)))
                yield pa.record_batch({"word": words.view(np.int64), "seen": seen, "times": times.astype(np.int64)})
    return (map_arrow(docs.select("text", "train"), count, "word long, seen long, times long")
            .groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("times").alias("times")))


def _sizes(words: DataFrame, column: str) -> dict[int, int]:
    """How many words have each value of a count, highest first."""
    found = words.groupBy(column).count().toArrow()
    return dict(sorted(zip(found[column].to_pylist(), found["count"].to_pylist(), strict=True), reverse=True))


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted table, and where."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


def _pairs(run: pa.RecordBatch, frequent: dict, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word, history and bucket of every token, and the tokens before each text.

    Frequent words are given by their number, others by their hash. Pairs of a rare
    history share a bucket, those of a frequent one are dealt out.
    """
    tokens, before = _tokens(run)
    held, at = _find(frequent["hashes"], tokens)
    words = tokens.copy()
    words[held] = frequent["numbers"][at[held]]
    history = np.roll(words, 1)
    history[before[:-1]] = START
    bucket = mix(history ^ np.where(history < RARE, mix(words + np.uint64(1)), np.uint64(0))) % np.uint64(buckets)
    return words, history, bucket.astype(np.uint32), before


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Places where a run of rows equal in all columns starts."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(changed)


def _pack(*columns: np.ndarray) -> bytes:
    """Compress whole numbers byte by byte, so that their many zero bytes take no room."""
    planes = [np.ascontiguousarray(c, np.uint64).view(np.uint8).reshape(-1, 8).T for c in columns]
    return pa.compress(np.concatenate(planes).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 8 * n * columns, codec="zstd"), np.uint8).reshape(columns, 8, n)
    return [np.ascontiguousarray(c.T).view(np.uint64).ravel() for c in planes]


def _texts_schema(id_type: str) -> str:
    return f"ids array<{id_type}>, sizes array<long>, known array<long>, base array<double>"


def _packed_pairs(docs: DataFrame, frequent, buckets: int) -> DataFrame:
    """One row for each run of texts and bucket with the packed pairs, and one with the run's texts, in a bucket of its own below zero.

    The latter holds how many frequent words of each text are known, and the sum of their log10 counts plus one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches):
        table, number = frequent.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for run in runs(batch, most=RUN_BYTES):
                words, history, bucket, before = _pairs(run, table, buckets)
                times = np.zeros(len(words))
                times[words < RARE] = table["times"][words[words < RARE].astype(int)]
                known, base = np.add.reduceat((times > 0).astype(np.int64), before[:-1]), np.add.reduceat(np.log10(times + 1), before[:-1])
                texts = np.repeat(np.arange(run.num_rows, dtype=np.uint64), np.diff(before))
                order = np.lexsort((history, words, bucket))
                words, history, bucket, texts = words[order], history[order], bucket[order], texts[order]
                first = _starts(words, history, texts)
                times = np.diff(np.append(first, len(words)))
                trained = run.column("train").to_numpy(zero_copy_only=False).astype(np.uint64)
                words, history, bucket, texts = words[first], history[first], bucket[first], texts[first]
                cuts = np.append(_starts(bucket), len(bucket))
                parts = [_pack(np.diff(words[a:b], prepend=np.uint64(0)), history[a:b], texts[a:b] * np.uint64(2) + trained[texts[a:b].astype(int)], times[a:b])
                         for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.record_batch({
                    "bucket": bucket[cuts[:-1]].astype(np.int64), "run": np.full(len(parts), number), "n": np.diff(cuts), "data": pa.array(parts, pa.binary()),
                    "ids": pa.nulls(len(parts), pa.list_(run.column("doc_id").type)), "sizes": pa.nulls(len(parts), pa.list_(pa.int64())),
                    "known": pa.nulls(len(parts), pa.list_(pa.int64())), "base": pa.nulls(len(parts), pa.list_(pa.float64()))})
                whole = pa.array([0, run.num_rows], pa.int32())
                yield pa.record_batch({
                    "bucket": [-1 - number], "run": pa.nulls(1, pa.int64()), "n": pa.nulls(1, pa.int64()), "data": pa.nulls(1, pa.binary()),
                    "ids": pa.ListArray.from_arrays(whole, run.column("doc_id")), "sizes": pa.ListArray.from_arrays(whole, pa.array(np.diff(before))),
                    "known": pa.ListArray.from_arrays(whole, pa.array(known)), "base": pa.ListArray.from_arrays(whole, pa.array(base))})
                number += 1
    return map_arrow(docs, pack, "bucket long, run long, n long, data binary, " + _texts_schema(id_type))


def _asked_words(docs: DataFrame, frequent, buckets: int) -> DataFrame:
    """(bucket, word) of the rare words that occur in the pairs of each bucket."""
    def ask(batches):
        for batch in batches:
            for run in runs(batch, most=RUN_BYTES):
                words, _, bucket, _ = _pairs(run, frequent.value, buckets)
                rare = words >= RARE
                words, bucket = words[rare], bucket[rare]
                order = np.lexsort((bucket, words))
                first = order[_starts(words[order], bucket[order])] if len(order) else order
                yield pa.record_batch({"bucket": bucket[first].astype(np.int64), "word": words[first].view(np.int64)})
    return map_arrow(docs.select("text"), ask, "bucket long, word long")


def _packed_counts(asked: DataFrame) -> DataFrame:
    """(bucket, words, counts): the words and times of each bucket, packed, from rows (bucket, word, times)."""
    def gathered(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= COUNT_ROWS:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    def pack(batches):
        for table in gathered(batches):
            bucket, times = table["bucket"].to_numpy(), table["times"].to_numpy()
            word = table["word"].to_numpy().view(np.uint64)
            order = np.lexsort((word, bucket))
            first = order[_starts(bucket[order], word[order])]   # many runs ask for the same word
            bucket, word, times = bucket[first], word[first], times[first]
            cuts = np.append(_starts(bucket), len(bucket))
            parts = [_pack(np.diff(word[a:b], prepend=np.uint64(0)), times[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.record_batch({"bucket": bucket[cuts[:-1]], "words": np.diff(cuts), "counts": pa.array(parts, pa.binary())})
    return map_arrow(asked.select("bucket", "word", "times"), pack, "bucket long, words long, counts binary")


class _Bucket:
    """The pairs of one bucket with their counts, and the entries (pair, run, text, times) that they come from."""

    def __init__(self, parts: list[dict], rare: list[dict], model: dict):
        sizes = [p["n"] for p in parts]
        columns = [_unpack(p["data"], p["n"], 4) for p in parts]
        words, history, texts, times = (np.concatenate([c[i] if i else np.cumsum(c[0], dtype=np.uint64) for c in columns]) for i in range(4))
        del columns
        order = np.lexsort((history, words))
        words, history, texts, self.times = words[order], history[order], texts[order], times[order].astype(np.int64)
        first = _starts(words, history)
        self.pair = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
        self.run, self.text = np.repeat(np.arange(len(parts)), sizes)[order], texts >> np.uint64(1)
        self.counts = np.bincount(self.pair, self.times * (texts & np.uint64(1)).astype(np.int64))
        self.words, self.history = words[first], history[first]
        held = self.words < RARE
        counts = [_unpack(r["counts"], r["words"], 2) for r in rare]
        known = np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(c[0], dtype=np.uint64) for c in counts)])
        rare_times = np.concatenate([np.zeros(0), *(c[1].astype(float) for c in counts)])
        order = np.argsort(known)
        found, at = _find(known[order], self.words)
        self.word_counts = np.zeros(len(first))
        self.word_counts[held] = model["times"][self.words[held].astype(int)]
        self.word_counts[found] = rare_times[order][at[found]]
        self.alone = np.where(self.word_counts > 0, _kept(self.word_counts, model["shares"]), model["unknown"]) / model["whole"]

    def history_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Histories, and a row of SUMS for each."""
        histories, which = np.unique(self.history, return_inverse=True)
        seen = self.counts > 0
        values = [self.counts, *(self.counts == r for r in range(1, DISCOUNTED + 2)), self.alone * seen]
        return histories, np.stack([np.bincount(which, v, len(histories)) for v in values], 1)


def _backoff(sums: np.ndarray, shares: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 of what each history leaves to unseen words over their probability, and of what it gives to a kept count."""
    times, few, alone = sums[:, 0], sums[:, 1:DISCOUNTED + 1], sums[:, -1]
    r = np.arange(1, DISCOUNTED + 1)
    seen = times > 0
    kept = np.where(seen, times - few @ (r * (1 - shares[1:])), 1)
    times = np.maximum(times, 1)
    left = np.where(seen, np.maximum(1 - kept / times, 1 / (times + 1)), 0.5)
    return np.where(seen, np.log10(left / np.maximum(1 - alone, least)), 0), np.log10((1 - left) / kept)


def _packed_scores(numbers: dict[int, int], texts: np.ndarray, values: list[np.ndarray]) -> Iterator[tuple]:
    """One row for each run with the packed sums of its texts; ``texts`` holds the place of the run in ``numbers``, then that of the text."""
    cuts = np.append(np.searchsorted(texts, np.arange(len(numbers), dtype=np.uint64) << np.uint64(32)), len(texts))
    places = texts & np.uint64(0xFFFFFFFF)
    for run, i, j in zip(numbers, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        logs = [v[i:j].astype(np.float32).view(np.uint32) for v in values[1:]]
        yield run, j - i, _pack(np.diff(places[i:j], prepend=np.uint64(0)), values[0][i:j], *logs), *[None] * len(TEXTS)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of the texts where ``training`` holds.

    Returns one row for each row of ``docs``: doc_id, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (add-one word counts) and score (the
    backoff model). Words are compared with A-Z lower-cased. Null texts count as empty; a null
    ``training`` counts as false. Without training texts every score rests on the unknown word alone.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("train"))
    spark = docs.sparkSession
    words = staged(count_words(docs), "word-counts")
    sizes, least, held = _sizes(words, "seen"), 0, 0
    buckets = max(1, sum(seen * n for seen, n in sizes.items()) // BUCKET_WORDS)
    for seen, n in sizes.items():
        held += n
        if held > LOOKED_UP:
            least = seen
            break
    sizes = _sizes(words.where("times > 0"), "times")
    total, distinct = sum(r * n for r, n in sizes.items()), sum(sizes.values())
    shares = discounts(sizes)
    # The unknown word has the mass that discounting sets free, and never none.
    free = sum((1 - shares[r]) * r * sizes.get(r, 0) for r in range(1, DISCOUNTED + 1))
    unknown = max(free, 0.5)

    top = words.where(F.col("seen") > least).toArrow().sort_by([("seen", "descending")])
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = spark.sparkContext.broadcast({"hashes": hashes[order], "numbers": order.astype(np.uint64), "times": top["times"].to_numpy().astype(float)})
    model = {"times": top["times"].to_numpy().astype(float), "shares": shares, "unknown": unknown, "whole": total - free + unknown}
    counted = spark.sparkContext.broadcast(model)

    asked = _asked_words(docs, frequent, buckets).join(words.where((F.col("seen") <= least) & (F.col("times") > 0)).select("word", "times"), "word")
    pairs = _packed_pairs(docs, frequent, buckets).unionByName(_packed_counts(asked), allowMissingColumns=True)
    filled = lambda *columns: F.collect_list(F.when(F.col(columns[0]).isNotNull(), F.struct(*columns)))
    of_texts = [F.first(c, ignorenulls=True).alias(c) for c in TEXTS]
    # Both passes over the pairs read the same shuffle, as they start from one RDD, so the pairs are on disk once.
    pairs = pairs.groupBy("bucket").agg(filled("run", "n", "data").alias("parts"), filled("words", "counts").alias("rare"), *of_texts).rdd

    def add_histories(rows):
        # Frequent histories are summed over the task; of the rare ones only the counts of counts matter here.
        sums = np.zeros((START + 2, len(SUMS)))
        for row in rows:
            if row.bucket < 0:
                continue
            histories, found = _Bucket(row.parts, row.rare, counted.value).history_sums()
            common = histories < RARE
            sums[histories[common].astype(int)] += found[common]
            sums[START + 1] += found[~common].sum(0)
        some = np.flatnonzero(sums.any(1))
        yield from zip(some.tolist(), *sums[some].T.tolist(), strict=True)

    found = (spark.createDataFrame(pairs.mapPartitions(add_histories), "history long, " + ", ".join(f"{c} double" for c in SUMS), verifySchema=False)
             .groupBy("history").agg(*[F.sum(c).alias(c) for c in SUMS]).toArrow())
    sums = np.zeros((START + 2, len(SUMS)))
    sums[found["history"].to_numpy()] = np.stack([found[c].to_numpy() for c in SUMS], 1)
    pair_shares = discounts({r: sums[:, r].sum() for r in range(1, DISCOUNTED + 2)})
    rest = unknown / model["whole"]
    back, own = _backoff(sums[:START + 1], pair_shares, rest)
    backoff = spark.sparkContext.broadcast({"back": back, "own": own})

    def score(rows):
        # A text has pairs in many buckets, so its sums are added up over those of the task before they travel.
        numbers, held, totals = {}, np.zeros(0, np.uint64), [np.zeros(0)] * 3
        for row in rows:
            if row.bucket < 0:
                yield -1 - row.bucket, None, None, *(row[c] for c in TEXTS)
                continue
            b = _Bucket(row.parts, row.rare, counted.value)
            histories, sums = b.history_sums()
            back, own = _backoff(sums, pair_shares, rest)
            common = histories < RARE
            for values, name in ((back, "back"), (own, "own")):
                values[common] = backoff.value[name][histories[common].astype(int)]
            at = np.searchsorted(histories, b.history)
            seen = b.counts > 0
            gains = np.where(seen, np.log10(_kept(np.maximum(b.counts, 1), pair_shares)) + own[at], back[at] + np.log10(b.alone))
            rare_counts = np.where(b.words >= RARE, b.word_counts, 0)
            local = np.array([numbers.setdefault(p["run"], len(numbers)) for p in row.parts], np.uint64)
            texts, which = np.unique(local[b.run] << np.uint64(32) | b.text, return_inverse=True)
            new = [np.bincount(which, b.times * v[b.pair]) for v in (rare_counts > 0, np.log10(rare_counts + 1), gains)]
            del b
            held, which = np.unique(np.concatenate([held, texts]), return_inverse=True)
            totals = [np.bincount(which, np.concatenate(v)) for v in zip(totals, new, strict=True)]
            if len(held) >= HELD_TEXTS:
                yield from _packed_scores(numbers, held, totals)
                numbers, held, totals = {}, np.zeros(0, np.uint64), [np.zeros(0)] * 3
        if len(held):
            yield from _packed_scores(numbers, held, totals)

    def add_up(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch.column("sizes")[i].values.to_numpy()
                sums = np.stack([batch.column("known")[i].values.to_numpy(), batch.column("base")[i].values.to_numpy(), np.zeros(len(sizes))])
                for part in batch.column("parts")[i].as_py():
                    places, known, *logs = _unpack(part["data"], part["n"], 4)
                    sums[:, np.cumsum(places, dtype=np.uint64).astype(int)] += [known, *[v.astype(np.uint32).view(np.float32) for v in logs]]
                yield pa.record_batch({
                    "doc_id": batch.column("ids")[i].values, "n_tokens": sizes, "n_known": sums[0].astype(np.int64), "train_tokens": np.full(len(sizes), total),
                    "base_score": sums[1] - sizes * np.log10(total + distinct + 1), "score": sums[2]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = spark.createDataFrame(pairs.mapPartitions(score), "run long, n long, data binary, " + _texts_schema(id_type), verifySchema=False)
    scored = scored.groupBy("run").agg(filled("n", "data").alias("parts"), *of_texts)
    return map_arrow(scored, add_up, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    """A seventh of the documents, by checksum of the id, that the model does not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, and whether the model was built without it."""
    scored = score_texts(load(spark, "documents", folder), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
