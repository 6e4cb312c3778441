"""Identify the language of texts word by word with a linear-chain field.

A word's features are its byte 3-grams and 4-grams, which at its edges are its
affixes, and the word itself as a lexicon entry. Transitions are learned on
sequences spliced from lines of different languages, so texts that switch language
are labelled part by part. A text's language is the one with the largest share of
word probability.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import crf
from tidewater.llm.common import map_arrow
from tidewater.llm.words import find_words, hash_words, runs, text_bytes
from tidewater.sources.tables import load

UNKNOWN = "und"
SAMPLE = 800                 # most labelled documents of each language that the model is fitted on, whole texts, in hash order
SAMPLE_BYTES = 16 << 20      # about the most text in that sample, shared evenly by the languages
BATCH_BYTES = 1 << 19        # text in one training step
LINES_TOGETHER = 4           # lines of different documents in one training sequence
TABLE_BITS = 17              # size of each hashed weight table
ROUNDS = 4                   # times that the sample is gone through
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the 3-gram and 4-gram around every byte, and of every word."""
    padded = np.full(len(data) + 3, 32, np.uint32)
    padded[1:-2] = _FOLD[data]
    three = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    shift = np.uint32(32 - TABLE_BITS)
    grams3 = (three[:len(data)] * np.uint32(2654435761)) >> shift
    grams4 = ((three[:len(data)] * np.uint32(40503) ^ padded[3:] * np.uint32(2246822519)) * np.uint32(3266489917)) >> shift
    return grams3, grams4, (hash_words(data, starts, ends) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class _Batches:
    """Training batches of labelled lines, worked out anew in every round, so that only one is held at a time."""

    def __init__(self, lines: pa.RecordBatch, gold: np.ndarray):
        self.lines, self.gold = lines, gold

    def __iter__(self):
        start = 0
        for run in runs(self.lines, most=BATCH_BYTES):
            data, offsets = text_bytes(run.column("text"))
            starts, ends, before = find_words(data, offsets)
            grams3, grams4, lexicon = _features(data, starts, ends)
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, starts, 1)
            np.add.at(inside, ends, -1)
            held = np.flatnonzero(np.cumsum(inside, dtype=np.int8)[:-1] > 0)
            of = (np.searchsorted(starts, held, "right") - 1).astype(np.int32)
            spliced = np.append(before[:-1:LINES_TOGETHER], before[-1])
            yield [(grams3[held], of), (grams4[held], of), lexicon], np.repeat(self.gold[start:start + run.num_rows], np.diff(before)), spliced
            start += run.num_rows


def fit(texts: list[str], langs: list[str]) -> dict:
    """A model from labelled texts; any text may be empty, any label may be rare."""
    names = sorted(set(langs))
    lines = [(line, names.index(lang)) for text, lang in zip(texts, langs, strict=True) for line in text.split("\n") if line.strip()]
    np.random.default_rng(3).shuffle(lines)
    batches = _Batches(pa.record_batch({"text": pa.array([line for line, _ in lines], pa.string())}), np.array([lang for _, lang in lines], np.int64))
    del lines
    weights, moves = crf.train(batches, [1 << TABLE_BITS] * 3, len(names), rounds=ROUNDS)
    return {"names": names, "weights": weights, "moves": moves}


def label_words(model: dict, col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for every word of the texts, and the words before each text."""
    data, offsets = text_bytes(col)
    starts, ends, before = find_words(data, offsets)
    grams3, grams4, whole = _features(data, starts, ends)
    three, four, lexicon = model["weights"]
    scores = lexicon[whole]
    for k in range(scores.shape[1]):
        sums = np.zeros(len(data) + 1)
        np.cumsum(np.take(three[:, k], grams3) + np.take(four[:, k], grams4), out=sums[1:])
        scores[:, k] += sums[ends] - sums[starts]
    return crf.posteriors(scores, model["moves"], before), before


def training_sample(docs: DataFrame, usable: Column, most: int = SAMPLE, most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """At most ``most`` labelled texts of each language, chosen by hash of the document. Repeated rows count once.

    Returns lang, text and the hashes that order them.

    A language's texts end with the one that reaches its share of ``most_bytes``; texts longer
    than that share come last, so they are used only where a language has no others.
    """
    order = ["lang", "_at", "_text"]
    rows = (docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("lang") != UNKNOWN))
            .select("lang", F.xxhash64("doc_id").alias("_at"), F.xxhash64("text").alias("_text"), "text"))
    share = most_bytes // max(1, rows.agg(F.count_distinct("lang")).first()[0])
    size = F.octet_length("text")
    in_turn = Window.partitionBy("lang").orderBy("_long", "_at", "_text")
    chosen = (rows.select(*order, size.alias("_size"), (size > share).alias("_long")).distinct()
              .withColumn("_place", F.row_number().over(in_turn)).where(F.col("_place") <= most)
              .withColumn("_before", F.sum("_size").over(in_turn) - F.col("_size")).where(F.col("_before") < share))
    return rows.join(F.broadcast(chosen.select(order)), order).groupBy(order).agg(F.first("text").alias("text"))


def _predict(model: dict | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of every text."""
    lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if not model:
        return lang, score
    data, offsets = text_bytes(texts)
    letters = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128))])
    lettered = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~lettered):
        lettered[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    chances, before = label_words(model, texts)
    sums = np.concatenate([np.zeros((1, chances.shape[1])), np.cumsum(chances, 0, dtype=np.float64)])
    share = (sums[before[1:]] - sums[before[:-1]]) / np.maximum(np.diff(before), 1)[:, None]
    best = np.array(model["names"], object)[share.argmax(1)]
    return np.where(lettered, best, UNKNOWN), np.where(lettered, np.clip(share.max(1), 0, 1), 0.0)


def identify_languages(docs: DataFrame, model: dict | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every text.

    A text that is null or has no letter is "und" with score 0, as is every text when
    there is no model. Only the text is looked at; repeated rows get the same answer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            for run in runs(batch):
                lang, score = _predict(shared.value, run.column("text"))
                yield pa.record_batch({"doc_id": run.column("doc_id"), "lang_pred": pa.array(lang, pa.string()), "score": score})
    return map_arrow(docs.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, by checksum of the id, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on(docs: DataFrame) -> dict | None:
    """A model from a bounded sample of the labelled documents that are not held out, or none where there is no such text.

    One task gathers the sample and fits the model, so that only the model comes to the driver.
    """
    def fit_all(batches):
        batches = list(batches)
        if batches:
            sample = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("_at", "_text", "lang")])
            texts, langs = sample["text"].to_pylist(), sample["lang"].to_pylist()
            if any(t.strip() for t in texts):
                yield pa.record_batch({"model": pa.array([pickle.dumps(fit(texts, langs))], pa.binary())})

    found = map_arrow(training_sample(docs, ~held_out()).repartition(1), fit_all, "model binary").first()
    return pickle.loads(found.model) if found else None


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether the model could not have seen it."""
    docs = load(spark, "documents", folder)
    return identify_languages(docs, fit_on(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_languages(docs: DataFrame) -> DataFrame:
    """The documents whose text is in a language; null texts and those without letters go.

    ``lang`` gets the prediction where it is null. Rows are judged where they are, so null and
    repeated ids and columns of any name make no difference. Without any labelled text there
    is no language to find, and no document stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_on(docs))

    def keep(batches):
        for batch in batches:
            for run in runs(batch):
                lang, _ = _predict(shared.value, run.column("text"))
                at = run.schema.get_field_index("lang")
                filled = pc.coalesce(run.column("lang"), pa.array(lang, pa.string()).cast(run.schema.field("lang").type))
                yield run.set_column(at, run.schema.field("lang"), filled).filter(pa.array(lang != UNKNOWN))
    return map_arrow(docs, keep, docs.schema)
