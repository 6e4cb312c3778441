"""Fingerprints of documents by a random embedding of edit distance.

All texts are walked with the same coin flips: at every step the current character is
written down, and a coin that depends on the step and the character decides whether
the walk moves on to the next one. After an edit two walks soon meet again, so texts a
few edits apart write down the same character at most steps.

A fingerprint holds SAMPLES characters of the walk, a few bits of each. Which steps
are sampled depends only on how long the walk is: every sample is one uniform draw
from all steps, and hardly changes when the walk gets a little longer. The share of
equal samples therefore estimates how much of two walks agrees, whatever the lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import map_arrow, staged
from tidewater.llm.components import components
from tidewater.sources.tables import load

SAMPLES = 256              # characters of the walk in a fingerprint, four bits each
BAND = 8                   # samples that must be equal for two fingerprints to be compared
COINS = 1 << 12            # after so many steps the coins repeat
_KINDS = 1 << 10           # characters are told apart by this many codes
_CHUNK = 1 << 21           # characters that are walked at once
_coins = np.random.default_rng(5).integers(0, 2, (COINS, _KINDS), np.uint8).astype(np.int64)
_marks = np.random.default_rng(7).integers(0, 16, (SAMPLES, _KINDS), np.uint8)


class _Draws:
    """The steps at which samples are drawn anew: at step n, each with chance 1 in n + 1."""

    def __init__(self):
        self.random = np.random.default_rng(9)
        self.next = np.zeros(SAMPLES, np.int64)
        self.at: dict[int, np.ndarray] = {}
        self.until = 0

    def up_to(self, steps: int) -> dict[int, np.ndarray]:
        while self.until < steps:
            step = int(self.next.min())
            self.at[step] = np.flatnonzero(self.next == step)
            for sample in self.at[step]:
                # A uniform draw from n steps stays the latest one until step n / u.
                self.next[sample] = max(step + 1, int((step + 1) / self.random.random()))
            self.until = int(self.next.min())
        return self.at


_draws = _Draws()


def _kinds(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return (codes ^ codes >> np.uint32(10)) & np.uint32(_KINDS - 1), np.array([len(t) for t in texts])


def fingerprint(texts: list[str]) -> np.ndarray:
    """One row of SAMPLES numbers below 16 for each text, read to its last character. Empty texts get zeros."""
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    order = np.argsort([-len(t) for t in texts], kind="stable")
    start = 0
    while start < len(order) and texts[order[start]]:
        end, held = start, 0
        while end < len(order) and (end == start or held + len(texts[order[end]]) <= _CHUNK) and texts[order[end]]:
            held += len(texts[order[end]])
            end += 1
        out[order[start:end]] = _walk([texts[i] for i in order[start:end]])
        start = end
    return out


def _walk(texts: list[str]) -> np.ndarray:
    kinds, sizes = _kinds(texts)
    ends = np.cumsum(sizes)
    at, rows = ends - sizes, np.arange(len(texts))
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    step = 0
    while len(rows):
        # No walk can end before its shortest rest is used up.
        steps = max(1, int((ends - at).min()))
        draws = _draws.up_to(step + steps)
        for now in range(step, step + steps):
            seen = kinds[at]
            drawn = draws.get(now)
            if drawn is not None:
                out[np.ix_(rows, drawn)] = _marks[drawn][:, seen].T
            at += _coins[now % COINS][seen]
        step += steps
        going = at < ends
        if not going.all():
            at, ends, rows = at[going], ends[going], rows[going]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of steps on which two walks agree, 0 to 1; equal digits by chance, one in sixteen, are taken off."""
    return np.clip(((a == b).mean(-1) - 1 / 16) / (1 - 1 / 16), 0, 1)


def _edited(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compared(ids: list, texts: list[str], following: list[str], prints: np.ndarray, next_prints: np.ndarray) -> dict:
    changed = [_edited(a, b) for a, b in zip(texts, following, strict=True)]
    changed_prints = fingerprint(changed)
    packed = lambda p: pa.array([row.tobytes() for row in p[:, ::2] << 4 | p[:, 1::2]], pa.binary())
    return {"doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": pa.array([sha256(t.encode("utf-8", "surrogatepass")).digest() for t in changed], pa.binary()),
            "fingerprint": packed(prints), "edited_fingerprint": packed(changed_prints),
            "near_edited": likeness(prints, changed_prints), "near_next": likeness(prints, next_prints)}


_FOUND = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
FIRST, LAST = 0, 1         # documents at the edges of a task's range


def _parts(batches) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a task's rows, about _CHUNK characters at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for one, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(one.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= _CHUNK:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def _in_range(batches) -> Iterator[pa.RecordBatch]:
    """Compare each document of a sorted range with the one after it; those at the edges are passed on with their texts."""
    schema = pa.schema([("edge", pa.int32()), ("text", pa.string())])

    def edge(kind, one, text):
        empty = _compared([], [], [], np.zeros((0, SAMPLES), np.uint8), np.zeros((0, SAMPLES), np.uint8))
        row = {name: pa.array([one if name == "doc_id" else None], values.type if isinstance(values, pa.Array) else pa.float64())
               for name, values in empty.items()}
        return pa.record_batch({**row, "edge": pa.array([kind], schema.field("edge").type), "text": pa.array([text])})

    last = None
    for ids, texts in _parts(batches):
        prints = fingerprint(texts)
        if last is None:
            yield edge(FIRST, ids[0], texts[0])
        else:
            ids, texts, prints = [last[0], *ids], [last[1], *texts], np.concatenate([last[2], prints])
        if len(ids) > 1:
            found = _compared(ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
            blank = [pa.nulls(len(ids) - 1, field.type) for field in schema]
            yield pa.record_batch({**found, **dict(zip(schema.names, blank, strict=True))})
        last = ids[-1], texts[-1], prints[-1:]
    if last:
        yield edge(LAST, last[0], last[1])


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, whose second half is the start of the next document.

    Documents are in order of doc_id, null first; the first one follows the last. Returns doc_id,
    n_chars, edited_sha256, fingerprint and edited_fingerprint (raw bytes), and the likeness of a
    document's fingerprint to that of its edited text and that of the next document. Null texts count as
    empty. Repeated ids are ordered by a hash of the text, and every row gives a row.
    """
    keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = docs.select("doc_id", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    found = staged(map_arrow(sorted_docs, _in_range, f"{_FOUND}, edge int, text string"), "fingerprints")
    # Two rows of every task: each last document is followed by the first of the next range.
    edges = found.where("edge is not null").select("doc_id", "text", "edge")
    order = Window.orderBy("doc_id", F.xxhash64("text"), "edge")
    around = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joints = edges.withColumn("following", F.coalesce(F.lead("text").over(order), F.first("text").over(around))).where(F.col("edge") == LAST)

    def compare(batches):
        for batch in batches:
            ids, texts, following = (batch.column(c).to_pylist() for c in ("doc_id", "text", "following"))
            yield pa.record_batch(_compared(ids, texts, following, fingerprint(texts), fingerprint(following)))
    return found.where("edge is null").drop("edge", "text").unionByName(map_arrow(joints.drop("edge"), compare, _FOUND))


def similar_documents(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Groups of (doc_id, fingerprint) whose fingerprints are alike by ``least`` or more: doc_id and component_id, its smallest id.

    Equal fingerprints are compared once. The others are compared where they share a band of
    BAND samples, each with the smallest document of that band, so that a band that many
    documents share costs no more than one comparison for each. Rows with null in doc_id are left out.
    """
    prints = prints.where(F.col("doc_id").isNotNull()).select("doc_id", "fingerprint")
    one = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "prints")
    width = BAND // 2
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)), lambda k: F.struct(
        k.alias("number"), F.substring("fingerprint", k * width + 1, F.lit(width)).alias("value"))))
    bands = one.select("id", band.alias("band"))
    shared = bands.join(bands.groupBy("band").agg(F.min("id").alias("other")), "band").where("other < id")
    pairs = (shared.select("id", "other").distinct().join(one, "id")
             .join(one.select(F.col("id").alias("other"), F.col("fingerprint").alias("other_print")), "other"))
    links = pairs.where(_share_alike("fingerprint", "other_print") >= least).select(F.col("id").alias("a"), F.col("other").alias("b"))
    found = one.join(components(links), F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(found, "fingerprint").select("doc_id", "component_id")


def _share_alike(a: str, b: str) -> Column:
    """``likeness`` of two columns of raw fingerprints."""
    digits = lambda c: F.split(F.hex(c), "")
    equal = F.aggregate(F.zip_with(digits(a), digits(b), lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x)
    return F.greatest((equal / F.lit(SAMPLES) - 1 / 16) / (1 - 1 / 16), F.lit(0.0))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited text and to the next document."""
    found = compare_with_next(load(spark, "documents", folder))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
