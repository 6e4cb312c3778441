"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text there is exactly one token that can end its
encoding. The tokens that match at the end of a prefix come from an automaton over
the vocabulary; the one whose predecessor it may follow is stored. Following these
back from the end gives the ids that merging would give, in linear time also for
very long pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.common import map_arrow
from tidewater.llm.words import runs
from tidewater.sources.tables import load

# The split of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = re.compile(r" \s*(?: |\Z)")   # a space that may belong to a longer run of white space
CACHED_PIECES = 800_000      # encoded pieces a worker remembers before it starts anew
CACHED_PAIRS = 2_000_000     # the same for pairs of tokens
CACHED_LENGTH = 64           # longer pieces are not remembered


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter -> byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary file (JSON) with its merges."""

    def __init__(self, definition: dict):
        letters = _byte_letters()
        model = definition["model"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        names = {token: i for token, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.special = special
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.merges: dict[tuple[int, int], int] = {}      # pair -> rank
        self.parts: dict[int, tuple[int, int, int]] = {}  # token -> rank, left, right
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = names[left], names[right], names[left + right]
            self.merges[a, b] = rank
            self.parts.setdefault(whole, (rank, a, b))
        size = max([*names.values(), *special.values()]) + 1
        text = [b""] * size
        self.automaton = ahocorasick.Automaton()
        for token, i in names.items():
            if token in special:
                continue
            text[i] = as_bytes(token)
            if i in self.parts or len(text[i]) == 1:
                self.automaton.add_word(text[i].decode("latin-1"), (len(text[i]), i))
        self.automaton.make_automaton()
        for token, i in special.items():
            text[i] = token.encode()
        self.length_list = [len(t) for t in text]
        self.lengths = np.array(self.length_list)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        self.pieces: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}   # by the text after a space
        self.pairs: dict[int, bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens would leave exactly these two.

        Undoes the merges that built both tokens, last first. If at any time the two
        tokens at the border could have merged earlier than the merges undone so far,
        that merge would have come first, and the pair cannot stand.
        """
        a, b, undone, from_right = left, right, len(self.merges), False
        while True:
            rank = self.merges.get((a, b))
            # At equal rank the left of two places merges first: that is the border only if the right token was undone last.
            if rank is not None and (rank < undone or (rank == undone and from_right)):
                return False
            of_a, of_b = self.parts.get(a), self.parts.get(b)
            if of_a is None and of_b is None:
                return True
            from_right = of_a is None or (of_b is not None and of_b[0] >= of_a[0])
            if from_right:
                undone, b = of_b[0], of_b[1]
            else:
                undone, a = of_a[0], of_a[2]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian 32-bit integers."""
        raw = piece.encode()
        last = [-1] * (len(raw) + 1)
        pairs = self.pairs
        for end, (length, token) in self.automaton.iter(raw.decode("latin-1")):
            end += 1
            if last[end] >= 0:
                continue
            if end > length:
                pair = last[end - length] << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.may_follow(pair >> 32, token)
                if not fits:
                    continue
            last[end] = token
        ids, at, lengths = [], len(raw), self.length_list
        while at:
            ids.append(last[at])
            at -= lengths[last[at]]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; added tokens such as an end mark are recognised where their names stand."""
        out = []
        for i, part in enumerate(self.at_special.split(text) if self.at_special else [text]):
            if i % 2:
                out.append(struct.pack("<I", self.special[part]))
            elif SPACE_RUN.search(part):
                out += [self._remembered(piece, self.pieces) for piece in PIECES.findall(part)]
            else:
                # Every space starts a piece here, so the text can be looked up by what stands between spaces.
                first, *rest = part.split(" ")
                out.append(self._remembered(first, self.pieces))
                spaced = self.spaced
                out += [spaced.get(x) or self._remembered(x, spaced, " ") for x in rest]
        return np.frombuffer(b"".join(out), "<u4")

    def _remembered(self, text: str, known: dict[str, bytes], before: str = "") -> bytes:
        ids = known.get(text)
        if ids is None:
            ids = b"".join(map(self.encode_piece, PIECES.findall(before + text)))
            if len(text) <= CACHED_LENGTH:
                if len(known) >= CACHED_PIECES:
                    known.clear()
                known[text] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[at].tobytes().decode("utf-8", "replace")


_loaded: dict[str, Vocabulary] = {}


def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a definition (JSON text), built once per worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(json.loads(definition))
    return _loaded[key]


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Returns doc_id, ids (array<int>) and decoded. Null and empty texts have no ids and
    decode to empty text. The vocabulary, a few MB, travels with the tasks.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        words = vocabulary(definition.value)
        for batch in batches:
            for run in runs(batch):
                ids = [words.encode(t or "") for t in run.column("text").to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": run.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    "decoded": pa.array([words.decode(x) for x in ids], pa.string())})
    return map_arrow(docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of little-endian 32-bit ids) and decoded_sha256 (of UTF-8 text)."""
    def digest(batches):
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy().astype("<u4"), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(ends).astype(np.int64)),
                "ids_sha256": [hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)],
                "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in batch.column("decoded").to_pylist()]})
    return map_arrow(encoded, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return token_digests(encode_documents(load(spark, "documents", folder), default_vocabulary()))
