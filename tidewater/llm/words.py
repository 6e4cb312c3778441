"""Words of many texts at once: positions and 64-bit hashes in numpy, from Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20      # texts are handled in runs of about this size; a longer text is a run of its own
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE_CODES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def runs(batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes each."""
    sizes = np.diff(_offsets(batch.column(column)))
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def _offsets(col: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(col.type) else np.int32
    return np.frombuffer(col.buffers()[1], kind)[col.offset:col.offset + len(col) + 1].astype(np.int64)


def text_bytes(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offset at which each text starts; null counts as empty."""
    if len(col) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if col.null_count:
        col = col.fill_null("")
    off = _offsets(col)
    data = np.frombuffer(col.buffers()[2], np.uint8)[off[0]:off[-1]] if off[-1] > off[0] else np.zeros(0, np.uint8)
    return data, off - off[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, CHUNK_BYTES + 1)
        _powers = np.concatenate([[np.uint64(1)], np.full(n, _BASE)]).cumprod(dtype=np.uint64)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _inverses = np.concatenate([[np.uint64(1)], np.full(n, inverse)]).cumprod(dtype=np.uint64)


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of the texts, and how many words the texts before each text have.

    ``gaps`` tells for each byte value whether it stands between words.
    """
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = gaps[data]
    inner = offsets[1:-1]
    inner = inner[inner < len(data)]
    starts_here = gap[:-1].copy()
    starts_here[1:] = gap[:-2]
    starts_here[:1] = True
    starts_here[inner] = True
    ends_here = gap[1:].copy()
    ends_here[inner[inner > 0] - 1] = True
    word = ~gap[:-1]
    starts = np.flatnonzero(word & starts_here)
    ends = np.flatnonzero(word & ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, alike in every process; with ``lower`` A-Z count as a-z."""
    _grow(len(data) + 1)
    codes = _BYTE_CODES[_LOWER[data] if lower else data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, counts_before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with the text of each; a shorter text is one run."""
    texts = len(counts_before) - 1
    n = np.diff(counts_before)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        rolled[:len(hashes) - k] = rolled[:len(hashes) - k] * _BASE + hashes[k:]
    of = np.repeat(np.arange(texts), n)
    left = counts_before[1:][of] - np.arange(len(hashes))
    whole = left >= width
    out, texts_of = mix(rolled[whole]), of[whole]
    short = np.flatnonzero((n > 0) & (n < width))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = n[short] > k
            total[has] = total[has] * _BASE + hashes[counts_before[short[has]] + k]
        out = np.concatenate([out, mix(total + n[short].astype(np.uint64))])
        texts_of = np.concatenate([texts_of, short])
    return out, texts_of
