"""Find personal data by patterns and by a linear-chain field over word shapes.

Patterns find addresses, cards and phone numbers of strict form. The field labels
every word from its shape and its neighbours' shapes, decoded by Viterbi; it is
trained on the small table below and adds what the patterns do not cover, such as
access tokens or phone numbers without a country code.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import crf
from tidewater.llm.common import map_arrow
from tidewater.llm.words import find_words, runs, text_bytes
from tidewater.sources.tables import load

KINDS = ("email", "ip", "card", "phone", "secret")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+(?<=[0-9])")
_NO_DIGIT = re.compile(r"[^0-9]")

# Made-up examples to train on; [kind text] marks personal data.
LABELLED = """\
write to [email jo.doe@mail.example] or call [phone +1 (212) 555-0100] today
the server at [ip 10.20.30.40] did not answer, so ask [email help@site.example.org] again
card [card 4111111111111111] was used on 2024-05-01 for 120 items
card number [card 4111 1111 1111 1111] and phone [phone (212) 555-0123] are on file
call [phone 212-555-0188] before 12:30 or 16:45, room 204
token = [secret "8f14e45fceea167a5a36dedd4bea2543aa01bb9c"] was left in the notes
the key [secret 9b74c9897bac770ffc029102a200c5de11ff0a2b] must not be shared
password reset for [email a_b-c@mail3.example.com] from [ip 192.168.7.254] at 10:00
version 1.2.3 of the tool has 2048 tests and 16 known faults, see page 1024
in 1999 and 2005 the price rose by 12.5 % to 3,400 | 250 | 17
one plain line of text with nothing in it, only words and signs *** &&& $$$
THIS LINE SHOUTS!! BUT IT HOLDS NO DATA!! AT ALL!!
order 123456789012 shipped in box 77-12, invoice 2024/0815, total 99.95
number 1234567890123456 is only a counter, and 9999999999999999 is another
reach us under [phone +49 (030) 555-4406] or [phone +33 555 019 422] on weekdays
the id 550e8400 and the colour ff8800 are not secret, nor is chapter 3a
her mail is [email m.r@post.example], his is [email q.22@mail8.example.com] and that is all
token = [secret "3e5cb3f9186ce4f749644b4847d287be561795be"] | [ip 84.27.175.186] | [card 5500005555555559]
"""

SHAPES = ("word", "signs", "number to 4", "number to 9", "number to 12", "number to 19", "card number", "longer number",
          "digits and letters", "long digits and letters", "with at", "dotted number", "four dotted numbers",
          "plus and digits", "digits in brackets", "dashed digits", "card part")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[list[tuple[int, int]]]:
    """Spans of email, ip, card and phone by their patterns, leftmost first, not overlapping within a kind."""
    emails, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            emails.append((start, m.end()))
            last = m.end()
    ips = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    cards = [m.span() for m in _CARD.finditer(text)
             if m.end() - m.start() > 15 and 16 <= len(d := _NO_DIGIT.sub("", m[0])) <= 19 and luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15] if "+" in text else []
    return [emails, ips, cards, phones]


# One running sum counts seven kinds of bytes at once, each in nine bits; longer words count as plain.
_KIND = np.zeros(256, np.uint64)
for _chars, _field in ((b"0123456789", 0), (bytes([*range(65, 91), *range(97, 123), *range(128, 256)]), 1), (b"@", 2),
                       (b".", 3), (b"+", 4), (b"()", 5), (b"-", 6)):
    _KIND[list(_chars)] = np.uint64(1 << 9 * _field)


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number in SHAPES of each word's shape."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_KIND[data], out=sums[1:])
    packed = sums[ends] - sums[starts]
    shape = np.zeros(len(starts), np.int64)
    odd = np.flatnonzero((packed & np.uint64(511) > 0) | (packed >> np.uint64(18) & np.uint64(511) > 0) | (packed >> np.uint64(9) & np.uint64(511) == 0))
    odd = odd[ends[odd] - starts[odd] < 512]
    digits, letters, ats, dots, plus, brackets, dashes = ((packed[odd] >> np.uint64(9 * k) & np.uint64(511)).astype(int) for k in range(7))
    only = letters == 0
    shape[odd] = np.select(
        [ats > 0, digits + letters == 0, only & (plus > 0), only & (brackets > 0), only & (dots == 3) & (digits > 3),
         only & (dashes > 0), only & (dots > 0) & (digits > 4), ~only & (digits > 3) & (digits + letters >= 24), ~only & (digits > 0),
         digits <= 4, digits <= 9, digits <= 12, digits <= 19],
        [10, 1, 13, 14, 12, 15, 11, 9, 8, 2, 3, 4, 5], 7)
    long = np.flatnonzero(shape == 5)
    for i in long[ends[long] - starts[long] >= 16]:
        number = re.sub(rb"[^0-9]", b"", data[starts[i]:ends[i]].tobytes()).decode()
        if len(number) >= 16 and luhn(number):
            shape[i] = 6
    four = (shape == 2) & (ends - starts >= 4)
    beside = np.zeros(len(shape) + 2, bool)
    beside[1:-1] = four
    shape[four & (beside[:-2] | beside[2:])] = 16
    return shape


def _features(shape: np.ndarray, before: np.ndarray) -> list[np.ndarray]:
    """The shapes of each word, the word before and the word after; len(SHAPES) stands for none."""
    none = len(SHAPES)
    left, right = np.full(len(shape), none), np.full(len(shape), none)
    left[1:], right[:-1] = shape[:-1], shape[1:]
    held = np.diff(before) > 0
    left[before[:-1][held]] = none
    right[before[1:][held] - 1] = none
    return [shape, left * none + shape, right * none + shape]


def fit(labelled: str = LABELLED) -> dict:
    """A model from lines in which ``[kind text]`` marks personal data."""
    lines, tags = [], []
    for line in labelled.splitlines():
        plain = []
        for part in re.split(r"(\[(?:" + "|".join(KINDS) + r") [^\]]*\])", line):
            marked = re.fullmatch(r"\[(\w+) (.*)\]", part)
            kind, body = (KINDS.index(marked[1]) + 1, marked[2]) if marked else (0, part)
            # A sign right after a mark belongs to the marked word.
            glued = bool(plain) and not plain[-1][-1:].isspace() and not body[:1].isspace() and bool(body)
            tags += [kind] * (len(body.split()) - glued)
            plain.append(body)
        lines.append("".join(plain))
    data, offsets = text_bytes(pa.array(lines))
    starts, ends, before = find_words(data, offsets)
    none = len(SHAPES)
    weights, moves = crf.train([(_features(word_shapes(data, starts, ends), before), np.array(tags), before)],
                               [none, none * (none + 1), none * (none + 1)], len(KINDS) + 1, rounds=60, move_decay=0.3)
    plain = [weights[0][:1], weights[1][[0, none * none]], weights[2][[0, none * none]]]
    lead = min((a + b + c)[0] - (a + b + c)[1:].max() for a in plain[0] for b in plain[1] for c in plain[2])
    if lead <= 2 * (moves.max() - moves.min()):
        raise ValueError("the labelled table does not tell plain words from personal data")
    return {"weights": weights, "moves": moves}


def _decode(model: dict, shape: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Labels of all words by Viterbi.

    A plain word between plain words is never personal data: there, the score of
    "none" leads by more than any transition can give back (``fit`` checks it). So only
    stretches around other shapes are decoded, each with a plain word fixed on either side.
    """
    labels = np.zeros(len(shape), np.int64)
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    near = _widened(shape > 0, text)
    at = np.flatnonzero(_widened(near, text))
    if not len(at):
        return labels
    scores = sum(w[f[at]] for w, f in zip(model["weights"], _features(shape, before), strict=True))
    scores[~near[at], 1:] = -1e6
    cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
    labels[at] = crf.viterbi(scores, model["moves"], np.concatenate([[0], cut, [len(at)]]))
    return labels


def _widened(marks: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks with the words next to them in the same text."""
    out = marks.copy()
    same = text[1:] == text[:-1]
    out[1:] |= marks[:-1] & same
    out[:-1] |= marks[1:] & same
    return out


def field_spans(model: dict, col: pa.Array) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) in code points of what the field finds in each text; signs at the edges are left out."""
    data, offsets = text_bytes(col)
    starts, ends, before = find_words(data, offsets)
    shape = word_shapes(data, starts, ends)
    labels = _decode(model, shape, before)
    found = [[] for _ in range(len(col))]
    tagged = np.flatnonzero(labels)
    if not len(tagged):
        return found
    of = np.searchsorted(before, tagged, "right") - 1
    new = np.ones(len(tagged), bool)
    new[1:] = (np.diff(tagged) > 1) | (np.diff(of) > 0) | (np.diff(labels[tagged]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(tagged)) - 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    for a, b in zip(first, last, strict=True):
        start, end = int(starts[tagged[a]]), int(ends[tagged[b]])
        raw = data[start:end].tobytes()
        lead = re.match(rb"[^A-Za-z0-9+(\x80-\xff]*", raw).end()
        trail = re.search(rb"[^A-Za-z0-9\x80-\xff]*\Z", raw).start()
        if lead < trail:
            base = points[offsets[of[a]]]
            found[of[a]].append((int(labels[tagged[a]]) - 1, int(points[start + lead] - base), int(points[start + trail] - base)))
    return found


def find_personal_data(docs: DataFrame, model: dict | None = None) -> DataFrame:
    """Personal data in every whole text.

    Returns doc_id, n_email, n_ip, n_card, n_phone (by pattern), base_sha256 (of the
    pattern spans) and spans (those and what the field adds where no pattern matched).
    Spans read kind:start:end in code points, end exclusive, ordered by kind and start
    and joined by commas. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or fit())

    def find(batches):
        model = shared.value
        for batch in batches:
            for run in runs(batch):
                rows = []
                for text, added in zip(run.column("text").to_pylist(), field_spans(model, run.column("text")), strict=True):
                    base = pattern_spans(text or "")
                    written = [f"{KINDS[k]}:{a}:{b}" for k, spans in enumerate(base) for a, b in spans]
                    covered = [span for spans in base for span in spans]
                    new = [(k, a, b) for k, a, b in added if all(b <= c or a >= d for c, d in covered)]
                    every = sorted({*((k, a, b) for k, spans in enumerate(base) for a, b in spans), *new})
                    rows.append((*map(len, base), hashlib.sha256(",".join(written).encode()).hexdigest(),
                                 ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in every)))
                names = ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
                yield pa.record_batch({"doc_id": run.column("doc_id")} | dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))
    return map_arrow(docs.select("doc_id", "text"), find,
                     "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(load(spark, "documents", folder))
