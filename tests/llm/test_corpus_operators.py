"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import bpe, crf, katz, language, lines, mixing, neighbours, ngram_join, pii, quality, sharding
from tidewater.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, before long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, count: int) -> str:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ka", "lo", "mi", "ru", "te")) for _ in range(rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base = invented(1, 300).split()
    near = base.copy()
    near[10] = "changed"
    out = [None, "", " \n\t ", "one", "The same words.\nThe same words.\n***", " ".join(base), " ".join(base), " ".join(near),
           "a b c " * 200, "x" * 20000 + " é 😀\x85z"]
    return out + [invented(s, 60 + s) for s in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls, copies, ties, a hot source and columns whose names the operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else "hot" if i % 2 else f"s{i % 5}", 0, "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == size
    by_source = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        by_source[r.source].append(r)
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(1.5 * sum(size.values()))
    weights = dict(zip(sorted(s for s in by_source if s is not None), itertools.cycle((3, 1, 2))))
    weights[None] = (3, 1, 2)[len(weights) % 3]
    levels = {round(g[0].target / weights[s], 6) for s, g in by_source.items() if g[0].target < 2 * g[0].source_size}
    assert len(levels) <= 1
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_mixed_documents_repeat_whole(docs):
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] == 2
    assert mixed.distinct().join(docs, docs.columns[:1]).count() == mixed.select("doc_id").distinct().count()


def test_shards_are_stable_and_gapless(docs, texts):
    rows = sharding.shard_documents(docs).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 8
        assert r.grown_shard in (r.shard, sharding.SHARDS)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_follow_weights(spark):
    tree = [[[(0, 1.0), (1, 3.0)]], [[(2, 4.0)]]]
    counts = dict(spark.range(40000).select(sharding.shard_of(sharding.F.xxhash64("id"), tree).alias("s")).groupBy("s").count().collect())
    assert [counts[s] / 40000 for s in range(3)] == pytest.approx([1 / 8, 3 / 8, 1 / 2], abs=0.01)


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    held = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(held) - len(set(held)), len(covered)


def test_quality_measures_match_brute_force(docs, texts):
    rows = quality.judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[1:6]) == measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_quality_drops_outliers_of_their_group(spark):
    rows = [(i, invented(i, 100), "en", "s", 0, "", 0) for i in range(300)]
    rows.append((999, " ".join(w + "***" for w in invented(999, 100).split()), "en", "s", 0, "", 0))
    dropped = quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()
    assert [r.doc_id for r in dropped] == [999]


def test_boilerplate_stays_once(spark):
    rows = [(i, f"{invented(i, 9)}\nshared by all\nshared by {i % 9}\n", None, f"site{i}", 0, "", 0) for i in range(40)]
    kept = {r.doc_id: r for r in lines.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept[0].text == rows[0][1] and kept[0].n_removed == 0
    for i in range(1, 40):
        assert kept[i].text == f"{invented(i, 9)}\nshared by {i % 9}\n"


def test_near_threshold_lines_are_counted_exactly(spark):
    rows = [(100 * n + i, f"on {n} sites", None, f"site{i}", 0, "", 0) for n in range(5, 16) for i in range(n)]
    cut = lines.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).where("n_removed > 0")
    assert {r.doc_id // 100 for r in cut.collect()} == set(range(lines.SITES, 16))


def test_long_passages_need_two_sites(spark):
    passages = {n: invented(70 + n, n) for n in (49, 50, 51)}
    rows = [(10 * n + i, f"{text}\nown {n} {i}", None, site, 0, "", 0) for n, text in passages.items() for i, site in enumerate("aab")]
    rows += [(900 + i, invented(99, 60), None, "a", 0, "", 0) for i in range(3)]
    cut = lines.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).where("n_removed > 0").collect()
    assert {r.doc_id: r.text for r in cut} == {10 * n + i: f"own {n} {i}" for n in (50, 51) for i in (1, 2)}


def linked_groups(sets: dict, percent: int) -> dict:
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_similar_groups_match_all_pairs(spark, docs, texts):
    rng = random.Random(4)
    many = list(texts)
    for _ in range(60):
        words = invented(rng.randrange(6), 120).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "edit" + str(rng.randrange(3))
        many.append(" ".join(words))
    frame = spark.createDataFrame([(i, t, None, None, 0, "", 0) for i, t in enumerate(many)], SCHEMA)
    for width, percent in ((4, 85), (5, 80)):
        sets = {}
        for i, t in enumerate(many):
            words = (t or "").encode().lower().split()
            sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(frame, width, percent).collect()}
        group = linked_groups(sets, percent)
        assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = ngram_join.keep_one_of_each_group(frame)
    assert kept.columns == frame.columns and kept.count() == len(set(group.values()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 10 for i in range(10, 31)} | {i: 100 for i in range(100, 140)}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(150, 16))
    vectors = [(centres[rng.integers(150)] + rng.normal(size=16) * 0.1).tolist() for _ in range(1500)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, a int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(1500)])
    assert (found <= true).all() and found.sum() >= 0.98 * true.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1500, 1505))


def test_small_groups_are_found_beside_a_large_one(monkeypatch):
    rng = np.random.default_rng(6)
    pairs = np.repeat(rng.normal(size=(100, 32)), 2, axis=0)
    vectors = np.concatenate([np.tile(rng.normal(size=32), (400, 1)), pairs]) + rng.normal(size=(600, 32)) * 0.01
    length = np.linalg.norm(vectors, axis=1)
    index = {"ids": np.arange(600), "vectors": vectors, "length": length, "unit": (vectors / length[:, None]).astype(np.float32), "layers": []}

    def narrow(unit, layers, queries, width):
        """Finds only members of the large group unless the beam is wide."""
        scores = queries @ unit.T
        if width < 128:
            scores[:, 400:] = -1
        ids = np.argsort(-scores, axis=1)[:, :width]
        return ids, np.take_along_axis(scores, ids, 1)

    monkeypatch.setattr(neighbours, "search", narrow)
    q, v = neighbours.linked(index, np.arange(600), vectors, 0.9)
    assert {(i, i ^ 1) for i in range(400, 600)} <= set(zip(q.tolist(), v.tolist(), strict=True))


def test_large_groups_need_no_wide_search(monkeypatch):
    rng = np.random.default_rng(9)
    vectors = np.concatenate([rng.normal(size=32) + rng.normal(size=(1500, 32)) * 0.1, rng.normal(size=(500, 32))])
    length = np.linalg.norm(vectors, axis=1)
    unit = (vectors / length[:, None]).astype(np.float32)
    index = {"ids": np.arange(2000), "vectors": vectors, "length": length, "unit": unit, "layers": neighbours.build(unit)}
    widths, search = [], neighbours.search
    monkeypatch.setattr(neighbours, "search", lambda u, layers, q, width: widths.append(width) or search(u, layers, q, width))
    q, v = neighbours.linked(index, np.arange(2000), vectors, 0.9)
    true = np.argwhere((vectors @ vectors.T) / np.outer(length, length) >= 0.9)
    links = lambda pairs: {(a, b) for a, b in pairs if a != b}
    assert links(zip(q.tolist(), v.tolist(), strict=True)) == links(true.tolist())
    assert max(widths) <= 128


def test_equal_vectors_count_as_links(spark):
    rng = np.random.default_rng(8)
    vectors = [[1.0] * 8] * 500 + np.repeat(rng.normal(size=(20, 8)), 2, axis=0).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    group = {i: i for i in range(540)}
    for a, b in np.argwhere(near):
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert got == {i: (near[i].sum() - 1, group[i]) for i in range(540)}


def test_field_agrees_with_a_pass_word_by_word():
    rng = np.random.default_rng(0)
    before = np.cumsum([0, 3, 0, 200, 64, 1])
    scores, moves = rng.normal(size=(before[-1], 3)), rng.normal(size=(3, 3))
    chances, best = crf.posteriors(scores, moves, before), crf.viterbi(scores, moves, before)
    for a, b in itertools.pairwise(before):
        ahead, back, value, came = [], np.ones(3), np.zeros(3), []
        now = np.ones(3)
        for t in range(a, b):
            now = now @ np.exp(moves) * np.exp(scores[t])
            now /= now.sum()
            ahead.append(now)
            options = value[:, None] + moves
            came.append(options.argmax(0))
            value = options.max(0) + scores[t]
        label = value.argmax()
        for t in reversed(range(a, b)):
            assert chances[t] == pytest.approx(ahead[t - a] * back / (ahead[t - a] * back).sum())
            assert best[t] == label
            label = came[t - a][label]
            back = np.exp(moves) @ (np.exp(scores[t]) * back)
            back /= back.sum()


def test_expected_moves_match_all_label_sequences():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    want, whole = np.zeros((3, 3)), 0.0
    for labels in itertools.product(range(3), repeat=5):
        steps = list(itertools.pairwise(labels))
        weight = math.exp(sum(scores[t, k] for t, k in enumerate(labels)) + sum(moves[s] for s in steps)) * np.exp(moves[:, labels[0]]).sum()
        whole += weight
        for s in steps:
            want[s] += weight
    found, so_far = crf._passes(scores, moves, np.array([0, 5]))
    assert crf.transition_counts(found, so_far, moves, np.arange(1, 5)) == pytest.approx(want / whole)


def test_language_of_held_out_texts(spark):
    # Made-up languages: the same build of words from different syllables.
    build = {"aa": ("ka", "lo", "mi"), "bb": ("shu", "tre", "pon"), "cc": ("éx", "ñi", "guo")}
    rng = random.Random(3)
    say = lambda lang, n: " ".join("".join(rng.choices(build[lang], k=rng.randint(1, 4))) for _ in range(n))
    model = language.fit([say(lang, 50) + "\n" + say(lang, 50) for lang in build for _ in range(20)], [lang for lang in build for _ in range(20)])
    rows = [(i, say(lang, 12), lang, None, 0, "", 0) for i, lang in enumerate([*build] * 20)] + [(900, None, "aa", None, 0, "", 0), (901, "12 ++", "aa", None, 0, "", 0)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, *_ in rows[:60]) >= 59
    assert got[900].lang_pred == got[901].lang_pred == language.UNKNOWN
    chances, _ = language.label_words(model, pa.array([say("aa", 10) + " " + say("bb", 10)]))
    assert (chances.argmax(1) == [0] * 10 + [1] * 10).mean() >= 0.9


def test_rare_languages_are_learned(spark):
    rows = [(i, f"text {i}", "rare" if i in (700, 1400) else "common", None, 0, "", 0) for i in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    sample = language.training_sample(frame.union(frame), sharding.F.lit(True), 50).collect()
    assert collections.Counter(r.lang for r in sample) == {"common": 50, "rare": 2} and len({r.text for r in sample}) == len(sample) == 52
    # A language's texts end with the one that reaches its share of the bytes.
    sample = language.training_sample(frame, sharding.F.lit(True), 50, 200).collect()
    assert {r.lang for r in sample} == {"common", "rare"} and 100 <= sum(len(r.text) for r in sample if r.lang == "common") < 110


def test_personal_data_patterns():
    # Made-up addresses and numbers.
    digits = lambda s: re.sub(r"\D", "", s)
    plain = {
        0: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        1: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        2: (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and pii.luhn(digits(s))),
        3: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)}
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choice("0123456789.@+- ()ab%é") for _ in range(90))
        assert pii.pattern_spans(text) == [[m.span() for m in re.finditer(p, text) if ok(m[0])] for p, ok in plain.values()]


def test_field_adds_to_pattern_spans(spark):
    # Made-up token and address.
    text = "ünï a.b@mail.example and token = \"3e5cb3f9186ce4f749644b4847d287be561795be\" end"
    rows = [(1, text, None, None, 0, "", 0), (2, None, None, None, 0, "", 0), (3, "plain words only", None, None, 0, "", 0)]
    got = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    start = text.index("3e5c")
    assert got[1].spans == f"email:4:20,secret:{start}:{start + 40}"
    assert got[1].base_sha256 == hashlib.sha256(b"email:4:20").hexdigest()
    assert got[2].spans == got[3].spans == ""


def test_encoding_matches_the_tokenizer_library(docs, texts):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(bpe.default_vocabulary())
    words = bpe.vocabulary(open(bpe.default_vocabulary(), encoding="utf-8").read())
    rng = random.Random(9)
    odd = ["<|endoftext|>a <|endoftext|>", "  x \n  y ", "it's  1,000　km", *("".join(rng.choice("ab c\n's12=-é😀") for _ in range(80)) for _ in range(300))]
    for text in odd:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode(text).tolist() == ids
        assert words.decode(np.array(ids, "<u4")) == tokenizer.decode(ids, skip_special_tokens=False)
    for r in bpe.encode_documents(docs, bpe.default_vocabulary()).collect():
        assert r.ids == tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == (texts[r.doc_id] or "")


@pytest.mark.parametrize("held", [1 << 17, 8])
def test_backoff_uses_pairs_of_all_words(spark, monkeypatch, held):
    """Scores equal a model that is built word by word and whose histories sum to one, whatever tasks hold in memory."""
    monkeypatch.setattr(katz, "LOOKED_UP", held)
    monkeypatch.setattr(katz, "BUCKET_WORDS", held)
    # Made-up texts: more than a thousand frequent words, then two rare ones that always follow each other.
    frequent = " ".join(f"w{i}" for i in range(1100))
    said = [frequent] * 4 + ["rare pair", "rare pair", "other rare", "pair other", "w1 w1 w1 w2", "rare pair", "pair rare new"]
    rows = [(i, t, None, None, 0, "", 0) for i, t in enumerate(said)]
    got = {r.doc_id: r.score for r in katz.score_texts(spark.createDataFrame(rows, SCHEMA), sharding.F.col("doc_id") < 9).collect()}

    tokens = [["<s>", *t.split(), "</s>"] for t in said]
    words = collections.Counter(w for t in tokens[:9] for w in t[1:])
    pairs = collections.Counter(p for t in tokens[:9] for p in itertools.pairwise(t))
    kept = lambda counts: {k: n * s[n] if n <= katz.DISCOUNTED else n for s in [katz.discounts(collections.Counter(counts.values()))] for k, n in counts.items()}
    alone, pair_kept = kept(words), kept(pairs)
    alone[None] = max(sum(words.values()) - sum(alone.values()), 0.5)
    alone = {w: n / sum(alone.values()) for w, n in alone.items()}

    def after(history):
        seen = {w: n for (h, w), n in pair_kept.items() if h == history}
        if not seen:
            return alone
        times = sum(n for (h, _), n in pairs.items() if h == history)
        left = max(1 - sum(seen.values()) / times, 1 / (times + 1))
        unseen = sum(p for w, p in alone.items() if w not in seen)
        return {w: seen[w] / sum(seen.values()) * (1 - left) if w in seen else left * p / unseen for w, p in alone.items()}

    for i in range(4, len(said)):
        chances = [(after(h), w) for h, w in itertools.pairwise(tokens[i])]
        assert all(sum(c.values()) == pytest.approx(1) for c, _ in chances)
        assert got[i] == pytest.approx(sum(math.log10(c.get(w, c[None])) for c, w in chances), abs=1e-4)
    assert after("rare")["pair"] > 5 * after("rare")["other"]


def test_counts_of_rare_words_travel_packed(spark):
    """One row for all words of a bucket, with each word once however many runs ask for it."""
    asked = [(b, w - 2 ** 63, w % 9 + 1) for b in (3, 4) for w in range(b, 500, b)]
    got = katz._packed_counts(spark.createDataFrame(asked * 3, "bucket long, word long, times long").coalesce(1)).collect()
    assert sorted((r.bucket, r.words) for r in got) == [(3, 166), (4, 124)]
    for r in got:
        words, times = katz._unpack(r.counts, r.words, 2)
        words = np.cumsum(words, dtype=np.uint64).view(np.int64)
        assert list(zip(words.tolist(), times.tolist(), strict=True)) == [(w, n) for b, w, n in asked if b == r.bucket]


def test_pairs_are_on_disk_once(docs, monkeypatch):
    """Both passes over the pairs read their shuffle; only the word counts are stored."""
    stored, keep = [], katz.staged
    monkeypatch.setattr(katz, "staged", lambda df, name: stored.append(name) or keep(df, name))
    assert katz.score_texts(docs, sharding.F.lit(True)).count() == docs.count()
    assert stored == ["word-counts"]


def test_word_scores_match_counts(docs, texts):
    rows = katz.score_texts(docs, sharding.F.col("doc_id") % 3 != 0).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    times = collections.Counter(w for i, t in tokens.items() if i % 3 for w in t)
    total = sum(times.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in times for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((times[w] + 1) / (total + len(times) + 1)) for w in own))
        assert -math.inf < r.score < 0


@pytest.mark.parametrize("operator", [
    mixing.mix_sources, mixing.apply_mix, sharding.shard_documents, quality.judge_quality, lines.drop_boilerplate,
    lines.apply_line_dedup, ngram_join.similar_groups, ngram_join.keep_one_of_each_group, language.keep_languages,
    pii.find_personal_data, lambda d: bpe.encode_documents(d, bpe.default_vocabulary()),
    lambda d: katz.score_texts(d, sharding.F.lit(True))])
def test_empty_and_repeated_rows(operator, docs, empty):
    assert operator(empty).count() == 0
    assert operator(docs.union(docs)).count() > 0


def test_every_row_gets_a_score(spark):
    """Repeated rows, null ids, null and empty texts, and columns named like those used inside."""
    said = [(1, "one two two"), (1, "one two two"), (None, "two"), (2, None), (3, "")]
    rows = [(i, t, "x", 7, 0.5) for i, t in said]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train string, bucket long, score double")
    got = katz.score_texts(docs, sharding.F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 2, 2), (1, 4, 4), (1, 4, 4), (2, 1, 1), (3, 1, 1)]
    assert len({r.score for r in got if r.doc_id == 1}) == 1
