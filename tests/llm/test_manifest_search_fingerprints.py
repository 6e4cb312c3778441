"""The document manifest, ranked search and fingerprints against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import fingerprints, language, lines, manifest, mixing, neighbours, ngram_join, search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, `at` long, edge int, _copies int, n_lines int, _lang string"
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def said(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ka", "lo", "mi", "Ru", "té")) for _ in range(rng.randint(1, 3))) for _ in range(count))


TEXTS = [None, "", " \n", "one", said(1, 80), said(1, 80), "x" * 30000 + " 😀", "a-b a_b A\x85b"] + [said(s, 20 + 9 * s) for s in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, null fields, and columns with names that the operators use inside."""
    rows = [(3 * i, t, (None, "de", "en", "é", "en", "en")[i % 6], None if i % 5 == 0 else "s", None if i % 4 == 0 else i, "t", 1, 2, 3, 4, "l")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grown(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of nodes and the siblings on every node's way to it."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for a, b in ((i, i + 1), (i + 1, i)):
                for leaf in under[a]:
                    paths[leaf].append(nodes[b])
        under = [sum(under[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("bits", [10, 2])
def test_manifest_equals_trees_built_in_one_place(docs, monkeypatch, bits):
    monkeypatch.setattr(manifest, "BLOCK_BITS", bits)
    got = {r.doc_id: r for r in manifest.audit_documents(docs, F.col("doc_id") == 12, {"text": F.lit("forged")}).collect()}
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for r in sorted(docs.collect()):
        trees[r.lang].append((r.doc_id, sha(*map(framed, (r.doc_id, r.source, r.lang, r.n_chars, r.text)))))
    order = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    roots = {k: grown([leaf for _, leaf in trees[k]]) for k in order}
    root, upper = grown([roots[k][0] for k in order])
    for k, above in zip(order, upper, strict=True):
        for (doc, leaf), path in zip(trees[k], roots[k][1], strict=True):
            r = got[doc]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, roots[k][0], root, sha(*path, *above))
            assert r.verified == (doc != 12) == (r.folded_root == root)


def test_manifest_keeps_repeated_rows_and_null_ids(docs):
    twice = docs.union(docs).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    rows = manifest.audit_documents(twice, F.lit(False), {}).collect()
    assert len(rows) == 2 * len(TEXTS) + 3 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, small):
    if small:  # several passes and many trees with more than one leaf
        monkeypatch.setattr(search, "BLOCK_TERMS", 30)
    items = [(i, t) for i, t in enumerate([said(3, 12), said(4, 30), None, "zz unknown", "KA lo", TEXTS[4]])]
    got = [tuple(r) for r in search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 7).collect()]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    held = {3 * i: Counter(TERM.findall(lower(t))) for i, t in enumerate(TEXTS)}
    held = {i: c for i, c in held.items() if c}
    length, df = sum(c.total() for c in held.values()), Counter(w for c in held.values() for w in c)
    want = []
    for item, text in items:
        scores = []
        for doc, c in held.items():
            spread = 50 + 50 * c.total() * len(held) // length
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 20 * spread))
                                for w in set(TERM.findall(lower(text))) & set(c)), doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:7], 1)]
    assert sorted(got) == sorted(want)


def test_trees_leave_out_no_good_vector():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 9, 900)
    terms, values = rng.integers(0, 40, sizes.sum()), rng.integers(1, 10 ** 6, sizes.sum())
    before = np.concatenate([[0], np.cumsum(sizes)])
    tree = search.BallTree(before, terms, values, np.arange(40) % 7)
    query = np.array([3, 8, 21])
    weight = np.zeros(40, np.int64)
    weight[query] = (900, 20, 7000)
    exact = np.add.reduceat(weight[terms] * values, before[:-1])
    floor = np.sort(exact)[-20]
    seen = [(s, e) for s, e in tree.leaves(query, weight[query], lambda: floor)]
    found = np.concatenate([tree.products(s, e, weight) for s, e in seen])
    assert sorted(found[found >= floor]) == sorted(exact[exact >= floor]) and len(found) < len(exact)


def test_fingerprints_follow_edits(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(t or "" for t in TEXTS):
        following, half = TEXTS[(i + 1) % len(TEXTS)] or "", len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        r = rows[3 * i]
        assert (r.n_chars, r.edited_sha256) == (len(text), bytearray(hashlib.sha256(changed.encode()).digest()))
        a, b, c = fingerprints.fingerprint([text, changed, following])
        assert (r.near_edited, r.near_next) == (fingerprints.likeness(a, b), fingerprints.likeness(a, c))
    assert rows[12].fingerprint == rows[15].fingerprint and rows[12].near_next == 1
    long = [r for i, r in rows.items() if i > 60]
    assert all(0.3 < r.near_edited < 0.75 and r.near_next < 0.3 for r in long[:-1])
    text = said(9, 900)
    few, many = text[:500] + "zz" + text[500:], re.sub("ka", "zu", text)
    a, b, c = fingerprints.fingerprint([text, few, many])
    assert fingerprints.likeness(a, b) > 0.9 > 0.6 > fingerprints.likeness(a, c)


def test_similar_fingerprints_are_grouped(spark, docs):
    text = said(9, 900)
    rows = spark.createDataFrame([(1, text), (2, text), (3, text + " end"), (4, said(10, 900)), (5, None)], "doc_id long, text string")
    groups = fingerprints.similar_documents(fingerprints.compare_with_next(rows))
    assert dict(groups.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_vectors_are_compared_within_their_length(spark):
    rows = [(i, [float(i == k) for k in range(12)]) for i in range(9)] + [(20, [1.0, 2.0]), (21, [2.0, 4.0]), (22, [2.0, -1.0]), (23, [1.0] + 11 * [0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got[20] == got[21] == (1, 20) and got[22] == (0, 22) and got[23] == got[0] == (1, 0) and got[5] == (0, 5)


@pytest.mark.parametrize("stage", [language.keep_languages, lines.apply_line_dedup, ngram_join.keep_one_of_each_group, mixing.apply_mix])
def test_stages_keep_columns_and_rows_without_an_id(docs, stage):
    nameless = docs.where("doc_id > 60").withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    out = stage(nameless)
    assert out.columns == docs.columns
    kept = out.collect()
    assert {r.text for r in kept if r.doc_id is None} == {r.text for r in nameless.where("doc_id is null").collect()}
    assert all((r.tree, r["at"], r.edge, r._copies, r.n_lines, r._lang) == ("t", 1, 2, 3, 4, "l") for r in kept)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    queries = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert manifest.audit_documents(none, F.lit(False), {}).count() == 0
    assert search.search_documents(none, queries).count() == search.search_documents(docs, queries.where("item_id > 1")).count() == 0
    assert fingerprints.compare_with_next(none).count() == 0
