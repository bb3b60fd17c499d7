"""Text search, vector search and the hash-tree manifest against plain implementations on small made-up rows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from firmlake.llm import merkle, search
from firmlake.llm.merkle import dataset_manifest
from firmlake.llm.search import search_documents
from firmlake.llm.vector_search import nearest_vectors

WORDS = ["ab", "é", "xyz", "Q7", "lorem", "ipsum", "the", "The", "dolor", "sit", "x" * 70]


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_search(docs, items, k):
    bags = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * n_docs // max(n_words, 1)
            score = 0
            for w in set(terms_of(text)) & bag.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                score += weight * (1_000_000_000 * bag[w] // (1000 * bag[w] + 20 * m))
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        best = sorted(scores)[:k]
        out += [(item, rank, i if known else None, -score) for rank, (score, known, i) in enumerate(best, 1)]
    return Counter(out)


def sentence(rng, words):
    return rng.choice([" ", ", ", "\n"]).join(rng.choice(WORDS) for _ in range(words))


@pytest.mark.parametrize("piece", [1 << 20, 100])
def test_search_matches_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(search, "PIECE", piece)
    monkeypatch.setattr(search, "ITEM_BYTES", 600)
    rng = random.Random(5)
    docs = [(i, sentence(rng, rng.randrange(12))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "...!"), (303, "lorem " * 5000), (None, "xyz ipsum"), (7, "xyz ipsum"), (7, "xyz ipsum")]
    docs += [(400 + i, f"{w} rare{i} dolor") for i, w in enumerate(WORDS)]
    many = " ".join(f"rare{i}" for i in range(90))
    items = [(1, "xyz ipsum"), (2, "The the THE é"), (3, None), (4, ""), (5, "unknown"), (6, many + " lorem"), (None, "sit"), (1, "ab"), (8, "?!")]
    left = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 n", "'x' terms")
    right = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 doc_id")
    out = search_documents(left.repartition(4), right, 20)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, out.collect())) == brute_search(docs, items, 20)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(30)]
    rows += [(500, None), (501, []), (502, [1.0, None]), (503, [float("nan")] * 8), (504, [float("inf")] * 8), (None, rows[0][1])]
    rows += [(600, [0.0] * 8), (601, [1.0, 2.0]), (700, rows[1][1]), (700, rows[2][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 query_id", "2 rank")
    out = nearest_vectors(vectors.repartition(5), vectors.where("vec_id % 50 = 0"), 10)
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = Counter()
    for q, own in usable:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != q)
            want.update((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1))
    assert Counter(map(tuple, out.collect())) == want
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_few_vectors_give_few_neighbours(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 1024 * 2048)]


def plain_tree(leaves):
    """The root and, per leaf, its siblings."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(level):
                paths[i].append(level[place ^ 1])
            at[i] = place // 2
        level = [sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return level[0], paths


def brute_manifest(rows):
    groups = {}
    for doc_id, lang, leaf, presented in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(lang, []).append((doc_id, leaf, presented))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf, _ in groups[g]]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    out = []
    for g, up in zip(order, above):
        for (doc_id, leaf, presented), path in zip(groups[g], trees[g][1]):
            proof = sha256("".join(path + up).encode()).hexdigest()
            out.append((doc_id, leaf, trees[g][0], root, proof, leaf == presented))
    return Counter(out)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 200, None: 64, "é": 65, "": 1, "z": 7}, {"en": 4200, "de": 3}])
def test_manifest_matches_plain_trees(spark, sizes):
    rng = random.Random(1)
    rows = []
    for lang, n in sizes.items():
        for doc_id in rng.sample(range(-3 * n, 3 * n), n):
            leaf = merkle.digest(f"{lang} {doc_id}")
            rows.append((doc_id, lang, leaf, leaf if rng.random() < 0.8 else merkle.digest("changed")))
    if len(sizes) > 2:  # ids that repeat or are missing
        for doc_id in [None, None, None, 5, 5, 5, rows[0][0], 1 << 62]:
            leaf = merkle.digest(str(rng.random()))
            rows += [(doc_id, "en", leaf, leaf)]
        rows += rows[-2:]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, presented string").selectExpr("*", "1 slot", "2 g")
    out = dataset_manifest(df.repartition(3)).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in out) == brute_manifest(rows)
    assert all((r.folded_root == r.root) == r.verified for r in out)


def test_manifest_of_an_empty_table(spark):
    assert dataset_manifest(spark.createDataFrame([], "doc_id long, lang string, leaf string, presented string")).count() == 0


def test_leaf_hash_counts_bytes(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string")
    got = row.select(merkle.leaf_hash(*map(row.__getitem__, "abc"))).first()[0]
    assert got == sha256("1:7-2:é".encode()).hexdigest()
