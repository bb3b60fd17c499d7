"""Duplicate operators against brute force on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from firmlake.llm.repeats import later_copies, remove_repeats
from firmlake.llm.simhash import byte_masks, simhash_groups
from firmlake.llm.vectors import link_vectors

WORDS = ["ab", "é", "xyz", "q", "lorem", "ipsum", "the", "dolor", "sit"]


def passage(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def smallest_reachable(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def brute_repeats(rows, length):
    seen, out = set(), {}
    for i, text in sorted((i, (t or "").encode()) for i, t in rows):
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - length + 1):
            string = text[a : a + length]
            if string in seen:
                gone[a : a + length] = True
            seen.add(string)
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[i] = (len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    p = passage(rng, 90)
    rows = [(1, None), (2, ""), (3, "a" * 400), (4, "a" * 250), (5, p), (6, "x " + p), (7, p[:90] + "#" + p[91:])]
    rows += [(8, p + p), (9, "ab" * 200), (10, "é" * 120)]
    for i in range(300):
        a = rng.randrange(60)
        rows.append((20 + i, passage(rng, rng.randrange(8)) + p[a : a + rng.randrange(90, 160)] + passage(rng, 4)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' source", "7 n_bytes")
    out = remove_repeats(docs.repartition(5), 100)
    assert out.columns == ["doc_id", "text", "source", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in out.collect()}
    assert got == brute_repeats(rows, 100)


def test_repeated_ids_are_documents_of_their_own(spark):
    text = passage(random.Random(1), 60)
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(rows).collect()) == [0, len(text.encode()), len(text.encode())]
    assert remove_repeats(rows.limit(0)).count() == 0


def test_suffix_sorting_finds_later_copies():
    rng = np.random.default_rng(0)
    buffer = rng.integers(97, 99, 4000, dtype=np.uint8)
    buffer[2000:2300] = buffer[100:400]
    at = np.arange(len(buffer) - 60)
    copies = later_copies(buffer, at, np.zeros(len(at), int), 60)
    seen = set()
    for a in at:
        string = buffer[a : a + 60].tobytes()
        assert copies[a] == (string in seen)
        seen.add(string)


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = [passage(rng, 120) for _ in range(12)]
    rows = [(1, None), (2, " \n"), (3, "One"), (4, "one"), (5, "a b"), (6, "x" * 5000)]
    for i in range(150):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "new"
        rows.append((10 + i, " ".join(words)))
    rows.append((10, "repeated id"))
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    nodes = {f: min(i for i, g in prints if g == f) for _, f in prints}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= 2]
    group = smallest_reachable(nodes, pairs)
    first = {}
    for f, g in group.items():
        first[g] = min(first.get(g, 1 << 60), nodes[f])
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{f:016x}", first[group[f]]) for i, f in prints
    )


@pytest.mark.parametrize("bits", [1, 2, 3, 6])
def test_close_fingerprints_share_a_mask(bits):
    rng = random.Random(bits)
    for _ in range(500):
        differ = sum(1 << b for b in rng.sample(range(64), bits))
        assert any(differ & m == 0 for m in byte_masks(bits))


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * 0.22).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(50)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (904, [None] + [1.0] * 15)]
    out = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)).collect()
    x = np.array([np.float32(v) for _, v in rows[:450]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    group = smallest_reachable(range(450), zip(*(k.tolist() for k in np.nonzero(linked))))
    want = {i: (int(linked[i].sum()), group[i], group[i] == i) for i in range(450)}
    want |= {i: (0, i, True) for i in range(900, 905)}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out} == want
