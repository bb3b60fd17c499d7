"""Packing, shards, archives, contamination and classifiers on small made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from firmlake.llm import archive, contamination, language, packing, quality, sharding, toxicity

WORDS = "the of and stone river under light moves along green valley slowly 12 café".split()


def text_of(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words)).capitalize() + "."


def test_pieces_fill_sequences_and_keep_all_tokens(spark):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's ab%%% x\x1cy <|endoftext|>z", text_of(rng, 700)]
    texts += [text_of(rng, rng.randrange(1, 90)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    tokenizer, ids, used = Tokenizer.from_file(path), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 256
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for places in used.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
        assert sum(places[-1]) <= 256
    assert len(used) <= -(-sum(map(len, ids.values())) // 256) + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_words_give_the_tokenizers_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenize, tokenizer = packing.WordTokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(6)
    # Letters that normalizing or lower-casing turns into a letter and a mark, before punctuation.
    odd = ["\u091c\u0921\u093c,", "\u0917\u095d.", "\u0130,", "e\u0301.", "\ufb1d;"]
    letters = [chr(c) for c in range(0x20, 0x3000) if chr(c).isprintable()]
    texts = [" ".join(odd)] + ["".join(rng.choice([*letters, *" ,.)"]) for _ in range(40)) for _ in range(400)]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in tokenize(texts)] == want
    tokenize.held = packing.CACHED_BYTES + 1
    assert [ids.tolist() for ids in tokenize(texts)] == want and tokenize.held < packing.CACHED_BYTES


def test_fullest_fill_is_optimal():
    rng = np.random.default_rng(4)
    for _ in range(100):
        counts = np.zeros(40, int)
        counts[rng.integers(3, 40, 4)] = rng.integers(1, 4, 4)
        sums = {0}
        for length, n in enumerate(counts):
            for _ in range(n):
                sums |= {s + length for s in sums}
        used = packing.fullest_fill(counts, 39)
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= 39)
        assert all(n <= counts[k] for k, n in used.items())


def test_shards_have_equal_bytes(spark):
    rng = random.Random(2)
    rows = [(i, "same" if i % 3 == 0 else text_of(rng, rng.randrange(1, 40))) for i in range(3000)] + [(3000, None)]
    out = sharding.kd_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == len(rows) and len(sizes) == 7
    assert sizes.max() - sizes.min() <= 2 * out["size"].max()
    for _, slots in out.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    few = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert sharding.kd_shards(few, 7).count() == 3
    assert sharding.kd_shards(few.limit(0), 7).count() == 0


def test_archives_give_back_every_page(spark):
    rng = random.Random(6)
    long = "<p>" + text_of(rng, 400)
    pages = [(i, f"http://w{i % 5}.example.org/a\tb/{i % 50}", long if i % 3 else f"<b>{i}é") for i in range(1300)]
    pages += [(2000, None, None), (2001, "not a url", ""), (2002, "HTTP://UP.example.org", "<b>")]
    pages += [(3000 + i, f"http://x.org/{i}", "é" * 499 + "ab"[: 1 + i // 2]) for i in range(4)]  # 999 and 1000 bytes
    lost = (None, "http://x.org", long)
    rows = spark.createDataFrame([*pages, lost], "page_id long, url string, html string").repartition(4)
    files = archive.write_archives(rows, archive.archive_folder(spark))
    out = {r.page_id: r for r in archive.read_captures(files, rows, with_payload=True).collect()}
    stored = max(i for i, _, html in pages if html == long)
    assert len(out) == len(pages)
    for i, _, html in pages:
        revisit = html == long and i != stored or i == 3002
        original = 3003 if i == 3002 else stored
        assert out[i].payload_bytes == len((html or "").encode())
        assert (out[i].record_type, out[i].refers_to) == (("revisit", original) if revisit else ("response", None))
        assert revisit or bytes(out[i].payload) == (html or "").encode()
        assert out[i].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
    some = rows.where("page_id in (5, 2001)").union(spark.createDataFrame([(9999, "http://none", "")], rows.schema))
    assert {r.page_id for r in archive.read_captures(files, some).collect()} == {5, 2001}
    none = archive.write_archives(rows.limit(0), archive.archive_folder(spark))
    assert archive.read_captures(none, rows).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_benchmark_words_match_brute_force(spark, block_bytes):
    rng = random.Random(8)
    items = [(i, text_of(rng, n)) for i, n in enumerate([3, 12, 13, 14, 30, 45])] + [(7, None), (8, " ... ")]
    texts = [None, "", "...", items[0][1], (items[4][1] + " ") * 3]
    for _ in range(80):
        words = items[rng.randrange(6)][1].split()
        a = rng.randrange(len(words))
        texts.append(f"{text_of(rng, rng.randrange(60))} {' '.join(words[a : a + 20])}, {text_of(rng, 5)}")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = contamination.find_benchmark_text(docs, bench, block_bytes=block_bytes).collect()
    windows = {}
    for i, t in items:
        words = contamination.words_of((t or "").encode())
        for k in range(max(len(words) - 13, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(i)
    for r in out:
        words, hit, found = contamination.words_of((texts[r.doc_id] or "").encode()), set(), set()
        for w, owners in windows.items():
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k : k + len(w)]) == w:
                    hit.update(range(k, k + len(w)))
                    found |= owners
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert contamination.find_benchmark_text(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_languages_of_unseen_texts(spark):
    # Made-up vocabularies stand in for two languages.
    rng = random.Random(3)
    words = {"aa": ["kivi", "jõgi", "mäed", "puud"], "bb": ["stone", "river", "with", "three"]}
    rows = [(i, k := ("aa", "bb")[i % 2], " ".join(rng.choice(words[k]) for _ in range(40))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit_language_model(docs)
    odd = [(1, "aa", "jõgi puud kivi"), (2, None, "river with stone"), (3, "bb", "12 !"), (4, None, None), (5, "", "")]
    out = language.identify_languages(spark.createDataFrame(odd, docs.select("doc_id", "lang", "text").schema), *model)
    assert [r.lang_pred for r in out.orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]
    empty = language.fit_language_model(docs.limit(0))
    assert language.identify_languages(docs, *empty).where("lang_pred <> 'und'").count() == 0


@pytest.mark.parametrize(
    "fit, score, spoil",
    [
        (toxicity.fit_toxicity_model, toxicity.score_toxicity, lambda t: t + " Blockhead!"),
        (quality.fit_quality_model, quality.score_quality, lambda t: t.replace(" ", " | ")),
    ],
)
def test_classifiers_on_unseen_texts(spark, fit, score, spoil):
    rng = random.Random(4)
    rows = [(text_of(rng, rng.randrange(20, 200)), "en", i % 2) for i in range(400)]
    rows = [(spoil(t) if y else t, lang, y) for t, lang, y in rows]
    model = fit(rows[:300])
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows[300:])], "text string, lang string, y int, score int")
    out = score(docs, model).collect()
    assert np.mean([r.predicted == r.y for r in out]) > 0.95
    odd = score(spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and len(odd) == 3
    assert fit(rows[:1]) is None and score(docs, None).where("score > 0").count() == 0
