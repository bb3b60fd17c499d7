"""The stages of the corpus pipeline on small made-up documents with missing and repeated ids."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from firmlake.llm.common import table, training_sample

WORDS = "the of and stone river under light moves along green valley slowly 12 café".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def text_of(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS).repartition(3)


def kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_near_copy_stays_whatever_its_id(spark):
    rng = random.Random(4)
    a, b, c, d = (text_of(rng, 200) for _ in range(4))
    rows = [(1, a), (2, a), (None, b), (None, b), (5, c), (5, c), (5, d), (8, None), (9, ""), (None, a + ".")]
    out = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "")
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    found = kept(out)
    assert found.total() == 5 and found[5, c] == found[5, d] == found[None, b] == 1
    assert sum(n for (_, t), n in found.items() if t in (a, a + ".")) == 1
    assert kept(corpus_pipeline.drop_near_copies(spark, documents(spark, [(1, a), (2, a), (3, b)]), "")) == {(1, a): 1, (3, b): 1}


def test_repeats_are_cut_and_counts_follow(spark):
    rng = random.Random(5)
    a, b = text_of(rng, 60), text_of(rng, 60)
    rows = [(None, a), (1, a), (2, b), (2, b), (3, None), (4, "short")]
    out = corpus_pipeline.cut_repeats(spark, documents(spark, rows), "")
    assert kept(out) == Counter({(None, a): 1, (1, ""): 1, (2, b): 1, (2, ""): 1, (3, None): 1, (4, "short"): 1})
    assert all(r.n_chars == len(r.text or "") for r in out.collect())


def test_leaked_benchmarks_go(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    item = table(spark, root, "benchmark").where("text is not null").first()["text"]
    rows = [(None, item), (1, "x " + item), (2, "clean"), (2, "clean"), (3, None), (4, "")]
    out = corpus_pipeline.drop_leaked_benchmarks(spark, documents(spark, rows), root)
    assert kept(out) == Counter({(2, "clean"): 2, (3, None): 1, (4, ""): 1})


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, documents(spark, [(1, "a")]).limit(0), os.path.join(data_dir, "sf0.001")).count() == 0


def test_whole_pipeline_on_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = corpus_pipeline.run(spark, root)
    pieces = out.collect()
    assert 0 < len({r.doc_id for r in pieces}) < table(spark, root, "documents").count()
    filled = Counter()
    for r in pieces:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def test_long_texts_of_a_class_are_learned_by_their_beginning(spark):
    docs = documents(spark, [(i, "ab " * 50 if i % 2 else "long " * 100) for i in range(20)] + [(20, "cd"), (21, None)])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) y")
    sample = training_sample(docs, labels, "y", 50, 200)
    assert Counter((t[:2], y, len(t)) for t, _, y in sample) == {("ab", 1, 150): 10, ("lo", 0, 200): 10, ("cd", 0, 2): 1}
