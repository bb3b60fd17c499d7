"""Ranked lexical search: the best documents for each of many texts, by exact integer scores.

Documents are first reduced to their counts of the searched terms.  Each batch of
them is then ranked for one item after another: bitmaps of the item's terms give
every document a mask of the terms present, documents with one mask form a group,
and groups are scored by descending upper bound until no other can reach the best
``k`` found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import WORD_BYTES, WordHasher, as_bytes, best_rows, ragged, saved, slices_by_bytes

#: Bytes of text hashed at once; longer texts are cut between words.
PIECE = 1 << 20
#: Bytes of searched texts that one pass over the documents serves.
ITEM_BYTES = 1 << 20
FOUND = "item int, item_id long, doc_id long, score long"
RESULTS = ["item_id", "rank", "doc_id", "score"]


def pieces_of(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces of about :data:`PIECE` bytes, none of which ends inside a word."""
    start = 0
    while len(text) - start > PIECE:
        gaps = np.flatnonzero(WORD_BYTES[np.frombuffer(text, np.uint8, PIECE, start)] == 0)
        if not len(gaps):  # one word fills the piece
            break
        yield text[start : start + int(gaps[-1]) + 1]
        start += int(gaps[-1]) + 1
    yield text[start:]


class Terms:
    """Numbers the searched terms and finds them among the words of a buffer."""

    def __init__(self, items: list[bytes]):
        words: dict[bytes, int] = {}
        self.items = []
        for text in items:
            low = WORD_BYTES[np.frombuffer(text, np.uint8)].tobytes().split(b"\0")
            self.items.append(np.array(sorted({words.setdefault(w, len(words)) for w in low if w}), np.int64))
        self.size = len(words)
        self.buffer, self.starts = ragged(list(words))
        if words:
            hashes, _, ends = WordHasher(len(self.buffer))(self.buffer)
            self.lengths = ends - self.starts
            self.order = np.argsort(hashes)
            self.hashes = hashes[self.order]

    def find(self, buffer: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The term of each word, -1 for others; words with a term's hash are compared byte by byte."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), self.size - 1)
        term = self.order[place]
        at = np.flatnonzero((self.hashes[place] == hashes) & (self.lengths[term] == ends - starts))
        found = np.full(len(hashes), -1, np.int64)
        if len(at):
            length = self.lengths[term[at]]
            first = np.cumsum(length) - length
            inside = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
            word = WORD_BYTES[buffer[np.repeat(starts[at], length) + inside]]
            same = word == self.buffer[np.repeat(self.starts[term[at]], length) + inside]
            at = at[np.logical_and.reduceat(same, first)]
            found[at] = term[at]
        return found


def term_counts(docs: DataFrame, terms: Terms) -> DataFrame:
    """(doc_id, n, terms, counts) per document: its number of words, and how often each searched term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PIECE)
        for batch in batches:
            pieces = [(i, p) for i, t in enumerate(as_bytes(batch.column("text"))) for p in pieces_of(t)]
            n, keys = np.zeros(batch.num_rows, np.int64), [np.zeros(0, np.int64)]
            for a, b in slices_by_bytes([p for _, p in pieces], PIECE):
                buffer, begins = ragged([p for _, p in pieces[a:b]])
                hashes, starts, ends = hasher(buffer)
                doc = np.array([i for i, _ in pieces[a:b]])[np.searchsorted(begins, starts, "right") - 1]
                n += np.bincount(doc, minlength=len(n))
                term = terms.find(buffer, hashes, starts, ends)
                keys.append((doc * terms.size + term)[term >= 0])
            key, count = np.unique(np.concatenate(keys), return_counts=True)
            doc, term = np.divmod(key, terms.size)
            offsets = pa.array(np.searchsorted(doc, np.arange(len(n) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, count)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class Best:
    """The best ``k`` documents so far: highest score first, then smallest id, a null id before all."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.zeros((3, 0), np.int64)  # score, whether there is an id, id

    @property
    def least(self) -> int:
        """The score below which a document changes nothing."""
        return int(self.rows[0, -1]) if self.rows.shape[1] == self.k else 1

    def add(self, scores: np.ndarray, known: np.ndarray, ids: np.ndarray) -> None:
        new = scores >= self.least
        rows = np.concatenate([self.rows, np.stack([scores[new], known[new], ids[new]])], axis=1)
        self.rows = rows[:, np.lexsort((rows[2], rows[1], -rows[0]))[: self.k]]


class Batch:
    """Term counts of a batch of documents, ready to be ranked for any item."""

    def __init__(self, batch: pa.RecordBatch, terms: int, n_docs: int, n_words: int):
        ids = batch.column("doc_id")
        self.known = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
        self.ids = ids.fill_null(0).to_numpy()
        self.terms = batch.column("terms").flatten().to_numpy().astype(np.int64)
        self.lengths = np.diff(batch.column("terms").offsets.to_numpy())
        self.starts = np.cumsum(self.lengths) - self.lengths
        tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * batch.column("n").to_numpy() * n_docs // max(n_words, 1)
        doc = np.repeat(np.arange(len(self.ids)), self.lengths)
        self.parts = 1_000_000_000 * tf // (1000 * tf + 20 * length[doc])
        self.ceilings = np.zeros(terms, np.int64)
        np.maximum.at(self.ceilings, self.terms, self.parts)
        order = np.argsort(self.terms, kind="stable")
        self.holders, self.edges = doc[order], np.searchsorted(self.terms[order], np.arange(terms + 1))
        self.bitmaps: dict[int, np.ndarray] = {}

    def bitmap(self, term: int) -> np.ndarray:
        if term not in self.bitmaps:
            bits = np.zeros(len(self.ids), bool)
            bits[self.holders[self.edges[term] : self.edges[term + 1]]] = True
            self.bitmaps[term] = np.packbits(bits)
        return self.bitmaps[term]

    def rank(self, item: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents that score high enough for the terms ``item``; ``weights`` holds zero for other terms."""
        item = item[(self.ceilings * weights)[item] > 0]
        if not len(item):
            return
        present = np.unpackbits(np.stack([self.bitmap(t) for t in item.tolist()]), axis=1, count=len(self.ids))
        width = -(-len(item) // 64) * 8
        masks = np.zeros((len(self.ids), width), np.uint8)
        masks[:, : -(-len(item) // 8)] = np.packbits(present, axis=0).T
        whole = masks.view(np.uint64)[:, 0] if width == 8 else masks.view(f"V{width}")[:, 0]
        _, first, group = np.unique(whole, return_index=True, return_inverse=True)
        bounds = present[:, first].T.astype(np.float64) @ (self.ceilings * weights)[item].astype(np.float64)
        # Masks with one bound may be mixed: they are scored together or not at all.
        bound = bounds[group]
        order = np.argsort(-bound, kind="stable")
        falling = -bound[order]
        done, size = 0, 4 * best.k
        while done < len(order) and -falling[done] >= best.least:
            end = int(np.searchsorted(falling, falling[min(done + size, len(order)) - 1], "right"))
            end = min(end, int(np.searchsorted(falling, -best.least, "right")))
            docs = order[done:end]
            best.add(self.scores(docs, weights), self.known[docs], self.ids[docs])
            done, size = end, 2 * size

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        lengths = self.lengths[docs]
        first = np.cumsum(lengths) - lengths
        at = np.arange(first[-1] + lengths[-1]) - np.repeat(first - self.starts[docs], lengths)
        return np.add.reduceat(weights[self.terms[at]] * self.parts[at], first)


def _search(docs: DataFrame, items: list[tuple[int | None, bytes]], k: int) -> DataFrame:
    spark = docs.sparkSession
    terms = Terms([text for _, text in items])
    if not terms.size:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    counts = saved(term_counts(docs, terms), "term-counts")
    size = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    weights = np.zeros(terms.size, np.int64)
    for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * r["count"] + 1)))
    n_docs, n_words = size["docs"], size["words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items]
        own = np.zeros_like(weights)
        for batch in batches:
            held = Batch(batch, terms.size, n_docs, n_words)
            for item, found in zip(terms.items, best):
                own[item] = weights[item]
                held.rank(item, own, found)
                own[item] = 0
        for number, (found, (item_id, _)) in enumerate(zip(best, items)):
            scores, known, ids = found.rows
            columns = [[number] * len(ids), [item_id] * len(ids), [i if ok else None for i, ok in zip(ids.tolist(), known)], scores]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["item", "item_id", "doc_id", "score"])

    found = counts.select("doc_id", "n", "terms", "counts").mapInArrow(run, FOUND)
    return best_rows(found, "item", [F.desc("score"), "doc_id"], k, "doc_id").select(RESULTS)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case.  Rare terms weigh more, repeated ones count with falling returns, and
    long documents less.  Only scores above zero count; equal ones go by ascending
    ``doc_id``, a null id first.  Null and empty texts have no terms: such items
    get no rows, such documents are never found.  Repeated rows are documents, or
    items, of their own.

    Items are served in blocks of about :data:`ITEM_BYTES` of text, with one pass
    over the documents each, so what tasks hold of them is bounded.
    """
    items = items.select("item_id", "text").where(F.octet_length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text").cast("long")).alias("n")).first()["n"] or 0
    blocks = -(-total // ITEM_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    parts = [items.where(block == b).collect() for b in range(max(blocks, 1))]
    found = [_search(docs, [(r["item_id"], r["text"].encode()) for r in part], k) for part in parts]
    return reduce(DataFrame.unionByName, found)
