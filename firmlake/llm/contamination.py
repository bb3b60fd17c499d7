"""Benchmark passages in training text, found with an FM-index per shard of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import as_bytes, saved, slices_by_bytes

#: Lower-cases A-Z and turns ASCII bytes other than letters and digits into spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SAMPLE = 8


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; the last symbol must be unique and smallest."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        pair = rank * (len(rank) + 2) + after
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(new) - 1 or step >= len(rank):
            return order
        step *= 2


class WaveletRanks:
    """Counts of a symbol before a position, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        rest = symbols
        for bit in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            counts = np.zeros(len(rest) + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            zeros = len(rest) - int(counts[-1])
            self.levels.append((bit, counts, zeros))
            rest = np.concatenate([rest[~ones], rest[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        begin = np.zeros_like(ends)
        for bit, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            begin, ends = (np.where(one, zeros + counts[x], x - counts[x]) for x in (begin, ends))
        return ends - begin


class FMIndex:
    """Backward search and location of phrases in a sequence of positive symbols."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % SAMPLE == 0, order, -1)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; ``phrases`` is right-aligned with one phrase per row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for i in range(phrases.shape[1]):
            at = live[lengths[live] > i]
            c = phrases[at, -1 - i]
            known = c < len(self.smaller) - 1
            high[at[~known]] = low[at[~known]] = 0
            at, c = at[known], c[known]
            low[at] = self.smaller[c] + self.ranks.rank(c, low[at])
            high[at] = self.smaller[c] + self.ranks.rank(c, high[at])
            live = live[high[live] > low[live]]
        counts = np.zeros(len(phrases), np.int64)
        counts[live] = high[live] - low[live]
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        position, steps = np.full(len(row), -1, np.int64), np.zeros(len(row), np.int64)
        walking = np.arange(len(row))
        while len(walking):
            known = self.sampled[row[walking]]
            position[walking] = known + steps[walking]
            walking = walking[known < 0]
            c = self.last[row[walking]]
            row[walking] = self.smaller[c] + self.ranks.rank(c, row[walking])
            steps[walking] += 1
        return phrase, position


class Phrases:
    """The different windows of a block of benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, words in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 2) for w in words]
            for i in range(max(len(ids) - window, 0) + 1):
                owners.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.vocabulary = vocabulary
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, p in zip(self.rows, owners):
            row[window - len(p) :] = p

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
        """(words, hit word spans, found items) of each text, through one index over all of them.

        A phrase cannot contain a word that no phrase has, nor cross texts.  So
        the index holds the runs of phrase words that are at least as long as the
        shortest phrase, parted by a symbol of their own.
        """
        get = self.vocabulary.get
        parts = [np.array([get(w, 0) for w in words_of(t)] + [0], np.int64) for t in texts]
        counts = np.array([len(p) for p in parts])
        starts = np.cumsum(counts) - counts
        symbols = np.concatenate(parts)
        step = np.diff((symbols > 0).astype(np.int8), prepend=np.int8(0))
        begin, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        long = end - begin >= min(self.lengths, default=1)
        begin, end = begin[long], end[long]
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[int]] = {}
        if len(begin):
            sizes = end - begin + 1
            where = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
            run = np.where(symbols[where] == 0, 1, symbols[where])
            phrase, position = FMIndex(run).find(self.rows, self.lengths)
            at = where[position]
            order = np.argsort(at, kind="stable")
            doc = np.searchsorted(starts, at, side="right") - 1
            for k in order.tolist():
                d, p = int(doc[k]), int(phrase[k])
                a = int(at[k] - starts[d])
                items.setdefault(d, set()).update(self.owners[p])
                own = spans.setdefault(d, [])
                b = a + int(self.lengths[p])
                if own and a <= own[-1][1]:
                    own[-1] = (own[-1][0], max(own[-1][1], b))
                else:
                    own.append((a, b))
        for d, n in enumerate(counts):
            yield int(n) - 1, spans.get(d, []), items.get(d, set())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def phrase_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Phrases]:
    """Benchmark items in blocks of about ``block_bytes``, which bounds what each task is sent."""
    items, size = [], 0
    for r in benchmark.where("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        words = words_of(r.text.encode())
        if words:
            items.append((r.item_id, words))
            size += len(r.text)
        if size > block_bytes:
            yield Phrases(items, window)
            items, size = [], 0
    if items:
        yield Phrases(items, window)


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated`` to documents.

    A document word is hit if it lies in an occurrence of ``window`` consecutive
    words of an item (of the whole item if that is shorter).  ``spans`` are the
    merged runs of hit words, ``items`` the sorted ids of items found.  A
    document is contaminated if at least a twentieth of its words is hit.  Null
    texts have no words; items without words or id are ignored.  A benchmark
    above ``block_bytes`` is searched block by block.
    """
    docs = docs.drop("n_words", "n_hit", "items", "spans", "contaminated")
    found = docs.selectExpr(
        "*",
        "0L as n_words",
        "cast(array() as array<struct<start:bigint,end:bigint>>) as spans",
        "cast(array() as array<bigint>) as items",
    )
    schema = found.schema

    def searched(df: DataFrame, phrases: Phrases) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = as_bytes(batch.column("text"))
                old_spans, old_items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                words, spans, items = [], [], []
                for a, b in slices_by_bytes(texts, 16 << 20):
                    for i, (n, hit, ids) in enumerate(shared.value.search(texts[a:b]), a):
                        if old_spans[i]:
                            hit = merged([*((s["start"], s["end"]) for s in old_spans[i]), *hit])
                        words.append(n)
                        spans.append([{"start": x, "end": y} for x, y in hit])
                        items.append(sorted(ids.union(old_items[i])))
                new = {
                    "n_words": pa.array(words, pa.int64()),
                    "spans": pa.array(spans, batch.schema.field("spans").type),
                    "items": pa.array(items, pa.list_(pa.int64())),
                }
                columns = [new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        return df.mapInArrow(run, schema)

    searches = 0
    for phrases in phrase_blocks(benchmark, window, block_bytes):
        found = searched(saved(found, "searched") if searches else found, phrases)
        searches += 1
    if not searches:
        found = searched(found, Phrases([], window))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )
