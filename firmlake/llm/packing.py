"""Packing of tokenized documents into full sequences by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from firmlake.llm.common import saved, with_rank

#: Bytes of tokenized words after which a task starts its cache anew; it keeps the one before beside it.
CACHED_BYTES = 64 << 20
#: About what one more entry of the cache takes beside its text and ids.
ENTRY_BYTES = 200


class WordTokenizer:
    """Ids of whole texts by a tokenizer that never joins characters across spaces.

    Texts are cut at spaces and line ends.  Each different word is tokenized
    once and kept, so common words cost one look-up.  A full cache gives way to a new
    one, into which words move that are met again.  Both go with the task that made
    them, since a worker lives on.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = set(ascii_letters)
        self.cache: dict[str, bytes] = {}
        self._start_anew()
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")

    def _start_anew(self) -> None:
        self.before, self.cache, self.held = self.cache, {"": b""}, 0

    def _unknown(self, words: set[str]) -> set[str]:
        """Words never met, or too long ago; those of the cache before move on."""
        new = words - self.cache.keys()
        again = new & self.before.keys()
        self.cache.update((w, self.before[w]) for w in again)
        self.held += ENTRY_BYTES * len(new) + 3 * sum(map(len, new))
        return new - again

    def _only_letters(self, word: str) -> bool:
        """Whether the word is letters alone once normalized: some letters turn into a letter and a mark."""
        if self.letters.issuperset(word):
            return True
        if not word.isalpha():
            return False
        self.letters.update(c for c in set(word) if self.tokenizer.normalizer.normalize_str(c).isalpha())
        return self.letters.issuperset(word)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: set[str]) -> None:
        """Tokenize new words.

        Punctuation after letters is tokenized apart from them, so both are
        learned on their own.  Words of letters only go together in long texts, as
        each ends with exactly one word-end token.
        """
        stems = {w: w.rstrip(punctuation) for w in words}
        joined = {w: s for w, s in stems.items() if len(s) < len(w) and self._only_letters(s)}
        parts = (words - joined.keys()).union(joined.values(), (w[len(s) :] for w, s in joined.items()))
        parts = self._unknown(parts)
        letters = list(filter(self._only_letters, parts))
        for i in range(0, len(letters), 2000):
            part = letters[i : i + 2000]
            ids = self._ids(" ".join(part))
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(part):
                data = ids.tobytes()
                self.cache.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends))))
        for w in parts:
            if w not in self.cache:
                self.cache[w] = self._ids(w).tobytes()
        for w, s in joined.items():
            self.cache[w] = self.cache[s] + self.cache[w[len(s) :]]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if self.held > CACHED_BYTES:
            self._start_anew()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(self._unknown(set().union(*split)))
        look_up = self.cache.__getitem__
        return [np.frombuffer(b"".join(map(look_up, words)), np.uint32) for words in split]


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): documents as token ids, cut only above ``capacity``.

    ``end_id`` follows each document; a null or empty text is that id alone.
    The tokenizer file must split words at white space, as lower-casing BPE
    vocabularies with word ends do.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordTokenizer(tokenizer_path)
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenize(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity]
                        row = [doc_id, piece, start, len(own), zlib.crc32(own.tobytes())]
                        rows.append([*row, own] if with_ids else row)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "ids"][: len(columns)])

    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)


def fullest_fill(counts: np.ndarray, space: int) -> dict[int, int]:
    """How many pieces of each length fill ``space`` with the least slack; long pieces are preferred.

    Bit ``s`` of an integer says whether the sum ``s`` can be reached with the
    lengths so far; a length with many pieces enters in doubling portions.
    """
    reached, steps = 1, []
    whole = (1 << (space + 1)) - 1
    for length in np.flatnonzero(counts[: space + 1]).tolist():
        left, portion = min(int(counts[length]), space // length), 1
        while left:
            portion = min(portion, left)
            steps.append((length, portion, reached))
            reached |= (reached << (length * portion)) & whole
            left -= portion
            portion *= 2
    total = reached.bit_length() - 1
    used: dict[int, int] = {}
    for length, portion, before in reversed(steps):
        rest = total - length * portion
        if rest >= 0 and before >> rest & 1:
            used[length] = used.get(length, 0) + portion
            total = rest
    return used


def bin_patterns(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """(pieces by length, number of such bins) covering all pieces; ``counts`` holds pieces by length.

    Each pattern takes the longest piece left and the fullest combination beside
    it, and repeats while the pieces last.  So every pattern uses up a length and
    there are at most ``capacity`` of them, however many pieces there are.
    """
    counts = counts.copy()
    patterns = []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        used = fullest_fill(counts, capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(int(counts[length]) // n for length, n in used.items())
        for length, n in used.items():
            counts[length] -= n * times
        patterns.append((used, times))
    return patterns


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces (doc_id, piece, length, ...).

    Only the number of pieces of each length reaches the driver (``capacity``
    numbers).  Pieces of one length are interchangeable, so a piece finds its
    place from its rank among them.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    taken = np.zeros(capacity + 1, np.int64)
    first_sequence = 0
    for used, times in bin_patterns(counts, capacity):
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            places.setdefault(length, []).append((int(taken[length]), first_sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        first_sequence += times
    tables = {length: np.array(rows) for length, rows in places.items()}
    ranked = with_rank(pieces, ["length"], ["doc_id", "piece"], "_rank")
    schema = ranked.drop("_rank").selectExpr("*", "0L sequence_id", "0L offset").schema
    names = schema.names

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.zeros((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                t = tables[int(length)]
                first, base, n, start = t[np.searchsorted(t[:, 0], ranks[at], side="right") - 1].T
                nth, slot = np.divmod(ranks[at] - first, n)
                sequence[at], offset[at] = base + nth, start + slot * length
            rest = [batch.column(i) for i, c in enumerate(batch.schema.names) if c != "_rank"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(sequence), pa.array(offset)], names)

    return ranked.mapInArrow(place, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every piece in a sequence of at most ``capacity`` tokens."""
    return pack_pieces(saved(tokenized_pieces(docs, tokenizer_path, capacity, end_id, with_ids), "pieces"), capacity)
