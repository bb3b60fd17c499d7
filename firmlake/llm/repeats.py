"""Removal of long repeated byte strings across a corpus by distributed suffix sorting.

Two equal strings of ``length`` bytes have the same anchor: the 32-byte gram
with the smallest hash inside.  So strings are compared only with those of
their anchor.  Whole runs of strings that occur once, or whose every copy is
equal over the run, are settled by hashes.  The rest are the edges of copied
passages: their suffixes are sorted with their text.

Documents and notes about them travel as compressed Arrow tables, one per
bucket of document ids, so that a shuffle moves few rows and little text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import partitions, whole_groups, with_own_ids

GRAM = 32
PIECE = 1 << 19
#: Anchors with more different surroundings are compared string by string, each in a task of its own.
MANY = 1000
SHALLOW = 24
_ODD, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
_LOW = np.uint64(0xFFFFFFFF)
UNIQUE, COPY, OPEN, CROWDED = range(4)

PACKED = "bucket int, kind int, rows binary"


def bucket_of(ids: np.ndarray, n: int) -> np.ndarray:
    return ((ids ^ (ids >> 11)) % n).astype(np.int32)


def packed(t: pa.Table, buckets: np.ndarray, kind: int) -> pa.RecordBatch:
    """One row per bucket holding the bucket's rows of ``t``, in order, as a compressed Arrow stream."""
    order = np.argsort(buckets, kind="stable")
    t, buckets = t.take(pa.array(order)), buckets[order]
    edges = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(buckets) else np.zeros(1, int)
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, t.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(t.slice(a, b - a).combine_chunks())
        out.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets[edges[:-1]], pa.int32()), pa.array(np.full(len(out), kind, np.int32)), pa.array(out, pa.binary())],
        ["bucket", "kind", "rows"],
    )


def unpacked(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


class Anchors:
    """Anchor runs of byte strings: neighbouring strings of ``length`` bytes that share their anchor."""

    def __init__(self, length: int):
        self.length = length
        n = PIECE * 2 + length
        rng = np.random.default_rng(17)
        self.values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = np.cumprod(np.full(n, _ODD, np.uint64))
        self.inverses = np.cumprod(np.full(n, pow(_ODD, -1, 1 << 64), np.uint64))

    def __call__(self, buffer: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """(piece, first start, strings, anchor offset, anchor hash, hash of the run's text) of every run."""
        n, length = len(buffer), self.length
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[buffer] * self.powers[:n], out=sums[1:])
        grams = (sums[GRAM:] - sums[:-GRAM]) * self.inverses[: n - GRAM + 1]
        grams ^= grams >> np.uint64(31)
        grams *= _MIX
        least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        width, window = 1, length - GRAM + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: n - length + 1], least[window - width :])
        fits = sizes >= length
        edge = np.zeros(n + 1, np.int8)
        edge[starts[fits]] += 1
        edge[starts[fits] + sizes[fits] - length + 1] -= 1
        at = np.flatnonzero(np.cumsum(edge[: len(least)], dtype=np.int8))
        anchor = (least[at] & _LOW).astype(np.int64)
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        first, anchor = at[new], anchor[new]
        count = np.diff(np.append(new, len(at)))
        text = (sums[first + count - 1 + length] - sums[first]) * self.inverses[first]
        text = (text ^ (text >> np.uint64(29))) * _MIX
        piece = np.searchsorted(starts, first, side="right") - 1
        return piece, first - starts[piece], count, anchor - first, grams[anchor], text


def text_pieces(ids: np.ndarray, texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """(ids, offsets, texts) in groups of about ``PIECE`` bytes; longer texts in pieces overlapping by ``length - 1``."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for i, t in zip(ids.tolist(), texts):
        for a in range(0, max(len(t) - length + 1, 0), PIECE):
            part = t[a : a + PIECE + length - 1]
            held.append((i, a, part))
            size += len(part)
            if size >= PIECE:
                yield np.array([h[0] for h in held]), np.array([h[1] for h in held]), [h[2] for h in held]
                held, size = [], 0
    if held:
        yield np.array([h[0] for h in held]), np.array([h[1] for h in held]), [h[2] for h in held]


def runs_by_anchor(runs: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Runs sorted by anchor, text, id and place; which start an anchor or a text; how many texts an anchor has."""
    order = np.lexsort((runs["at"], runs["id"], runs["text"], runs["anchor"]))
    runs = {k: v[order] for k, v in runs.items()}
    new = np.concatenate([[True], np.diff(runs["anchor"]) != 0])
    first = new | np.concatenate([[True], np.diff(runs["text"]) != 0])
    group = np.cumsum(new) - 1
    return runs, first, np.bincount(group, first)[group], group


def notes(runs: dict[str, np.ndarray], status: np.ndarray, n: int) -> pa.RecordBatch:
    """Statuses of runs, packed by the bucket of their document."""
    t = pa.table({k: runs[k] for k in ("id", "at", "count", "offset", "anchor")} | {"status": status.astype(np.int8)})
    return packed(t, bucket_of(runs["id"], n), 1)


def settle_in_task(runs: dict[str, np.ndarray], n: int) -> Iterator[pa.RecordBatch]:
    """Send one run per anchor and text on to its anchor's bucket (kind 0); settle the others here (kind 1).

    A later run with the same anchor and text is a copy.  Of an anchor with very
    many texts, only enough go on to show that it is crowded.
    """
    runs, first, texts, group = runs_by_anchor(runs)
    nth = np.cumsum(first) - 1
    nth -= nth[np.flatnonzero(np.diff(group, prepend=-1))][group]
    crowded = first & (nth > MANY)
    settled = ~first | crowded
    if settled.any():
        own = {k: v[settled] for k, v in runs.items()}
        yield notes(own, np.where(crowded[settled], CROWDED, COPY), n)
    rest = {k: v[~settled] for k, v in runs.items()}
    buckets = (rest["anchor"].view(np.uint64) % np.uint64(n)).astype(np.int32)
    order = np.lexsort((rest["at"], rest["id"]))  # ids and places compress well in this order
    yield packed(pa.table({k: v[order] for k, v in rest.items()}), buckets[order], 0)


def find_runs(docs: DataFrame, length: int, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        held: list[tuple[np.ndarray, ...]] = []
        rows = 0

        def flush() -> Iterator[pa.RecordBatch]:
            names = ("id", "at", "count", "offset", "anchor", "text")
            yield from settle_in_task({k: np.concatenate(v) for k, v in zip(names, zip(*held))}, n)

        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            for ids, offsets, parts in text_pieces(batch.column("_id").to_numpy(), texts, length):
                sizes = np.array(list(map(len, parts)))
                piece, at, count, offset, anchor, text = anchors(
                    np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes, sizes
                )
                held.append(
                    (ids[piece], at + offsets[piece], count.astype(np.int32), offset.astype(np.int32), anchor.view(np.int64), text.view(np.int64))
                )
                rows += len(piece)
                if rows > 1_500_000:
                    yield from flush()
                    held, rows = [], 0
        if rows:
            yield from flush()

    return docs.select("_id", "text").mapInArrow(run, PACKED)


def settle_by_anchor(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Compare the runs of each anchor over all tasks; notes from before pass through."""
    held: list[pa.Table] = []
    now = None

    def settle() -> pa.RecordBatch:
        t = pa.concat_tables(held)
        runs, first, texts, _ = runs_by_anchor({k: t.column(k).to_numpy() for k in t.column_names})
        status = np.where(texts > MANY, CROWDED, np.where(texts > 1, OPEN, UNIQUE))
        status = np.where(first, status, COPY)
        told = status != UNIQUE
        return notes({k: v[told] for k, v in runs.items()}, status[told], n)

    for batch in batches:
        for bucket, kind, rows in zip(*(batch.column(c).to_pylist() for c in ("bucket", "kind", "rows"))):
            if kind == 1:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), pa.array([1], pa.int32()), pa.array([rows], pa.binary())],
                    ["bucket", "kind", "rows"],
                )
                continue
            if bucket != now and held:
                yield settle()
                held = []
            now = bucket
            held.append(unpacked(rows))
    if held:
        yield settle()


def pack_documents_by_id(docs: DataFrame, n: int) -> DataFrame:
    """Whole documents, all columns, packed by the bucket of their id (kind 2)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 5000):
                t = pa.Table.from_batches([batch.slice(a, 5000)])
                yield packed(t, bucket_of(t.column("_id").to_numpy(), n), 2)

    return docs.mapInArrow(run, PACKED)


def documents_with_notes(told: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    return told.union(docs).repartition(n, "bucket").sortWithinPartitions("bucket", "kind")


def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, dict[int, dict[str, np.ndarray]]]]:
    """Tables of documents with the notes on their bucket, by document id."""
    held: list[pa.Table] = []
    by_id: dict[int, dict[str, np.ndarray]] | None = None
    now = None
    for batch in batches:
        for bucket, kind, rows in zip(*(batch.column(c).to_pylist() for c in ("bucket", "kind", "rows"))):
            if bucket != now:
                held, by_id, now = [], None, bucket
            if kind == 1:
                held.append(unpacked(rows))
                continue
            if by_id is None:
                by_id = {}
                if held:
                    t = pa.concat_tables(held)
                    t = {k: t.column(k).to_numpy() for k in t.column_names}
                    order = np.lexsort((t["at"], t["id"]))
                    t = {k: v[order] for k, v in t.items()}
                    edges = np.flatnonzero(np.diff(t["id"], prepend=t["id"][0] - 1, append=t["id"][-1] + 1))
                    for a, b in zip(edges[:-1], edges[1:]):
                        by_id[int(t["id"][a])] = {k: v[a:b] for k, v in t.items()}
                held = []
            yield unpacked(rows), by_id


STRINGS = "key long, id long, at long, count int, offset int, text binary"


def open_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts of unsettled runs, keyed by anchor; runs of crowded anchors string by string, keyed by content.

    Copies known so far pass as rows without text.
    """
    seen: dict[bytes, tuple[int, int]] = {}
    for docs, by_id in noted(batches):
        rows: list[tuple] = []
        for i, text in zip(docs.column("_id").to_pylist(), docs.column("text").cast(pa.large_binary()).to_pylist()):
            if (own := by_id.get(i)) is None:
                continue
            copied = own["status"] == COPY
            at, count = own["at"][copied], own["count"][copied]
            new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1] + count[:-1]])[: len(at)])
            if len(new):
                for a, strings in zip(at[new].tolist(), np.add.reduceat(count, new).tolist()):
                    rows.append((i ^ a, i, a, strings, 0, None))
            for at, count, offset, anchor, status in zip(
                *(own[k][~copied].tolist() for k in ("at", "count", "offset", "anchor", "status"))
            ):
                if status == OPEN:
                    rows.append((anchor, i, at, count, offset, text[at : at + count - 1 + length]))
                else:
                    for a in range(at, at + count):
                        string = text[a : a + length]
                        digest = hashlib.blake2b(string, digest_size=16).digest()
                        # Of equal strings in one task only the earliest goes on; the others are copies.
                        before = seen.get(digest)
                        if before is None and len(seen) < 1_000_000:
                            seen[digest] = (i, a)
                        elif before is not None and before <= (i, a):
                            rows.append((i ^ a, i, a, 1, 0, None))
                            continue
                        rows.append((int.from_bytes(digest[:8], "little", signed=True), i, a, 1, 0, string))
        if rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            names = [c.split()[0] for c in STRINGS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)


def later_copies(buffer: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which strings ``buffer[at : at + length]`` equal an earlier one of their group (deep-shallow suffix sorting).

    Multikey quicksort orders the suffixes eight bytes at a time to depth
    ``SHALLOW``; strings left alone drop out.  Groups that still agree go into
    blind tries, all grown level by level: a string is compared with the first
    leaf of its subtree only, and either equals it or branches off at their
    first difference.
    """
    eight = np.lib.stride_tricks.sliding_window_view(np.append(buffer, np.zeros(16, np.uint8)), 8)

    def chunk(rows: np.ndarray, depth: int) -> np.ndarray:
        return np.ascontiguousarray(eight[at[rows] + depth]).view(">u8")[:, 0].astype(np.uint64)

    def grouped(rows: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of groups with several members, and the number of their group; order within a group stays."""
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(rows), bool)
        new[:1] = True
        for k in keys:
            new[1:] |= k[order][1:] != k[order][:-1]
        number = np.cumsum(new) - 1
        several = np.bincount(number)[number] > 1
        return rows[order][several], number[several]

    copies = np.zeros(len(at), bool)
    rows, group = grouped(np.arange(len(at)), group)
    for depth in range(0, min(SHALLOW, length - 7), 8):
        if len(rows):
            rows, group = grouped(rows, group, chunk(rows, depth))
    while len(rows):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        leaf = np.repeat(rows[first], np.diff(np.append(first, len(rows))))
        branch, byte = np.full(len(rows), length), np.zeros(len(rows), np.uint8)
        same = np.arange(len(rows))
        for depth in range(0, length, 8):
            depth = min(depth, max(length - 8, 0))
            mine = chunk(rows[same], depth)
            differ = mine ^ chunk(leaf[same], depth)
            if length < 8:
                differ &= ~np.uint64((1 << (64 - 8 * length)) - 1)
            off = np.flatnonzero(differ)
            place = 7 - (np.frexp(differ[off].astype(np.float64))[1] - 1) // 8
            # Rounding up to the next power of two can point one byte too far left.
            place += (differ[off] >> (8 * (7 - place)).astype(np.uint64)) & np.uint64(255) == 0
            branch[same[off]] = depth + place
            byte[same[off]] = buffer[at[rows[same[off]]] + depth + place]
            same = np.delete(same, off)
        equal = branch == length
        equal[first] = False
        copies[rows[equal]] = True
        left = branch < length
        rows, group = grouped(rows[left], group[left], branch[left], byte[left])
    return copies


def sort_strings(batches: Iterator[pa.RecordBatch], length: int, n: int) -> Iterator[pa.RecordBatch]:
    """Spans covered by strings that start earlier too, packed by document."""
    for t in whole_groups(batches, "key", 40_000):
        ids, begin, count, offset, key = (t.column(k).to_numpy() for k in ("id", "at", "count", "offset", "key"))
        texts = t.column("text").to_pylist()
        known = np.array([x is None for x in texts])
        found = [(ids[known], begin[known], count[known].astype(np.int64))]
        open_rows = np.flatnonzero(~known)
        if len(open_rows):
            sizes = np.array([len(texts[i]) for i in open_rows])
            buffer = np.frombuffer(b"".join(texts[i] for i in open_rows), np.uint8)
            counts = count[open_rows]
            row = np.repeat(np.arange(len(open_rows)), counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            number = np.cumsum(np.diff(key[open_rows], prepend=key[open_rows[0]]) != 0)
            group = number[row] * (length + 1) + offset[open_rows][row] - nth
            copy = later_copies(buffer, (np.cumsum(sizes) - sizes)[row] + nth, group, length)
            doc, at = ids[open_rows][row][copy], begin[open_rows][row][copy] + nth[copy]
            if len(doc):
                new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(doc) != 0)]))
                found.append((doc[new], at[new], np.diff(np.append(new, len(at)))))
        doc, at, strings = (np.concatenate(x) for x in zip(*found))
        if len(doc):
            yield packed(pa.table({"id": doc, "at": at, "end": at + strings + length - 1}), bucket_of(doc, n), 1)


def covered(spans: dict[str, np.ndarray] | None) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes."""
    if spans is None:
        return []
    order = np.argsort(spans["at"], kind="stable")
    at, end = spans["at"][order], np.maximum.accumulate(spans["end"][order])
    new = np.flatnonzero(np.concatenate([[True], at[1:] > end[:-1]]))
    return list(zip(at[new].tolist(), end[np.append(new[1:], len(at)) - 1].tolist()))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Texts are compared as UTF-8; earlier means in a document of smaller
    ``doc_id`` or earlier in the same one, and strings are judged on the input.
    The result has the input's columns, with ``text`` cut (characters that lost
    a byte go whole), and ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256`` of the remaining bytes.  A null text stays null and counts as
    empty.  Rows that share a ``doc_id`` or have none are ordered by text, and each
    is a document of its own.  ``length`` must be above 32.
    """
    n = partitions(docs.sparkSession)
    docs = with_own_ids(docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256"))
    schema = docs.drop("_id").selectExpr("*", "0L n_bytes", "0L n_removed", "0L n_spans", "'' kept_sha256").schema
    names = schema.names

    runs = find_runs(docs, length, n).repartition(n, "bucket").sortWithinPartitions("bucket")
    told = runs.mapInArrow(lambda batches: settle_by_anchor(batches, n), PACKED)
    texts = pack_documents_by_id(docs.select("_id", "text"), n)
    strings = documents_with_notes(told, texts, n).mapInArrow(lambda batches: open_strings(batches, length), STRINGS)
    strings = strings.repartition(n, "key").sortWithinPartitions("key", "id", "at")
    spans = strings.mapInArrow(lambda batches: sort_strings(batches, length, n), PACKED)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, by_id in noted(batches):
            kept, figures = [], []
            for i, text in zip(t.column("_id").to_pylist(), t.column("text").cast(pa.large_binary()).to_pylist()):
                whole, runs, last, parts = text or b"", covered(by_id.get(i)), 0, []
                for a, b in runs:
                    parts.append(whole[last:a])
                    last = b
                parts.append(whole[last:])
                rest = b"".join(parts)
                kept.append(None if text is None else rest.decode("utf-8", "ignore"))
                figures.append((len(whole), len(whole) - len(rest), len(runs), hashlib.sha256(rest).hexdigest()))
            new = dict(zip(names[-4:], map(list, zip(*figures)))) | {"text": kept}
            t = t.combine_chunks()
            types = {"text": pa.string()}  # all texts of a table may be null
            columns = [pa.array(new[c], types.get(c)) if c in new else t.column(c).combine_chunks() for c in names]
            yield from pa.table(dict(zip(names, columns))).to_batches()

    return documents_with_notes(spans, pack_documents_by_id(docs, n), n).mapInArrow(cut, schema)
