"""Toxicity scores from a convolutional text classifier over hashed word embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import Adam, WordHasher, as_bytes, ragged, sigmoid, slices_by_bytes

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSION = 6
PREFIX = 4


def word_buckets(texts: list[bytes], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows per word, and where each text starts.

    The first row stands for the whole word, the second for its first
    ``PREFIX`` bytes, so inflected forms share a part.  Padding (row 0)
    follows each text.
    """
    buffer, text_starts = ragged(texts)
    h, starts, _, prefixes = hasher(buffer, PREFIX)
    first = np.searchsorted(starts, text_starts)
    pad = max(WIDTHS)
    at = np.arange(len(h)) + pad * (np.searchsorted(text_starts, starts, side="right") - 1)
    ids = np.zeros((2, len(h) + pad * len(texts)), np.int32)
    half = BUCKETS // 2
    ids[0, at] = h % np.uint64(half - 1) + np.uint64(1)
    ids[1, at] = prefixes % np.uint64(half) + np.uint64(half)
    return ids, first + pad * np.arange(len(texts))


class ConvolutionalClassifier:
    """Filters of several widths over word embeddings, max pooling, one linear layer.

    A second, linear model guesses the language group of a text from its byte
    frequencies; each group has its own decision threshold, which is moved to
    score 0.5.
    """

    def __init__(self, seed: int = 9):
        rng = np.random.default_rng(seed)
        p = {"embed": rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)}
        for w in WIDTHS:
            p[f"w{w}"] = rng.normal(0, 0.3, (w, DIMENSION, FILTERS)).astype(np.float32)
        p["bias"] = np.zeros(FILTERS * len(WIDTHS), np.float32)
        p["out"] = rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        p["out_bias"] = np.zeros(1, np.float32)
        self.params = p
        self.group = np.zeros((257, 1))
        self.thresholds = np.zeros(1)
        self.tables: dict[tuple[int, int], np.ndarray] = {}

    def freeze(self) -> None:
        """Multiply embeddings and filters once, so that scoring only adds table rows."""
        p = self.params
        self.tables = {(w, j): p["embed"] @ p[f"w{w}"][j] for w in WIDTHS for j in range(w)}

    def _convolve(self, ids: np.ndarray, tables: dict[tuple[int, int], np.ndarray]) -> Iterator[np.ndarray]:
        for w in WIDTHS:
            conv = np.zeros((ids.shape[1], FILTERS), np.float32)
            for j in range(w):
                for row in ids:
                    conv[: len(conv) - j] += tables[w, j].take(row[j:], axis=0)
            yield conv

    def logits(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        p = self.params
        best = [np.maximum.reduceat(c, starts, axis=0) for c in self._convolve(ids, self.tables)]
        return np.maximum(np.hstack(best) + p["bias"], 0) @ p["out"] + p["out_bias"]

    def gradients(self, ids: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p = self.params
        used, local = np.unique(ids, return_inverse=True)
        local = local.reshape(ids.shape)
        embed = p["embed"][used]
        tables = {(w, j): embed @ p[f"w{w}"][j] for w in WIDTHS for j in range(w)}
        ends = np.append(starts[1:], ids.shape[1])
        where = []
        best = []
        for conv in self._convolve(local, tables):
            at = np.stack([a + conv[a:b].argmax(0) for a, b in zip(starts, ends)])
            where.append(at)
            best.append(np.take_along_axis(conv, at, axis=0))
        hidden = np.maximum(np.hstack(best) + p["bias"], 0)
        delta = (sigmoid(hidden @ p["out"] + p["out_bias"]) - y) / len(y)
        back = delta[:, None] * p["out"] * (hidden > 0)
        grads = {"out": hidden.T @ delta, "out_bias": delta.sum(keepdims=True), "bias": back.sum(0)}
        moved = np.zeros_like(embed)
        for k, w in enumerate(WIDTHS):
            g = back[:, k * FILTERS : (k + 1) * FILTERS]
            grads[f"w{w}"] = np.zeros_like(p[f"w{w}"])
            for j in range(w):
                for row in local:
                    words = row[np.minimum(where[k] + j, ids.shape[1] - 1)]
                    grads[f"w{w}"][j] += np.einsum("nfd,nf->df", embed[words], g)
                    np.add.at(moved, words, g[:, :, None] * p[f"w{w}"][j].T)
        grads["embed"] = np.zeros_like(p["embed"])
        grads["embed"][used] = moved
        return grads

    def fit(self, texts: list[bytes], y: np.ndarray, languages: list[str | None], steps: int = 375) -> None:
        hasher = WordHasher()
        encoded = [word_buckets([t], hasher)[0] for t in texts]
        # Thresholds are set on texts that the weights have not seen.
        rng = np.random.default_rng(2)
        held = rng.random(len(texts)) < 0.25
        held[[np.flatnonzero(y == v)[0] for v in (0, 1)]] = False
        learned = np.flatnonzero(~held)
        # The first embedding value starts as the log odds of a word between the
        # classes; the prior keeps words seen once or twice near zero.
        share = np.array([[1 - y.mean()], [y.mean()]])
        seen = np.repeat(8.0 * share, BUCKETS, axis=1)
        for i in learned:
            seen[int(y[i]), np.unique(encoded[i])] += 1
        odds = np.log(seen[1] / seen[0]) - np.log(share[1] / share[0])
        odds[0] = 0
        self.params["embed"][:, 0] = 0.5 * odds
        self.params["w1"][0, 0, 0] = 1.0
        self.params["out"][0] = 1.0
        adam = Adam({k: v for k, v in self.params.items() if k != "embed"}, 0.01)
        rows = np.zeros(0, int)
        for step in range(steps):
            if not len(rows):
                rows = rng.permutation(learned)
            now, rows = rows[:64], rows[64:]
            lengths = np.array([encoded[r].shape[1] for r in now])
            grads = self.gradients(
                np.concatenate([encoded[r] for r in now], axis=1), np.cumsum(lengths) - lengths, y[now]
            )
            slower = 1 - step / steps
            self.params["embed"] -= 2.0 * slower * grads.pop("embed")
            adam.rate = 0.01 * slower
            adam.step(grads)
        self.freeze()
        self._calibrate(texts, y, languages, encoded, held)

    def _calibrate(self, texts, y, languages, encoded, held) -> None:
        known = sorted({x for x in languages if x})
        frequencies = byte_frequencies(texts)
        if len(known) > 1:
            rows = [i for i, x in enumerate(languages) if x]
            target = np.array([[languages[i] == k for k in known] for i in rows], float)
            a = frequencies[rows]
            self.group = np.linalg.solve(a.T @ a + 1e-4 * np.eye(a.shape[1]), a.T @ target)
        lengths = np.array([e.shape[1] for e in encoded])
        scores = self.logits(np.concatenate(encoded, axis=1), np.cumsum(lengths) - lengths)
        groups = self.groups(frequencies)
        fresh = held if 0 < y[held].sum() < held.sum() else np.ones(len(y), bool)
        overall = best_threshold(scores[fresh], y[fresh])
        self.thresholds = np.full(self.group.shape[1], overall)
        for g in range(len(self.thresholds)):
            mine = fresh & (groups == g)
            if y[mine].sum() >= 20 and (1 - y[mine]).sum() >= 20:
                self.thresholds[g] = best_threshold(scores[mine], y[mine])

    def groups(self, frequencies: np.ndarray) -> np.ndarray:
        return (frequencies @ self.group).argmax(1)

    def scores(self, texts: list[bytes], hasher: WordHasher) -> np.ndarray:
        raw = self.logits(*word_buckets(texts, hasher))
        return sigmoid((raw - self.thresholds[self.groups(byte_frequencies(texts))]).astype(np.float64))


def byte_frequencies(texts: list[bytes]) -> np.ndarray:
    counts = np.stack([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).astype(float)
    return np.hstack([np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)), np.ones((len(texts), 1))])


def best_threshold(scores: np.ndarray, y: np.ndarray) -> float:
    """The cut between scores with the fewest errors; in the middle of a gap."""
    if len(scores) == 0:
        return 0.0
    order = np.argsort(scores, kind="stable")
    s, labels = scores[order].astype(float), y[order]
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    edges = np.concatenate([[s[0] - 2], (s[1:] + s[:-1]) / 2, [s[-1] + 2]])
    least = np.flatnonzero(errors == errors.min())
    widths = np.concatenate([[0], s[1:] - s[:-1], [0]])
    return float(edges[least[widths[least].argmax()]])


def fit_toxicity_model(sample: list[tuple[str, str | None, int]]) -> ConvolutionalClassifier | None:
    """Train on (text, lang, label) rows; None unless both labels occur."""
    y = np.array([r[2] for r in sample], np.float32)
    if len(set(y.tolist())) < 2:
        return None
    model = ConvolutionalClassifier()
    model.fit([(r[0] or "").encode() for r in sample], y, [r[1] for r in sample])
    return model


def score_documents(docs: DataFrame, score, threshold: float) -> DataFrame:
    """Add ``score`` and ``predicted`` from ``score(list of UTF-8 texts)``; null texts count as empty.

    ``score`` may be None (nothing was learned): every text then gets 0.
    """
    docs = docs.drop("score", "predicted")
    schema = docs.drop("text").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            parts = [
                np.zeros(b - a) if score is None else score(texts[a:b]) for a, b in slices_by_bytes(texts, 1 << 20)
            ]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            rest = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))],
                names=schema.names,
            )

    return docs.select(*[c for c in docs.columns if c != "text"], "text").mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (score of 0.5 or more).

    Whole texts are read.  Null and empty texts are scored like a text without
    words.  Without a model every score is 0.
    """
    hashers: list[WordHasher] = []

    def score(texts: list[bytes]) -> np.ndarray:
        if not hashers:
            hashers.append(WordHasher())
        return model.scores(texts, hashers[0])

    return score_documents(docs, model and score, 0.5)
