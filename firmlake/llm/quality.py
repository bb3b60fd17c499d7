"""Document quality from attention-based multiple-instance learning over passages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from firmlake.llm.common import Adam, WordHasher, ragged, sigmoid
from firmlake.llm.toxicity import score_documents

PASSAGE = 512
HIDDEN = 16
ATTENTION = 8
#: Bytes share a class if they are letters of one case, digits or non-ASCII; every other ASCII byte has its own.
_GROUPS = {**{b: 0 for b in range(97, 123)}, **{b: 1 for b in range(65, 91)}, **{b: 2 for b in range(48, 58)}}
_GROUPS |= {b: 3 for b in range(128, 256)}
_OTHERS = [b for b in range(32, 128) if b not in _GROUPS] + [9, 10]
CLASSES = 5 + len(_OTHERS)
BYTE_CLASS = np.array([_GROUPS.get(b, 5 + _OTHERS.index(b) if b in _OTHERS else 4) for b in range(256)], np.uint8)
FEATURES = CLASSES + 6


def passage_features(texts: list[bytes], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """(features of every passage, first passage of each text); an empty text is one empty passage.

    Features: square roots of byte-class shares, words repeated one to three
    places later, mean word length, and the filled part of the passage.
    """
    buffer, starts = ragged(texts)
    lengths = np.diff(np.append(starts, len(buffer))) - 1
    counts = np.maximum(-(-lengths // PASSAGE), 1)
    first = np.cumsum(counts) - counts
    edges = np.repeat(starts - first * PASSAGE, counts) + np.arange(counts.sum()) * PASSAGE
    sizes = np.diff(np.append(edges, len(buffer)))
    of = np.repeat(np.arange(len(edges), dtype=np.int64) * CLASSES, sizes)
    of += BYTE_CLASS[buffer]
    shares = np.bincount(of, minlength=len(edges) * CLASSES).reshape(-1, CLASSES) / sizes[:, None]
    h, word_starts, word_ends = hasher(buffer)
    at = np.searchsorted(edges, word_starts, side="right") - 1
    words = np.bincount(at, minlength=len(edges))
    out = np.zeros((len(edges), FEATURES), np.float32)
    out[:, :CLASSES] = np.sqrt(shares)
    for lag in (1, 2, 3):
        if len(h) > lag:
            same = (h[lag:] == h[:-lag]) & (at[lag:] == at[:-lag])
            out[:, CLASSES + lag - 1] = np.bincount(at[lag:][same], minlength=len(edges)) / np.maximum(words, 1)
    letters = np.bincount(at, word_ends - word_starts, minlength=len(edges))
    out[:, CLASSES + 3] = np.log1p(letters / np.maximum(words, 1)) / 3
    out[:, CLASSES + 4] = np.minimum(sizes / PASSAGE, 1)
    out[:, CLASSES + 5] = words == 0
    return out, first


class GatedAttention:
    """Encodes passages, weighs them by learned gated attention and scores the weighted sum."""

    def __init__(self, seed: int = 4):
        rng = np.random.default_rng(seed)
        shapes = {
            "enc": (FEATURES, HIDDEN),
            "enc_bias": (HIDDEN,),
            "v": (HIDDEN, ATTENTION),
            "u": (HIDDEN, ATTENTION),
            "w": (ATTENTION,),
            "out": (HIDDEN,),
            "out_bias": (1,),
        }
        self.params = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, first: np.ndarray):
        p = self.params
        h = np.tanh(x @ p["enc"] + p["enc_bias"])
        v, u = np.tanh(h @ p["v"]), sigmoid(h @ p["u"])
        a = (v * u) @ p["w"]
        counts = np.diff(np.append(first, len(x)))
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), counts))
        a /= np.repeat(np.add.reduceat(a, first), counts)
        pooled = np.add.reduceat(a[:, None] * h, first, axis=0)
        return h, v, u, a, counts, pooled, pooled @ p["out"] + p["out_bias"]

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return sigmoid(self.forward(x, first)[-1].astype(np.float64))

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p = self.params
        h, v, u, a, counts, pooled, logit = self.forward(x, first)
        delta = (sigmoid(logit) - y) / len(y)
        back = np.repeat(delta, counts)[:, None] * p["out"]
        da = (back * h).sum(1)
        da = a * (da - np.repeat(np.add.reduceat(a * da, first), counts))
        dv, du = da[:, None] * p["w"] * u * (1 - v * v), da[:, None] * p["w"] * v * u * (1 - u)
        dh = (a[:, None] * back + dv @ p["v"].T + du @ p["u"].T) * (1 - h * h)
        return {
            "out": pooled.T @ delta,
            "out_bias": delta.sum(keepdims=True),
            "w": (v * u).T @ da,
            "v": h.T @ dv,
            "u": h.T @ du,
            "enc": x.T @ dh,
            "enc_bias": dh.sum(0),
        }

    def fit(self, texts: list[bytes], y: np.ndarray, steps: int = 900) -> None:
        hasher = WordHasher()
        bags = [passage_features([t], hasher)[0] for t in texts]
        adam, rng = Adam(self.params, 0.01), np.random.default_rng(6)
        rows = np.zeros(0, int)
        for step in range(steps):
            if not len(rows):
                rows = rng.permutation(len(bags))
            now, rows = rows[:128], rows[128:]
            counts = np.array([len(bags[r]) for r in now])
            adam.rate = 0.01 * (1 - step / steps)
            adam.step(self.gradients(np.concatenate([bags[r] for r in now]), np.cumsum(counts) - counts, y[now]))


def fit_quality_model(sample: list[tuple[str, str | None, int]]) -> GatedAttention | None:
    """Train on (text, lang, label) rows; None unless both labels occur."""
    y = np.array([r[2] for r in sample], np.float32)
    if len(set(y.tolist())) < 2:
        return None
    model = GatedAttention()
    model.fit([(r[0] or "").encode() for r in sample], y)
    return model


def score_quality(docs: DataFrame, model: GatedAttention | None, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) and ``predicted`` (score of ``threshold`` or more).

    Every passage of every text counts.  Null and empty texts are scored as one
    empty passage.  Without a model every score is 0.
    """
    hashers: list[WordHasher] = []

    def score(texts: list[bytes]) -> np.ndarray:
        if not hashers:
            hashers.append(WordHasher())
        return model.scores(*passage_features(texts, hashers[0]))

    return score_documents(docs, model and score, threshold)
