"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import Adam, as_bytes, ragged, slices_by_bytes

WINDOW = 64
HIDDEN = 8
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))


def has_letters(text: bytes) -> bool:
    """Whether any character is a letter in Unicode's sense."""
    if len(text.translate(None, _LETTERS)) < len(text):
        return True
    return not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))


class ByteRecurrentNet:
    """Reads windows of bytes in both directions and labels every position.

    Each direction keeps ``HIDDEN`` values per window, updated through an update
    gate and a reset gate (piecewise-linear sigmoids).  A position's label
    distribution comes from the states of both directions at that position.
    """

    def __init__(self, n_labels: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.n_labels = n_labels
        p = {"bias": np.zeros(n_labels, np.float32)}
        for d in "fb":
            for gate in "zrn":
                p[f"{d}x{gate}"] = rng.normal(0, 0.4, (256, HIDDEN)).astype(np.float32)
                p[f"{d}u{gate}"] = rng.normal(0, 0.3, (HIDDEN, HIDDEN)).astype(np.float32)
            p[f"{d}out"] = rng.normal(0, 0.3, (HIDDEN, n_labels)).astype(np.float32)
        self.params = p

    def _run(self, x: np.ndarray, d: str, logits: np.ndarray, keep: list | None) -> None:
        """Add one direction's share of the logits; x is (positions, windows)."""
        p = self.params
        steps = range(len(x)) if d == "f" else range(len(x) - 1, -1, -1)
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        xz, xr, xn, uz, ur, un, out = (p[d + k] for k in ("xz", "xr", "xn", "uz", "ur", "un", "out"))
        for t in steps:
            z = h @ uz
            z += xz.take(x[t], axis=0)
            r = h @ ur
            r += xr.take(x[t], axis=0)
            np.clip(z, 0, 1, out=z)
            np.clip(r, 0, 1, out=r)
            c = h @ un
            n = r * c
            n += xn.take(x[t], axis=0)
            np.tanh(n, out=n)
            new = h - n
            new *= z
            new += n
            if keep is not None:
                keep.append((t, h, z, r, c, n, new))
            h = new
            logits[t] += h @ out

    def label_positions(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probabilities (positions, windows, labels)."""
        logits = np.empty((*x.shape, self.n_labels), np.float32)
        logits[:] = self.params["bias"]
        for d in "fb":
            self._run(x, d, logits, None if keep is None else keep.setdefault(d, []))
        np.clip(logits, -30, 30, out=logits)
        np.exp(logits, out=logits)
        logits /= logits @ np.ones((self.n_labels, 1), np.float32)
        return logits

    def gradients(self, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over the masked positions."""
        kept: dict[str, list] = {}
        delta = self.label_positions(x, kept)
        delta[:, np.arange(x.shape[1]), y] -= 1
        delta *= (mask / mask.sum())[:, :, None]
        p = self.params
        grads = {"bias": delta.sum((0, 1))}
        for d in "fb":
            grads.update({d + k: np.zeros_like(p[d + k]) for k in ("uz", "ur", "un", "out")})
            back = np.zeros((x.shape[1], HIDDEN), np.float32)
            inputs = {k: np.zeros((*x.shape, HIDDEN), np.float32) for k in "zrn"}
            for t, h, z, r, c, n, new in reversed(kept[d]):
                grads[d + "out"] += new.T @ delta[t]
                back = back + delta[t] @ p[d + "out"].T
                dn = back * (1 - z) * (1 - n * n)
                dz = back * (h - n) * ((z > 0) & (z < 1))
                dr = dn * c * ((r > 0) & (r < 1))
                dc = dn * r
                grads[d + "uz"] += h.T @ dz
                grads[d + "ur"] += h.T @ dr
                grads[d + "un"] += h.T @ dc
                inputs["z"][t], inputs["r"][t], inputs["n"][t] = dz, dr, dn
                back = back * z + dz @ p[d + "uz"].T + dr @ p[d + "ur"].T + dc @ p[d + "un"].T
            for gate, g in inputs.items():
                flat, at = g.reshape(-1, HIDDEN), x.ravel()
                grads[f"{d}x{gate}"] = np.stack(
                    [np.bincount(at, flat[:, j], minlength=256) for j in range(HIDDEN)], axis=1
                ).astype(np.float32)
        return grads

    def fit(self, windows: np.ndarray, y: np.ndarray, steps: int = 240, batch: int = 384, rate: float = 0.02) -> None:
        """windows: (rows, WINDOW) bytes; each position of a window has the window's label."""
        rng = np.random.default_rng(5)
        adam = Adam(self.params, rate)
        for i in range(steps):
            rows = rng.integers(0, len(windows), batch)
            x = np.ascontiguousarray(windows[rows].T)
            adam.rate = rate * (1 - 0.9 * i / steps)
            adam.step(self.gradients(x, y[rows], (x != 0).astype(np.float32) + 1e-9))

    def pooled(self, texts: list[bytes], at_once: int = 4096) -> np.ndarray:
        """Mean label distribution over all positions of each text (uniform for empty texts)."""
        total = np.zeros((len(texts), self.n_labels))
        buffer, starts = ragged(texts)
        buffer = np.concatenate([buffer, np.zeros(WINDOW, np.uint8)])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = -(-lengths // WINDOW)
        of = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = starts[of] + nth * WINDOW
        size = np.minimum(lengths[of] - nth * WINDOW, WINDOW)
        steps = np.arange(WINDOW)[:, None]
        for i in range(0, len(of), at_once):
            part = slice(i, i + at_once)
            real = steps < size[part]
            x = buffer[begin[part] + steps] * real
            labels = self.label_positions(x)
            if not real.all():
                labels *= real[:, :, None]
            for k, sums in enumerate(labels.sum(0).T):
                total[:, k] += np.bincount(of[part], sums, minlength=len(texts))
        total += 1e-9
        return total / total.sum(1, keepdims=True)


def fit_language_model(docs: DataFrame, rows_per_language: int = 400, windows_per_row: int = 6):
    """Train on up to ``rows_per_language`` texts of each ``lang``; returns (languages, network).

    From each sampled text ``windows_per_row`` windows at spread positions are
    used.  Returns ``([], None)`` if no row has both a text and a language.
    """
    known = docs.where(F.col("lang").isNotNull())
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    picked = []
    for k, language in enumerate(languages):
        ids = known.where(F.col("lang") == language).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
        picked += [(r.doc_id, k) for r in ids.limit(rows_per_language).collect()]
    if not picked:
        return [], None
    pieces = F.transform(
        F.sequence(F.lit(0), F.lit(windows_per_row - 1)),
        lambda i: F.substring("text", (F.length("text") * i / windows_per_row).cast("int") + 1, F.lit(WINDOW)),
    )
    ids = docs.sparkSession.createDataFrame(picked, "doc_id long, y int").dropDuplicates(["doc_id"])
    rows = known.join(F.broadcast(ids), "doc_id").select("doc_id", "y", pieces.alias("pieces")).collect()
    windows, labels = [], []
    for r in sorted(rows, key=lambda r: (r.doc_id, r.pieces or [])):
        for piece in r.pieces or []:
            if piece:
                windows.append(piece.encode()[:WINDOW].ljust(WINDOW, b"\0"))
                labels.append(r.y)
    if not windows:
        return [], None
    y = np.array(labels)
    net = ByteRecurrentNet(len(languages))
    if len(languages) > 1:
        # Every language counts alike, however many texts it has.
        rng = np.random.default_rng(1)
        per = max(np.bincount(y))
        even = np.concatenate([rng.choice(np.flatnonzero(y == k), per) for k in np.unique(y)])
        data = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
        net.fit(data[even], y[even])
    return languages, net


def identify_languages(docs: DataFrame, languages: list[str], net: ByteRecurrentNet | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents with a ``text``.

    Every byte of every text is read.  A text that is null, empty or without
    any letter gets ``und`` and score 0; so does every text if no language was
    learned.  Columns of those names in the input are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.drop("text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            names, scores = [], []
            for a, b in slices_by_bytes(texts, 4 << 20):
                if net is None:
                    names += ["und"] * (b - a)
                    scores += [0.0] * (b - a)
                    continue
                p = net.pooled(texts[a:b])
                for t, best, score in zip(texts[a:b], p.argmax(1).tolist(), p.max(1).tolist()):
                    lettered = has_letters(t)
                    names.append(languages[best] if lettered else "und")
                    scores.append(min(score, 1.0) if lettered else 0.0)
            rest = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names
            )

    return docs.select(*[c for c in docs.columns if c != "text"], "text").mapInArrow(predict, schema)
