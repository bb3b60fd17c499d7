"""Shared pieces: written intermediate tables, training samples, grouped batches and text arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.session import work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    The files survive lost executors and cut the lineage, and the plan above
    runs once however often the result is read.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"llm/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Add ``_id``: ``doc_id`` if no row lacks or repeats one, else the row's place by id and text."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_id", F.col("doc_id").cast("long"))
    return saved(docs.orderBy("doc_id", "text").withColumn("_id", F.monotonically_increasing_id()), "numbered")


def crc_of_id(column: str = "doc_id"):
    return F.crc32(F.col(column).cast("string").cast("binary"))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, max_bytes: int, seed: int = 7
) -> list[tuple[str, str | None, int]]:
    """(text, lang, label) of at most ``rows_per_class`` labelled documents per class, in a fixed random order.

    Texts above ``max_bytes`` bytes count only where they are most of a class, and
    then by their beginning.  So what reaches the driver is bounded by
    ``2 * rows_per_class`` texts of ``max_bytes`` characters.  ``labels`` must hold
    only rows that may be learned from.
    """
    picked = []
    order = F.xxhash64(F.lit(seed), "doc_id")
    for value in (0, 1):
        rows = labels.where(F.col(label) == value).select("doc_id").orderBy(order, "doc_id").limit(rows_per_class)
        picked += [(r.doc_id, value) for r in rows.collect()]
    if not picked:
        return []
    ids = docs.sparkSession.createDataFrame(picked, "doc_id long, y int").dropDuplicates(["doc_id"])
    long = F.octet_length("text") > max_bytes
    found = (
        docs.where("text is not null")
        .join(F.broadcast(ids), "doc_id")
        .select("doc_id", F.left("text", F.lit(max_bytes)).alias("text"), "lang", "y", long.alias("long"))
        .collect()
    )
    rows = []
    for value in (0, 1):
        own = [r for r in found if r.y == value]
        short = [r for r in own if not r.long]
        rows += short if 2 * len(short) > len(own) else own
    rows.sort(key=lambda r: (hash((r.doc_id * 2654435761 + seed) & 0xFFFFFFFF), r.doc_id))
    return [(r.text, r.lang, r.y) for r in rows]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 20_000) -> Iterator[pa.Table]:
    """Regroup a stream sorted by ``key`` so that every yielded table holds only whole groups."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        first_of_last = int(np.searchsorted(keys, keys[-1], side="left"))
        if first_of_last == 0 and (len(held) == 1 or held[-2].column(key)[-1].as_py() == keys[0]):
            continue  # the group is still growing
        yield pa.Table.from_batches([*held[:-1], batch.slice(0, first_of_last)])
        held = [batch.slice(first_of_last)]
        rows = held[0].num_rows
    if rows:
        yield pa.Table.from_batches(held)


def slices_by_bytes(texts: list[bytes], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``most`` bytes; one longer text is a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
#: Lower-cases A-Z; bytes that belong to no word become zero.
WORD_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8
)


class WordHasher:
    """64-bit hashes of the words of a byte buffer, all at once.

    A word is a run of letters, digits and non-ASCII bytes in lower case.  The
    hash is a polynomial over its bytes, taken from one running sum.
    """

    def __init__(self, block: int = 1 << 20):
        self.values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        self.powers = np.empty(0, np.uint64)
        self.inverses = np.empty(0, np.uint64)
        self._grow(block)

    def _grow(self, n: int) -> None:
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.full(n, _ODD, np.uint64))
            self.inverses = np.cumprod(np.full(n, _INVERSE, np.uint64))

    def __call__(self, buffer: np.ndarray, prefix: int = 0) -> tuple[np.ndarray, ...]:
        """(hashes, starts, ends) of the words of ``buffer``; with ``prefix``, also hashes of their first bytes."""
        if len(buffer) > len(self.powers):
            self._grow(len(buffer))
        low = WORD_BYTES[buffer]
        inside = np.zeros(len(low) + 2, np.int8)
        np.not_equal(low, 0, out=inside[1:-1].view(bool))
        step = np.diff(inside)
        starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        sums = np.zeros(len(low) + 1, np.uint64)
        np.cumsum(self.values[low] * self.powers[: len(low)], out=sums[1:])

        def hashed(until: np.ndarray) -> np.ndarray:
            h = (sums[until] - sums[starts]) * self.inverses[starts]
            return h ^ (h >> np.uint64(32))

        found = hashed(ends), starts, ends
        return (*found, hashed(np.minimum(ends, starts + prefix))) if prefix else found


def ragged(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One buffer with a space after each text, and where each text starts."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return np.frombuffer(b" ".join(texts) + b" ", np.uint8), np.cumsum(lengths) - lengths


class Adam:
    """Adam steps over a dictionary of arrays."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in grads.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.01 * (g * g - self.v[k])
            rate = self.rate * np.sqrt(1 - 0.99**self.t) / (1 - 0.9**self.t)
            self.params[k] -= (rate * self.m[k] / (np.sqrt(self.v[k]) + 1e-7)).astype(self.params[k].dtype)


def sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def with_rank(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add the gapless position (from 0) of each row within its group.

    Every group is cut into parts by a hash of ``order``; the parts are numbered
    on their own and shifted by the counts of the parts before, so that one
    group with most of the rows is shared out too.  ``df`` must be a written
    table, as it is read twice.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(partitions(df.sparkSession))).alias("_part")
    counts = df.groupBy(*group, part).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)) - 1
    ranked = df.withColumn("_part", part).withColumn("_within", within)
    ranked = ranked.join(saved(counts, "part-offsets"), [*group, "_part"])
    return ranked.withColumn(name, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")


def best_rows(found: DataFrame, query: str, order: list, k: int, spread: str) -> DataFrame:
    """The first ``k`` rows of each ``query`` by ``order``, with their ``rank`` from 1.

    Rows of one query are first ranked in parts by a hash of ``spread``, so no task
    reads all that the tasks before have found for it.
    """
    part = F.pmod(F.xxhash64(spread), F.lit(partitions(found.sparkSession)))
    first = F.row_number().over(Window.partitionBy(query, "_part").orderBy(*order))
    found = found.withColumn("_part", part).withColumn("rank", first).where(F.col("rank") <= k)
    rank = F.row_number().over(Window.partitionBy(query).orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).drop("_part")
