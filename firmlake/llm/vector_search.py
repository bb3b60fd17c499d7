"""Exact nearest vectors by integer inner product: every candidate is scored, term by term."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import best_rows, partitions, saved

#: Components of the queries that one pass over the candidates serves.
QUERY_COMPONENTS = 1 << 21
#: Candidates whose scores are held at once.
CANDIDATES = 8192
RESULTS = "query int, query_id long, vec_id long, score long"


def scaled_rows(vectors: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, component, value) of all values that are not zero after scaling and rounding down."""
    lengths = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(lengths)), lengths)
    component = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    value = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    kept = value != 0
    return row[kept], component[kept], value[kept]


def postings(vectors: pa.ListArray, scale: int) -> dict[int, tuple[slice | np.ndarray, np.ndarray]]:
    """Per component, the rows that have it and their values; a component that all rows have needs no row list."""
    row, component, value = scaled_rows(vectors, scale)
    order = np.argsort(component, kind="stable")
    terms, first = np.unique(component[order], return_index=True)
    lists = zip(np.split(row[order], first[1:]), np.split(value[order], first[1:]))
    return {t: (slice(None) if len(r) == len(vectors) else r, v) for t, (r, v) in zip(terms.tolist(), lists)}


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``vectors`` for each row of ``queries`` (vec_id, embedding).

    Components are multiplied by ``scale`` and rounded down; the score is the inner
    product of these integers, and equal scores go by ascending ``vec_id``.  A query is
    never compared with rows of its own id.  Rows without an id, without
    components or with null or non-finite ones take no part.  Components that the
    shorter of two vectors lacks count as zero.  Repeated rows are vectors, or
    queries, of their own.

    Queries are served in blocks of about :data:`QUERY_COMPONENTS` numbers, with one
    pass over all vectors each, so what tasks hold of them is bounded.
    """
    v = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & (F.size(v) > 0)
    usable &= F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    candidates = vectors.select("vec_id", "embedding").where(usable).repartition(partitions(vectors.sparkSession))
    candidates = saved(candidates, "candidates")
    queries = queries.select("vec_id", "embedding").where(usable)
    total = queries.agg(F.sum(F.size(v).cast("long")).alias("n")).first()["n"] or 0
    blocks = max(-(-total // QUERY_COMPONENTS), 1)
    block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks))
    found = [_search(candidates, queries.where(block == b).toArrow(), k, scale) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _search(candidates: DataFrame, queries: pa.Table, k: int, scale: int) -> DataFrame:
    query_ids = queries.column("vec_id").to_numpy()
    row, component, value = scaled_rows(queries.column("embedding").combine_chunks(), scale)
    edges = np.searchsorted(row, np.arange(len(query_ids) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((2, 0), np.int64) for _ in query_ids]  # score, id
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATES):
                part = batch.slice(at, CANDIDATES)
                ids, lists = part.column("vec_id").to_numpy(), postings(part.column("embedding"), scale)
                for q, own in enumerate(query_ids):
                    scores = np.zeros(len(ids), np.int64)
                    for i in range(edges[q], edges[q + 1]):
                        if (found := lists.get(int(component[i]))) is not None:
                            rows, values = found
                            scores[rows] += value[i] * values
                    other = ids != own
                    best[q] = best_of(best[q], scores[other], ids[other], k)
        for q, (scores, ids) in enumerate(best):
            columns = [np.full(len(ids), q, np.int32), np.full(len(ids), query_ids[q]), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "query_id", "vec_id", "score"])

    found = candidates.mapInArrow(run, RESULTS)
    return best_rows(found, "query", [F.desc("score"), "vec_id"], k, "vec_id").select("query_id", "rank", "vec_id", "score")


def best_of(best: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best columns (score, id) of ``best`` and the new scores; all that tie with the last are compared by id."""
    if len(scores) > k:
        kept = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[kept], ids[kept]
    rows = np.concatenate([best, np.stack([scores, ids])], axis=1)
    return rows[:, np.lexsort((rows[1], -rows[0]))[:k]]
