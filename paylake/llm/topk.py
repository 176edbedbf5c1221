"""Exact top-k search by inner product with the threshold algorithm.

Vectors are cut into blocks.  A block keeps, for every dimension, its vectors
sorted by that component.  A query walks all lists of a block from their best
end at once (Fagin, Lotem and Naor, 2001): each vector met is scored in full,
and no vector still unseen can score more than the sum of the components at
the current depth.  The walk ends when that bound is below the k-th best score.
The bound must be below it, not equal, because an unseen vector with the same
score could have the smaller id.

Every block of queries meets every block of vectors in a row of its own, so a
task holds two blocks at a time whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block.
BLOCK = 4096

_BLOCKS = "dims int, ids binary, vectors binary, orders binary"
_HITS = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _pack(batches: Iterator[pa.RecordBatch], ordered: bool) -> Iterator[pa.RecordBatch]:
    """Blocks of equally long vectors; with ``ordered`` the sorted lists too."""
    def block(dims: int, ids: list, rows: list) -> pa.RecordBatch:
        m = np.array(rows, np.int64).reshape(-1, dims)
        orders = np.argsort(m, axis=0, kind="stable").T.astype(np.uint16).tobytes() \
            if ordered else b""
        return pa.RecordBatch.from_arrays(
            [pa.array([dims], pa.int32()), *(pa.array([x], pa.binary()) for x in (
                np.array(ids, np.int64).tobytes(), m.tobytes(), orders))],
            names=["dims", "ids", "vectors", "orders"])

    waiting: dict[int, tuple[list, list]] = {}
    for batch in batches:
        for key, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids, rows = waiting.setdefault(len(row), ([], []))
            ids.append(key)
            rows.append(row)
            if len(ids) == BLOCK:
                yield block(len(row), *waiting.pop(len(row)))
    for dims, (ids, rows) in waiting.items():
        yield block(dims, ids, rows)


def threshold_search(query: np.ndarray, vectors: np.ndarray, orders: np.ndarray,
                     ids: np.ndarray, skip: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of one query's ``k`` best vectors of a block.

    ``orders[d]`` lists the block's vectors by ascending component ``d``.  The
    depth doubles from step to step.
    """
    n, dims = vectors.shape
    lists = np.where((query > 0)[:, None], orders[:, ::-1], orders)
    seen = np.zeros(n, bool)
    if skip is not None:
        seen[ids == skip] = True
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth, step = 0, 2 * k
    while depth < n:
        reach = min(n, depth + step)
        new = np.zeros(n, bool)
        new[lists[:, depth:reach].ravel()] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        places = np.concatenate([places, new])
        scores = np.concatenate([scores, vectors[new] @ query])
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
        bound = int(vectors[lists[:, reach - 1], np.arange(dims)] @ query)
        if len(scores) == k and bound < scores[-1]:
            break
        depth, step = reach, reach
    return places, scores


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            dims = pair["dims"]
            ids = np.frombuffer(pair["ids"], np.int64)
            vectors = np.frombuffer(pair["vectors"], np.int64).reshape(-1, dims)
            orders = np.frombuffer(pair["orders"], np.uint16).reshape(dims, -1)
            asked = np.frombuffer(pair["query_ids"], np.int64)
            queries = np.frombuffer(pair["queries"], np.int64).reshape(-1, dims)
            found = [(q, *threshold_search(v, vectors, orders, ids, q, k))
                     for q, v in zip(asked.tolist(), queries)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(asked, [len(p) for _, p, _ in found])),
                 pa.array(np.concatenate([ids[p] for _, p, _ in found])),
                 pa.array(np.concatenate([s for _, _, s in found]))],
                names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int, spread: int = 64) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of long); a query
    is not its own answer.  Returns ``query_id, rank, vec_id, score``, ties by
    smaller ``vec_id``; all vectors if there are fewer than ``k``.  Rows with a
    null id or vector, or an empty vector, take no part, and a query meets only
    vectors of its own length.  A vector id that repeats counts once per row.
    Scores must fit 64 bits.  ``spread`` is the number of groups that the
    vector blocks are dealt into.
    """
    def packed(df: DataFrame, ordered: bool) -> DataFrame:
        rows = df.select("vec_id", "vector").where(
            F.col("vec_id").isNotNull() & (F.size("vector") > 0))
        return rows.mapInArrow(lambda b: _pack(b, ordered), _BLOCKS)

    blocks = packed(vectors, True).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(spread)))
    asked = packed(queries, False).select(
        "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.expr(f"sequence(0L, {spread - 1}L)")).alias("part"))
    hits = blocks.join(asked, ["dims", "part"]).mapInArrow(lambda b: _search(b, k), _HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled(embedding: Column, factor: int = 1024) -> Column:
    """Components as whole numbers: ``floor(factor * x)``, taken as double."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * factor))
