"""Approximate nearest neighbours by largest inner product, through collision counting.

Vectors are dealt at random into blocks, and each block is an index of its own:
every vector is projected on ``PROJECTIONS`` random directions, and each
projection is kept as a sorted array. A query opens a window around its own
place in every array and widens all windows together, which has the effect of
hashing again with wider buckets without building them. A vector that lies in
the windows of at least ``COLLISIONS`` of the projections is verified against
the query. The search of a block ends when enough verified vectors are nearer
than the windows reach.

An added coordinate gives all vectors the same length, so that the largest
inner product is the least distance. Queries meet the blocks in blocks of their
own, and each query keeps the best of what its blocks found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 24
COLLISIONS = 13
FIRST_REACH = 0.8
WIDEN = 1.2
#: The search may end when the k-th best is at most so many times as far away as the windows reach.
SLACK = 1.0
BLOCK_ROWS = 20_000
QUERY_ROWS = 5_000
_SEED = 7


class CollisionIndex:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.directions = np.random.default_rng(_SEED).standard_normal((PROJECTIONS, vectors.shape[1] + 1))
        self.rough = (vectors / longest).astype(np.float32)
        lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        places = np.column_stack([vectors, lift]) @ self.directions.T / longest
        self.sorted = np.sort(places, axis=0).T.copy()
        # Where each vector stands in each array: a window holds a run of places.
        self.place = np.argsort(np.argsort(places, axis=0, kind="stable"), axis=0).T.astype(np.uint16, order="C")

    def search(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact inner products of the ``k`` nearest found, best first."""
        n, unit = len(self.ids), query / np.linalg.norm(query)
        rough_unit = unit.astype(np.float32)
        centre = self.directions[:, :-1] @ unit
        checked = self.ids == own
        found, near = np.empty(0, np.int64), np.empty(0, np.float32)
        reach = FIRST_REACH
        while True:
            low, high = (np.array([s.searchsorted(c) for s, c in zip(self.sorted, centre + side * reach, strict=True)],
                                  np.uint16)[:, None] for side in (-1, 1))
            # Unsigned places wrap around below the window, so one comparison tests both ends.
            hits = (self.place - low < high - low).view(np.uint8).sum(axis=0, dtype=np.uint8)
            fresh = np.flatnonzero((hits >= COLLISIONS) & ~checked)
            checked[fresh] = True
            found = np.concatenate([found, fresh])
            near = np.concatenate([near, self.rough[fresh] @ rough_unit])
            if len(found) >= k:
                # Squared distances on the sphere: the k-th best so far against the reach.
                kth = np.partition(near, len(near) - k)[len(near) - k]
                if 2 - 2 * kth <= (SLACK * reach) ** 2:
                    break
            if (high - low).min() == n:
                break
            reach *= WIDEN
        if len(found) > k:
            found = found[near >= np.partition(near, len(near) - k)[len(near) - k] - 1e-5]
        # Summed row by row, so that equal vectors tie exactly.
        exact = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -exact))[:k]
        return self.ids[found][best], exact[best]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Null, zero and non-finite vectors take no part, nor do those of another
    dimension than most have.
    """
    rows = vectors.select(vectors[id_col].alias("vec_id"), vectors[vector_col].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    return rows.where(F.size("vector") == (sizes[0].d if sizes else 0))


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query.

    ``is_query`` is a SQL condition on ``vec_id``. Columns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner product; ties
    go to the smaller id. A query does not find itself, but does find its
    copies. With fewer than ``k`` candidates all are returned. Ids are unique.
    """
    rows = usable(vectors, id_col, vector_col)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    queries = rows.where(is_query)
    n, longest = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    blocks, query_blocks = n // BLOCK_ROWS + 1, queries.count() // QUERY_ROWS + 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if data.num_rows and asked.num_rows:
            index = CollisionIndex(data.column("vec_id").to_numpy(), matrix(data), longest)
            for query_id, query in zip(asked.column("vec_id").to_numpy(), matrix(asked), strict=True):
                ids, scores = index.search(query, k, query_id)
                out.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.empty(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    data = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    asked = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    found = data.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
